"""Uploaded audio files: suffix routing, WAV header parsing and PCM decoding.

Input rows look like a ``binaryFile`` scan: path, modification_time, length,
content. The JVM follows a file's chunks from head to head, and a small
Arrow-batched function parses the few bytes that tell the layout. Frames and blocks are cut out of the binary
column by the JVM (``substring``), and only each frame's bytes are handed to
numpy for decoding, a batch at a time.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from speechframes.functions.audio import frame_size, idiv

# Chunks followed first. Where they lack the 'fmt ' or the 'data' chunk, all others are followed too.
FIRST_CHUNKS = 16
BLOCK_SAMPLES = 1024
UNKNOWN_SIZE = 2**32 - 1

HEADER_FIELDS = [("readable", T.BooleanType()), ("sample_rate", T.IntegerType()), ("channels", T.IntegerType()),
                 ("sample_width", T.IntegerType()), ("data_offset", T.LongType()), ("data_bytes", T.LongType()),
                 ("n_samples", T.LongType())]
HEADER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in HEADER_FIELDS])

AUDIO_FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def read_audio_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Scan a folder of audio files with Spark's binary file source (zero-byte files are skipped)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def reader_for(path: Column) -> Column:
    """'wav' or 'mp3' by case-sensitive suffix, else null."""
    return F.when(path.endswith(".wav"), F.lit("wav")).when(path.endswith(".mp3"), F.lit("mp3"))


def check_named_file(path: str) -> str:
    """The reader for one named file; an unsupported suffix raises an error naming the file."""
    if path.endswith(".mp3"):
        return "mp3"
    if path.endswith(".wav"):
        return "wav"
    raise ValueError(f"Unsupported file type: {path}")


def parse_wav_header(prefix: bytes | None, length: int) -> tuple:
    """Parse a RIFF/WAVE header from the file's first bytes.

    Readable means: 'RIFF' at 0, 'WAVE' at 8, a complete 'fmt ' chunk with
    format code 1, at least one channel and 8, 16 or 24 bits, and a 'data'
    chunk. Data bytes present are capped by the file's length; a size of
    4294967295, the largest there is, stands for all that follows.
    """
    bad = (False, None, None, None, None, None, None)
    if prefix is None or len(prefix) < 12 or prefix[0:4] != b"RIFF" or prefix[8:12] != b"WAVE":
        return bad
    fmt = None
    data = None
    pos = 12
    n = len(prefix)
    while pos + 8 <= n and (fmt is None or data is None):
        cid = prefix[pos:pos + 4]
        size = struct.unpack_from("<I", prefix, pos + 4)[0]
        body = pos + 8
        if cid == b"fmt ":
            if size < 16 or body + 16 > n:
                return bad
            code, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", prefix, body)
            fmt = (code, channels, rate, bits)
        elif cid == b"data":
            data = (body, size)
        pos = body + size + (size & 1)
    if fmt is None or data is None:
        return bad
    code, channels, rate, bits = fmt
    if code != 1 or channels < 1 or bits not in (8, 16, 24) or rate < 1:
        return bad
    width = bits // 8
    offset, declared = data
    present = max(0, int(length) - offset)
    if declared < UNKNOWN_SIZE:
        present = min(declared, present)
    n_samples = present // (channels * width)
    return True, int(rate), int(channels), int(width), int(offset), int(present), int(n_samples)


@pandas_udf(HEADER_SCHEMA)
def wav_header(head: pd.Series, length: pd.Series, data_at: pd.Series) -> pd.DataFrame:
    """Header fields from the heads of a file's chunks, the 'data' chunk's last; its samples begin at ``data_at``."""
    rows = []
    for h, n, at in zip(head, length, data_at):
        fields = parse_wav_header(h, 0 if h is None else int(n) - int(at) + len(h))
        rows.append((*fields[:4], int(at), *fields[5:]) if fields[0] else fields)
    return pd.DataFrame(rows, columns=[n for n, _ in HEADER_FIELDS])


# Keeps the optimizer from calling the function again wherever one of its fields is used.
wav_header = wav_header.asNondeterministic()


def decode_pcm(raw: bytes, width: int) -> np.ndarray:
    """Little-endian PCM bytes to integers; 8-bit data is unsigned and re-centred to -128..127."""
    if width == 1:
        return np.frombuffer(raw, dtype=np.uint8).astype(np.int32) - 128
    if width == 2:
        return np.frombuffer(raw, dtype="<i2").astype(np.int32)
    if width == 3:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        return np.where(v >= 1 << 23, v - (1 << 24), v).astype(np.int32)
    raise ValueError(f"unsupported sample width {width}")


def _decoded(raw: pa.Array, width: pa.Array, dtype: type) -> pa.Array:
    """The samples of each piece, as integers or as floats in [-1, 1), written into one array for the whole batch."""
    widths = width.to_numpy(zero_copy_only=False).astype(int)
    ends = np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64) // widths)
    values = np.empty(int(ends[-1]) if len(ends) else 0, dtype)
    begin = 0
    for piece, w, end in zip(raw, widths, ends):
        samples = decode_pcm(piece.as_py(), w)
        values[begin:end] = samples if dtype is np.int32 else samples / float(1 << (8 * w - 1))
        begin = end
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values)


@arrow_udf(T.ArrayType(T.IntegerType()))
def pcm_to_ints(raw: pa.Array, width: pa.Array) -> pa.Array:
    return _decoded(raw, width, np.int32)


@arrow_udf(T.ArrayType(T.FloatType()))
def pcm_to_floats(raw: pa.Array, width: pa.Array) -> pa.Array:
    return _decoded(raw, width, np.float32)


def _follow_chunks(content: Column, state: Column, most: Column) -> Column:
    """Go on from ``state`` (place, 'fmt ' chunk, place of the samples) over at most so many chunks.

    The end is reached once both chunks are found, or the 'fmt ' chunk is found too short.
    """
    n = F.length(content).cast("long")

    def step(s: Column, _: Column) -> Column:
        at = s["at"]
        kind = F.substr(content, (at + 1).cast("int"), F.lit(4))
        size_bytes = [F.substr(content, (at + k).cast("int"), F.lit(1)) for k in (8, 7, 6, 5)]
        size = F.conv(F.hex(F.concat(*size_bytes)), 16, 10).cast("long")
        is_fmt, too_short = kind == F.lit(b"fmt "), (size < 16) | (at + 24 > n)
        fmt = F.concat(F.lit(b"fmt \x10\0\0\0"), F.substr(content, (at + 9).cast("int"), F.lit(16)))
        return F.when(_unfinished(content, s), F.struct(
            F.when(is_fmt & too_short, n).otherwise(at + 8 + size + size % 2).alias("at"),
            F.when(is_fmt, F.when(too_short, F.lit(b"")).otherwise(fmt)).otherwise(s["fmt"]).alias("fmt"),
            F.when(kind == F.lit(b"data"), at + 8).otherwise(s["data_at"]).alias("data_at"),
            F.when(kind == F.lit(b"data"), F.substr(content, (at + 1).cast("int"), F.lit(8)))
            .otherwise(s["data"]).alias("data"))).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1).cast("long"), most), state, step)


def _unfinished(content: Column, state: Column) -> Column:
    return (state["at"] + 8 <= F.length(content)) & (state["fmt"].isNull() | state["data"].isNull())


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``hdr`` struct (see HEADER_SCHEMA) for files with a '.wav' suffix and some bytes."""
    wav = F.col("path").endswith(".wav") & (F.col("length") > 0)
    content = F.col("content")
    riff = (F.substring(content, 1, 4) == F.lit(b"RIFF")) & (F.substring(content, 9, 4) == F.lit(b"WAVE"))
    start = F.lit(None).cast("struct<at:bigint,fmt:binary,data_at:bigint,data:binary>")
    start = F.struct(F.lit(12).cast("long").alias("at"), start["fmt"].alias("fmt"), start["data_at"].alias("data_at"),
                     start["data"].alias("data"))
    first = F.when(wav & riff, _follow_chunks(content, start, F.lit(FIRST_CHUNKS).cast("long")))
    # A chunk has 8 bytes at least.
    every = _follow_chunks(content, F.col("_chunks"), idiv(F.length(content).cast("long"), F.lit(8).cast("long")) + 1)
    found = (files.withColumn("_chunks", first)
             .withColumn("_chunks", F.when(_unfinished(content, F.col("_chunks")), every).otherwise(F.col("_chunks"))))
    head = F.concat(F.substring(content, 1, 12), F.col("_chunks.fmt"), F.col("_chunks.data"))
    parsed = wav_header(head, F.coalesce("length", F.lit(0)), F.coalesce("_chunks.data_at", F.lit(0)))
    return found.withColumn("_hdr", parsed).withColumn("hdr", F.when(wav, F.col("_hdr"))).drop("_chunks", "_hdr")


def rejection_reason(path: str = "path", length: str = "length", readable: str = "hdr.readable") -> Column:
    """First reason a file cannot be read as WAV: empty, unsupported_suffix, needs_decoder, bad_header."""
    path, length, readable = F.col(path), F.col(length), F.col(readable)
    return (F.when(length == 0, F.lit("empty"))
            .when(~(path.endswith(".wav") | path.endswith(".mp3")), F.lit("unsupported_suffix"))
            .when(path.endswith(".mp3"), F.lit("needs_decoder"))
            .when(~F.coalesce(readable, F.lit(False)), F.lit("bad_header")))


def readable_wavs(files: DataFrame) -> DataFrame:
    """Readable WAV files with header fields as columns (content kept)."""
    h = with_header(files).where(F.col("hdr.readable"))
    return h.select("path", "modification_time", "length", "content", "hdr.*")


def cut_pcm(wavs: DataFrame, samples_per_piece: Column, idx_name: str) -> DataFrame:
    """One row per consecutive piece of the data chunk: raw bytes and samples per channel.

    ``samples_per_piece`` is per channel; the last piece may be short.
    Header-only files give no rows. The pieces are cut before they become
    rows, so that no row carries its whole file along.
    """
    per = F.col("_per")
    frame_bytes = F.col("channels").cast("long") * F.col("sample_width")

    def piece(i: Column) -> Column:
        n_valid = F.least(per, F.col("n_samples") - i * per)
        start = F.col("data_offset") + i * per * frame_bytes + 1
        pcm = F.substr(F.col("content"), start.cast("int"), (n_valid * frame_bytes).cast("int"))
        return F.struct(i.alias(idx_name), n_valid.cast("int").alias("n_valid"), pcm.alias("pcm"))

    wavs = wavs.where(F.col("n_samples") > 0).withColumn("_per", samples_per_piece.cast("long"))
    k = idiv(F.col("n_samples") + per - 1, per)
    pieces = F.transform(F.sequence(F.lit(0).cast("long"), k - 1), piece)
    return wavs.withColumn("_piece", F.explode(pieces)).select(
        *[c for c in wavs.columns if c not in ("content", "_per")], "_piece.*")


def wav_frames(files: DataFrame) -> DataFrame:
    """Consecutive float frames of every readable WAV file (the frames table's columns)."""
    w = readable_wavs(files)
    fs = frame_size("sample_rate")
    cut = cut_pcm(w, fs, "frame_idx")
    k = idiv(F.col("n_samples") + fs.cast("long") - 1, fs.cast("long"))
    return cut.select(
        F.col("path").alias("recording_id"), "frame_idx",
        (F.col("frame_idx") * fs).cast("long").alias("start_sample"), "sample_rate", "channels", "n_valid",
        (F.col("frame_idx") == k - 1).alias("is_last"),
        pcm_to_floats(F.col("pcm"), F.col("sample_width")).alias("samples"))
