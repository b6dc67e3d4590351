"""Jobs over uploaded audio files (``audio_files``: path, modification_time, length, content).

``recording_id`` is always the file's path, unchanged. Suffix tests are
case-sensitive: '.WAV' and '.flac' are not read. One job goes the other way
and turns the delivered frame log into such files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.functions.audio import frame_size, idiv, utc_day
from speechframes.operators.endpointing import frame_states
from speechframes.session import scratch_path, written_once
from speechframes.sinks.wav_archive import write_wav_files
from speechframes.sources.frames import scored_frames
from speechframes.sources.wav import (BLOCK_SAMPLES, cut_pcm, pcm_to_ints, readable_wavs, reader_for,
                                      rejection_reason, wav_frames, with_header)
from speechframes.tables import read_audio_files, read_frames

REC = "recording_id"


def audio_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Files a job would read and the reader each gets; zero-byte files are skipped like a folder scan."""
    f = read_audio_files(spark, folder).where(F.col("length") > 0)
    reader = reader_for(F.col("path"))
    return f.select(F.col("path").alias(REC), reader.alias("reader"), reader.isNotNull().alias("accepted"),
                    F.col("length").alias("bytes"))


def catalogue(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recordings table, quarantine) from audio file rows."""
    h = with_header(files)
    ok = h.where(F.coalesce(F.col("hdr.readable"), F.lit(False)))
    recs = ok.select(F.col("path").alias(REC), F.lit("wav").alias("format"), "hdr.sample_rate", "hdr.channels",
                     "hdr.sample_width", "hdr.n_samples",
                     (F.col("hdr.n_samples") / F.col("hdr.sample_rate").cast("double")).alias("duration_s"))
    bad = (h.where((F.col("length") > 0) & ~F.coalesce(F.col("hdr.readable"), F.lit(False)))
           .select("path", rejection_reason().alias("reason")))
    return recs, bad


def write_catalogue(files: DataFrame, recordings_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    recs, bad = catalogue(files)
    recs.write.mode(mode).parquet(recordings_path)
    bad.write.mode(mode).parquet(quarantine_path)


def recording_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The recordings table of every readable WAV file, written with its quarantine and read back."""
    out = scratch_path(spark, "recordings")
    write_catalogue(read_audio_files(spark, folder), f"{out}/recordings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/recordings")


def corrupt_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every file the WAV jobs cannot read, with the first reason that applies."""
    h = with_header(read_audio_files(spark, folder))
    reason = rejection_reason()
    return (h.select(F.col("path").alias(REC), reason.alias("reason"), F.col("length").alias("bytes"))
            .where(F.col("reason").isNotNull()))


def duplicate_audio_content(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose bytes equal another file's: keeper = smallest path of the group, copies = group size.

    Contents are grouped by length and SHA-256 digest, so no file body is
    shuffled; the group table is joined back on the digest (a group holding
    many copies is split across tasks by adaptive execution).
    """
    f = (read_audio_files(spark, folder).where(F.col("length") > 0)
         .select("path", "length", F.sha2(F.col("content"), 256).alias("_digest")))
    groups = (f.groupBy("length", "_digest").agg(F.min("path").alias("keeper"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return f.join(groups, ["length", "_digest"]).select(F.col("path").alias(REC), "keeper", "copies")


def corpus_audio_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files, readable WAVs, rejections and readable audio seconds per UTC day of upload."""
    h = with_header(read_audio_files(spark, folder))
    readable = F.coalesce(F.col("hdr.readable"), F.lit(False))
    dur = F.when(readable, F.col("hdr.n_samples") / F.col("hdr.sample_rate").cast("double"))
    agg = (h.groupBy(utc_day(F.col("modification_time")).alias("day"))
           .agg(F.count(F.lit(1)).alias("files"), F.count(F.when(readable, F.lit(1))).alias("readable"),
                F.sum(dur).alias("audio_s")))
    return agg.select("day", "files", "readable", (F.col("files") - F.col("readable")).alias("rejected"),
                      F.coalesce(F.col("audio_s"), F.lit(0.0)).alias("audio_s"))


def wav_float_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable WAV file as consecutive float frames (512 per channel at 16 kHz, else 256)."""
    return wav_frames(read_audio_files(spark, folder))


def wav_int_blocks(spark: SparkSession, folder: str, block: int = BLOCK_SAMPLES) -> DataFrame:
    """Every readable WAV file as blocks of 1024 integer samples per channel at its own width."""
    cut = cut_pcm(readable_wavs(read_audio_files(spark, folder)), F.lit(int(block)), "block_idx")
    return cut.select(F.col("path").alias(REC), "block_idx", "sample_width", "channels", "n_valid",
                      pcm_to_ints(F.col("pcm"), F.col("sample_width")).alias("samples"))


def wav_byte_blocks(spark: SparkSession, folder: str, block: int = BLOCK_SAMPLES) -> DataFrame:
    """Every readable WAV file's sample data as undecoded byte blocks of 1024 samples per channel."""
    cut = cut_pcm(readable_wavs(read_audio_files(spark, folder)), F.lit(int(block)), "block_idx")
    return cut.select(F.col("path").alias(REC), "block_idx", F.length("pcm").alias("n_bytes"), "pcm")


def boundaries(frames: DataFrame, min_silence_ms: int = 1000) -> DataFrame:
    """Utterance start and end (frame and ms) per recording, closed or still open."""
    st = frame_states(scored_frames(frames, min_silence_ms=min_silence_ms, keep=("sample_rate",)))
    ev = st.where(F.col("kind").isNotNull())
    is_start = F.col("kind") == "start"
    sp = ev.groupBy(REC, "utterance_idx").agg(
        F.min(F.when(is_start, F.col("frame_idx"))).alias("start_frame"),
        F.min(F.when(~is_start, F.col("frame_idx"))).alias("end_frame"),
        F.max("sample_rate").alias("sample_rate"))
    return sp.select(REC, "utterance_idx", "start_frame", "end_frame", _frame_ms("start_frame").alias("start_ms"),
                     F.when(F.col("end_frame").isNotNull(), _frame_ms("end_frame")).alias("end_ms"))


def _frame_ms(frame_col: str):
    """A frame index as milliseconds from the start: index x frame size x 1000 div rate."""
    return idiv(F.col(frame_col) * frame_size("sample_rate").cast("long") * 1000, F.col("sample_rate").cast("long"))


def utterance_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """When each utterance starts and ends in every readable uploaded WAV file."""
    return boundaries(wav_frames(read_audio_files(spark, folder)))



def recording_wav_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered frame log written as WAV files of up to an hour, lost audio as silence; one row per file."""
    written = write_wav_files(read_frames(spark, folder), scratch_path(spark, "wav-archive"))
    return written_once(written, "wav-archive-list").drop("path")
