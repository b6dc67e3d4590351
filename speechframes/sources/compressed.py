"""Compressed audio (MP3) through a caller-supplied decoder.

No MP3 codec ships with this package. The caller supplies a picklable
``decoder(content: bytes) -> (samples: int ndarray interleaved, sample_rate, channels)``.
Each file is decoded once, in a Python worker, and emitted as fixed-size
integer blocks; cutting into 100 ms chunks then happens in Spark with the
same re-framing as other block sources, so each chunk is emitted once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechframes.functions.audio import idiv
from speechframes.operators.framing import by_duration, reframe, with_block_offsets
from speechframes.session import written_once

Decoder = Callable[[bytes], tuple]

DECODED_BLOCK_SAMPLES = 16000
CHUNK_MS = 100

BLOCK_SCHEMA = T.StructType([
    T.StructField("recording_id", T.StringType()), T.StructField("block_idx", T.LongType()),
    T.StructField("codec", T.StringType()), T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("sample_width", T.IntegerType()),
    T.StructField("samples", T.ArrayType(T.IntegerType())), T.StructField("error", T.StringType()),
])


def _decode_files(batches: Iterator[pd.DataFrame], decoder: Decoder, block: int) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in BLOCK_SCHEMA.fields]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = []
            try:
                samples, rate, channels = decoder(bytes(content))
                samples = np.asarray(samples, dtype=np.int32)
                step = block * int(channels)
                for i, s in enumerate(range(0, len(samples), step)):
                    rows.append((path, i, "mp3", int(rate), int(channels), 2, samples[s:s + step], None))
            except Exception as exc:  # an undecodable file is reported, not fatal
                rows = [(path, -1, "mp3", None, None, None, None, f"{type(exc).__name__}: {exc}")]
            yield pd.DataFrame(rows, columns=cols)


def decode_compressed(files: DataFrame, decoder: Decoder, block: int = DECODED_BLOCK_SAMPLES) -> DataFrame:
    """Integer blocks of every '.mp3' file, plus one row with ``error`` set per file that failed."""
    mp3 = files.where(F.col("path").endswith(".mp3") & (F.col("length") > 0)).select("path", "content")
    return mp3.mapInPandas(lambda it: _decode_files(it, decoder, block), BLOCK_SCHEMA)


def compressed_chunks(files: DataFrame, decoder: Decoder, ms: int = CHUNK_MS) -> DataFrame:
    """100 ms integer chunks of each decoded file; the partial tail chunk is dropped, each chunk emitted once."""
    decoded = written_once(decode_compressed(files, decoder), "decoded-blocks")
    b = with_block_offsets(decoded.where(F.col("error").isNull()).drop("error"))
    frame_of, frame_start = by_duration(ms, F.col("sample_rate"))
    f = reframe(b, frame_of, frame_start, carry=["channels", "sample_rate"], out_idx="chunk_idx")
    k = idiv(idiv(F.col("_n") * 1000, F.col("sample_rate").cast("long")), F.lit(int(ms)).cast("long"))
    return f.where(F.col("chunk_idx") < k).select("recording_id", "chunk_idx", "sample_rate", "channels", "n_valid",
                                                  "samples")
