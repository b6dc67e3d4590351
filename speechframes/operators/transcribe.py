"""Batch speech recognition over assembled utterances.

The recogniser is supplied by the caller as a picklable factory::

    factory(model_name) -> recognise(samples: np.ndarray[float32], sample_rate: int)
                            -> list of (start_ms, end_ms, text)

Offsets are relative to the audio passed in. The factory runs once per
Python worker and model name (a model is loaded once, not per row), and
utterances reach it through ``mapInPandas``, cut into short pieces on the way, so that a
task holds one of them at a time. Each utterance
is transcribed exactly once per task attempt; persist the segments before
writing them to several sinks so a retry or a second sink does not run the
recogniser again.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyspark.cloudpickle as cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Recogniser = Callable[[np.ndarray, int], list]
RecogniserFactory = Callable[[str], Recogniser]

DEFAULT_MODEL = "base.en"

# Samples in a row on its way to Python. Batches are limited by their rows alone, so with whole utterances in them they
# would grow with the audio of a task.
PIECE_SAMPLES = 512
# Segments that are handed back at once.
ROWS_AT_ONCE = 1000

SEGMENT_SCHEMA = T.StructType([
    T.StructField("recording_id", T.StringType()),
    T.StructField("utterance_idx", T.LongType()),
    T.StructField("segment_idx", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("audio_s", T.DoubleType()),
    T.StructField("infer_s", T.DoubleType()),
])

# Models loaded in this process, by the content of their factory and their name.
_MODELS: dict = {}
MODELS_HELD = 2


def _model(factory: RecogniserFactory, model_name: str) -> Recogniser:
    key = (hashlib.sha256(cloudpickle.dumps(factory)).digest(), model_name)
    if key not in _MODELS:
        while len(_MODELS) >= MODELS_HELD:
            del _MODELS[next(iter(_MODELS))]
        _MODELS[key] = factory(model_name)
    return _MODELS[key]


def to_mono(samples: np.ndarray, channels: int) -> np.ndarray:
    """Average interleaved channels per time step (float32); mono passes through."""
    x = np.asarray(samples, dtype=np.float32)
    if channels <= 1:
        return x
    steps = len(x) // channels
    return x[:steps * channels].reshape(steps, channels).astype(np.float64).mean(axis=1).astype(np.float32)


def in_pieces(utterances: DataFrame) -> DataFrame:
    """Utterances with their samples spread over rows that follow each other; ``ends`` marks an utterance's last row."""
    n = F.size("samples")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(PIECE_SAMPLES)))
    # Cut after the explode: inside a lambda each slice would first copy the whole array.
    return utterances.withColumn("_start", starts).select(
        *[c for c in utterances.columns if c != "samples"],
        F.slice("samples", F.col("_start") + 1, PIECE_SAMPLES).alias("samples"),
        (F.col("_start") + PIECE_SAMPLES >= n).alias("ends"))


def whole_utterances(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The last row and all samples of each utterance of :func:`in_pieces`, one at a time."""
    parts = []
    for batch in batches:
        for row in batch.itertuples(index=False):
            parts.append(np.array(row.samples, dtype=np.float32))  # a copy does not hold on to its batch
            if row.ends:
                samples, parts = np.concatenate(parts), []
                yield row, samples


def _segments_of(batches: Iterator[pd.DataFrame], factory: RecogniserFactory,
                 model_name: str) -> Iterator[pd.DataFrame]:
    recognise = _model(factory, model_name)
    cols = [f.name for f in SEGMENT_SCHEMA.fields]
    out = []
    for row, samples in whole_utterances(batches):
        rate = int(row.sample_rate)
        audio = to_mono(samples, int(row.channels))
        offset_ms = int(row.start_sample) * 1000 // rate
        t0 = time.perf_counter()
        segs = list(recognise(audio, rate))
        infer_s = time.perf_counter() - t0
        audio_s = len(audio) / rate
        for k, (s_ms, e_ms, text) in enumerate(segs):
            out.append((row.recording_id, int(row.utterance_idx), k, int(s_ms) + offset_ms,
                        int(e_ms) + offset_ms, text, audio_s, infer_s))
        if not segs:
            # keeps the timing of an utterance that produced no text
            out.append((row.recording_id, int(row.utterance_idx), -1, None, None, None, audio_s, infer_s))
        if len(out) >= ROWS_AT_ONCE:
            yield pd.DataFrame(out, columns=cols)
            out = []
    if out:
        yield pd.DataFrame(out, columns=cols)


def transcribe(utterances: DataFrame, factory: RecogniserFactory, model_name: str = DEFAULT_MODEL,
               with_timing: bool = False) -> DataFrame:
    """Segments of every utterance row.

    ``utterances`` needs recording_id, utterance_idx, start_sample, sample_rate,
    channels and samples. Returns recording_id, utterance_idx, segment_idx,
    start_ms, end_ms, text (times from the recording's start); with
    ``with_timing`` also audio_s and infer_s, and a row with segment_idx -1
    for utterances that produced no segment.
    """
    src = utterances.select("recording_id", "utterance_idx", "start_sample", "sample_rate", "channels", "samples")
    segs = in_pieces(src).mapInPandas(lambda it: _segments_of(it, factory, model_name), SEGMENT_SCHEMA)
    if with_timing:
        return segs
    return segs.where("segment_idx >= 0").drop("audio_s", "infer_s")
