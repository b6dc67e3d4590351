"""Transcription of recordings too long for one task: files over 2 GiB, such as days from a recorder that never stops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.functions.audio import MAP_MIN_SILENCE_MS
from speechframes.operators.transcribe import DEFAULT_MODEL, RecogniserFactory, transcribe
from speechframes.operators.utterances import spans
from speechframes.plans.transcription import SEGMENT_COLUMNS, frame_detection, utterance_audio_of
from speechframes.session import written_once
from speechframes.sources.wav_ranges import RANGE_BYTES, read_utterance_frames, read_wav_frames

KEY = ["recording_id", "utterance_idx"]
NO_SEGMENTS = "array<struct<start_ms:bigint,end_ms:bigint,text:string>>"


def with_segments(utterances: DataFrame, segments: DataFrame) -> DataFrame:
    """Utterances with an array of their segments in order, empty where they have none."""
    listed = segments.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("segment_idx", "start_ms", "end_ms", "text")))
                                       .alias("listed"))
    parts = F.transform("listed", lambda s: F.struct(s["start_ms"].alias("start_ms"), s["end_ms"].alias("end_ms"),
                                                     s["text"].alias("text")))
    return utterances.join(listed, KEY, "left").withColumn(
        "segments", F.coalesce(parts, F.array().cast(NO_SEGMENTS))).drop("listed")


def transcribe_long_files(spark: SparkSession, path: str, output: str, factory: RecogniserFactory,
                          model_name: str = DEFAULT_MODEL, detector: Callable | None = None,
                          min_silence_ms: int = MAP_MIN_SILENCE_MS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Transcribe a WAV file, or all in a folder, each file shared by many tasks.

    Frames are read by byte ranges and scored by energy, or by a ``detector``
    that carries state and can hand it over (see
    :mod:`speechframes.operators.chunk_scores`); utterances are those of one pass over the
    file either way. Their audio is then read from its places in the files, so silence is never shuffled. The
    segments are written to ``output``. Returns one row per utterance, closed or still open at the
    file's end: recording_id, sample_rate, channels, utterance_idx, start_frame, end_frame (null if open), segments.
    """
    frames = read_wav_frames(spark, path, range_bytes)
    states = frame_detection(frames, min_silence_ms, detector, in_chunks=True)
    utterances = written_once(spans(states), "utterances")
    speech = read_utterance_frames(utterances.where("end_frame is not null"))
    # Before it is read, audio looks as small as the list of utterances; the hint keeps it from being broadcast.
    found = transcribe(utterance_audio_of(speech, states.hint("shuffle_hash")), factory, model_name)
    found.select(*SEGMENT_COLUMNS).write.mode("overwrite").parquet(output)
    columns = ["recording_id", "sample_rate", "channels", "utterance_idx", "start_frame", "end_frame", "segments"]
    return with_segments(utterances, spark.read.parquet(output)).select(columns)
