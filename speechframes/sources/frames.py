"""The frames table: decoded float frames, one row per (recording_id, frame_idx).

Capture devices deliver frames with redeliveries, gaps, lost payloads and
late arrivals. These functions turn the delivered log into clean frames and
into the narrow scored rows that endpointing works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.functions.audio import (DEFAULT_LEVEL, MAP_MIN_SILENCE_MS, energy_score, silence_frames)

REC = "recording_id"
IDX = "frame_idx"
KEY = [REC, IDX]

# Frames with samples that one task takes from a shuffle: 64 MB of mono audio at 16 kHz.
FRAMES_PER_TASK = 1 << 15

FRAME_COLUMNS = ["recording_id", "frame_idx", "start_sample", "sample_rate", "channels", "n_valid", "is_last",
                 "samples", "capture_ts", "arrival_ts"]


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (recording_id, frame_idx).

    Redelivered copies are identical, so any one is kept. The aggregation
    is partial on the map side, so even a frame delivered a huge number of
    times shrinks to a few rows before the shuffle.
    """
    return frames.dropDuplicates(KEY)


def in_even_shares(frames: DataFrame, count: int, *keys: str) -> DataFrame:
    """The rows of ``count`` frames with their samples, those with equal ``keys`` in one task.

    Spark's own number of shuffle partitions is fixed, so a task's share would grow with the audio. Where it
    would exceed ``FRAMES_PER_TASK``, there are more tasks; smaller inputs are left to Spark.
    """
    tasks = -(-count // FRAMES_PER_TASK)
    if tasks <= int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return frames
    return frames.repartition(tasks, *keys)


def payload_problem(samples="samples", n_valid="n_valid", channels="channels"):
    """Why a frame's payload is unusable, or null when it is fine."""
    s, n, c = F.col(samples), F.col(n_valid), F.col(channels)
    return (F.when(s.isNull(), F.lit("null_samples"))
            .when(F.size(s) != n * c, F.lit("size_mismatch")))


def split_valid_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct frames split into (valid frames, quarantine).

    The quarantine holds recording_id, frame_idx and reason for frames whose
    samples are null or whose length differs from n_valid x channels.
    """
    problem = payload_problem()
    good = distinct_frames(frames.where(problem.isNull()))
    bad = distinct_frames(frames.where(problem.isNotNull()).select(REC, IDX, problem.alias("reason")))
    return good, bad


def scored_frames(frames: DataFrame, level: float = DEFAULT_LEVEL, min_silence_ms: int = MAP_MIN_SILENCE_MS,
                  keep: tuple[str, ...] = ("sample_rate", "channels", "n_valid")) -> DataFrame:
    """Narrow rows for endpointing: key, energy score, silence length, and ``keep`` columns.

    The score is computed next to the scan, so samples never enter a
    shuffle; the rows are then deduplicated by key. Frames with null
    samples are dropped.
    """
    cols = [F.col(REC), F.col(IDX)] + [F.col(c) for c in keep if c not in KEY]
    cols += [energy_score(level=level).alias("score"),
             silence_frames(min_silence_ms).alias("hang")]
    return (frames.where(F.col("samples").isNotNull())
            .select(*cols)
            .dropDuplicates(KEY))
