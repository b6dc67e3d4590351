"""Quality checks and loading of the delivered frame log (``pcm_frames``).

Per-recording figures are plain aggregations with map-side partial
aggregation, so a recording that holds a large share of the rows still
spreads over every task until the final, per-recording merge of a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.functions.audio import clipped_count, frame_size, pad_to
from speechframes.session import scratch_path
from speechframes.sources.frames import FRAME_COLUMNS, distinct_frames, split_valid_frames
from speechframes.tables import read_frames

REC = "recording_id"
IDX = "frame_idx"


def load_frame_table(frames: DataFrame, frames_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Write the clean frames table and its quarantine as parquet."""
    good, bad = split_valid_frames(frames)
    good.select(*FRAME_COLUMNS).write.mode(mode).parquet(frames_path)
    bad.write.mode(mode).parquet(quarantine_path)


def frame_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered log as the frames table: copies collapsed, bad payloads quarantined.

    The table and the quarantine are written under the session's checkpoint
    folder; the returned DataFrame reads the written table back.
    """
    out = scratch_path(spark, "frames")
    load_frame_table(read_frames(spark, folder), f"{out}/frames", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/frames")


def frame_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Frames whose payload is null or mis-sized, with the reason."""
    return split_valid_frames(read_frames(spark, folder))[1]


def _present(frames: DataFrame) -> DataFrame:
    return distinct_frames(frames.where(F.col("samples").isNotNull()))


def pad_short_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames right-padded with float zeros to the detector's size x channels."""
    f = _present(read_frames(spark, folder))
    target = frame_size("sample_rate") * F.col("channels")
    return f.select(REC, IDX, "n_valid", (F.size("samples") < target).alias("padded"),
                    pad_to(F.col("samples"), target).alias("samples"))


def drop_short_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Only frames holding at least the detector's size x channels values."""
    f = _present(read_frames(spark, folder))
    return (f.where(F.size("samples") >= frame_size("sample_rate") * F.col("channels"))
            .select(REC, IDX, "n_valid", "samples"))


def loudness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Peak, RMS, DC offset and clipped values over all of a recording's samples."""
    f = read_frames(spark, folder).where(F.col("samples").isNotNull())
    zero = F.lit(0.0).cast("double")
    per_frame = distinct_frames(f.select(
        REC, IDX,
        F.size("samples").cast("long").alias("n"),
        F.aggregate("samples", zero, lambda a, x: F.greatest(a, F.abs(x.cast("double")))).alias("peak"),
        F.aggregate("samples", zero, lambda a, x: a + x.cast("double") * x.cast("double")).alias("sq"),
        F.aggregate("samples", zero, lambda a, x: a + x.cast("double")).alias("s"),
        clipped_count("samples").cast("long").alias("clipped")))
    agg = per_frame.groupBy(REC).agg(F.sum("n").alias("values"), F.max("peak").alias("peak"),
                                     F.sum("sq").alias("sq"), F.sum("s").alias("s"),
                                     F.sum("clipped").alias("clipped"))
    return agg.where(F.col("values") > 0).select(
        REC, "values", "peak", F.sqrt(F.col("sq") / F.col("values")).alias("rms"),
        (F.col("s") / F.col("values")).alias("dc_offset"), "clipped")


def clipped_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames with at least one value at or beyond 32767/32768 in magnitude."""
    f = read_frames(spark, folder).where(F.col("samples").isNotNull())
    return distinct_frames(f.select(REC, IDX, clipped_count("samples").cast("int").alias("clipped"), "capture_ts")
                           .where(F.col("clipped") > 0))


def format_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings, frames and audio seconds per (sample rate, channels), flagging non-16 kHz-mono."""
    f = distinct_frames(read_frames(spark, folder).select(REC, IDX, "sample_rate", "channels", "n_valid"))
    return (f.groupBy("sample_rate", "channels")
            .agg(F.countDistinct(REC).alias("recordings"), F.count(F.lit(1)).alias("frames"),
                 F.sum(F.col("n_valid") / F.col("sample_rate").cast("double")).alias("audio_s"))
            .withColumn("standard", (F.col("sample_rate") == 16000) & (F.col("channels") == 1)))


def frame_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording: deliveries, distinct frames, copies, index range, gaps, lost payloads, end, short frames.

    Two aggregation levels: first per frame key (collapsing copies map-side),
    then per recording.
    """
    raw = read_frames(spark, folder)
    per_frame = raw.groupBy(REC, IDX).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.col("samples").isNull().cast("int")).alias("null_payload"),
        F.max(F.col("is_last").cast("int")).alias("last"),
        F.max((F.col("n_valid") < frame_size("sample_rate")).cast("int")).alias("short"))
    agg = per_frame.groupBy(REC).agg(
        F.sum("deliveries").alias("rows"), F.count(F.lit(1)).alias("frames"),
        F.min(IDX).alias("first_idx"), F.max(IDX).alias("last_idx"),
        F.sum("null_payload").alias("null_payloads"), F.max("last").alias("_ended"),
        F.sum("short").alias("short_frames"))
    return agg.select(
        REC, "rows", "frames", (F.col("rows") - F.col("frames")).alias("redelivered"), "first_idx", "last_idx",
        (F.col("last_idx") - F.col("first_idx") + 1 - F.col("frames")).alias("missing"),
        F.col("null_payloads").cast("long").alias("null_payloads"), (F.col("_ended") == 1).alias("ended"),
        F.col("short_frames").cast("long").alias("short_frames"))
