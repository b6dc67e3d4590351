"""Event-time and arrival-time views of the frame log: windows, latency and lateness.

Event time is a frame's ``capture_ts``; arrival (processing) time is its
``arrival_ts``. All timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechframes.functions.audio import idiv
from speechframes.operators.ordered_scan import running_max_before
from speechframes.sources.frames import distinct_frames
from speechframes.tables import read_frames

REC = "recording_id"
IDX = "frame_idx"

SLIDING_SIZE = "10 seconds"
SLIDING_SLIDE = "5 seconds"
TUMBLING_SIZE = "5 seconds"
LATE_AFTER_US = 5_000_000
# Quantile buckets: 64 per doubling of latency, about 1.1% wide.
_LOG_STEPS = 64


def _frame_times(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_frames(read_frames(spark, folder).select(REC, IDX, "capture_ts", "arrival_ts", "n_valid",
                                                             "sample_rate"))


def frame_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame's event time and its offset from the recording's first capture, in whole ms.

    The per-recording minimum is a partial aggregation joined back on the
    recording key; adaptive execution splits a dominant recording's
    partition across tasks.
    """
    f = _frame_times(spark, folder)
    first = f.groupBy(REC).agg(F.min("capture_ts").alias("_first"))
    us = F.unix_micros("capture_ts") - F.unix_micros("_first")
    return f.join(first, REC).select(REC, IDX, F.col("capture_ts").alias("event_time"),
                                     idiv(us, F.lit(1000)).alias("offset_ms"))


def count_windows(df: DataFrame, time_col: str, size: str, slide: str | None, out: str) -> DataFrame:
    """Rows per (recording, window) on ``time_col``, windows aligned to the epoch."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.groupBy(REC, w.alias("_w")).agg(F.count(F.lit(1)).alias(out))
            .select(REC, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out))


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct frames per recording in 10 s event-time windows starting every 5 s."""
    return count_windows(_frame_times(spark, folder), "capture_ts", SLIDING_SIZE, SLIDING_SLIDE, "frames")


def tumbling_arrival_counts(spark: SparkSession, folder: str, size: str = TUMBLING_SIZE) -> DataFrame:
    """Deliveries (copies included) per recording in tumbling arrival-time windows."""
    return count_windows(read_frames(spark, folder).select(REC, "arrival_ts"), "arrival_ts", size, None,
                         "deliveries")


def window_label(start: str = "window_start", end: str = "window_end", count: str = "frames"):
    """The window counter's text: 'Window: TimeWindow(start=S, end=E) count: N', times in epoch ms."""
    return F.format_string("Window: TimeWindow(start=%d, end=%d) count: %d",
                           F.unix_millis(start), F.unix_millis(end), F.col(count))


def window_count_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding window counts as the counter's text results."""
    c = sliding_window_counts(spark, folder)
    return c.select(REC, "window_start", window_label().alias("label"))


def arrival_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, recordings, audio seconds and copies arriving per UTC minute."""
    raw = read_frames(spark, folder).withColumn("minute", F.date_trunc("minute", "arrival_ts"))
    per_key = raw.groupBy("minute", REC, IDX).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("n_valid") / F.col("sample_rate").cast("double")).alias("_s"))
    return per_key.groupBy("minute").agg(
        F.sum("_rows").alias("rows"), F.countDistinct(REC).alias("recordings"), F.sum("_s").alias("audio_s"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"))


def approx_active_recordings_per_minute(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct recordings per capture minute by a HyperLogLog++ sketch, and exact distinct frames."""
    raw = read_frames(spark, folder).select(REC, IDX, F.date_trunc("minute", "capture_ts").alias("minute"))
    return raw.groupBy("minute").agg(
        F.approx_count_distinct(REC, rsd).cast("double").alias("recordings_est"),
        F.countDistinct(REC, IDX).alias("frames"))


def _log_bucket(x):
    """Order-preserving bucket of a long: sign(x) * floor(log2(1 + |x|) * steps)."""
    mag = F.floor(F.log2(F.abs(x).cast("double") + 1.0) * _LOG_STEPS).cast("long")
    return F.when(x < 0, -mag).otherwise(mag)


def nearest_rank_percentiles(df: DataFrame, key: str, value: str, ps: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of a long column per key, without sorting a key in one task.

    Values are counted per (key, log bucket); a small window over the bucket
    counts finds the bucket holding each target rank, and only that bucket's
    distinct values are ranked. Returns key plus one column per name in ``ps``.
    """
    v = F.col(value)
    counted = df.select(key, value).withColumn("_b", _log_bucket(v))
    n = counted.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    buckets = counted.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("_cum", F.sum("_cnt").over(wb))
    targets = None
    for name, p in ps.items():
        pct = int(round(p * 100))
        t = n.select(key, F.lit(name).alias("_p"),
                     idiv(F.col("_n") * pct + 99, F.lit(100)).alias("_rank"))
        targets = t if targets is None else targets.unionByName(t)
    hit = (targets.join(buckets, key)
           .where((F.col("_cum") - F.col("_cnt") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
           .select(key, "_p", "_b", (F.col("_rank") - (F.col("_cum") - F.col("_cnt"))).alias("_k")))
    values = counted.groupBy(key, "_b", value).agg(F.count(F.lit(1)).alias("_vc"))
    wv = Window.partitionBy(key, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (values.join(hit, [key, "_b"]).withColumn("_vcum", F.sum("_vc").over(wv))
              .where(F.col("_vcum") >= F.col("_k"))
              .groupBy(key, "_p").agg(F.min(value).alias("_q")))
    return ranked.groupBy(key).pivot("_p", list(ps)).agg(F.first("_q"))


def ingest_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Capture-to-arrival latency per recording: exact p50 and p95 (nearest rank), max, and late frames."""
    f = _frame_times(spark, folder).withColumn(
        "lat", F.unix_micros("arrival_ts") - F.unix_micros("capture_ts"))
    basic = f.groupBy(REC).agg(F.count(F.lit(1)).alias("frames"), F.max("lat").alias("max_us"),
                               F.count(F.when(F.col("lat") > LATE_AFTER_US, F.lit(1))).alias("late"))
    q = nearest_rank_percentiles(f, REC, "lat", {"p50_us": 0.5, "p95_us": 0.95})
    return basic.join(q, REC).select(REC, "frames", F.col("p50_us").cast("long").alias("p50_us"),
                                     F.col("p95_us").cast("long").alias("p95_us"), "max_us", "late")


def late_frame_report(spark: SparkSession, folder: str, delay_s: float = 0.0) -> DataFrame:
    """Frames whose capture time is behind the shared watermark when they arrive.

    The watermark at a frame is the greatest capture time among frames that
    arrived strictly earlier (ties by recording, then index), minus the delay.
    """
    f = (_frame_times(spark, folder)
         .withColumn("_arr_us", F.unix_micros("arrival_ts"))
         .withColumn("_cap_us", F.unix_micros("capture_ts")))
    scanned = running_max_before(f, "_arr_us", [REC, IDX], "_cap_us", "_seen_us")
    wm = F.col("_seen_us") - F.lit(int(round(delay_s * 1_000_000)))
    return (scanned.where(F.col("_cap_us") < wm)
            .select(REC, IDX, "capture_ts", "arrival_ts", (wm - F.col("_cap_us")).alias("behind_us")))
