"""Frame-quality and time-window jobs against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of
from audio_tables import duck, table_dir
from speechframes.plans import frame_quality as fq
from speechframes.plans import frame_sql as sql
from speechframes.plans import time_windows as tw

CASES = {
    "frame_table_load": (fq.frame_table_load, sql.FRAME_TABLE_LOAD_SQL, 2),
    "pad_short_frames": (fq.pad_short_frames, sql.PAD_SHORT_FRAMES_SQL, 2),
    "drop_short_frames": (fq.drop_short_frames, sql.DROP_SHORT_FRAMES_SQL, 2),
    "loudness_profile": (fq.loudness_profile, sql.LOUDNESS_PROFILE_SQL, 1),
    "clipped_frames": (fq.clipped_frames, sql.CLIPPED_FRAMES_SQL, 2),
    "format_mix_report": (fq.format_mix_report, sql.FORMAT_MIX_REPORT_SQL, 2),
    "frame_sequence_audit": (fq.frame_sequence_audit, sql.FRAME_SEQUENCE_AUDIT_SQL, 1),
    "frame_event_time": (tw.frame_event_time, sql.FRAME_EVENT_TIME_SQL, 2),
    "sliding_window_counts": (tw.sliding_window_counts, sql.SLIDING_WINDOW_COUNTS_SQL, 2),
    "tumbling_arrival_counts": (tw.tumbling_arrival_counts, sql.TUMBLING_ARRIVAL_COUNTS_SQL, 2),
    "window_count_labels": (tw.window_count_labels, sql.WINDOW_COUNT_LABELS_SQL, 2),
    "arrival_throughput_per_minute": (tw.arrival_throughput_per_minute, sql.ARRIVAL_THROUGHPUT_PER_MINUTE_SQL, 1),
    "ingest_latency_stats": (tw.ingest_latency_stats, sql.INGEST_LATENCY_STATS_SQL, 1),
    "late_frame_report": (tw.late_frame_report, sql.LATE_FRAME_REPORT_SQL, 2),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, tables):
    fn, query, key_len = CASES[name]
    folder = table_dir(tables)
    assert_same_rows(rows_of(fn(spark, folder)), duck(folder).execute(query).fetchall(), key_len=key_len)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_active_recordings_estimate_within_error(spark, tables):
    folder = table_dir(tables)
    got = rows_of(tw.approx_active_recordings_per_minute(spark, folder))
    exact = duck(folder).execute(sql.APPROX_ACTIVE_RECORDINGS_PER_MINUTE_SQL).fetchall()
    assert_same_rows(got, exact, key_len=1, rel=0.05)


def test_late_frames_shared_watermark_across_buckets(spark):
    """Frames spread over several minutes and milliseconds: the carried maximum crosses bucket edges."""
    import datetime as dt

    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    # (recording, index, capture offset s, arrival offset s); made up to cross minute and ms buckets
    raw = [("a", 0, 0.0, 0.0), ("a", 1, 100.0, 100.0005), ("b", 0, 50.0, 130.0), ("b", 1, 120.0, 130.0),
           ("a", 2, 99.0, 200.0), ("c", 0, 10.0, 200.0)]
    rows = [(r, i, base + dt.timedelta(seconds=c), base + dt.timedelta(seconds=a)) for r, i, c, a in raw]
    df = spark.createDataFrame(rows, "recording_id string, frame_idx long, capture_ts timestamp, arrival_ts timestamp")
    from pyspark.sql import functions as F
    from speechframes.operators.ordered_scan import running_max_before

    f = df.withColumn("t", F.unix_micros("arrival_ts")).withColumn("v", F.unix_micros("capture_ts"))
    got = {(r.recording_id, r.frame_idx): r.m for r in
           running_max_before(f, "t", ["recording_id", "frame_idx"], "v", "m").collect()}
    ordered = sorted(rows, key=lambda x: (x[3], x[0], x[1]))
    best = None
    for r, i, c, _ in ordered:
        want = None if best is None else best
        assert got[(r, i)] == (None if want is None else int((want - dt.datetime(1970, 1, 1)).total_seconds() * 1e6))
        best = c if best is None else max(best, c)
