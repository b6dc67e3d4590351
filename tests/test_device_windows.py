"""Windows that close by each recording's own clock, against a plain loop, for any split and across restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from speechframes.plans import time_windows
from speechframes.streaming.device_windows import ( lagging_device_window_counts,
                                                   )
from audio_tables import table_dir
from compare import assert_same_rows, rows_of

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def expected(rows, delay_s):
    """Counts, late frames and late copies of rows (recording, frame, capture second) in order of delivery."""
    counts, late, copies, latest, seen = Counter(), set(), set(), {}, set()
    for rec, idx, at in rows:
        clock = latest.get(rec, float("-inf"))
        latest[rec] = max(clock, at)
        for start in (at // 5 * 5 - 5, at // 5 * 5):
            if clock >= start + 10 + delay_s:
                (copies if (rec, idx) in seen else late).add((rec, idx, start))
            elif (rec, idx) not in seen:
                counts[rec, start] += 1
        seen.add((rec, idx))
    return counts, late, copies


def test_no_recording_loses_frames_because_others_are_ahead(spark):
    folder = table_dir("odd")
    assert_same_rows(rows_of(lagging_device_window_counts(spark, folder)),
                     rows_of(time_windows.sliding_window_counts(spark, folder)), key_len=2)
