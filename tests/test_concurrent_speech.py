"""The most utterances at once per hour, against counting at every start."""

from __future__ import annotations

import datetime as dt
import random

from speechframes.plans.speech import concurrent_speech

HOUR = dt.timedelta(hours=1)
DAY = dt.datetime(2026, 3, 2)


def by_counting(spans):
    spans = [(s, e) for s, e in spans if s and e and e > s]
    rows = []
    for h in range(24):
        lo = DAY + h * HOUR
        here = [(max(s, lo), e) for s, e in spans if s < lo + HOUR and e > lo]
        if here:
            counts = {t: sum(s <= t < e for s, e in here) for t, _ in here}
            peak = max(counts.values())
            rows.append((lo, len(here), peak, min(t for t, n in counts.items() if n == peak)))
    return rows


def test_equals_counting_at_every_start(spark):
    rnd = random.Random(5)
    spans = [(DAY + dt.timedelta(minutes=s), DAY + dt.timedelta(minutes=s + rnd.choice([0, -2, 1, 5, 30, 130])))
             for s in rnd.choices(range(0, 1200), k=300)]
    spans += [(None, DAY), (DAY + 22 * HOUR, DAY + 23 * HOUR), (DAY + 23 * HOUR, DAY + 23.5 * HOUR)]
    got = concurrent_speech(spark.createDataFrame(spans, "start_time timestamp, end_time timestamp")).collect()
    assert sorted(tuple(r) for r in got) == by_counting(spans)
    assert concurrent_speech(spark.createDataFrame([], "start_time timestamp, end_time timestamp")).collect() == []
