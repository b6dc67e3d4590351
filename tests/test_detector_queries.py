"""Outside-detector jobs against reference SQL and a sequential simulation of the event rules."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of
from audio_tables import duck, table_dir
from speechframes.plans import detector as dj
from speechframes.plans import detector_sql as sql

CASES = {
    "detector_utterance_frames": (dj.detector_utterance_frames, sql.DETECTOR_UTTERANCE_FRAMES_SQL, 4),
    "detector_event_validation": (dj.detector_event_validation, sql.DETECTOR_EVENT_VALIDATION_SQL, 1),
    "detector_agreement": (dj.detector_agreement, sql.DETECTOR_AGREEMENT_SQL, 1),
    "detector_frame_overlap": (dj.detector_frame_overlap, sql.DETECTOR_FRAME_OVERLAP_SQL, 2),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, tables):
    fn, query, key_len = CASES[name]
    folder = table_dir(tables)
    assert_same_rows(rows_of(fn(spark, folder)), duck(folder).execute(query).fetchall(), key_len=key_len)


def _simulate(events):
    """The open/closed state machine, event by event: closed utterances as (start, end)."""
    out, open_at = [], None
    for frame, kind, _ in sorted(events, key=lambda e: (e[0], 0 if e[1] == "end" else 1, e[2])):
        if kind == "start" and open_at is None:
            open_at = frame
        elif kind == "end" and open_at is not None:
            out.append((open_at, frame))
            open_at = None
    return out


def test_spans_equal_sequential_state_machine_with_tiny_chunks(spark):
    import random

    rnd = random.Random(3)
    rows, expect, eid = [], {}, 0
    for r in range(40):
        evs = []
        for _ in range(rnd.randint(0, 25)):
            eid += 1
            kind = rnd.choice(["start", "end", " START ", "End", None, "pause"])
            evs.append((rnd.randint(0, 60), kind, eid))
        rows += [(f"r{r}", "d1", f, k, e) for f, k, e in evs]
        rows += [(f"r{r}", "d1", f, k, e) for f, k, e in evs[:3]]       # redeliveries
        clean = [(f, k.strip().lower(), e) for f, k, e in evs if k and k.strip().lower() in ("start", "end")]
        expect[f"r{r}"] = _simulate(clean)
    df = spark.createDataFrame(rows, "recording_id string, detector string, frame_idx long, kind string, event_id long")
    got_rows = dj.detector_spans(df, chunk=4).orderBy("recording_id", "utterance_idx").collect()
    got = {}
    for g in got_rows:
        got.setdefault(g.recording_id, []).append((g.start_frame, g.end_frame))
        assert g.utterance_idx == len(got[g.recording_id]) - 1
    assert {k: v for k, v in expect.items() if v} == got
