"""The window form of the endpointing rule equals a sequential loop, at every chunk size."""

from __future__ import annotations

import random

import pytest

from sequential import endpoint_sequence
from speechframes.operators.endpointing import frame_states, utterance_spans

H, N, C = 0.9, 0.4, 0.1
CODE = {"H": H, "N": N, "C": C}


def _expand(pattern: str) -> list[float]:
    return [CODE[ch] for ch in pattern]


GOLDEN = [
    ("silence", "CCCCC", 2, []),
    ("neutral never starts one", "NNNN", 2, []),
    ("one utterance", "CHHCCCC", 2, [(1, 5)]),
    ("short pause bridged", "HCCHCCC", 2, [(0, 6)]),
    ("back to back", "HCCCHCCC", 2, [(0, 3), (4, 7)]),
    ("neutral does not start the clock", "HNNNCCC", 2, [(0, 6)]),
    ("neutral neither resets nor closes", "HCNNC", 2, [(0, 4)]),
    ("open at the end", "CHHC", 2, [(1, None)]),
    ("1000 ms", "C" * 10 + "H" * 20 + "C" * 40, 32, [(10, 62)]),
    ("500 ms", "C" * 10 + "H" * 20 + "C" * 40, 16, [(10, 46)]),
    ("768 ms pause at 1000 ms", "C" * 10 + "H" * 20 + "C" * 24 + "H" * 20 + "C" * 40, 32, [(10, 106)]),
    ("768 ms pause at 500 ms", "C" * 10 + "H" * 20 + "C" * 24 + "H" * 20 + "C" * 40, 16, [(10, 46), (54, 90)]),
]


def _frame_rows(rid, scores, hang, start=0):
    return [(rid, start + i, float(s), int(hang)) for i, s in enumerate(scores)]


@pytest.mark.parametrize("chunk", [1, 3, 1 << 16])
def test_golden_sequences(spark, chunk):
    rows = []
    for i, (_, pattern, hang, _) in enumerate(GOLDEN):
        rows += _frame_rows(f"g{i}", _expand(pattern), hang)
    df = spark.createDataFrame(rows, "recording_id string, frame_idx long, score double, hang long")
    got = {}
    for r in utterance_spans(frame_states(df, chunk_frames=chunk)).collect():
        got.setdefault(r.recording_id, []).append((r.utterance_idx, r.start_frame, r.end_frame))
    for i, (name, _, _, expected) in enumerate(GOLDEN):
        spans = [(s, e) for _, s, e in sorted(got.get(f"g{i}", []))]
        assert spans == expected, name


def test_random_sequences_with_gaps_match_loop(spark):
    rnd = random.Random(11)
    rows, expect = [], {}
    for r in range(150):
        rid = f"r{r}"
        hang = rnd.randint(0, 4)
        idx, seq = 0, []
        p_gap = rnd.random() * 0.3
        for _ in range(rnd.randint(0, 50)):
            idx += 1 + (rnd.randint(1, 5) if rnd.random() < p_gap else 0)
            # includes values exactly on both thresholds
            seq.append((idx, rnd.choice([H, N, C, C, 0.5, 0.35, 0.349])))
        rows += [(rid, i, s, hang) for i, s in seq]
        expect[rid] = endpoint_sequence(seq, hang=hang)
    df = spark.createDataFrame(rows, "recording_id string, frame_idx long, score double, hang long")
    for chunk in [1, 2, 5, 1 << 16]:
        states = frame_states(df, chunk_frames=chunk).collect()
        events, member = {}, {}
        for s in states:
            if s.kind:
                events.setdefault(s.recording_id, []).append((s.frame_idx, s.kind, s.utterance_idx))
            if s.active:
                member[(s.recording_id, s.frame_idx)] = (s.utterance_idx, s.utterance_closed)
        for rid, (exp_events, exp_utts) in expect.items():
            got = sorted(events.get(rid, []))
            assert [(i, k) for i, k, _ in got] == exp_events, (chunk, rid)
            count = -1
            for _, kind, u in got:
                count += kind == "start"
                assert u == count
            exp_member = {}
            for u, (s, e) in enumerate(exp_utts):
                for (_, i, _, _) in (x for x in rows if x[0] == rid and x[1] >= s and (e is None or x[1] < e)):
                    exp_member[(rid, i)] = (u, e is not None)
            got_member = {k: v for k, v in member.items() if k[0] == rid}
            assert got_member == exp_member, (chunk, rid)


def test_results_do_not_depend_on_other_recordings_or_partitions(spark):
    scores = _expand("CHHCCCCHNNCCCHC")
    alone = spark.createDataFrame(_frame_rows("a", scores, 2), "recording_id string, frame_idx long, score double, hang long")
    mixed = spark.createDataFrame(_frame_rows("a", scores, 2) + _frame_rows("b", list(reversed(scores)), 3),
                                  "recording_id string, frame_idx long, score double, hang long").repartition(5)
    ev = lambda d: sorted((r.frame_idx, r.kind) for r in frame_states(d).where("kind is not null and recording_id = 'a'").collect())
    assert ev(alone) == ev(mixed)


def test_rejects_inverted_thresholds(spark):
    df = spark.createDataFrame([("a", 0, 0.5, 1)], "recording_id string, frame_idx long, score double, hang long")
    with pytest.raises(ValueError):
        frame_states(df, on=0.3, off=0.6)
