"""Hard negatives against a search of every pair, with ties, odd rows and bounds that leave rows out."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechframes.llm import hard_negatives as mining
from speechframes.llm.hard_negatives import hard_negatives, rows_in_reach

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, id int, share int"


def expected(rows, positives=5, negatives=10):
    known = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows if i is not None and lab is not None
             and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, u in known:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, lab) for i, lab, v in known)
        near = [(-s, i) for s, i, lab in scored if lab == label and i != a][:positives]
        for p, positive in near:
            fits = [(-s, i) for s, i, lab in scored if lab != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(a, positive, k, i, p, s) for k, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def odd_rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    rows = []
    for i in range(300):
        label = int(rng.integers(0, 4))
        v = centres[label if i % 7 else 0] + rng.normal(size=12)
        rows.append((i, label, (v / np.linalg.norm(v)).astype(np.float32).tolist()))
    rows += [(i, i % 3, rows[0][2]) for i in range(300, 380)]  # many equal vectors
    return rows + [(380, None, rows[1][2]), (390, 1, None), (400, 1, [None] * 12), (410, 1, [math.nan] * 12),
                   (420, 1, [math.inf] * 12), (None, 1, rows[1][2]), (430, 9, rows[1][2]), (440, 1, [0.0] * 12)]


@pytest.mark.parametrize("group", [mining.GROUP_ANCHORS, 7])
def test_equals_search_of_every_pair(spark, monkeypatch, group):
    monkeypatch.setattr(mining, "GROUP_ANCHORS", group)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 16)
    rows = odd_rows()
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == expected(rows) and len(got) > 500


def test_repeated_rows_short_vectors_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.5, 0.5]), (3, 2, [0.8])]
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows + rows], SCHEMA)
    padded = [(i, lab, v + [0.0] * (2 - len(v))) for i, lab, v in rows]
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") == 0).collect())) == expected(padded)
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(df, F.lit(False)).count() == 0


def test_bounds_leave_out_only_rows_that_cannot_matter():
    rng = np.random.default_rng(1)
    smooth = np.repeat(rng.integers(-200, 200, (400, 4)), 16, axis=1) + rng.integers(-3, 4, (400, 64))
    anchors, least = smooth[:5], np.full(5, 1_000_000)
    most = np.full(5, 1_500_000)
    live = set(rows_in_reach(anchors, smooth, least, most).tolist())
    scores = anchors @ smooth.T
    needed = set(np.flatnonzero(((scores >= 1_000_000) & (scores <= 1_500_000)).any(axis=0)).tolist())
    assert needed <= live and len(live) < 300


@pytest.mark.parametrize("size", [1, 1_000, 1_000_000])
def test_exact_at_every_magnitude(size):
    rng = np.random.default_rng(2)
    v = rng.integers(-50, 50, (60, 8)) * size
    a = {"id": np.arange(60), "label": np.zeros(60, int), "vector": v}
    search = mining.Search(a | {"least": np.full((60, 1), mining.NONE + 1), "most": np.full((60, 1), -mining.NONE)},
                           True, 3)
    for part in np.array_split(rng.permutation(60), 4):
        search.add({k: x[part] for k, x in a.items()})
    exact = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in v] for p in v]
    want = [[(i, -s, j) for s, j in sorted((-exact[i][j], j) for j in range(60) if j != i)[:3]] for i in range(60)]
    found = search.found().to_pydict()
    got = list(zip(found["anchor"], found["score"], found["other"], strict=True))
    assert got == [x for row in want for x in row]
