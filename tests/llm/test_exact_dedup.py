"""Exact deduplication against plain grouping, with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from speechframes.llm.exact_dedup import exact_duplicates, filter_size

SCHEMA = "doc_id long, text string, sha string, n int"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[lowered(r[1])].append(r[0])
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


def test_groups_equal_texts_whatever_their_size(spark):
    rng = random.Random(1)
    texts = [None, "", "A", "a", "É", "é", "Straße X", "straße x", "İ", " a", "long " * 20_000, "LONG " * 20_000]
    texts += [f"word {rng.randrange(60)}" for _ in range(150)] + ["hot"] * 200
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_empty_table_and_filter_bounds(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert filter_size(0) == 1 << 16 and filter_size(10**12) == 1 << 26


def test_rows_without_id(spark):
    rows = [(None, "x", "", 0), (4, "x", "", 0), (None, "y", "", 0)]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)}
