"""Mixing sources: exact budgets, whole passes, and results that do not depend on the order of rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from speechframes.llm import mixing
from speechframes.llm.mixing import mix_sources, taken_texts, targets, word_count

SCHEMA = "doc_id long, source string, text string, place string, target int"


def made_up_rows():
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot", "hot", "b", "é", None]), " ".join(["w"] * rng.randrange(40)), "x", 1)
            for i in range(600)]
    return rows + [(600, "b", None, None, None), (601, "b", "", "x", 1), (602, "long", "a\tb\n" * 30_000, "x", 1)]


def test_targets_share_what_is_above_the_limit():
    got = targets({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 3, "b": 1, "c": 2, None: 1})
    assert got == {"a": 30.0, "b": 60.0, "c": 120.0, None: 0.0}
    assert targets({"a": 4, "b": 6}, {"a": 1}) == {"a": 10.0, "b": 0.0}
    assert targets({"a": 4}, {"a": 1}) == {"a": 4.0}
    assert targets({}, {}) == {}


def test_each_source_meets_its_budget_in_whole_passes(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 40)
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).withColumn("size", word_count(F.col("text")))
    weights = {"hot": 1, "b": 5, "é": 2, None: 9, "long": 0.1}
    mixed = mix_sources(docs.repartition(7), weights)
    assert sorted(mixed.columns) == sorted([*SCHEMA.replace(",", "").split()[::2], "size", "source_size", "taken"])
    rows = mixed.collect()
    assert len(rows) == 603
    sizes = defaultdict(int)
    for _, source, text, *_ in made_up_rows():
        sizes[source] += len((text or "").split())
    shares = targets(sizes, weights)
    by_source = defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(shares[r.source]) and 0 <= r.taken <= 3 * r.size
        by_source[r.source].append(r)
    for source, members in by_source.items():
        assert sum(r.taken for r in members) == round(shares[source])
        passes, rest = divmod(round(shares[source]), sizes[source])
        at = 0
        for r in sorted(members, key=lambda r: (r.place, r.size)):  # the places are one shuffled order without gaps
            assert r.place == at and r.taken == passes * r.size + min(r.size, max(0, rest - at))
            at += r.size
    again = mix_sources(docs.orderBy(F.desc("doc_id")), weights).collect()
    assert {(r.doc_id, r.taken, r.place) for r in again} == {(r.doc_id, r.taken, r.place) for r in rows}


def test_copies_of_texts_add_up_to_what_is_taken(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).withColumn("size", word_count(F.col("text")))
    mixed = mix_sources(docs, {"hot": 1, "b": 5, None: 9})
    taken = {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    found = defaultdict(int)
    for r in taken_texts(mixed).collect():
        assert len(r.text.split()) == r.taken
        found[r.doc_id] += r.taken
    assert found == taken


def test_repeated_rows_share_the_cut_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 10)] * 6 + [(2, "b", 30)], "doc_id long, source string, size long")
    got = [r.taken for r in mix_sources(docs, {"a": 1, "b": 2}).collect() if r.source == "a"]
    assert got == [5] * 6
    assert mix_sources(docs.limit(0), {"a": 1}).count() == 0
    nulls = spark.createDataFrame([(None, None, None)], "doc_id long, source string, size long")
    assert [r.taken for r in mix_sources(nulls, {None: 1}).collect()] == [0]
