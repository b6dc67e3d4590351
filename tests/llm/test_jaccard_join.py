"""Linked documents against all pairs compared one by one, with odd rows and crowded codes."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from speechframes.llm import jaccard_join
from speechframes.llm.components import components
from speechframes.llm.hashing import shingle_sets


def shingles(text):
    words = re.findall("[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def corpus(seed, families, copies, most_edits):
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(3000)]
    common = [rng.choice(words) for _ in range(60)]
    texts = []
    for _ in range(families):
        base = [rng.choice(words) for _ in range(rng.choice([5, 6, 8, 9, 12, 20, 31, 33, 64, 90, 130]))]
        if rng.random() < 0.5:
            base += common
        for _ in range(rng.randrange(1, copies + 1)):
            t = list(base)
            for _ in range(rng.randrange(most_edits + 1)):
                t[rng.randrange(len(t))] = rng.choice(words)
            t = t[rng.randrange(3):]
            texts.append(rng.choice([" ", "\n", "\t "]).join(t).swapcase() if rng.random() < .3 else " ".join(t))
    return texts


def test_groups_match_comparing_all_pairs(spark):
    texts = corpus(1, 70, 6, 3) + [None, "", " \n", "a b", "A  b", "a b c", "ä b", "Ä b", "long " * 30_000]
    rows = list(enumerate(texts, start=3))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, node string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_documents(docs.repartition(4)).collect()}
    assert got == expected(rows)
    assert len({c for _, c in got.values()}) < 0.8 * len(rows)


def test_crowded_codes_lose_no_link(spark, monkeypatch):
    # One large group of copies whose similarity lies around the limit, in blocks of a few sets.
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2000)
    rows = list(enumerate(corpus(5, 1, 1, 0) + corpus(9, 3, 150, 4)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_documents(docs).collect()}
    assert got == expected(rows)


def test_two_texts_under_one_id_are_both_compared(spark):
    words = [f"w{i}" for i in range(40)]
    texts = {1: [" ".join(words), "quite another text of some length that nobody else has"], 2: [" ".join(words[1:])],
             3: ["quite another text of some length that nobody else has got"] * 2}
    rows = [(i, t) for i, both in texts.items() for t in both]
    for order in (rows, rows[::-1]):
        got = jaccard_join.linked_documents(spark.createDataFrame(order, "doc_id long, text string").coalesce(1))
        assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1)]


def test_crowded_groups_give_few_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", 100)
    texts = sorted(set(corpus(9, 1, 1, 0) + corpus(12, 2, 400, 4)))
    rows = [(n, len(shingles(t)), t) for n, t in enumerate(texts) if shingles(t)]
    sets = spark.createDataFrame(rows, "node long, n long, text string")
    links = jaccard_join.crowded_links(sets, sets).collect()
    group = {r.u: r.root for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    want = expected([(n, t) for n, _, t in rows])
    assert {n: group.get(n, n) for n, *_ in rows} == {n: root for n, (_, root) in want.items()}
    assert len(links) < 8 * len(rows)


def test_links_of_uneven_sets_within_a_template(spark):
    # Pairs of 12 and 10 shingles, seven of which all texts share; some pairs meet at the template's codes alone.
    rng = random.Random(9)
    texts = []
    for _ in range(150):
        words = [f"t{i}" for i in range(11)] + [f"w{rng.randrange(10**6)}" for _ in range(5)]
        texts += [" ".join(words), " ".join(words[:14])]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_documents(docs).collect()}
    assert got == expected(rows)


def test_linked_sets_share_enough_codes():
    rng = np.random.default_rng(4)
    for n in [*range(4, 70), 127, 128, 200, 255, 256, 700]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            b = a[rng.random(len(a)) > rng.random() * 0.2]
            b = np.unique(np.append(b, rng.integers(0, 1 << 63, rng.integers(0, 1 + n // 9)).astype(np.uint64)))
            if jaccard_join.linked(a, b) and len(a) != len(b) or jaccard_join.linked(a, b) and (a != b).any():
                common = np.intersect1d(jaccard_join.segment_codes(a), jaccard_join.segment_codes(b))
                assert len(common) > min(jaccard_join.spare(len(a)), jaccard_join.spare(len(b)))
                apart = len(np.setxor1d(a, b))
                assert jaccard_join.sketch_distance(jaccard_join.sketch(a), jaccard_join.sketch(b)) <= apart


def test_shingle_sets_of_sliced_columns():
    texts = ["x", None, "a b c d e f", "", "  A b  c d e f ", "g"]
    sets = shingle_sets(pa.array(["before", *texts]).slice(1))
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts] and (sets[2] == sets[4]).all()


def test_components_and_empty_tables(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 7), (200, 201), (201, 200)]
    got = {r.u: r.root for r in components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert got == {**dict.fromkeys([*range(1, 41), 100], 0), 201: 200}
    assert jaccard_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
