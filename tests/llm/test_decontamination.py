"""Benchmark search against plain set containment, with odd rows."""

from __future__ import annotations

import random
import re

from speechframes.llm.decontamination import find_leaks, without_leaks


def shingles(text):
    words = re.findall("[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_items_are_found_wherever_they_stand(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(prose(rng.choice([5, 6, 9, 16, 33, 60])))) for i in range(30)]
    items += [(30, "two words"), (31, None), (32, " \n"), (3, items[3][1])]
    docs = []
    for i in range(120):
        body = prose(rng.choice([0, 3, 50, 900]))
        if i % 3:
            part = items[rng.randrange(30)][1].split()
            for _ in range(rng.randrange(4)):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(body) + 1)
            body[at:at] = part
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(body).title(), "x"))
    docs += [(200, "Two  Words"), (201, "one two words"), (202, None), (203, ""), (204, "   ")]
    docs = [(d[0], d[1], "x") for d in docs]
    want = set()
    for d, text, _ in docs:
        for i, item in items:
            held, of = len(shingles(text) & shingles(item)), len(shingles(item))
            if of and held * 100 >= of * 80:
                want.add((d, i, held, of))
    frame = spark.createDataFrame(docs, "doc_id long, text string, shingles string").repartition(4)
    known = spark.createDataFrame(items, "item_id long, text string")
    assert len(want) > 40
    assert {tuple(r) for r in find_leaks(frame, known).collect()} == want
    assert {tuple(r) for r in find_leaks(frame, known, items_per_pass=7).collect()} == want
    assert {r.doc_id for r in without_leaks(frame, known).collect()} == {d[0] for d in docs} - {w[0] for w in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == 1
