"""Word error rates against a plain edit distance."""

from __future__ import annotations

import random
import time

from speechframes.operators.word_errors import word_edits, word_error_rates


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edits_equal_plain_distance():
    rnd = random.Random(3)
    for _ in range(300):
        a, b = (rnd.choices("abcd", k=rnd.randrange(12)) for _ in range(2))
        assert word_edits(a, b) == plain_distance(a, b)


def test_long_texts_are_compared_in_seconds():
    rnd = random.Random(4)
    said = [rnd.randrange(3000) for _ in range(40_000)]
    heard = [w for i, w in enumerate(said) if i % 7]
    begin = time.process_time()
    assert word_edits(said, heard) == word_edits(heard, said) == len(said) - len(heard)
    assert time.process_time() - begin < 8
    a, b = rnd.choices("abcd", k=400), rnd.choices("abcde", k=300)
    assert word_edits(a, b) == plain_distance(a, b)


def test_rates_and_total(spark):
    rows = [(1, "Good morning, café!", "good  MORNING café"), (2, "one two three four", "one um four"),
            (3, "", "noise"), (4, None, None), (5, "call 911", None)]
    got = word_error_rates(spark.createDataFrame(rows, "call int, said string, heard string"), "call").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 3, 0, 0.0), (2, 4, 2, 0.5), (3, 0, 1, None), (4, 0, 0, None), (5, 2, 2, 1.0), (None, 9, 5, 5 / 9)], key=str)
