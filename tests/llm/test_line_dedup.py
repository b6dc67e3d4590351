"""Removal of repeated three-line windows against a plain loop, with odd rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from speechframes.llm.line_dedup import SENTENCE_START, remove_repeated_lines, repeats, sentences_of


def expected(rows):
    seen, out = {}, {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        covered = set()
        for p in range(len(lines) - 2):
            run = tuple(lines[p:p + 3])
            if not "".join(run).strip():
                continue
            first = seen.setdefault(run, (i, p))
            if first[0] != i or first[1] + 2 < p:  # a run that overlaps its first place stays
                covered |= {p, p + 1, p + 2}
        out[i] = "\n".join(x for p, x in enumerate(lines) if p not in covered)
    return out


def test_later_windows_go_and_the_first_stay(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice("abcd") for _ in range(rng.randrange(12)))) for i in range(80)]
    rows += [(100, "p\nq\nr\ns"), (101, "x\np\nq\nr\ny"), (102, "p\nq\nr\ns"), (103, "\n\n\n\n"), (104, "\n\n\n\n"),
             (105, "same\n" * 3000)]
    docs = spark.createDataFrame([(i, t, i, "z") for i, t in rows], "doc_id long, text string, pos int, covered string")
    got = remove_repeated_lines(docs.repartition(4), removed_col="removed")
    assert got.columns == ["doc_id", "text", "pos", "covered", "removed"]
    got = {r.doc_id: r for r in got.collect()}
    want = expected(rows)
    assert {i: r.text for i, r in got.items()} == want
    assert got[101].text == "x\ny" and got[101].removed == 3 and got[102].text == "" and got[101].covered == "z"


def test_passages_within_lines_go(spark):
    # Made-up sentences; the passage stands inside one line, then wrapped over two.
    rng = random.Random(4)

    def sentence(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) + rng.choice(".!?")

    own = [sentence(9) for _ in range(8)]
    passage = [sentence(n) for n in (12, 3, 25, 14)]
    short = sentence(15)
    rows = [(1, " ".join([own[0], *passage, own[1]])), (2, " ".join([own[2], *passage, own[3]]) + "\nlast"),
            (3, f"{own[4]}\n{passage[0]} {passage[1]}\n{passage[2]} {passage[3]} {own[5]}"), (4, " ".join(passage)),
            (5, f"{own[6]} {short}"), (6, f"{short} {own[7]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.removed) for r in remove_repeated_lines(docs, removed_col="removed").collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{own[2]} {own[3]}\nlast", 1), 3: (f"{own[4]}\n{own[5]}", 2), 4: ("", 1),
                   5: (rows[4][1], 0), 6: (rows[5][1], 0)}


def test_nulls_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(1, None), (2, ""), (None, "a\nb\nc"), (3, "a\nb\nc"), (None, "a\nb\nc")]
    got = remove_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, got)) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def test_rows_with_one_id_are_told_apart(spark):
    words = "one two three four five six"
    rows = [(1, words.replace(" ", "\n")), (2, "x\n" + words.replace(" ", "\n")), (2, "one\ntwo\nthree\nfour"),
            (2, "stands\nnowhere\nelse\nat all"), (3, "stay\nas\nyou are"), (3, "stay\nas\nyou are")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "id long, text string").withColumns(
            {"text_hash": F.lit("a"), "lines": F.lit("b"), "doc": F.lit("c")})
        got = remove_repeated_lines(docs, "id")
        assert got.columns == docs.columns
        assert sorted((r.id, r.text) for r in got.collect()) == sorted(
            [(1, rows[0][1]), (2, "x"), (2, ""), rows[3], rows[4], rows[5]])


def test_sentence_windows_equal_a_plain_search(spark):
    # Made-up texts of repeated sentences of many lengths, blank ones included.
    rng = random.Random(8)
    pool = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(n)) + "." for n in
            (1, 2, 3, 5, 8, 13, 19, 20, 21, 30)]
    rows = [(i, "".join(rng.choice(pool) + rng.choice([" ", "  ", "\n", "\n\n"]) for _ in range(rng.randrange(9))))
            for i in range(120)]
    seen, want = {}, {}
    for i, text in rows:
        parts = [p for p in re.split(r"(?<=\n)|(?<=[.]\s)", text)]
        counts, covered = [len(p.split()) for p in parts], set()
        runs = set()
        for k in range(len(parts)):
            ends = [j for j in range(k, len(parts)) if sum(counts[k:j + 1]) >= 20]
            if counts[k] and ends:
                runs.add((k, ends[0]))
            starts = [j for j in range(k + 1) if sum(counts[j:k + 1]) >= 20]
            if counts[k] and starts:
                runs.add((starts[-1], k))
        for a, b in sorted(runs):
            first = seen.setdefault("\n".join(p.strip() for p in parts[a:b + 1]), (i, b))
            if first[0] != i or first[1] < a:
                covered |= set(range(a, b + 1))
        want[i] = covered
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("text_hash", F.xxhash64("text"))
    got = {r.id: set(r.sentences) for r in repeats(docs).collect()}
    assert {i: got.get(i, set()) for i, _ in rows} == want and sum(map(bool, want.values())) > 50


def test_sentences_are_the_text_and_found_alike_with_the_mark(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b c", ".", "!", "?", '"', "”", ")", " ", "\n", "\t", "\r\n"])
                     for _ in range(rng.randrange(25))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select("text", sentences_of(F.col("text")).alias("fast"),
                       F.split("text", SENTENCE_START).alias("plain")).collect():
        assert r.fast == r.plain and "".join(r.fast) == r.text
    marked = df.select(sentences_of(F.concat("text", F.lit("\x01. x"))).alias("s"), "text").collect()
    assert all("".join(r.s) == r.text + "\x01. x" for r in marked)
