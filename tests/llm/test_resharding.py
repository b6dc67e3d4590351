"""Resharding: fewest bytes moved, near-equal shards, nothing lost."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from speechframes.llm.resharding import cheapest_transfers, reshard, slots
from speechframes.session import scratch_path


def test_transfers_fit_and_move_the_least():
    rng = random.Random(2)
    for _ in range(60):
        held = [rng.randrange(50) for _ in range(rng.randrange(1, 7))]
        wanted = [0] * rng.randrange(1, 7)
        for _ in range(sum(held)):
            wanted[rng.randrange(len(wanted))] += 1
        got = cheapest_transfers(held, wanted)
        assert [sum(f for i, _, f in got if i == k) for k in range(len(held))] == held
        assert [sum(f for _, j, f in got if j == k) for k in range(len(wanted))] == wanted
        assert sum(f for i, j, f in got if i == j) == sum(map(min, held, wanted))


def test_shards_become_equal_and_keep_every_row(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randrange(300) if i % 9 else None, min(rng.randrange(9), 5), "x") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, now int, place string").repartition(3)
    got = reshard(docs, F.col("now"), 4, scratch_path(spark, "shards"))
    assert got.columns == [*docs.columns, "shard"]
    placed = slots(got.select("doc_id", "text", "shard", "now")).collect()
    assert {(r.doc_id, r.text) for r in placed} == {r[:2] for r in rows} and len(placed) == len(rows)
    sizes, places = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        places[r.shard].append(r.slot)
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) < 4 * 601
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    stay = sum(r.now == r.shard for r in placed)
    assert stay > 0.4 * len(rows)


def test_documents_that_stay_are_written_where_they_are_read(spark, tmp_path):
    # three present shards, each in a partition of its own; the last one gives to the others
    docs = spark.range(0, 3000, 1, 3).select(
        F.col("id").alias("doc_id"), F.expr("repeat('a', if(id < 2000, 99, 129))").alias("text"),
        F.expr("int(id div 1000)").alias("now"))
    got = reshard(docs, F.col("now"), 3, str(tmp_path / "shards"))
    assert got.count() == 3000 and len(got.inputFiles()) > 3
    assert "Range" not in got._jdf.queryExecution().toString()  # all shards changed: documents aren't read again
    task = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("task")
    written = spark.read.parquet(str(tmp_path / "shards")).select("now", "shard", task)
    counts = {tuple(r[:3]): r[3] for r in written.groupBy("now", "shard", "task").count().collect()}
    assert sum(counts.values()) == 3000
    assert {key for key in counts if key[0] == key[1]} == {(0, 0, 0), (1, 1, 1), (2, 2, 2)}
    assert all(task > 2 for now, shard, task in counts if now != shard)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    for rows in ([], [(1, None)], [(None, "a"), (None, "b"), (2, "c"), (2, "c")]):
        docs = spark.createDataFrame(rows, schema)
        assert reshard(docs, F.lit(0), 16, scratch_path(spark, "shards")).count() == len(rows)
