"""The pipeline over the smallest tables: every stage takes effect and keeps the columns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from speechframes.llm.decontamination import find_leaks, without_leaks
from speechframes.llm.jaccard_join import linked_documents
from speechframes.llm.text import written
from speechframes.tables import read_table


def test_stages_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        left.append(docs.count())
        assert docs.columns == columns, name
    assert left[0] > left[1] == left[2] >= left[3] >= left[4] > 0.5 * left[0]
    assert find_leaks(docs, read_table(spark, folder, "benchmark")).count() == 0
    assert linked_documents(docs).where("component_id != doc_id").count() == 0
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == left[4] and encoded.where("n_tokens > 0 and size(ids) != n_tokens").count() == 0


def test_copies_and_leaks_go_whatever_else_the_rows_hold(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words), "a"), (2, " ".join(words[1:]), "b"), (2, "a text of its own under the same id", "c"),
            (3, None, "d"), (None, " ".join(words), "e"), (4, "", None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy_id string").withColumn(
        "text_hash", F.lit(1)).withColumn("leaked_id", F.col("doc_id")).withColumn("row", F.lit(2))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.copy_id or "" for r in kept.collect()) == ["", "", "a", "c", "d", "e"]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
    items = spark.createDataFrame([(7, "its own under the same id")], "item_id long, text string")
    clean = without_leaks(docs, items)
    assert clean.columns == docs.columns and sorted(r.copy_id or "" for r in clean.collect()) == ["", "", "a", "d", "e"]
