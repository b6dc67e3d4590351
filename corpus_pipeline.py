"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

``STAGES`` are applied in order. Each takes the session, the documents that
the stage before it left, and the folder of the tables; all but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.llm.bpe import encode_documents
from speechframes.llm.decontamination import without_leaks
from speechframes.llm.jaccard_join import linked_documents
from speechframes.llm.jobs import WORD_VOCABULARY, vocabulary
from speechframes.llm.line_dedup import remove_repeated_lines
from speechframes.llm.quality import good_documents, learn
from speechframes.llm.text import written
from speechframes.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labelled ones."""
    return good_documents(docs, learn(docs, read_table(spark, sf_dir, "labels")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of documents that stand in an earlier one."""
    return remove_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id.

    Rows are told apart by id and text: of two texts with one id, only a copy goes. Rows without an id stay.
    """
    copies = linked_documents(docs).where("component_id != doc_id").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = (F.col("row.doc_id") == copies["doc_id"]) & (F.xxhash64("row.text") == copies["text_hash"])
    return rows.join(copies, same, "left_anti").select("row.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of the text decoded from them."""
    return encode_documents(docs, vocabulary(WORD_VOCABULARY)).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
