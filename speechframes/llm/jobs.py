"""The operators applied to the tables of a folder.

Each function takes a session and the folder that holds the tables, and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.llm.bpe import token_digests
from speechframes.llm.decontamination import find_leaks
from speechframes.llm.exact_dedup import exact_duplicates
from speechframes.llm.hard_negatives import hard_negatives
from speechframes.llm.jaccard_join import linked_documents
from speechframes.llm.line_dedup import remove_repeated_lines
from speechframes.llm.mixing import mix_sources, word_count
from speechframes.llm.quality import learn, score_quality
from speechframes.llm.resharding import reshard, slots
from speechframes.llm.secrets import find_secrets
from speechframes.llm.text import written
from speechframes.llm.token_records import read_records, write_records
from speechframes.llm.whitening import fit_whitening, identity_error, whiten
from speechframes.session import scratch_path
from speechframes.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

SHARDS = 16


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word shingles, directly or through others."""
    return linked_documents(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of each document's token ids and of the text decoded from them."""
    return token_digests(read_table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY))


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token record files and read back: place, length and checksum of each."""
    target = scratch_path(spark, "token-records")
    write_records(read_table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY), target)
    return read_records(spark, target)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages cut out that stand earlier in the corpus, and how many lines lost text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document."""
    return find_secrets(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, learn(docs, read_table(spark, folder, "labels")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from their present files to 16 shards of nearly equal bytes, and read back from there.

    The files, in the order of their names, are dealt into as many runs as there are
    shards at most; each run is a present shard.
    """
    docs = read_table(spark, folder, "documents")
    listed = docs.select(F.col("_metadata.file_path").alias("path")).distinct().orderBy("path")
    files = [r.path for r in listed.collect()]
    runs = min(len(files), SHARDS)
    starts = [files[-(-k * len(files) // runs)] for k in range(1, runs)]
    old = F.lit(0)
    for start in starts:
        old = old + (F.col("_metadata.file_path") >= start).cast("int")
    known = docs.select("doc_id", "text", old.alias("old"))
    placed = reshard(known, F.col("old"), SHARDS, scratch_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    narrow = placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return slots(narrow).withColumn("slot", F.col("slot").cast("long")).withColumn(
        "grown_shard", F.lit(None).cast("int"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document.

    Sources in the order of their names, null last, weigh 1, 2, 3, 1 and so on; the mix has as many words as
    the corpus.
    """
    docs = read_table(spark, folder, "documents")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    names = [r.source for r in sizes.select("source").distinct().collect()]
    names.sort(key=lambda s: (s is None, s or ""))
    mixed = mix_sources(sizes, {s: 1 + i % 3 for i, s in enumerate(names)})
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; the label of every seventh vector is moved on by one first,
    so that the search also meets labels that don't go with the vectors."""
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's whitened components, one row for each, with the share of variance that they explain."""
    rows = read_table(spark, folder, "embeddings")
    model = fit_whitening(rows)
    explained = F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("pos"))
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", explained.alias("explained"), F.lit(identity_error(rows, model)).alias("identity_error"))
