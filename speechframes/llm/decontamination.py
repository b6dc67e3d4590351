"""Finding benchmark items inside documents.

An item leaks into a document if the document holds at least 80 % of the
item's word shingles. Items are put into classes by size. An item's signature
is its smallest shingle hashes, one more than an item of its class may lack,
so every document that holds enough of the item holds at least one of them,
however long the document is. Documents look their shingles up among the
signatures; each hit is then checked against all of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.llm.text import ascii_lower, shingle_hashes, words, written

MIN_PERCENT = 80
# Items searched for in one pass over the documents. Bounds what is broadcast; more items take more passes.
ITEMS_PER_PASS = 20_000


def signatures(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
               min_percent: int = MIN_PERCENT) -> DataFrame:
    """Each distinct item's shingles and signature: item_id, shingles, signature.

    Size classes are powers of two; ``signature`` has as many of the smallest
    hashes as the class's largest item may lack, and one more. Items without
    words are left out.
    """
    sets = items.select(F.col(id_col).alias("item_id"), F.array_sort(F.array_distinct(
        shingle_hashes(words(ascii_lower(F.col(text_col)))))).alias("shingles"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    keep = F.floor(largest * (100 - min_percent) / 100).cast("int") + 1
    return (sets.where((F.size("shingles") > 0) & F.col("item_id").isNotNull()).distinct()
            .withColumn("signature", F.slice("shingles", F.lit(1), keep)))


def _passes(spark_items: DataFrame, per_pass: int) -> Iterator[DataFrame]:
    """The items in groups of about ``per_pass``, dealt by a hash of their shingles."""
    groups = -(-spark_items.count() // per_pass)
    for g in range(groups):
        yield spark_items.where(F.pmod(F.hash("shingles"), F.lit(groups)) == g)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_percent: int = MIN_PERCENT,
               items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns one row per pair: the document's id, the item's id, ``held`` and
    ``of`` (shingles held, and the item's number of them). Null and empty texts
    match nothing; an item of fewer than five words matches only a document
    that is that item. Repeated rows give a pair once. Without documents
    or items the result is empty.
    """
    known = written(signatures(items, item_col, item_text_col, min_percent), "benchmark-signatures")
    texts = (docs.select(F.col(id_col).alias("id"), shingle_hashes(words(ascii_lower(F.col(text_col)))).alias("held_in"))
             .where(F.size("held_in") > 0))
    rows = texts.select("id", "held_in", F.explode("held_in").alias("shingle"))
    found = None
    for part in _passes(known, items_per_pass):
        lookup = part.select("item_id", "shingles", F.explode("signature").alias("signed"))
        hits = (rows.join(F.broadcast(lookup), F.col("shingle") == F.col("signed"))
                .select("id", "item_id", F.size(F.array_intersect("shingles", "held_in")).alias("held"),
                        F.size("shingles").alias("of"))
                .where(F.col("held") * 100 >= F.col("of") * min_percent))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = texts.select("id", F.lit(None).cast(items.schema[item_col].dataType).alias("item_id"),
                             F.lit(0).alias("held"), F.lit(0).alias("of")).where(F.lit(False))
    return (found.groupBy("id", "item_id").agg(F.max("held").alias("held"), F.max("of").alias("of"))
            .select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "held", "of"))


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """The documents that hold no benchmark item, unchanged. Rows without an id stay."""
    leaked = find_leaks(docs, items, id_col, text_col, **options).select(F.col(id_col).alias("leaked_id")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # apart from any column of that name
    return rows.join(leaked, F.col("row")[id_col] == F.col("leaked_id"), "left_anti").select("row.*")
