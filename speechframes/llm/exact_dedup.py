"""Exact deduplication with a filter that lets unrepeated rows pass without a shuffle.

A first pass marks, in a bit table of bounded size, the positions that two or
more rows hash to. In the second pass a row takes part in grouping only if
all its positions are marked; every other row is certainly unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframes.llm.text import ascii_lower, written

MIN_FILTER_BITS = 1 << 16
# The largest filter: 2**20 words of 64 bits, about 50 MB when broadcast. A larger corpus
# sends more rows through the grouping step but gets the same result.
MAX_FILTER_BITS = 1 << 26
BITS_PER_ROW = 16


def filter_size(rows: int) -> int:
    """Bits of the filter: a power of two of at least 16 a row, within the bounds above."""
    bits = MIN_FILTER_BITS
    while bits < min(rows * BITS_PER_ROW, MAX_FILTER_BITS):
        bits *= 2
    return bits


def _positions(key: Column, bits: int) -> list[Column]:
    """Two independent filter positions of a hash in hex."""
    return [F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(bits - 1)) for seed in (1, 2)]


def repeated_positions(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """The filter: words of 64 bits (word, bits), with the positions set that more than one row hashes to."""
    hit = (keys.select(F.explode(F.array(*_positions(F.col(key), bits))).alias("position"))
           .groupBy("position").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1"))
    return (hit.groupBy(F.shiftright("position", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(position & 63 as int))")).alias("bits")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: the id, ``keep_id`` (the largest id of its
    group, the row that stays), ``group_size``, ``kept`` and ``text_sha256``.
    A null text counts as empty. Rows repeated with the same id count
    each; all of them are marked as kept if the id is the group's largest. A
    row without an id is kept only in a group without any id. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = written(docs.select(F.col(id_col).alias("id"), F.sha2(ascii_lower(text), 256).alias("sha")),
                     "text-hashes")
    bits = filter_size(hashed.count())
    marked = hashed
    for i, position in enumerate(_positions(F.col("sha"), bits)):
        words = repeated_positions(hashed, "sha", bits).select(F.col("word").alias(f"w{i}"),
                                                               F.col("bits").alias(f"b{i}"))
        marked = (marked.withColumn(f"p{i}", position)
                  .join(F.broadcast(words), F.shiftright(f"p{i}", 6) == F.col(f"w{i}"), "left"))
    is_set = [F.coalesce(F.expr(f"shiftrightunsigned(b{i}, cast(p{i} & 63 as int)) & 1"), F.lit(0)) == 1
              for i in range(2)]
    marked = marked.select("id", "sha", (is_set[0] & is_set[1]).alias("maybe"))

    alone = marked.where("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("n"),
                                             "sha")
    maybe = marked.where("maybe").select("id", "sha")
    groups = maybe.groupBy(F.col("sha").alias("group_sha")).agg(F.max("id").alias("keep_id"),
                                                                F.count(F.lit(1)).alias("n"))
    grouped = maybe.join(groups, F.col("sha") == F.col("group_sha")).select("id", "keep_id", "n", "sha")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
