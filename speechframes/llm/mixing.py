"""Mixing the sources of a corpus to target weights.

Every document gets a random but repeatable key, a hash of its id. Sorted by
it, each source is a shuffled list, from which the mix takes as many words as
the source's target says: whole passes over the list first, then its beginning
up to the exact word. The place of a document in its source's list is a running sum of
sizes, taken within ranges of keys, each of which starts after the sum of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speechframes.llm.text import words

# Words that a mix may take from a source, as a multiple of those it has.
MOST_PASSES = 3
# Documents of one source in a range of keys, on average: the rows that are sorted together.
RANGE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; null texts have none."""
    return F.size(words(text)).cast("long")


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float | None = None,
            most_passes: int = MOST_PASSES) -> dict[str | None, float]:
    """Words to take from each source.

    ``total`` (by default all words there are) is shared by weight. A share ends at ``most_passes`` times
    the source's size; what is above goes to the others by weight, until no share is above. Sources without a weight
    get nothing.
    """
    result = {s: 0.0 for s in sizes}
    sharing = {s for s in sizes if weights.get(s, 0) > 0}
    left = float(sum(sizes.values()) if total is None else total)
    while sharing:
        weight = sum(weights[s] for s in sharing)
        above = {s for s in sharing if left * weights[s] / weight > most_passes * sizes[s]}
        if not above:
            return result | {s: left * weights[s] / weight for s in sharing}
        result |= {s: float(most_passes * sizes[s]) for s in above}
        left -= sum(result[s] for s in above)
        sharing -= above
    return result


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], size_col: str = "size", id_col: str = "doc_id",
                source_col: str = "source", total: float | None = None, most_passes: int = MOST_PASSES,
                seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``weights`` gives the weight of each source, null being one too. Returns
    the columns of ``docs`` and four more, which replace columns of the same
    name: ``source_size`` and ``target`` (words that its source has, and that
    the mix takes of it), ``place`` (words before it in the shuffled source) and
    ``taken``: its size for every whole pass over the source, and in the last pass all of
    it, its first words or nothing.

    Equal rows of one id share what is left for them at the cut, so the result
    doesn't depend on the order of rows; they can then miss the target by less than a word each. A null
    size counts as 0. An empty table gives an empty result.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"), size.alias("size"),
                       F.xxhash64(F.col(id_col), size, F.lit(seed)).alias("key"))
    known = {r.source: (r.words or 0, r.n)
             for r in rows.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()}
    shares = targets({s: w for s, (w, _) in known.items()}, weights, total, most_passes)
    plan = []
    for s, (have, n) in known.items():
        passes, rest = divmod(round(shares[s]), have) if have else (0, 0)
        plan.append((s, have, shares[s], passes, rest, -(-n // RANGE_ROWS)))
    plan = docs.sparkSession.createDataFrame(
        plan, "s string, source_size long, target double, passes long, rest long, ranges long")

    # The upper 24 bits of the key, as a fraction, say in which of the source's ranges it lies.
    part = F.expr("shiftright((shiftrightunsigned(key, 40) ^ 8388608) * ranges, 24)")
    rows = rows.join(F.broadcast(plan), F.col("source").cast("string").eqNullSafe(F.col("s"))).withColumn("part", part)
    sums = rows.groupBy(F.col("s").alias("of"), F.col("part").alias("at")).agg(F.sum("size").alias("words"))
    before = sums.withColumn("before", F.sum("words").over(
        Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(before, F.col("s").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    # Rows with one key stand at the same place, side by side.
    same = Window.partitionBy("of", "at", "key")
    upto = Window.partitionBy("of", "at").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("upto", F.sum("size").over(upto)).withColumn("tied", F.sum("size").over(same))
            .withColumn("ties", F.count(F.lit(1)).over(same))
            .withColumn("place", F.coalesce("before", F.lit(0)) + F.col("upto") - F.col("tied")))
    left = F.expr("greatest(0, least(size, (rest - place) div ties))")
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "place": F.col("place"),
             "taken": F.col("size") * F.col("passes") + F.when(F.col("rest") >= F.col("place") + F.col("tied"),
                                                               F.col("size")).otherwise(left)}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return rows.select(*kept, *[c.alias(name) for name, c in added.items()])


def taken_texts(mixed: DataFrame, size_col: str = "size", text_col: str = "text") -> DataFrame:
    """The documents of a mix, one row for each time that a document is taken.

    ``mixed`` comes from ``mix_sources`` and still holds the texts. ``taken`` becomes the words of this copy. A
    text that is taken in part ends after that many words, joined by single spaces.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(1))
    last = F.greatest(F.ceil(F.col("taken") / size) - 1, F.lit(0))
    each = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), last),
                                lambda i: F.least(F.col("taken") - i * size, size)), lambda n: n > 0)
    text = F.when(F.col("copy") < F.col(size_col), F.array_join(F.slice(words(F.col(text_col)), F.lit(1), F.col(
        "copy").cast("int")), " ")).otherwise(F.col(text_col))
    return mixed.withColumn("copy", F.explode(each)).withColumn(text_col, text).withColumn(
        "taken", F.col("copy")).drop("copy")
