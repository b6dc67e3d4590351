"""Connected components of a graph given by its links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.llm.text import written


def _to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """For each ``u``, link its neighbours (only larger ones, or all given) to the smallest of u and them."""
    smallest = pairs.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
    joined = pairs.join(smallest, F.col("u") == F.col("of")).withColumn("m", F.least("u", "m"))
    out = joined.where("v > u") if larger_only else joined.where("v != m")
    out = out.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger_only:
        out = out.unionByName(smallest.where("of != m").select(F.col("of").alias("u"), F.col("m").alias("v")))
    return out.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``u`` and ``root``, the smallest node of its component.

    ``links`` has two long columns, u and v. Each round first links every
    node's larger neighbours to its smallest one, then does the same with the
    smaller neighbours, until every node is linked to its root alone. Rounds grow with
    the logarithm of a component's diameter.
    """
    down = F.struct(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = written(links.where("u != v").select(down.alias("e")).select("e.*").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = written(_to_smallest(_to_smallest(both, larger_only=True), larger_only=False), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("u", F.col("v").alias("root"))
        before = state
