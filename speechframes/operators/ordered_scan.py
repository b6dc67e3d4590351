"""Running aggregates over one global order, without a single-partition window.

A window with no partition key runs in one task. Here the order key is a
time in microseconds; rows are grouped in fine time buckets (windows run per
bucket), buckets are summarised per coarse bucket, and only the coarse
summaries (one row per coarse bucket) meet in one small window. The carries
are joined back on the bucket keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframes.functions.audio import idiv

FINE_US = 1_000           # 1 ms buckets for the row-level windows
COARSE_US = 60_000_000    # 1 minute buckets for the global carry


def running_max_before(df: DataFrame, t_col: str, tie_cols: list[str], value_col: str, out_col: str,
                       fine_us: int = FINE_US, coarse_us: int = COARSE_US) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows strictly earlier in (t, ties) order.

    Null for the first row. ``t_col`` is a long (microseconds); ``fine_us``
    must divide ``coarse_us``.
    """
    if coarse_us % fine_us:
        raise ValueError("the fine bucket must divide the coarse bucket")
    t = F.col(t_col)
    rows = df.withColumn("_fine", idiv(t, F.lit(fine_us)))
    w_rows = Window.partitionBy("_fine").orderBy(t_col, *tie_cols).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_row_prior", F.max(value_col).over(w_rows))

    fine = (df.withColumn("_fine", idiv(t, F.lit(fine_us)))
            .groupBy("_fine").agg(F.max(value_col).alias("_fmax"))
            .withColumn("_coarse", idiv(F.col("_fine"), F.lit(coarse_us // fine_us))))
    w_fine = Window.partitionBy("_coarse").orderBy("_fine").rowsBetween(Window.unboundedPreceding, -1)
    fine = fine.withColumn("_fine_prior", F.max("_fmax").over(w_fine))
    coarse = fine.groupBy("_coarse").agg(F.max("_fmax").alias("_cmax"))
    # One row per coarse bucket (a minute of data): small by construction.
    w_coarse = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    coarse = coarse.withColumn("_coarse_prior", F.max("_cmax").over(w_coarse)).select("_coarse", "_coarse_prior")
    carry = (fine.join(coarse, "_coarse")
             .select("_fine", F.greatest("_fine_prior", "_coarse_prior").alias("_carry")))
    return (rows.join(carry, "_fine")
            .withColumn(out_col, F.greatest("_row_prior", "_carry"))
            .drop("_fine", "_row_prior", "_carry"))
