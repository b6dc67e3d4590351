"""Previous-row lookups per key without a window that holds a whole key.

Rows are chunked by a long order column; ``lag`` runs per (key, chunk), and
the first row of each chunk takes the last value of the nearest earlier
non-empty chunk, found from a one-row-per-chunk summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframes.functions.audio import idiv


def lag_by_chunks(df: DataFrame, keys: list[str], chunk_of: str, order_cols: list[str], value_col: str,
                  out_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the same key in ``order_cols`` order.

    ``chunk_of`` is a non-negative long column that is monotone in the order
    (rows of one chunk are contiguous in the order).
    """
    c = df.withColumn("_lc", idiv(F.col(chunk_of), F.lit(int(chunk))))
    w = Window.partitionBy(*keys, "_lc").orderBy(*order_cols)
    c = c.withColumn("_lag_in", F.lag(value_col).over(w)).withColumn("_rn", F.row_number().over(w))
    order = F.struct(*[F.col(o) for o in order_cols])
    last = c.groupBy(*keys, "_lc").agg(F.max_by(F.col(value_col), order).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy("_lc")
    carry = last.withColumn("_carry", F.lag("_last").over(wc)).select(*keys, "_lc", "_carry")
    out = c.join(carry, [*keys, "_lc"])
    return (out.withColumn(out_col, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag_in")))
            .drop("_lc", "_lag_in", "_rn", "_carry"))
