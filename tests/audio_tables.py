"""Where the test tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIO_TABLES = ["audio_files", "pcm_frames", "pcm_blocks", "detector_events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), name)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in AUDIO_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def write_in_parts(df: DataFrame, order: list[str], parts: int, out: str) -> None:
    """The table cut into ``parts`` folders in this order, the way a live log lands."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order))).persist()
    for p in range(parts):
        ranked.where(F.col("_part") == p + 1).drop("_part").coalesce(1).write.parquet(f"{out}/part-{p:03d}")
    ranked.unpersist()
