"""Spark session helpers shared by the jobs.

Jobs never create their own session when one exists; these helpers only fill
in settings the caller left unset, so a cluster's configuration always wins.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC timestamps everywhere, adaptive execution
# for runtime re-planning (skew splits, partition coalescing, runtime
# broadcast conversion based on measured sizes), and Arrow batches for the
# few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "speechframes",
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the defaults above.

    Meant for local runs and tests; on a cluster, pass the session the
    platform gives you to the job functions instead.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    running = SparkSession.getActiveSession()
    for key, value in conf.items():
        if running is None or running.conf.get(key, None) is None:
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only when the session leaves it unset
    on a local master (a local run or a test) is a fresh folder created and
    recorded; on a cluster the setting is required, so the shared location
    is always the one used.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="speechframes-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-path of the checkpoint root for one run's outputs."""
    import uuid

    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The rows written under the checkpoint folder and read back.

    Whatever reads them, and however often, the decoder or recogniser that
    made them runs once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``: local disk, HDFS or an object store alike."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _filesystem(spark, path)
    fs.mkdirs(p)
