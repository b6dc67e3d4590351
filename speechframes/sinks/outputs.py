"""Sinks for events and transcript segments.

* text lines: one JSON object per row in part files of at most N lines, via
  Spark's file writer (a part file is committed whole or not at all);
* callbacks: each segment handed to a caller's function once per key, with a
  shared ledger so a retried task skips keys it already delivered;
* keyed upsert: a run's segments replace each of its recordings' earlier rows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice
from operator import and_

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SEGMENT_KEY = ["recording_id", "utterance_idx", "segment_idx"]
SEGMENT_KEY_SCHEMA = "recording_id string, utterance_idx bigint, segment_idx int"
LINES_PER_FILE = 10_000
CALLS_PER_CLAIM = 1000


def write_json_lines(df: DataFrame, folder: str, max_lines: int = LINES_PER_FILE) -> None:
    """Write each row as one JSON line into part files of at most ``max_lines`` lines."""
    (df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
     .write.mode("overwrite").option("maxRecordsPerFile", int(max_lines)).text(folder))


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(folder)


def shared_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that executors share, by its scheme; a plain path is a mounted one."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", folder)).rstrip("/"))


def _write_lines(files: fs.FileSystem, path: str, entries: Iterable[dict]) -> None:
    with files.open_output_stream(path) as out:
        out.write("".join(json.dumps(entry) + "\n" for entry in entries).encode())


def _read_lines(files: fs.FileSystem, folder: str) -> Iterator[dict]:
    for info in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        with files.open_input_stream(info.path) as lines:
            yield from map(json.loads, lines.read().decode().splitlines())


def deliver_rows(rows: Iterable[Row], callback: Callable[[dict], None], ledger_folder: str, part: str, key: list[str],
                 calls_per_claim: int) -> None:
    """Deliver one task's rows in groups, each claimed in the ledger before its first call.

    ``part`` names the task's share of the run, the same for each attempt at
    it. A later attempt leaves out what an earlier one claimed and did not
    give back.
    """
    files, root = shared_folder(ledger_folder)
    claims, settled = f"{root}/claimed/{part}", f"{root}/settled/{part}"
    returned = {(e["claim"], e["entry"]) for e in _read_lines(files, settled) if not e["called"]}
    taken = {e["entry"] for e in _read_lines(files, claims) if (e["claim"], e["entry"]) not in returned}
    for folder in (claims, settled):
        files.create_dir(folder, recursive=True)

    entries = ((json.dumps([row[c] for c in key]), row) for row in rows)
    fresh = ((entry, row) for entry, row in entries if entry not in taken)
    while group := list(islice(fresh, calls_per_claim)):
        claim = uuid.uuid4().hex
        keys = [{"claim": claim, "entry": entry, **{c: row[c] for c in key}} for entry, row in group]
        _write_lines(files, f"{claims}/{claim}.json", keys)
        begun = ended = 0
        try:
            for _, row in group:
                begun += 1
                callback(row.asDict())
                ended += 1
        finally:
            # the call that failed, if any, is in neither part: nobody knows whether it took effect
            _write_lines(files, f"{settled}/{claim}.json",
                         [{**k, "called": True} for k in keys[:ended]] + [{**k, "called": False} for k in keys[begun:]])


def _ledger(spark: SparkSession, ledger_folder: str, state: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(f"{ledger_folder}/{state}")


def deliver_once(df: DataFrame, callback: Callable[[dict], None], ledger_folder: str,
                 key: list[str] | None = None, calls_per_claim: int = CALLS_PER_CLAIM) -> None:
    """Call ``callback(record)`` at most once per key for the rows of ``df``, over retries and reruns.

    Key columns hold text, numbers or nulls. The ledger folder, which
    executors must share, gets two files for each group of up to
    ``calls_per_claim`` keys: one that claims them before the first call, and
    one that settles them after the last. A claimed key is never called again
    unless its group was given back uncalled, as happens when an earlier call
    of the group raises an error. If an executor is lost during a group,
    nobody can tell which of its calls took effect: :func:`deliveries_in_doubt`
    lists them. Smaller groups leave fewer in doubt and write more files. Run
    it without speculative execution, which starts a task twice.
    """
    key = key or SEGMENT_KEY
    spark = df.sparkSession
    files, root = shared_folder(ledger_folder)
    for state in ("claimed", "settled"):
        files.create_dir(f"{root}/{state}", recursive=True)
    key_schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in key)
    claimed = _ledger(spark, ledger_folder, "claimed", f"claim string, entry string, {key_schema}")
    returned = _ledger(spark, ledger_folder, "settled", "claim string, entry string, called boolean").where("not called")
    taken = claimed.join(returned, ["claim", "entry"], "left_anti").select(*[F.col(c).alias(f"taken_{c}") for c in key])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in key])
    # a key always falls into the same numbered part of the run, whichever attempt computes it
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fresh = df.dropDuplicates(key).join(taken, same, "left_anti").repartition(parts, *key)
    run = uuid.uuid4().hex

    def deliver(rows: Iterable[Row]) -> None:
        part = f"{run}/{TaskContext.get().partitionId()}"
        deliver_rows(rows, callback, ledger_folder, part, key, calls_per_claim)

    fresh.foreachPartition(deliver)


def deliveries_in_doubt(spark: SparkSession, ledger_folder: str, schema: str = SEGMENT_KEY_SCHEMA) -> DataFrame:
    """Keys whose group was claimed, and of which nobody saw whether their call took effect."""
    claimed = _ledger(spark, ledger_folder, "claimed", f"claim string, entry string, {schema}")
    settled = _ledger(spark, ledger_folder, "settled", "claim string, entry string")
    return claimed.join(settled, ["claim", "entry"], "left_anti").drop("claim", "entry")


def upsert_by_recording(existing: DataFrame, new: DataFrame, recordings: DataFrame | None = None) -> DataFrame:
    """The segments table after merging a run: the run's recordings replace all their earlier rows.

    An anti-join on recording_id drops the replaced recordings' old rows; the
    run's own rows are deduplicated by segment key. Merging the same run
    again gives the same table. ``recordings`` lists what the run covered, by
    recording_id; without it, a recording that has no segments any more keeps
    its old ones.
    """
    runs = (new if recordings is None else recordings).select("recording_id").distinct()
    kept = existing.join(runs, "recording_id", "left_anti")
    return kept.unionByName(new.dropDuplicates(SEGMENT_KEY))
