"""Matching an outside detector's speech starts with ours while both streams run.

Our starts come from streaming endpointing, which appends them to a folder;
a second stream reads that folder and the detector's feed. Each side has a
watermark of its own and the slower one counts, so either side may run ahead. A
start waits in its recording's state until the watermark has passed it, and
is then released once, matched or not. It is remembered for one more
delay, so that starts of the other side can still match it and copies don't
bring it back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from speechframes.functions.audio import event_kind
from speechframes.session import child_names, make_dirs, scratch_path
from speechframes.streaming.endpointing import GAP_TIMEOUT_MS, stream_endpointing
from speechframes.streaming.jobs import (EVENT_SCHEMA, batch_folder_writer, clock_stream, drain, frame_rows_with_clock,
                                         read_batches, read_latest, read_stream, run_to_end, write_tick)
from speechframes.tables import DETECTOR_EVENTS, PCM_FRAMES, table_path

MATCH_FRAMES = 3
DELAY_MS = 6 * 3600 * 1000

START_SCHEMA = "recording_id string, frame_idx bigint, event_time timestamp"
COUNTS = ["ours", "theirs", "ours_matched", "theirs_matched"]
COUNTS_SCHEMA = "recording_id string, " + ", ".join(f"{c} bigint" for c in COUNTS)
AGREEMENT_SCHEMA = "recording_id string, side string, frame_idx bigint, event_time timestamp, matched boolean"
# Released starts have a side; rows without one hold the changes of the recording's counts.
_OUTPUT_SCHEMA = AGREEMENT_SCHEMA + ", " + ", ".join(f"{c} bigint" for c in COUNTS)
_OUTPUT_COLUMNS = [c.split()[0] for c in _OUTPUT_SCHEMA.split(", ")]
_STATE_SCHEMA = ("side array<string>, frame_idx array<bigint>, time_us array<bigint>, matched array<boolean>, "
                 "released array<boolean>")


def _tally(starts: dict) -> list[int]:
    """Starts and matched starts of each side, in the order of ``COUNTS``."""
    return [sum(side == which and (matched or not only_matched) for (side, _), (_, matched, _) in starts.items())
            for only_matched in (False, True) for which in ("ours", "theirs")]


def _matcher(within: int, delay_ms: int):
    def run(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        recording = key[0]
        if recording is None:  # clock rows
            return
        starts = {(side, idx): [at, matched, released]
                  for side, idx, at, matched, released in zip(*state.get)} if state.exists else {}
        before = _tally(starts)
        for batch in batches:
            for row in batch.itertuples(index=False):
                start = starts.setdefault((row.side, int(row.frame_idx)), [int(row.time_us), False, False])
                if not start[2]:
                    start[0] = min(start[0], int(row.time_us))
        for (side, idx), start in starts.items():
            other = "theirs" if side == "ours" else "ours"
            if not start[2]:
                start[1] = start[1] or any((other, idx + d) in starts for d in range(-within, within + 1))
        changes = [after - b for after, b in zip(_tally(starts), before)]

        passed_us = state.getCurrentWatermarkMs() * 1000
        out = [(recording, None, None, None, None, *changes)] if any(changes) else []
        for (side, idx), start in starts.items():
            if not start[2] and start[0] <= passed_us:
                start[2] = True
                out.append((recording, side, idx, pd.Timestamp(start[0], unit="us"), start[1], None, None, None, None))
        held = {k: s for k, s in starts.items() if not s[2] or s[0] + delay_ms * 1000 > passed_us}
        if held:
            state.update(tuple(map(list, zip(*[(*k, *s) for k, s in held.items()]))))
            look_us = min(at + (delay_ms * 1000 if released else 0) for at, _, released in held.values())
            state.setTimeoutTimestamp(max(look_us // 1000 + 1, passed_us // 1000 + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=_OUTPUT_COLUMNS).astype(dict.fromkeys(["frame_idx", *COUNTS], "Int64"))

    return run


def match_starts(ours: DataFrame, theirs: DataFrame, ticks: DataFrame, within: int = MATCH_FRAMES,
                 delay_ms: int = DELAY_MS) -> DataFrame:
    """Streams of starts (recording_id, frame_idx, event_time) matched within a few frames.

    ``ticks`` (tick_ts) moves both watermarks where no starts arrive.
    """
    def side(starts: DataFrame, name: str) -> DataFrame:
        clock = ticks.select(F.lit(None).cast("string").alias("recording_id"),
                             F.lit(None).cast("long").alias("frame_idx"), F.col("tick_ts").alias("event_time"))
        return (starts.unionByName(clock).withColumn("side", F.lit(name))
                .withColumn("time_us", F.unix_micros("event_time"))
                .withWatermark("event_time", f"{int(delay_ms)} milliseconds"))

    return (side(ours, "ours").unionByName(side(theirs, "theirs")).groupBy("recording_id")
            .applyInPandasWithState(_matcher(int(within), int(delay_ms)), _OUTPUT_SCHEMA, _STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def add_to_counts(changes: DataFrame, batch_id: int, table: str) -> None:
    """A new version of the counts table with a micro-batch's changes; a repeated batch replaces its version."""
    spark = changes.sparkSession
    earlier = [v for v in sorted(child_names(spark, table)) if v.startswith("v=") and int(v[2:]) < batch_id]
    rows = changes.select("recording_id", *COUNTS)
    if earlier:
        rows = rows.unionByName(spark.read.schema(COUNTS_SCHEMA).parquet(f"{table}/{earlier[-1]}"))
    (rows.groupBy("recording_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
     .write.mode("overwrite").parquet(f"{table}/v={batch_id:012d}"))


def run_agreement_stream(spark: SparkSession, frames_path: str, events_path: str, work: str,
                         delay_ms: int = DELAY_MS, max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Run both streams over what has arrived; returns the starts released so far.

    Running again with the same ``work`` folder resumes. With ``finish``, the
    waits are ended as if enough time had passed. :func:`agreement_counts`
    reads the dashboard's counts, which are current after each micro-batch.
    """
    ours_path, clock, sink = f"{work}/ours", f"{work}/clock", f"{work}/starts"
    rows = frame_rows_with_clock(spark, frames_path, f"{work}/frame-clock", False, max_files)
    found = (stream_endpointing(rows).where("record = 'event' and kind = 'start'")
             .select("recording_id", "frame_idx", F.timestamp_micros("capture_us").alias("event_time")))

    def find() -> None:
        run_to_end(found, f"{work}/frame-checkpoint", sink=ours_path)

    if finish:
        drain(spark, find, f"{work}/frame-clock", frames_path, "arrival_ts", GAP_TIMEOUT_MS)
    else:
        find()

    make_dirs(spark, ours_path)
    ours = spark.readStream.schema(START_SCHEMA).parquet(ours_path)
    theirs = (read_stream(spark, events_path, EVENT_SCHEMA, max_files).where(event_kind(F.col("kind")) == "start")
              .select("recording_id", "frame_idx", F.col("emitted_ts").alias("event_time")))
    matched = match_starts(ours, theirs, clock_stream(spark, clock), delay_ms=delay_ms)
    write_starts = batch_folder_writer(sink, lambda df: df.where("side is not null").drop(*COUNTS))

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        write_starts(df, batch_id)
        add_to_counts(df.where("side is null"), batch_id, f"{work}/counts")
        df.unpersist()

    def match() -> None:
        run_to_end(matched, f"{work}/checkpoint", write)

    match()
    if finish:
        latest = [t for t in (spark.read.schema(START_SCHEMA).parquet(ours_path).agg(F.max("event_time")).first()[0],
                              spark.read.parquet(events_path).agg(F.max("emitted_ts")).first()[0]) if t is not None]
        if latest:
            write_tick(spark, clock, max(latest) + dt.timedelta(milliseconds=delay_ms + 60_000))
            match()
    return read_batches(spark, sink, AGREEMENT_SCHEMA)


def agreement_counts(spark: SparkSession, work: str) -> DataFrame:
    """Starts and matched starts of both sides per recording, as of the last micro-batch."""
    return read_latest(spark, f"{work}/counts", COUNTS_SCHEMA)


def stream_detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Every speech start of either side, and whether the other side has one within three frames."""
    return run_agreement_stream(spark, table_path(folder, PCM_FRAMES), table_path(folder, DETECTOR_EVENTS),
                                scratch_path(spark, "stream-agreement"))
