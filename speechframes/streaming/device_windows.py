"""Frame counts in event-time windows where some devices deliver hours or days after others.

A watermark is shared by all rows of a stream: once most devices are at noon, the morning's frames of a device
that comes back late are dropped. Here each recording has a clock of its own, the latest capture time that
it has delivered, and its windows close by that clock alone.

Kept between micro-batches, per recording: the clock, the count of each open window, and the indexes of frames already seen in
each open five-second step, to count copies once. Only windows and steps that a micro-batch touches are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from speechframes.session import scratch_path
from speechframes.streaming.detection import state_with_lists
from speechframes.streaming.jobs import (FRAME_SCHEMA, batch_folder_writer, make_dirs, read_batches, read_stream,
                                         run_to_end)
from speechframes.tables import PCM_FRAMES, table_path

WINDOW_US = 10_000_000
STEP_US = 5_000_000
DELAY_MS = 3 * 3600 * 1000

# A closed window has frames and no frame_idx; a frame that came after a window had closed has a frame_idx.
COUNTS = "recording_id string, window_us bigint, frames bigint, frame_idx bigint"
CLOSING = "recording_id string"


class WindowCounts(StatefulProcessor):
    """One recording's open windows."""

    def __init__(self, delay_us: int) -> None:
        self.delay_us = delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "latest_us bigint")
        self.windows = handle.getMapState("windows", "window_us bigint", "frames bigint")
        self.seen = handle.getMapState("seen", "step_us bigint", "frame_idx array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        table = pd.concat(rows)
        closing = bool(table["frame_idx"].isna().any())
        frames = table.dropna(subset=["frame_idx"]).sort_values(["arrival_us", "frame_idx"], kind="stable")
        latest = self.clock.get()[0] if self.clock.exists() else -2**62
        windows: dict[int, int] = {}
        seen: dict[int, set[int]] = {}
        late = []
        for idx, at in zip(frames["frame_idx"].astype("int64"), frames["capture_us"].astype("int64"), strict=True):
            step = at - at % STEP_US
            if step not in seen:
                known = self.seen.getValue((step,)) if self.seen.containsKey((step,)) else None
                seen[step] = set(known[0]) if known else set()
            if idx not in seen[step]:
                seen[step].add(idx)
                for window in (step - STEP_US, step):
                    if latest >= window + WINDOW_US + self.delay_us:
                        late.append((key[0], window, None, idx))
                    else:
                        windows[window] = windows.get(window, 0) + 1
            latest = max(latest, at)
        self._store(windows, seen)
        done = self._closed(2**62 if closing else latest)
        if closing and done:
            latest = max(latest, max(done)[0] + WINDOW_US + self.delay_us)
        self.clock.update((latest,))
        out = [(key[0], window, n, None) for window, n in done] + late
        if out:
            yield pd.DataFrame(out, columns=["recording_id", "window_us", "frames", "frame_idx"]).astype(
                {"frames": "Int64", "frame_idx": "Int64"})

    def _store(self, windows: dict[int, int], seen: dict[int, set[int]]) -> None:
        for window, n in windows.items():
            before = self.windows.getValue((window,))[0] if self.windows.containsKey((window,)) else 0
            self.windows.updateValue((window,), (before + n,))
        for step, indexes in seen.items():
            self.seen.updateValue((step,), (sorted(indexes),))

    def _closed(self, latest: int) -> list[tuple[int, int]]:
        """Take the windows out that the clock has passed, and what was seen in steps that no open window covers."""
        def passed(start: tuple) -> bool:
            return latest >= start[0] + WINDOW_US + self.delay_us

        done = [(start[0], n[0]) for start, n in list(self.windows.iterator()) if passed(start)]
        for start, _ in done:
            self.windows.removeKey((start,))
        for step in [s for s in list(self.seen.keys()) if passed(s)]:
            self.seen.removeKey(step)
        return done

    def close(self) -> None:
        pass


def run_window_counts(spark: SparkSession, frames_path: str, work: str, delay_ms: int = DELAY_MS,
                      max_files: int | None = None) -> str:
    """Count the frames that have landed since the last call with this ``work``; returns the folder of results.

    A window is written once its recording's clock is ``delay_ms`` past its end.
    """
    closing = f"{work}/closing"
    make_dirs(spark, closing)
    frames = read_stream(spark, frames_path, FRAME_SCHEMA, max_files).select(
        "recording_id", "frame_idx", F.unix_micros("capture_ts").alias("capture_us"),
        F.unix_micros("arrival_ts").alias("arrival_us"))
    none = F.lit(None).cast("bigint")
    signals = spark.readStream.schema(CLOSING).parquet(closing).select(
        "recording_id", none.alias("frame_idx"), none.alias("capture_us"), none.alias("arrival_us"))
    counts = frames.unionByName(signals).groupBy("recording_id").transformWithStateInPandas(
        WindowCounts(int(delay_ms) * 1000), COUNTS, "Append", "None")
    with state_with_lists(spark):
        run_to_end(counts, f"{work}/checkpoint", batch_folder_writer(f"{work}/out"))
    return f"{work}/out"


def close_recordings(recordings: DataFrame, work: str) -> None:
    """Have the next run close all windows of these recordings (column recording_id), as no more frames will come."""
    recordings.select("recording_id").distinct().write.mode("append").parquet(f"{work}/closing")


def closed_windows(spark: SparkSession, sink: str) -> DataFrame:
    """recording_id, window_start, window_end and frames of every window that has closed."""
    start = F.col("window_us")
    return read_batches(spark, sink, COUNTS).where("frame_idx is null").select(
        "recording_id", F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + WINDOW_US).alias("window_end"), "frames")


def late_frames(spark: SparkSession, sink: str) -> DataFrame:
    """Frames that came after a window they belong to had closed: recording_id, frame_idx, window_start.

    A copy that comes later still is listed too, as what was seen in closed windows is then no longer known.
    """
    return read_batches(spark, sink, COUNTS).where("frame_idx is not null").select(
        "recording_id", "frame_idx", F.timestamp_micros("window_us").alias("window_start"))


def lagging_device_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frames per recording in sliding 10 s windows, of which no recording loses any because others are ahead."""
    path, work = table_path(folder, PCM_FRAMES), scratch_path(spark, "device-windows")
    run_window_counts(spark, path, work)
    close_recordings(spark.read.parquet(path), work)
    return closed_windows(spark, run_window_counts(spark, path, work))
