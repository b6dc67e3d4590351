"""A data source that reads WAV files of any size in byte ranges, and follows files that still grow.

    spark.dataSource.register(WavFrames)
    frames = spark.read.format("wav_frames").load("/data/recorders")
    live = spark.readStream.format("wav_frames").load("/data/recorders")

A binary file scan holds a whole file in one row and ends at 2 GiB. Here a file is
divided by its length alone, and each task seeks to its range and decodes the frames that begin
there. So one long file is shared by many tasks, and no task holds more than a few seconds of audio. A stream's
offset is the length of each file, so a micro-batch reads what was written since the last one.
"""

from __future__ import annotations

import struct
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from speechframes.sinks.outputs import shared_folder
from speechframes.sources.wav import check_named_file, decode_pcm, parse_wav_header

RANGE_BYTES = 64 << 20
# A file that has not grown for this long is finished.
IDLE_SECONDS = 600
# Frames decoded at once: half a minute at 16 kHz.
BATCH_FRAMES = 1024
# Frames of utterances that one task reads: 16 MB of mono audio. Grouping may hold them all before the shuffle.
SPEECH_FRAMES_PER_TASK = 1 << 13

FRAME_SCHEMA = ("recording_id string, frame_idx bigint, start_sample bigint, sample_rate int, channels int, "
                "n_valid int, is_last boolean, samples array<float>")
ARROW_SCHEMA = pa.schema([
    ("recording_id", pa.string()), ("frame_idx", pa.int64()), ("start_sample", pa.int64()), ("sample_rate", pa.int32()),
    ("channels", pa.int32()), ("n_valid", pa.int32()), ("is_last", pa.bool_()), ("samples", pa.list_(pa.float32()))])

SPEECH_COLUMNS = ["recording_id", "frame_idx", "sample_rate", "channels", "samples"]


@dataclass(frozen=True)
class Layout:
    """How a file's samples lie: ``n_samples`` per channel from byte ``offset`` on."""

    rate: int
    channels: int
    width: int
    offset: int
    n_samples: int

    @property
    def frame_size(self) -> int:
        return 512 if self.rate == 16000 else 256

    @property
    def frame_bytes(self) -> int:
        return self.frame_size * self.channels * self.width


def read_layout(file: BinaryIO, length: int) -> Layout | None:
    """The layout of an open WAV file; None if it is not readable.

    Only the chunks' heads are read, so a chunk of any size may stand before the samples.
    """
    file.seek(0)
    head, at = file.read(12), 12
    while at + 8 <= length:
        file.seek(at)
        chunk = file.read(8)
        if len(chunk) < 8:
            break
        size = struct.unpack_from("<I", chunk, 4)[0]
        if chunk[:4] == b"fmt ":
            head += chunk[:4] + struct.pack("<I", min(size, 16)) + file.read(min(size, 16))
        elif chunk[:4] == b"data":
            readable, rate, channels, width, _, present, n = parse_wav_header(head + chunk, length - at + len(head))
            return Layout(rate, channels, width, at + 8, n) if readable else None
        at += 8 + size + (size & 1)
    return None


def frame_batches(file: BinaryIO, recording_id: str, layout: Layout, first: int, end: int,
                  last: int | None) -> Iterator[pa.RecordBatch]:
    """The frames from ``first`` up to, not including, ``end`` as rows of the frames table; ``last`` is the final one."""
    size, channels = layout.frame_size, layout.channels
    for begin in range(first, end, BATCH_FRAMES):
        idx = np.arange(begin, min(end, begin + BATCH_FRAMES))
        valid = np.minimum(size, layout.n_samples - idx * size)
        file.seek(layout.offset + begin * layout.frame_bytes)
        raw = file.read(int(valid.sum()) * channels * layout.width)
        values = (decode_pcm(raw, layout.width) / float(1 << (8 * layout.width - 1))).astype(np.float32)
        offsets = np.concatenate([[0], np.cumsum(valid * channels)]).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "recording_id": pa.array([recording_id] * len(idx)), "frame_idx": idx, "start_sample": idx * size,
            "sample_rate": np.full(len(idx), layout.rate, np.int32),
            "channels": np.full(len(idx), channels, np.int32), "n_valid": valid.astype(np.int32),
            "is_last": idx == (-1 if last is None else last), "samples": pa.ListArray.from_arrays(offsets, values)})


def list_wavs(path: str) -> list[tuple[str, fs.FileInfo]]:
    """WAV files under a folder, or the one named, each with its path in the form of ``path``.

    A single named file of another type raises an error that names it; in a folder, other files are passed over.
    """
    files, root = shared_folder(path)
    info = files.get_file_info(root)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    if info.type == fs.FileType.File:
        if check_named_file(path) != "wav":
            raise ValueError(f"Not a WAV file: {path}")
        return [(path, info)]
    found = files.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(((path.rstrip("/") + f.path[len(root.rstrip("/")):], f) for f in found
                   if f.type == fs.FileType.File and f.path.endswith(".wav")), key=lambda x: x[0])


@dataclass
class ByteRange(InputPartition):
    path: str
    length: int
    begin: int
    end: int


class _RangeReader(DataSourceReader):
    def __init__(self, path: str, range_bytes: int) -> None:
        self.path, self.range_bytes = path, range_bytes

    def partitions(self) -> Sequence[InputPartition]:
        step = self.range_bytes
        return [ByteRange(path, info.size, begin, begin + step) for path, info in list_wavs(self.path)
                for begin in range(0, info.size, step)] or [ByteRange("", 0, 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, name = shared_folder(partition.path)
        with files.open_input_file(name) as file:
            layout = read_layout(file, partition.length)
            if layout is None:
                return
            frames = -(-layout.n_samples // layout.frame_size)

            def starting_from(byte: int) -> int:
                """The first frame that begins at a byte or after it."""
                return min(frames, max(0, -(-(byte - layout.offset) // layout.frame_bytes)))

            yield from frame_batches(file, partition.path, layout, starting_from(partition.begin),
                                     starting_from(partition.end), frames - 1)


@dataclass
class Growth(InputPartition):
    path: str
    begin: int
    end: int
    finished: bool


class _GrowthReader(DataSourceStreamReader):
    """Offsets are {path: [length, finished]} of the files that are there."""

    def __init__(self, path: str, range_bytes: int, idle_seconds: float) -> None:
        self.path, self.range_bytes, self.idle_seconds = path, range_bytes, idle_seconds

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        old = time.time() - self.idle_seconds
        return {path: [info.size, info.mtime.timestamp() <= old] for path, info in list_wavs(self.path)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        parts = []
        for path, (length, finished) in end.items():
            known, was_finished = start.get(path, (0, False))
            begins = range(known, length, self.range_bytes)
            parts += [Growth(path, b, min(b + self.range_bytes, length), False) for b in begins]
            if finished and not was_finished:
                parts.append(Growth(path, length, length, True))
        return parts or [Growth("", 0, 0, False)]

    def read(self, partition: Growth) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, name = shared_folder(partition.path)
        with files.open_input_file(name) as file:
            layout = read_layout(file, partition.end)
            if layout is None:
                return
            step = layout.channels * layout.width
            layout = replace(layout, n_samples=max(0, partition.end - layout.offset) // step)

            def complete(length: int) -> int:
                """Whole frames in the file when it had this length."""
                return max(0, length - layout.offset) // layout.frame_bytes

            if not partition.finished:
                yield from frame_batches(file, partition.path, layout, complete(partition.begin),
                                         complete(partition.end), None)
                return
            last = complete(partition.end)
            if layout.n_samples > last * layout.frame_size:
                yield from frame_batches(file, partition.path, layout, last, last + 1, last)
            else:
                row = {"recording_id": partition.path, "frame_idx": last, "start_sample": last * layout.frame_size,
                       "sample_rate": layout.rate, "channels": layout.channels, "n_valid": 0, "is_last": True,
                       "samples": None}
                yield pa.RecordBatch.from_pylist([row], schema=ARROW_SCHEMA)

    def commit(self, end: dict) -> None:
        pass

    def stop(self) -> None:
        pass


class WavFrames(DataSource):
    """Frames of WAV files: 512 samples per channel at 16 kHz, else 256, the last one as short as it is.

    Option ``rangeBytes``: bytes to a task. ``recording_id`` is a file's path, beginning as the path given. Files
    with a broken header have no rows. Where a header gives 4294967295 bytes, as from 4 GiB on, the samples run to the
    file's end.

    As a stream, files are followed while they grow, whatever their headers say of their size: each frame comes once it is
    complete. After ``idleSeconds`` without growth a file is finished, and its short last frame comes with ``is_last``; if all
    frames were complete, a row without samples says so. What is appended later is ignored.
    """

    @classmethod
    def name(cls) -> str:
        return "wav_frames"

    def schema(self) -> str:
        return FRAME_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _RangeReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _GrowthReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)),
                             float(self.options.get("idleSeconds", IDLE_SECONDS)))


def read_wav_frames(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Frames of one WAV file or of all in a folder, whatever their size."""
    spark.dataSource.register(WavFrames)
    return spark.read.format("wav_frames").option("rangeBytes", range_bytes).load(path)


def _span_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, spans in groupby(batch.to_pylist(), key=lambda span: span["recording_id"]):
            files, name = shared_folder(path)
            with files.open_input_file(name) as file:
                layout = read_layout(file, file.size())
                for span in spans:
                    for frames in frame_batches(file, path, layout, span["start_frame"], span["end_frame"], None):
                        number = pa.array([span["utterance_idx"]] * len(frames), pa.int64())
                        yield frames.select(SPEECH_COLUMNS).append_column("utterance_idx", number)


def read_utterance_frames(spans: DataFrame) -> DataFrame:
    """The frames of closed utterances alone, each with its utterance_idx, read from their places in WAV files.

    ``spans`` has recording_id, utterance_idx, start_frame and end_frame, as found in frames of
    :func:`read_wav_frames`. The number of tasks follows the length of the speech, which is summed first.
    """
    key = ["recording_id", "utterance_idx"]
    speech = spans.agg(F.sum(F.col("end_frame") - F.col("start_frame"))).first()[0] or 0
    shared = (spans.select(*key, "start_frame", "end_frame").repartition(speech // SPEECH_FRAMES_PER_TASK + 1, *key)
              .sortWithinPartitions(*key))
    return shared.mapInArrow(_span_frames, "recording_id string, frame_idx bigint, sample_rate int, channels int, "
                                           "samples array<float>, utterance_idx bigint")


def follow_wav_frames(spark: SparkSession, path: str, idle_seconds: float = IDLE_SECONDS) -> DataFrame:
    """A stream of the frames of WAV files under a folder, as recorders write them."""
    spark.dataSource.register(WavFrames)
    return spark.readStream.format("wav_frames").option("idleSeconds", idle_seconds).load(path)
