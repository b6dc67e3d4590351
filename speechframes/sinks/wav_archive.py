"""Writing delivered frames as playable WAV files, lost audio as silence.

A recording is cut into files of an hour, so that a file's samples fit into one
task however long the recording is. Frames become 16-bit integers beside
the scan, which halves what is shuffled, and each file is then filled in frame order.
"""

from __future__ import annotations

import hashlib
import uuid
import wave
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.functions.audio import frame_size, idiv
from speechframes.sinks.outputs import shared_folder
from speechframes.sources.frames import in_even_shares

# An hour of audio at 16 kHz, and at 8 kHz too.
FRAMES_PER_FILE = 112_500
SAMPLE_BYTES = 2

WRITTEN_SCHEMA = ("path string, recording_id string, file_idx bigint, first_frame bigint, n_samples bigint, "
                  "silent_frames bigint, sha256 string")


def frames_as_pcm16(frames: DataFrame, frames_per_file: int = FRAMES_PER_FILE) -> DataFrame:
    """Frames with ``file_idx`` and ``pcm``, their samples as 16-bit integers; null where the payload is unusable.

    Values are rounded to the nearest integer, ties to even, and held within
    16 bits. Null and NaN become 0.
    """
    size = F.size("samples")
    usable = (F.col("samples").isNotNull() & (size == F.col("n_valid") * F.col("channels"))
              & (size <= frame_size() * F.col("channels")))

    def to_integer(x):
        scaled = F.rint(F.nanvl(F.coalesce(x.cast("double"), F.lit(0.0)), F.lit(0.0)) * 32768)
        return F.greatest(F.least(scaled, F.lit(32767.0)), F.lit(-32768.0)).cast("smallint")

    return frames.select("recording_id", idiv(F.col("frame_idx"), F.lit(int(frames_per_file))).alias("file_idx"),
                         "frame_idx", "sample_rate", "channels", frame_size().alias("frame_size"),
                         F.when(usable, F.transform("samples", to_integer)).alias("pcm"))


class _WavFile:
    """The samples of one file, filled frame by frame."""

    def __init__(self, first):
        self.key = first.recording_id, first.file_idx
        self.rate, self.channels = int(first.sample_rate), int(first.channels)
        self.frame_bytes = int(first.frame_size) * self.channels * SAMPLE_BYTES
        self.first_frame = self.next_frame = int(first.frame_idx)
        self.silent_frames = 0
        self.data = bytearray()

    def add(self, frame_idx: int, pcm: np.ndarray | None) -> None:
        if frame_idx < self.next_frame:  # a copy
            return
        # silence for the rest of a short frame and for frames that are missing
        self.data.extend(bytes((frame_idx - self.first_frame) * self.frame_bytes - len(self.data)))
        self.silent_frames += frame_idx - self.next_frame + (pcm is None)
        self.data.extend(bytes(self.frame_bytes) if pcm is None else np.asarray(pcm, "<i2").tobytes())
        self.next_frame = frame_idx + 1

    def write(self, files: fs.FileSystem, root: str) -> tuple:
        """Write under a hidden name first, so that readers never meet half a file."""
        name = f"{quote(self.key[0], safe='')}-{self.key[1]:05d}.wav"
        hidden = f"{root}/.{uuid.uuid4().hex}"
        n_samples = len(self.data) // (self.channels * SAMPLE_BYTES)
        with files.open_output_stream(hidden) as stream, wave.open(stream, "wb") as out:
            out.setparams((self.channels, SAMPLE_BYTES, self.rate, n_samples, "NONE", None))
            out.writeframesraw(self.data)
        files.move(hidden, f"{root}/{name}")
        return (f"{root}/{name}", *self.key, self.first_frame, n_samples, self.silent_frames,
                hashlib.sha256(self.data).hexdigest())


def _file_writer(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = [c.split()[0] for c in WRITTEN_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = shared_folder(folder)
        current = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if current is None or current.key != (row.recording_id, row.file_idx):
                    if current is not None:
                        yield pd.DataFrame([current.write(files, root)], columns=columns)
                    current = _WavFile(row)
                current.add(int(row.frame_idx), row.pcm)
        if current is not None:
            yield pd.DataFrame([current.write(files, root)], columns=columns)

    return run


def write_wav_files(frames: DataFrame, folder: str, frames_per_file: int = FRAMES_PER_FILE) -> DataFrame:
    """Write a frame log as WAV files when the result is read; one row per file.

    A file spans the least to the greatest frame index delivered in it. Frames
    that are missing or unusable are silent and counted in ``silent_frames``;
    a short frame is filled up with silence unless it is the file's last.
    Copies of a frame count once. ``sha256`` covers the samples without the
    header. A task that runs again writes the same files again. The folder
    must be one that all executors share. The frames are counted first, to set the number of tasks.
    """
    files, root = shared_folder(folder)
    files.create_dir(root, recursive=True)
    key = ["recording_id", "file_idx"]
    ordered = (in_even_shares(frames_as_pcm16(frames, frames_per_file).repartition(*key), frames.count(), *key)
               .sortWithinPartitions(*key, "frame_idx"))
    return ordered.mapInPandas(_file_writer(folder), WRITTEN_SCHEMA)
