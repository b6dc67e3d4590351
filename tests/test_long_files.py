"""Long WAV files read in ranges, and stateful detectors scored in chunks: equal to one pass in order."""

from __future__ import annotations

import io
import re
import struct
import sys
import wave

import numpy as np
import pyspark.cloudpickle as cloudpickle
import pytest
from speechframes.plans import long_files
from speechframes.plans.long_files import transcribe_long_files
from speechframes.sources.wav import read_audio_folder, wav_frames
from speechframes.sources.wav_ranges import read_wav_frames

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this module


def write_wav(path, samples: np.ndarray, rate: int, channels: int = 1, width: int = 2) -> None:
    with wave.open(str(path), "wb") as out:
        out.setparams((channels, width, rate, 0, "NONE", None))
        raw = (samples.astype("<i4")[:, None].view(np.uint8)[:, :width] if width > 1
               else (samples + 128).astype(np.uint8))
        out.writeframes(raw.tobytes())


def bursts(seconds: int, rate: int, seed: int = 0) -> np.ndarray:
    """Noise with louder stretches, made up for the test."""
    rng = np.random.default_rng(seed)
    loud = np.repeat(rng.random(seconds * 2) < 0.3, rate // 2)
    return (rng.normal(size=len(loud)) * np.where(loud, 6000, 90)).clip(-32768, 32767).astype(int)


def test_ranges_give_the_frames_of_a_whole_read(spark, tmp_path):
    write_wav(tmp_path / "a.wav", bursts(3, 16000)[:40_001], 16000)
    write_wav(tmp_path / "b c.wav", bursts(2, 8000)[:7_000] // 300, 8000, 2, 1)
    write_wav(tmp_path / "three.wav", bursts(1, 44100) * 200, 44100, 1, 3)
    write_wav(tmp_path / "empty.wav", np.zeros(0, int), 16000)
    (tmp_path / "broken.wav").write_bytes(b"RIFF1234WAVEjunk")
    (tmp_path / "none.wav").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"text")
    odd = io.BytesIO()  # a long chunk before the samples, and one after them
    odd.write(b"RIFF\0\0\0\0WAVELIST" + struct.pack("<I", 99_999) + bytes(100_000) + b"fmt "
              + struct.pack("<IHHIIHHH", 18, 1, 1, 8000, 16000, 2, 16, 0) + b"data" + struct.pack("<I", 600)
              + np.arange(300, dtype="<i2").tobytes() + b"LIST\4\0\0\0abcd")
    (tmp_path / "odd.wav").write_bytes(odd.getvalue())
    whole = {(r.recording_id.rsplit("/", 1)[1].replace("%20", " "), *map(_plain, r[1:]))
             for r in wav_frames(read_audio_folder(spark, str(tmp_path))).collect()}
    for range_bytes in (5_000, 1 << 20):
        frames = read_wav_frames(spark, str(tmp_path), range_bytes)
        got = [(r.recording_id.rsplit("/", 1)[1], *map(_plain, r[1:])) for r in frames.collect()]
        assert len(got) == len(set(got)) and set(got) == whole
    assert {name for name, *_ in whole} == {"a.wav", "b c.wav", "three.wav", "odd.wav"}


def _plain(value):
    return tuple(value) if isinstance(value, list) else value


def test_named_file_of_another_type_raises(spark, tmp_path):
    (tmp_path / "talk.flac").write_bytes(b"fLaC")
    with pytest.raises(Exception, match="talk.flac"):
        read_wav_frames(spark, str(tmp_path / "talk.flac")).collect()


def test_file_over_4_gib_is_read_to_its_end_by_many_tasks(spark, tmp_path):
    path, data = tmp_path / "day.wav", (1 << 32) + 2_000  # mostly a hole, so it takes no room on disk
    with open(path, "wb") as f:
        f.write(b"RIFF\xff\xff\xff\xffWAVEfmt " + struct.pack("<IHHIIHH", 16, 1, 1, 16000, 32000, 2, 16)
                + b"data\xff\xff\xff\xff")
        f.seek(44 + data - 2)
        f.write(struct.pack("<h", 16384))
    frames = read_wav_frames(spark, str(path), 1 << 30)
    assert frames.rdd.getNumPartitions() == 5
    from speechframes.sources.wav_ranges import _RangeReader

    reader = _RangeReader(str(path), 1 << 20)
    last = list(reader.read(reader.partitions()[-1]))[-1].to_pylist()[-1]
    assert last["frame_idx"] == (data // 2 - 1) // 512 and last["is_last"] and last["samples"][-1] == 0.5
    assert last["n_valid"] == data // 2 - last["start_sample"]


class Smoothed:
    """Forgets at a steady rate."""

    def reset(self):
        self.value = 0.0

    def __call__(self, frame, rate):
        self.value = 0.7 * self.value + 0.3 * min(1.0, float(np.sqrt(np.mean(frame.astype(float)**2))) / 0.05)
        return self.value

    def get_state(self):
        return struct.pack("<d", self.value)

    def set_state(self, state):
        self.value = struct.unpack("<d", state)[0]


class Loudest(Smoothed):
    """Never forgets: scores are relative to the loudest frame so far."""

    def __call__(self, frame, rate):
        level = float(np.sqrt(np.mean(frame.astype(float)**2)))
        self.value = max(self.value, level)
        return level / self.value if self.value else 0.0


class Count(Smoothed):
    """No two chunks agree until each has the exact number of frames before it."""

    def __call__(self, frame, rate):
        self.value += 1
        return self.value % 97 / 97


def tell_length(model_name: str):
    return lambda samples, rate: [(0, len(samples) * 1000 // rate, f"{model_name} {float(np.abs(samples).sum()):.3f}")]


def test_long_files_shuffle_only_speech_and_only_once(spark, tmp_path, monkeypatch):
    heard = []

    def transcribe(utterances, *rest):
        heard.append(utterances)
        return long_transcribe(utterances, *rest)

    long_transcribe = long_files.transcribe
    monkeypatch.setattr(long_files, "transcribe", transcribe)
    write_wav(tmp_path / "a.wav", bursts(20, 16000, 6), 16000)
    transcribe_long_files(spark, str(tmp_path / "a.wav"), str(tmp_path / "out"), tell_length)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = heard[0]._jdf.queryExecution().explainString(mode)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    # samples: of frames or whole utterances; buf: the frames collected for an utterance in one task
    assert sum("samples#" in columns or "buf#" in columns for columns in shuffled) == 1
    assert "ShuffledHashJoin" in plan and "BroadcastExchange" not in plan


def test_files_without_speech_have_no_utterances(spark, tmp_path):
    write_wav(tmp_path / "a.wav", np.zeros(40_000, int), 16000)
    assert transcribe_long_files(spark, str(tmp_path / "a.wav"), str(tmp_path / "out"), tell_length).collect() == []
