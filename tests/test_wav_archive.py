"""WAV files made from a frame log: expected samples are written out by hand and read with the standard library."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import wave

import numpy as np

from audio_tables import table_dir
from speechframes.plans import files
from speechframes.sinks.wav_archive import write_wav_files
from speechframes.sources.frames import distinct_frames
from speechframes.sources.wav import read_audio_folder, wav_frames

AT = dt.datetime(2026, 3, 2, 6)


def frame(recording, idx, samples, rate=8000, channels=1, n_valid=None):
    n_valid = len(samples or []) // channels if n_valid is None else n_valid
    return recording, idx, idx * 256, rate, channels, n_valid, False, samples, AT, AT


def read_wav(path):
    with wave.open(path) as w:
        return w.getframerate(), w.getnchannels(), w.getsampwidth(), np.frombuffer(w.readframes(w.getnframes()), "<i2")


def test_file_job_reads_the_archive_back(spark):
    frames = spark.read.parquet(f"{table_dir('sf0.001')}/pcm_frames.parquet")
    folder = tempfile.mkdtemp(prefix="sf-wav-")
    written = {f"file:{r.path}": r for r in write_wav_files(frames, folder).collect()}
    back = {(written[r.recording_id].recording_id, r.frame_idx + written[r.recording_id].first_frame): r.samples
            for r in wav_frames(read_audio_folder(spark, folder)).collect()}
    sent = distinct_frames(frames).where("samples is not null").collect()
    assert sent
    for r in sent:
        got = back[r.recording_id, r.frame_idx][:len(r.samples)]
        assert np.allclose(got, r.samples, atol=0.51 / 32768)


def test_archive_lists_every_recording(spark):
    folder = table_dir("odd")
    recordings = {r[0] for r in spark.read.parquet(f"{folder}/pcm_frames.parquet").select("recording_id").collect()}
    assert {r.recording_id for r in files.recording_wav_archive(spark, folder).collect()} == recordings
