"""Speakers of utterances: known voices are told apart, also across blocks, and numbered as they first speak."""

from __future__ import annotations

import sys

import numpy as np
import pyspark.cloudpickle as cloudpickle
import pytest

from speechframes.operators.speakers import utterance_speakers

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this module

VOICES = "recording_id string, utterance_idx long, voice array<double>"


@pytest.mark.parametrize("block", [1, 7, 256])
def test_noisy_voices_are_told_apart(spark, block):
    rng = np.random.default_rng(5)
    voices = np.linalg.qr(rng.normal(size=(32, 4)))[0].T
    rows, expected = [], {}
    for rec, length in (("long", 300), ("short", 5), ("single", 1)):
        who = rng.integers(0, 4, length)
        order = list(dict.fromkeys(who.tolist()))
        for u, w in enumerate(who):
            v = voices[w] + 0.05 * rng.normal(size=32)
            rows.append((rec, u, (v / np.linalg.norm(v)).tolist()))
            expected[rec, u] = order.index(w)
    found = utterance_speakers(spark.createDataFrame(rows, VOICES), block_utterances=block).collect()
    assert {(r.recording_id, r.utterance_idx): r.speaker for r in found} == expected and len(found) == len(expected)


def test_utterances_without_a_voice_are_speakers_of_their_own(spark):
    rows = [("r", 0, [0.0, 0.0]), ("r", 1, [1.0, 0.0]), ("r", 2, [0.0, 0.0]), ("r", 3, [1.0, 0.0])]
    found = utterance_speakers(spark.createDataFrame(rows, VOICES)).orderBy("utterance_idx").collect()
    assert [r.speaker for r in found] == [0, 1, 2, 1]
    assert utterance_speakers(spark.createDataFrame([], VOICES)).collect() == []


def pitch():
    """A voice model made up for the test: low and high tones."""
    def embed(samples, rate):
        peak = np.argmax(np.abs(np.fft.rfft(samples))) * rate / len(samples)
        return np.array([1.0, 0.0]) if peak < 500 else np.array([0.0, 1.0])
    return embed


def silent_recogniser(model_name: str):
    return lambda samples, rate: [(0, 1, " high ")] if np.abs(np.diff(samples)).max() > 0.2 else []
