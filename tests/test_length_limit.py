"""Long utterances are cut at quiet frames, and their pieces hold every sample once."""

from __future__ import annotations

import sys

import numpy as np
import pyspark.cloudpickle as cloudpickle
import pytest

from audio_tables import table_dir
from speechframes.plans import speech

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this module


def plain_cuts(energies, most):
    cuts, rest, at = [], list(energies), 0
    while len(rest) > most:
        low = max(1, most // 2)
        where = max(range(low, most + 1), key=lambda i: (-rest[i], i))
        at += where
        cuts.append(at)
        rest = rest[where:]
    return cuts


@pytest.mark.parametrize("tables, seconds", [("sf0.1", 4), ("odd", 0.7)])
def test_pieces_restore_their_utterance(spark, tables, seconds):
    folder = table_dir(tables)
    whole = {(r.recording_id, r.utterance_idx): r for r in speech.utterance_audio(spark, folder).collect()}
    pieces: dict = {}
    for r in speech.length_limited_utterances(spark, folder, seconds).collect():
        pieces.setdefault((r.recording_id, r.utterance_idx), []).append(r)
    assert pieces.keys() == whole.keys() and max(map(len, pieces.values())) > 1
    for key, utterance in whole.items():
        parts = sorted(pieces[key], key=lambda r: r.piece_idx)
        assert [p.piece_idx for p in parts] == list(range(len(parts)))
        size = 512 if utterance.sample_rate == 16000 else 256
        most = int(seconds * utterance.sample_rate // size)
        samples = np.array(utterance.samples, float)
        width = size * utterance.channels
        if len(samples) == utterance.n_frames * width:
            energies = (samples.reshape(-1, width) ** 2).sum(axis=1)
            sizes = np.diff([0, *plain_cuts(energies, most), utterance.n_frames]).tolist()
            assert [p.n_frames for p in parts] == sizes
        assert all(p.n_frames <= most for p in parts)
        assert [p.start_frame for p in parts[1:]] == [p.end_frame for p in parts[:-1]]
        assert (parts[0].start_frame, parts[-1].end_frame) == (utterance.start_frame, utterance.end_frame)
        assert np.array_equal(np.concatenate([p.samples for p in parts]).astype(float), samples, equal_nan=True)


def tell_length(model_name: str):
    return lambda samples, rate: [(0, len(samples) * 1000 // rate, str(len(samples)))]
