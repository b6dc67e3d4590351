"""Who speaks in each utterance: voice vectors by a caller-supplied model, grouped within each recording.

``voice_model()`` returns ``embed(samples, sample_rate) -> vector``, in which
utterances of one speaker point in similar directions. Utterances are grouped
a block at a time, and then the blocks' groups, each by its mean direction.
So a recording of any length is shared among tasks, and only a few vectors
for each block meet in one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.functions.audio import idiv
from speechframes.operators.transcribe import in_pieces, to_mono, whole_utterances
from speechframes.session import written_once

REC = "recording_id"
UTT = "utterance_idx"
SAME_VOICE = 0.75
BLOCK_UTTERANCES = 256

VoiceModel = Callable[[], Callable[[np.ndarray, int], np.ndarray]]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; one without a direction becomes zeros and is similar to nothing."""
    vectors = np.nan_to_num(np.asarray(vectors, dtype=np.float64), posinf=0.0, neginf=0.0)
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def voice_vectors(utterances: DataFrame, voice_model: VoiceModel) -> DataFrame:
    """The unit voice vector of each utterance row (sample_rate, channels and samples)."""
    def embed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = voice_model()
        for row, samples in whole_utterances(batches):
            voice = unit(model(to_mono(samples, int(row.channels)), int(row.sample_rate)))
            yield pd.DataFrame({REC: [row.recording_id], UTT: [row.utterance_idx], "voice": [voice]})

    return (in_pieces(utterances.select(REC, UTT, "sample_rate", "channels", "samples"))
            .mapInPandas(embed, f"{REC} string, {UTT} long, voice array<double>"))


def merge_closest(sums: np.ndarray, same_voice: float) -> np.ndarray:
    """The group of each row: the two groups with the most similar means are merged while they sound the same."""
    sums, group = sums.copy(), np.arange(len(sums))
    means = unit(sums)
    likeness = means @ means.T
    np.fill_diagonal(likeness, -np.inf)
    while True:
        a, b = sorted(np.unravel_index(np.argmax(likeness), likeness.shape))
        if not likeness[a, b] >= same_voice:
            return group
        sums[a] += sums[b]
        group[group == b] = a
        means[a] = unit(sums[a])
        likeness[b, :] = likeness[:, b] = -np.inf
        alive = likeness[a] > -np.inf
        likeness[a, alive] = likeness[alive, a] = means[alive] @ means[a]


def follow_leaders(sums: np.ndarray, same_voice: float) -> np.ndarray:
    """The group of each row: from the longest sum down, each joins the most similar group or founds one."""
    group, leaders = np.zeros(len(sums), dtype=int), np.zeros((0, sums.shape[1]))
    for i in np.argsort(-np.linalg.norm(sums, axis=1), kind="stable"):
        likeness = unit(leaders) @ unit(sums[i])
        if len(leaders) and likeness.max() >= same_voice:
            group[i] = likeness.argmax()
            leaders[group[i]] += sums[i]
        else:
            group[i] = len(leaders)
            leaders = np.vstack([leaders, sums[i]])
    return group


def utterance_speakers(voices: DataFrame, same_voice: float = SAME_VOICE,
                       block_utterances: int = BLOCK_UTTERANCES) -> DataFrame:
    """The speaker of each utterance, numbered from 0 within the recording in the order in which they first speak."""
    def in_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(UTT, ignore_index=True)
        vectors = np.stack(rows["voice"])
        group = merge_closest(vectors, same_voice)
        # the block's groups go on as sums, on the row of their first utterance
        total = [vectors[group == g].sum(axis=0) if g == i else None for i, g in enumerate(group)]
        return pd.DataFrame({REC: rows[REC], UTT: rows[UTT], "first": rows[UTT].to_numpy()[group], "total": total})

    def in_recording(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("first", ignore_index=True)
        group = follow_leaders(np.stack(groups["total"]), same_voice)
        return pd.DataFrame({REC: groups[REC], "first": groups["first"], "speaker": pd.factorize(group)[0]})

    blocks = voices.withColumn("block", idiv(F.col(UTT), F.lit(int(block_utterances)).cast("long")))
    grouped = written_once(blocks.groupBy(REC, "block").applyInPandas(
        in_block, f"{REC} string, {UTT} long, first long, total array<double>"), "voice-groups")
    speakers = grouped.where("total is not null").select(REC, "first", "total").groupBy(REC).applyInPandas(
        in_recording, f"{REC} string, first long, speaker int")
    return grouped.join(speakers, [REC, "first"]).select(REC, UTT, "speaker")
