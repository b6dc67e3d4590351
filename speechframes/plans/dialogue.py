"""Calls with one speaker to a channel: transcribe each side by itself and put the turns of both in order.

A *leg* is one side of a call: rows of recording_id (the call), channel,
frame_idx, sample_rate and mono samples. Legs come from two-channel frames
(:func:`legs_of`) or from two recordings of one call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.functions.audio import MAP_MIN_SILENCE_MS, channel_values, frame_size, pad_to
from speechframes.operators.prefix import keyed_prefix_sum
from speechframes.operators.transcribe import DEFAULT_MODEL, RecogniserFactory, transcribe
from speechframes.operators.utterances import closed_spans
from speechframes.plans.transcription import frame_detection, joined_texts, utterance_audio_of
from speechframes.session import written_once

REC = "recording_id"
IDX = "frame_idx"
SIDES = (0, 1)
# Frames whose turns are numbered together: about nine hours of a call at 16 kHz.
NUMBERED_FRAMES = 1 << 20


def legs_of(frames: DataFrame) -> DataFrame:
    """Both legs of every two-channel frame."""
    sides = F.array(*[F.struct(F.lit(c).alias("channel"),
                               channel_values(F.col("samples"), F.lit(2), F.lit(c)).alias("samples")) for c in SIDES])
    return (frames.where((F.col("channels") == 2) & F.col("samples").isNotNull())
            .select(REC, IDX, "sample_rate", F.explode(sides).alias("side"))
            .select(REC, "side.channel", IDX, "sample_rate", "side.samples"))


def aligned_legs(legs: DataFrame) -> DataFrame:
    """Two full frames for every frame index at which either side has audio, silence where one lacks it.

    Copies of a frame count once. Neither side's clock stops while the other
    one's audio is lost, so its open utterance can still end.
    """
    def heard(channel: int):
        return F.first(F.when(F.col("channel") == channel, F.col("samples")), ignorenulls=True)

    both = (legs.where(F.size("samples") > 0).groupBy(REC, IDX)
            .agg(F.max("sample_rate").alias("sample_rate"), *[heard(c).alias(f"side{c}") for c in SIDES]))
    silence = F.array().cast("array<float>")
    sides = F.array(*[F.struct(F.lit(c).alias("channel"), F.coalesce(f"side{c}", silence).alias("samples"))
                      for c in SIDES])
    return (both.select(REC, IDX, "sample_rate", F.explode(sides).alias("side"))
            .select(REC, "side.channel", IDX, "sample_rate",
                    pad_to(F.col("side.samples"), frame_size("sample_rate")).alias("samples")))


def dialogue_turns(legs: DataFrame, factory: RecogniserFactory, model_name: str = DEFAULT_MODEL,
                   min_silence_ms: int = MAP_MIN_SILENCE_MS, detector: Callable | None = None) -> DataFrame:
    """One row per closed utterance of either side, numbered within its call by start frame, then channel.

    The text joins the utterance's segments and is empty where the recogniser
    finds none. Each action on the result runs the recogniser: see ``written_once``.
    """
    # each leg becomes a recording of its own: the channel's digit, then the call
    frames = written_once(aligned_legs(legs).select(
        F.concat(F.col("channel").cast("string"), REC).alias(REC), IDX, "sample_rate", F.lit(1).alias("channels"),
        "samples"), "call-legs")
    states = frame_detection(frames, min_silence_ms, detector)
    texts = joined_texts(transcribe(utterance_audio_of(frames, states), factory, model_name))

    def with_call(rows: DataFrame) -> DataFrame:
        return rows.withColumn("channel", F.substring(REC, 1, 1).cast("int")).withColumn(REC, F.expr(f"substring({REC}, 2)"))

    turns = with_call(closed_spans(states, extra=())).withColumn("one", F.lit(1))
    numbered = keyed_prefix_sum(turns, [REC], "start_frame", "one", "turn_idx", chunk=NUMBERED_FRAMES, tie_cols=("channel",))
    return (numbered.join(with_call(texts), [REC, "channel", "utterance_idx"], "left")
            .select(REC, "turn_idx", "channel", "start_frame", "end_frame", F.coalesce("text", F.lit("")).alias("text")))
