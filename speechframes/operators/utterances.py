"""From frames to utterances: detection over the frames table and utterance assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.functions.audio import (DEFAULT_LEVEL, DEFAULT_OFF, DEFAULT_ON, MAP_MIN_SILENCE_MS, frame_size,
                                          idiv, pad_to)
from speechframes.operators.endpointing import DEFAULT_CHUNK_FRAMES, frame_states, utterance_spans
from speechframes.sources.frames import distinct_frames, in_even_shares, scored_frames

REC = "recording_id"
IDX = "frame_idx"


def detect(frames: DataFrame, min_silence_ms: int = MAP_MIN_SILENCE_MS, level: float = DEFAULT_LEVEL,
           on: float = DEFAULT_ON, off: float = DEFAULT_OFF, chunk_frames: int = DEFAULT_CHUNK_FRAMES,
           keep: tuple[str, ...] = ("sample_rate", "channels", "n_valid")) -> DataFrame:
    """Score the frames table and run endpointing: one state row per remaining frame."""
    return frame_states(scored_frames(frames, level=level, min_silence_ms=min_silence_ms, keep=keep),
                        on=on, off=off, chunk_frames=chunk_frames)


def spans(states: DataFrame, extra: tuple[str, ...] = ("sample_rate", "channels")) -> DataFrame:
    """One row per utterance with its start and end frame (end null while open)."""
    return utterance_spans(states, list(extra))


def closed_spans(states: DataFrame, extra: tuple[str, ...] = ("sample_rate", "channels")) -> DataFrame:
    return spans(states, extra).where(F.col("end_frame").isNotNull())


def duration_ms(start="start_frame", end="end_frame", sample_rate="sample_rate"):
    """(end - start) x frame size x 1000 div rate, in whole milliseconds."""
    n = (F.col(end) - F.col(start)) * frame_size(sample_rate).cast("long") * F.lit(1000)
    return idiv(n, F.col(sample_rate).cast("long"))


def duration_s(start="start_frame", end="end_frame", sample_rate="sample_rate"):
    return (F.col(end) - F.col(start)) * frame_size(sample_rate) / F.col(sample_rate).cast("double")


def utterance_frame_samples(frames: DataFrame, states: DataFrame, closed_only: bool = True,
                            count: int | None = None) -> DataFrame:
    """Frames (with samples) that belong to utterances, tagged with utterance_idx.

    Frames meet the narrow states on the frame key, which spreads one
    recording over many tasks; states look small while compressed, so the
    join is told not to send them to every executor. Copies are dropped after that, among speech
    frames only and within the join's partitions. The number of tasks follows ``count``, the number of
    states, which are counted if it is not given.

    Distinct frames of closed utterances that already have their utterance_idx are not looked up in the states again.
    """
    if "utterance_idx" in frames.columns:
        return frames.select(REC, IDX, "sample_rate", "channels", "samples", "utterance_idx")
    count = states.count() if count is None else count
    member = states.where(F.col("active"))
    if closed_only:
        member = member.where(F.col("utterance_closed"))
    member = member.select(REC, IDX, "utterance_idx")
    wide = frames.where(F.col("samples").isNotNull()).select(REC, IDX, "sample_rate", "channels", "samples")
    return distinct_frames(in_even_shares(wide, count, REC, IDX).join(member.hint("merge"), [REC, IDX], "inner"))


def assemble_utterances(frames: DataFrame, states: DataFrame, repeat_first_frame: bool = False,
                        pad_frames: bool = False) -> DataFrame:
    """Concatenate each closed utterance's frames in frame_idx order.

    One row per closed utterance: recording_id, utterance_idx, n_frames,
    sample_rate, channels, samples. With ``repeat_first_frame`` the start
    frame is stored twice and counted twice (the frame-by-frame buffer layout);
    with ``pad_frames`` each frame is zero-padded to the detector's frame size.
    A single utterance is one row, so its length bounds the row size; the
    grouping key is (recording, utterance), so a long recording spreads over
    many groups.
    """
    count = states.count()
    tagged = in_even_shares(utterance_frame_samples(frames, states, count=count), count, REC, "utterance_idx")
    if pad_frames:
        tagged = tagged.withColumn(
            "samples", pad_to(F.col("samples"), frame_size("sample_rate") * F.col("channels")))
    grouped = tagged.groupBy(REC, "utterance_idx").agg(
        F.array_sort(F.collect_list(F.struct(F.col(IDX), F.col("samples")))).alias("_parts"),
        F.max("sample_rate").alias("sample_rate"),
        F.max("channels").alias("channels"),
        F.count(F.lit(1)).alias("n_frames"))
    parts = F.col("_parts")
    if repeat_first_frame:
        samples = F.flatten(F.concat(F.array(parts[0]["samples"]), F.transform(parts, lambda p: p["samples"])))
        n_frames = F.col("n_frames") + 1
    else:
        samples = F.flatten(F.transform(parts, lambda p: p["samples"]))
        n_frames = F.col("n_frames")
    return grouped.select(REC, "utterance_idx", n_frames.alias("n_frames"), "sample_rate", "channels",
                          samples.alias("samples"))
