"""Dialogues of two-channel calls: each side is endpointed and transcribed by itself."""

from __future__ import annotations

import sys

import pyspark.cloudpickle as cloudpickle

from speechframes.plans.dialogue import dialogue_turns, legs_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this module

SIZE = 256  # samples in a frame at 8 kHz; 32 silent frames close an utterance


def measure(model_name: str):
    """A recogniser made up for the test: how many samples it got and their loudest value, and a part without text."""
    return lambda samples, rate: [(0, 1, f" {len(samples)} "), (1, 2, "  "), (2, 3, f"{max(samples):.1f}")]


def nothing(model_name: str):
    return lambda samples, rate: []


def call(left: set[int], right: set[int], frames: int, lost: frozenset = frozenset()) -> list[tuple]:
    """Interleaved frames in which the left side speaks at 0.5 and the right side at 0.2; made up for the test."""
    return [("call", i, 8000, 2, None if i in lost else [0.5 if i in left else 0.0, 0.2 if i in right else 0.0] * SIZE)
            for i in range(frames)]


FRAMES = "recording_id string, frame_idx long, sample_rate int, channels int, samples array<float>"


def test_sides_that_talk_at_once_keep_their_own_turns(spark):
    rows = call(set(range(5, 60)), set(range(5, 10)) | set(range(70, 75)), 130)
    frames = spark.createDataFrame(rows + rows[:20], FRAMES)
    turns = dialogue_turns(legs_of(frames), measure).orderBy("turn_idx").collect()
    assert [tuple(t) for t in turns] == [
        ("call", 0, 0, 5, 92, f"{87 * SIZE} 0.5"), ("call", 1, 1, 5, 42, f"{37 * SIZE} 0.2"),
        ("call", 2, 1, 70, 107, f"{37 * SIZE} 0.2")]


def test_turn_without_text_is_kept_and_frames_without_audio_are_left_out(spark):
    frames = spark.createDataFrame(call({3, 4}, set(), 60, frozenset({4, 10})), FRAMES)
    assert [tuple(t) for t in dialogue_turns(legs_of(frames), nothing).collect()] == [("call", 0, 0, 3, 37, "")]


def test_leg_that_breaks_off_still_ends_its_turn(spark):
    legs = [("call", 0, i, 8000, [0.5] * (SIZE if i < 5 else 10)) for i in range(6)]
    legs += [("call", 1, i, 8000, [0.0] * SIZE) for i in range(50)]
    rows = spark.createDataFrame(legs, "recording_id string, channel int, frame_idx long, sample_rate int, samples array<float>")
    assert [tuple(t) for t in dialogue_turns(rows, measure).collect()] == [("call", 0, 0, 0, 38, f"{38 * SIZE} 0.5")]


def test_no_calls_give_no_turns(spark):
    assert dialogue_turns(legs_of(spark.createDataFrame([], FRAMES)), measure).collect() == []
