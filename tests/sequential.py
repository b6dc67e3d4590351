"""A plain sequential statement of the endpointing rule, used as the yardstick in tests."""

from __future__ import annotations


def endpoint_sequence(frames, on=0.5, off=0.35, hang=32):
    """frames: iterable of (frame_idx, score) in index order, each index once.

    Returns (events, utterances): events as (frame_idx, kind); utterances as
    (start_frame, end_frame or None).
    """
    events = []
    utterances = []
    open_start = None
    clock = None
    for idx, score in frames:
        is_hot = score >= on
        is_cold = score < off
        if open_start is None:
            if is_hot:
                open_start = idx
                clock = None
                events.append((idx, "start"))
            continue
        if is_hot:
            clock = None
            continue
        if is_cold:
            if clock is None:
                clock = idx
            if idx >= clock + hang:
                events.append((idx, "end"))
                utterances.append((open_start, idx))
                open_start = None
                clock = None
    if open_start is not None:
        utterances.append((open_start, None))
    return events, utterances
