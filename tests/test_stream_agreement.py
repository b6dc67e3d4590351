"""The live comparison with an outside detector equals the batch report, over micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest

from audio_tables import table_dir, write_in_parts
from compare import assert_same_rows, rows_of
from speechframes.plans.detector import detector_agreement
from speechframes.streaming.agreement import agreement_counts, run_agreement_stream


def counts_of(starts):
    """Counts per recording from the released starts: ours, theirs, and how many of each matched."""
    out = {}
    for r in starts:
        c = out.setdefault(r.recording_id, [0, 0, 0, 0])
        c[r.side == "theirs"] += 1
        c[2 + (r.side == "theirs")] += r.matched
    return [(k, *v) for k, v in out.items()]


@pytest.mark.parametrize("frames_first", [3, 1])
def test_counts_equal_batch_report_after_a_restart(spark, frames_first):
    """Either side may run ahead before the restart."""
    folder = table_dir("odd")
    base = tempfile.mkdtemp(prefix="sf-agree-")
    write_in_parts(spark.read.parquet(f"{folder}/pcm_frames.parquet"), ["arrival_ts", "recording_id", "frame_idx"], 4,
                   f"{base}/staged/frames")
    write_in_parts(spark.read.parquet(f"{folder}/detector_events.parquet"), ["emitted_ts", "event_id"], 4,
                   f"{base}/staged/events")

    def land(table, parts):
        os.makedirs(f"{base}/{table}", exist_ok=True)
        for p in parts:
            os.rename(f"{base}/staged/{table}/part-{p:03d}", f"{base}/{table}/part-{p:03d}")

    def run(**options):
        return run_agreement_stream(spark, f"{base}/frames/*", f"{base}/events/*", f"{base}/work", max_files=2,
                                    **options)

    land("frames", range(frames_first))
    land("events", range(4 - frames_first))
    early = {tuple(r) for r in run(finish=False).collect()}
    land("frames", range(frames_first, 4))
    land("events", range(4 - frames_first, 4))
    starts = run().collect()
    expected = rows_of(detector_agreement(spark, folder))
    assert expected
    assert len({(r.recording_id, r.side, r.frame_idx) for r in starts}) == len(starts)
    assert early <= {tuple(r) for r in starts}
    assert_same_rows(counts_of(starts), expected, key_len=1)
    assert_same_rows(rows_of(agreement_counts(spark, f"{base}/work")), expected, key_len=1)
