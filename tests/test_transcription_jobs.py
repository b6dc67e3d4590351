"""File jobs over audio at several rates, and segment delivery when tasks fail."""

from __future__ import annotations

import os
import sys
import tempfile

import numpy as np
import pyspark.cloudpickle as cloudpickle
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from speechframes.operators.transcribe import transcribe
from speechframes.sinks.outputs import deliver_once, deliver_rows, deliveries_in_doubt, upsert_by_recording

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import this module

RATES = [8000, 16000, 22050, 44100, 48000]
SEGMENTS = "recording_id string, utterance_idx bigint, segment_idx int, text string"


def spoken(rate: int) -> bytes:
    """A second of silence, a second of tone and two of silence, after the rate; made up for the test."""
    t = np.arange(4 * rate) / rate
    tone = np.where((t >= 1) & (t < 2), 0.5 * np.sin(2 * np.pi * 440 * t), 0.0)
    return np.int32(rate).tobytes() + (tone * 32767).astype("<i2").tobytes()


def decode(content: bytes):
    rate = int(np.frombuffer(content[:4], np.int32)[0])
    if rate not in RATES:
        raise ValueError("no audio")
    return np.frombuffer(content[4:], "<i2"), rate, 1


def whole_utterance(model_name: str):
    return lambda samples, rate: [(0, len(samples) * 1000 // rate, f"{model_name} at {rate}")]


def test_no_key_is_delivered_twice_when_a_task_dies(spark):
    base = tempfile.mkdtemp(prefix="sf-deliver-")
    rows = [("r", u, 0, f"text {u}") for u in range(20)]
    seg = spark.createDataFrame(rows + rows[:5], SEGMENTS)

    def record(row: dict) -> None:
        with open(f"{base}/calls-{os.getpid()}", "a", encoding="utf-8") as out:
            out.write(f"{row['utterance_idx']}\n")
        if row["utterance_idx"] == 7 and not os.path.exists(f"{base}/mended"):
            raise RuntimeError("the receiver went away during the call")

    with pytest.raises(Exception, match="went away"):
        deliver_once(seg, record, f"file:{base}/ledger")
    open(f"{base}/mended", "w").close()
    deliver_once(seg, record, f"file:{base}/ledger")
    calls = [int(line) for name in os.listdir(base) if name.startswith("calls-") for line in open(f"{base}/{name}")]
    assert sorted(calls) == list(range(20))
    assert [r.utterance_idx for r in deliveries_in_doubt(spark, f"file:{base}/ledger").collect()] == [7]


def test_ledger_has_a_file_for_each_group_of_calls_and_knows_null_keys(spark):
    base = tempfile.mkdtemp(prefix="sf-deliver-")
    seg = spark.range(3000).selectExpr("if(id % 2 = 0, null, 'r') as recording_id", "id as utterance_idx",
                                       "0 as segment_idx", "'said' as text")

    def record(row: dict) -> None:
        with open(f"{base}/calls-{os.getpid()}", "a", encoding="utf-8") as out:
            out.write(f"{row['utterance_idx']}\n")

    for _ in range(2):
        deliver_once(seg, record, f"file:{base}/ledger")
    calls = [int(line) for name in os.listdir(base) if name.startswith("calls-") for line in open(f"{base}/{name}")]
    assert sorted(calls) == list(range(3000))
    notes = [name for _, _, names in os.walk(f"{base}/ledger") for name in names if name.endswith(".json")]
    assert len(notes) <= 2 * 4 * 2  # four tasks with up to two groups each
    assert deliveries_in_doubt(spark, f"file:{base}/ledger").count() == 0


def test_second_attempt_skips_what_a_lost_executor_claimed(spark):
    ledger = tempfile.mkdtemp(prefix="sf-ledger-")
    rows = [Row(recording_id="r", utterance_idx=u, segment_idx=0) for u in range(10)]
    key, calls = ["recording_id", "utterance_idx", "segment_idx"], []

    def record(row: dict) -> None:
        calls.append(row["utterance_idx"])
        if calls == [0, 1, 2, 3, 4]:
            raise RuntimeError("the executor is lost")

    with pytest.raises(RuntimeError, match="is lost"):
        deliver_rows(rows, record, ledger, "run/0", key, 4)
    # a lost executor leaves no note of what became of the group it was at
    settled = {name: os.path.getmtime(f"{ledger}/settled/run/0/{name}") for name in os.listdir(f"{ledger}/settled/run/0")}
    os.unlink(f"{ledger}/settled/run/0/{max(settled, key=settled.get)}")
    deliver_rows(rows[::-1], record, ledger, "run/0", key, 4)
    assert calls == [0, 1, 2, 3, 4, 9, 8]
    assert sorted(r.utterance_idx for r in deliveries_in_doubt(spark, ledger).collect()) == [4, 5, 6, 7]


def test_recording_without_segments_any_more_loses_its_old_ones(spark):
    old = spark.createDataFrame([("a", 0, 0, "old"), ("b", 0, 0, "old"), ("c", 0, 0, "old")], SEGMENTS)
    new = spark.createDataFrame([("a", 0, 0, "new")], SEGMENTS)
    covered = spark.createDataFrame([("a",), ("b",)], "recording_id string")
    merged = upsert_by_recording(old, new, covered).collect()
    assert sorted((r.recording_id, r.text) for r in merged) == [("a", "new"), ("c", "old")]


def memory_told(model_name: str):
    """A recogniser that says how much memory its process holds, in MB."""
    def recognise(samples, rate):
        with open("/proc/self/statm") as f:
            held = int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
        return [(0, len(samples) * 1000 // rate, f"{held} {float(samples[-1])}")]
    return recognise


def test_long_utterances_reach_the_recogniser_one_at_a_time(spark):
    n = 1_500_000
    audio = F.concat(F.array_repeat(F.lit(0.25).cast("float"), n), F.array(F.col("id").cast("float")))
    utterances = spark.range(0, 60, 1, 1).select(
        F.lit("r").alias("recording_id"), F.col("id").alias("utterance_idx"), F.lit(0).alias("start_sample"),
        F.lit(16000).alias("sample_rate"), F.lit(1).alias("channels"), audio.alias("samples"))
    rows = transcribe(utterances, memory_told).collect()
    assert [(r.utterance_idx, r.end_ms, float(r.text.split()[1])) for r in rows] == [
        (i, (n + 1) // 16, float(i)) for i in range(60)]
    assert max(int(r.text.split()[0]) for r in rows) < 320  # all of them together are 360 MB of samples
