"""Endpointing on a live frame stream with a detector that carries state, and with audio that is only appended.

The rule, gaps, timeouts and output rows are those of :mod:`speechframes.streaming.endpointing`. What
differs is what a recording keeps between micro-batches:

* the detector's own state, so that a model which listens to a recording from frame to frame goes on where it
  stopped, also after a restart;
* the open utterance's audio as a list to which each micro-batch appends its new frames, and frames that wait
  behind a gap as a map from which they are taken one by one. What a micro-batch writes therefore depends on
  its own frames, not on how long an utterance has been open.

Detector models are those of :mod:`speechframes.operators.chunk_scores`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from speechframes.functions.audio import DEFAULT_OFF, DEFAULT_ON
from speechframes.streaming.endpointing import (_OUT_COLS, GAP_TIMEOUT_MS, OUTPUT_SCHEMA, STATE_SCHEMA, WATERMARK_DELAY_MS,
                                                _frame_of, _fresh, _Recording)

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Scalars and, of waiting frames, all but their audio.
KEPT = [f for f in STATE_SCHEMA.fields if f.name not in ("pend_samples", "buf_samples", "idle")]
SUMMARY_SCHEMA = T.StructType([*KEPT, T.StructField("timer", T.LongType()), T.StructField("detector", T.BinaryType())])
NAMES = [f.name for f in SUMMARY_SCHEMA.fields]
LISTS = [f.name for f in KEPT if isinstance(f.dataType, T.ArrayType)]


@contextmanager
def state_with_lists(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, the store that has lists and maps."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


class _Listener(_Recording):
    """A recording whose audio lies in the processor's lists, and whose frames are scored as their turn comes."""

    def __init__(self, processor: Detection, rid: str, st: dict) -> None:
        super().__init__(rid, st, processor.on, processor.off, keep_audio=True)
        self.processor, self.model = processor, None

    def step(self, idx: int, capture_us: int, score: float | None, hang: int, samples: bytes | None) -> None:
        if score is not None:
            if samples is None:
                samples = bytes(self.processor.waiting.getValue((idx,))[0])
                self.processor.waiting.removeKey((idx,))
            if self.processor.factory is not None:
                score = self._heard(samples)
        super().step(idx, capture_us, score, hang, samples)
        if not self.processor.keep_audio:
            self.st["buf_samples"].clear()

    def _heard(self, samples: bytes) -> float:
        if self.model is None:
            self.model = self.processor.model()
            self.model.reset()
            if self.st["detector"] is not None:
                self.model.set_state(bytes(self.st["detector"]))
        score = float(self.model(np.frombuffer(samples, np.float32), self.st["sample_rate"]))
        return min(1.0, max(0.0, score))

    def _open_audio(self) -> bytes:
        """What earlier micro-batches kept of the open utterance, and this one's frames."""
        earlier = b"".join(bytes(part[0]) for part in self.processor.audio.get()) if self.st["utt_frames"] else b""
        self.processor.audio.clear()
        return earlier + super()._open_audio()

    def save(self) -> None:
        """Append what is new to the lists."""
        st, processor = self.st, self.processor
        if st["ended"]:
            processor.audio.clear()
            processor.waiting.clear()
            st["detector"] = None
        else:
            if st["buf_samples"]:
                processor.audio.appendValue((b"".join(st["buf_samples"]),))
            for idx, samples in zip(st["pend_idx"], st["pend_samples"], strict=True):
                if samples is not None:
                    processor.waiting.updateValue((idx,), (samples,))
            if self.model is not None:
                st["detector"] = self.model.get_state()


class Detection(StatefulProcessor):
    """One recording's detector, endpointing rule and open utterance."""

    def __init__(self, factory: Callable | None, on: float, off: float, timeout_ms: int, keep_audio: bool) -> None:
        self.factory, self.on, self.off = factory, on, off
        self.timeout_ms, self.keep_audio = timeout_ms, keep_audio
        self._model = None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.summary = handle.getValueState("summary", SUMMARY_SCHEMA)
        self.audio = handle.getListState("audio", "samples binary")
        self.waiting = handle.getMapState("waiting", "frame_idx bigint", "samples binary")

    def model(self):
        """The detector, built once for all recordings that this task meets."""
        if self._model is None:
            self._model = self.factory()
        return self._model

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frames, layout = [], None
        for batch in rows:
            if key[0] is None:
                continue
            for r in batch.itertuples(index=False):
                frames.append(_frame_of(r, True))
                layout = int(r.sample_rate), int(r.channels)
        if key[0] is not None:
            yield from self._advance(key[0], frames, layout, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(key[0], [], None, timerValues.getCurrentWatermarkInMs())

    def _advance(self, rid: str, frames: list[tuple], layout: tuple | None, now: int) -> Iterator[pd.DataFrame]:
        st = _fresh() | {"timer": -1, "detector": None}
        if self.summary.exists():
            st |= dict(zip(NAMES, self.summary.get(), strict=True))
            st |= {name: list(st[name] or []) for name in LISTS}
        elif layout is None:
            return
        st |= {"pend_samples": [None] * len(st["pend_idx"]), "buf_samples": []}
        listener = _Listener(self, rid, st)
        if not st["ended"]:
            if layout:
                st["sample_rate"], st["channels"] = layout
                listener.add(frames)
            listener.advance((now - self.timeout_ms) * 1000 + 999)
            listener.totals()
            listener.save()
        done = st["ended"] and not frames and now - st["last_arrival_us"] // 1000 >= self.timeout_ms
        times = [min(st["pend_arrival_us"], default=0)] if st["pend_idx"] else []
        times += [st["last_arrival_us"]] if st["ended"] and not done else []
        timer = max(min(times) // 1000 + self.timeout_ms, now + 1) if times else -1
        if timer != st["timer"]:
            if st["timer"] > now:
                self.handle.deleteTimer(st["timer"])
            if timer >= 0:
                self.handle.registerTimer(timer)
        if done:
            self.summary.clear()
        else:
            st["timer"] = timer
            self.summary.update(tuple(st[name] for name in NAMES))
        if listener.out:
            yield pd.DataFrame(listener.out, columns=_OUT_COLS)

    def close(self) -> None:
        pass


def stream_detection(rows: DataFrame, factory: Callable | None = None, on: float = DEFAULT_ON,
                     off: float = DEFAULT_OFF, timeout_ms: int = GAP_TIMEOUT_MS, keep_audio: bool = True) -> DataFrame:
    """Apply the rule to a stream of ``stream_input`` rows that hold samples (plus optional clock ticks).

    Frames are scored by the detector that ``factory`` makes, or else by their ``score``. With ``keep_audio``, closed
    utterances come with their samples. Start the stream inside :func:`state_with_lists`.
    """
    if off > on:
        raise ValueError("the off threshold must not exceed the on threshold")
    processor = Detection(factory, float(on), float(off), int(timeout_ms), keep_audio)
    return (rows.withWatermark("arrival_ts", f"{WATERMARK_DELAY_MS} milliseconds")
            .groupBy("recording_id")
            .transformWithStateInPandas(processor, OUTPUT_SCHEMA, "Append", "EventTime"))
