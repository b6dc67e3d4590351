"""Transcribing WAV files while recorders still write them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.functions.audio import frame_size
from speechframes.operators.transcribe import DEFAULT_MODEL, RecogniserFactory, transcribe
from speechframes.plans.long_files import KEY, with_segments
from speechframes.sources.wav_ranges import IDLE_SECONDS, follow_wav_frames
from speechframes.streaming.detection import state_with_lists, stream_detection
from speechframes.streaming.endpointing import OUTPUT_SCHEMA, stream_input
from speechframes.streaming.jobs import SEGMENT_SCHEMA, batch_folder_writer, read_batches, run_to_end


def transcribe_growing_files(spark: SparkSession, path: str, work: str, factory: RecogniserFactory,
                             model_name: str = DEFAULT_MODEL, detector: Callable | None = None,
                             idle_seconds: float = IDLE_SECONDS) -> DataFrame:
    """Transcribe what recorders have written to the WAV files of a folder since the last call with this ``work``.

    An utterance goes to the recogniser in the micro-batch that closes it. ``work`` holds the checkpoint and, for each
    micro-batch, the utterances with their audio (``out``) and their segments (``segments``). A micro-batch that runs again after a
    crash replaces its own folders. A file that hasn't grown for ``idle_seconds`` is finished.

    Returns every utterance so far: recording_id (the file's path), utterance_idx, start_frame, end_frame and
    segments; an open one has no end_frame and no segments.
    """
    now = F.current_timestamp()
    frames = follow_wav_frames(spark, path, idle_seconds).withColumns({"arrival_ts": now, "capture_ts": now})
    found = stream_detection(stream_input(frames, keep_audio=True), detector)
    keep = batch_folder_writer(f"{work}/out", lambda df: df.where("record in ('event', 'utterance')"))

    def write(df: DataFrame, batch_id: int) -> None:
        keep(df, batch_id)
        closed = (spark.read.schema(OUTPUT_SCHEMA).parquet(f"{work}/out/batch={batch_id:012d}")
                  .where("record = 'utterance'")
                  .withColumn("start_sample", F.col("start_frame") * frame_size("sample_rate")))
        transcribe(closed, factory, model_name).write.mode("overwrite").parquet(
            f"{work}/segments/batch={batch_id:012d}")

    with state_with_lists(spark):
        run_to_end(found, f"{work}/checkpoint", write)
    rows = read_batches(spark, f"{work}/out", OUTPUT_SCHEMA).drop("samples").where("record = 'event'")
    utterances = rows.groupBy(KEY).agg(F.min(F.when(F.col("kind") == "start", F.col("frame_idx"))).alias("start_frame"),
                                       F.min(F.when(F.col("kind") == "end", F.col("frame_idx"))).alias("end_frame"))
    return with_segments(utterances, read_batches(spark, f"{work}/segments", SEGMENT_SCHEMA))
