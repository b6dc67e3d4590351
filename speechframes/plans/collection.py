"""Keep the transcripts of a changing file collection up to date without recognising the same audio twice.

A run leaves three tables in its output folder: ``segments``, ``files`` (each
file with a hash of its bytes and the model that heard it) and ``actions``
(what the run did about each file). The next run starts from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframes.functions.audio import MAP_MIN_SILENCE_MS
from speechframes.operators.transcribe import DEFAULT_MODEL, RecogniserFactory
from speechframes.plans.transcription import SEGMENT_COLUMNS, segments
from speechframes.session import written_once
from speechframes.sources.wav import readable_wavs, wav_frames

REC = "recording_id"
FILE_LIST_SCHEMA = f"{REC} string, content string, model string"


def listed_files(files: DataFrame, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """The list of readable WAV files: path, hash of the bytes, and model name."""
    return readable_wavs(files).select(F.col("path").alias(REC), F.sha2("content", 256).alias("content"),
                                       F.lit(model_name).alias("model"))


def planned_actions(present: DataFrame, earlier: DataFrame, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """What to do about each file that is in either list, and whose segments it gets.

    * ``removed``: it is gone, and so are its segments;
    * ``kept``: this model has heard it under this path;
    * ``reused``: its bytes were heard under another path, ``source``, in the
      earlier run or, if ``source_is_new``, in this one;
    * ``transcribed``: the first path in order of those with new bytes.
    """
    heard = earlier.where(F.col("model") == model_name).select(REC, "content").distinct()
    by_content = heard.groupBy("content").agg(F.min(REC).alias("heard_as"))
    known = (present.select(REC, "content")
             .join(heard.withColumn("same", F.lit(True)), [REC, "content"], "left")
             .join(by_content, "content", "left"))
    first = (present.join(by_content, "content", "left_anti")
             .groupBy("content").agg(F.min(REC).alias("first_path")))
    action = (F.when(F.col("same"), "kept").when(F.col("heard_as").isNotNull(), "reused")
              .when(F.col(REC) == F.col("first_path"), "transcribed").otherwise("reused"))
    source = F.when(F.col("same"), F.col(REC)).otherwise(F.coalesce("heard_as", "first_path"))
    planned = known.join(first, "content", "left").select(
        REC, action.alias("action"), source.alias("source"), F.col("heard_as").isNull().alias("source_is_new"))
    removed = earlier.join(present, REC, "left_anti").select(REC).distinct().select(
        REC, F.lit("removed").alias("action"), F.lit(None).cast("string").alias("source"),
        F.lit(False).alias("source_is_new"))
    return planned.unionByName(removed)


def update_transcripts(files: DataFrame, output: str, factory: RecogniserFactory, model_name: str = DEFAULT_MODEL,
                       previous: str | None = None, detector: Callable | None = None) -> DataFrame:
    """Write the transcripts of ``files`` to ``output``, which must be new, and return the action for each file.

    ``previous`` is the output folder of the run before. Its segments are
    copied for audio that this model has heard; only the rest is decoded and
    recognised. Segments are text, small next to the audio, so each run
    writes them whole, and a run that is cut off leaves the one before it
    untouched. The list of files is written last: a folder without it is
    incomplete.
    """
    spark = files.sparkSession
    present = written_once(listed_files(files, model_name), "present-files")
    earlier = (spark.createDataFrame([], FILE_LIST_SCHEMA) if previous is None
               else spark.read.schema(FILE_LIST_SCHEMA).parquet(f"{previous}/files"))
    planned_actions(present, earlier, model_name).write.parquet(f"{output}/actions")
    actions = spark.read.parquet(f"{output}/actions")

    unheard = actions.where("action = 'transcribed'").select(F.col(REC).alias("path"))
    frames = written_once(wav_frames(files.join(unheard, "path", "left_semi")), "unheard-frames")
    said = segments(frames, factory, model_name, MAP_MIN_SILENCE_MS, detector)

    def shared(rows: DataFrame, is_new: bool) -> DataFrame:
        takers = actions.where(F.col("source_is_new") == is_new).select(REC, "source")
        return rows.withColumnRenamed(REC, "source").join(takers, "source").select(*SEGMENT_COLUMNS)

    transcripts = shared(said, True)
    if previous is not None:
        transcripts = transcripts.unionByName(shared(spark.read.parquet(f"{previous}/segments"), False))
    transcripts.write.parquet(f"{output}/segments")
    present.write.parquet(f"{output}/files")
    return actions.select(REC, "action")
