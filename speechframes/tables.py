"""Locating the input tables.

Every job takes the folder that holds its tables as an argument; a table is
``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIO_FILES = "audio_files"
PCM_FRAMES = "pcm_frames"
PCM_BLOCKS = "pcm_blocks"
DETECTOR_EVENTS = "detector_events"
UPLOAD_BLOCKS = "upload_blocks"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PCM_FRAMES)


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PCM_BLOCKS)


def read_detector_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DETECTOR_EVENTS)


def read_audio_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUDIO_FILES)
