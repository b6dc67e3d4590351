"""Text expressions shared by the operators: ASCII lower case, words and word shingles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframes.session import scratch_path

SHINGLE_WORDS = 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Space, tab, line feed, vertical tab, form feed, carriage return: what separates words.
WORD_SPACES = " \t\n\x0b\x0c\r"
WORD_SPACES_PATTERN = "[ \\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it.

    A lambda function names an expression by writing it out, so it would be
    computed anew for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is.

    A text of ASCII characters alone takes the much faster general function,
    which does the same there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text as an array, separated by ASCII white space; empty for null or blank texts."""
    bare = F.btrim(text, F.lit(WORD_SPACES))
    none = F.array().cast("array<string>")
    return F.when(F.length(bare) > 0, F.split(bare, WORD_SPACES_PATTERN)).otherwise(none)


def shingle_hashes(word_array: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one has none."""

    def of(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - size),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        short = F.array(F.xxhash64(F.concat_ws(" ", w)))
        return F.when(F.size(w) >= size, runs).when(F.size(w) > 0, short).otherwise(F.array().cast("array<bigint>"))

    return let(word_array, of)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back, so that it is computed once
    and lost executors cost no earlier work."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
