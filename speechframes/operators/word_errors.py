"""Word error rate of recognised text against a human transcript."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from speechframes.session import written_once

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_edits(said: Sequence, heard: Sequence) -> int:
    """The fewest words to insert, delete or replace to turn ``heard`` into ``said``.

    Distances along ``said`` differ by one at most from each word to the next,
    so two whole numbers hold a row of them: a bit for each word where the
    distance rises, and one where it falls (Myers, "A Fast Bit-Vector
    Algorithm for Approximate String Matching", 1999). A word heard takes a few
    operations on them, however many words were said.
    """
    if not len(said):
        return len(heard)
    places: dict = {}
    for n, word in enumerate(said):
        places.setdefault(word, []).append(n)
    bits = {word: _with_bits(at) for word, at in places.items()}
    every, last, edits = (1 << len(said)) - 1, 1 << (len(said) - 1), len(said)
    rises, falls = every, 0
    for word in heard:
        same = bits.get(word, 0)
        level = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        more, fewer = falls | (every & ~(across | rises)), rises & across
        edits += bool(more & last) - bool(fewer & last)
        more, fewer = more << 1 | 1, fewer << 1
        rises, falls = (fewer | ~(level | more)) & every, more & level & every
    return edits


def _with_bits(places: Sequence[int]) -> int:
    """The whole number with these bits, given in rising order."""
    flags = np.zeros(places[-1] + 1, bool)
    flags[places] = True
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


@pandas_udf(T.LongType())
def _edits(said: pd.Series, heard: pd.Series) -> pd.Series:
    def plain(words):
        return [unicodedata.normalize("NFC", w.lower()) for w in words]
    return pd.Series([word_edits(plain(s), plain(h)) for s, h in zip(said, heard)], dtype="int64")


def words(text: str):
    """Runs of letters, marks and digits; none for a null text."""
    return F.coalesce(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_error_rates(transcripts: DataFrame, key: str) -> DataFrame:
    """Per row of (``key``, said, heard): words said, edits and wer; and the sums in a row without key.

    Case, punctuation, white space and the composition of accents don't count.
    wer is null where nothing was said. Texts are compared whole, each by one
    task, in memory that grows with the longer text.
    """
    per_text = written_once(transcripts.select(key, F.size(words("said")).cast("long").alias("words"),
                                               _edits(words("said"), words("heard")).alias("edits")), "word-errors")
    total = per_text.agg(F.coalesce(F.sum("words"), F.lit(0)).alias("words"),
                         F.coalesce(F.sum("edits"), F.lit(0)).alias("edits"))
    rows = per_text.unionByName(total, allowMissingColumns=True)
    return rows.withColumn("wer", F.when(F.col("words") > 0, F.col("edits") / F.col("words")))
