"""Removing passages that repeat across a corpus, by overlapping windows of lines and of sentences.

Every run of three consecutive lines is hashed, and so are, from every
sentence on and up to every sentence, the fewest whole sentences that hold 20
words, for a line can be a whole paragraph of which only a part repeats. A run seen before, in the same
document or in one with a smaller id, is a repeat, unless it overlaps the place where it stood first; what a
document's repeats cover is merged and cut out. Each line or sentence that goes still stands at
an earlier place, so none is lost from the corpus as a whole.

Windows are computed once and meet in the order of their places, so that the first place of each is known when the
later ones come; no group of equal windows is held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframes.llm.text import WORD_SPACES, WORD_SPACES_PATTERN, let

WINDOW_LINES = 3
# Long enough that sentences which merely sound alike stay, short enough to fit into most passages of 50 words.
PASSAGE_WORDS = 20

# Where sentences begin: on a new line, or after a full stop, question or exclamation mark and white space.
SENTENCE_START = r"""(?<=\n)|(?<=[.!?]["')”’»]?\s)"""
SENTENCE_END = r"""\n|[.!?]["')”’»]?\s"""
MARK = "\x01"


RUNS = "array<struct<in_lines:boolean,pos:int,last:int,key:bigint,check:bigint>>"


def sentences_of(text: Column) -> Column:
    """The sentences of a text, white space included: together they are the text.

    Marking where they end and dividing there is much faster than looking back from every character, which is left
    for texts that hold the mark.
    """
    marked = F.split(F.regexp_replace(text, SENTENCE_END, f"$0{MARK}"), MARK)
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, SENTENCE_START)).otherwise(marked)


def _window(in_lines: bool, pos: Column, last: Column, text: Column) -> Column:
    """A window with 128 bits of hashes of its text."""
    return F.struct(F.lit(in_lines).alias("in_lines"), pos.cast("int").alias("pos"), last.cast("int").alias("last"),
                    F.xxhash64(text, F.lit(in_lines)).alias("key"), F.xxhash64(F.lit(in_lines), text).alias("check"))


def line_windows(text: Column, size: int = WINDOW_LINES) -> Column:
    """All runs of ``size`` lines of a text. Runs of blank lines alone, and texts with fewer lines, have none."""

    def runs(lines: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - size), lambda i: F.exists(
            F.slice(lines, i + 1, size), lambda x: F.length(F.btrim(x, F.lit(" \t\r"))) > 0))
        return F.when(F.size(lines) >= size, F.transform(starts, lambda i: _window(
            True, i, i + (size - 1), F.array_join(F.slice(lines, i + 1, size), "\n"))))

    return let(F.split(text, "\n"), runs)


def passage_windows(text: Column, size: int = PASSAGE_WORDS) -> Column:
    """From and up to every sentence of a text, the fewest sentences that hold ``size`` words.

    White space between sentences makes no difference.
    """

    def runs(sentences: Column) -> Column:
        # The index of the sentence that each word belongs to.
        owners = F.flatten(F.transform(sentences, lambda s, i: F.array_repeat(
            i.cast("long"), F.when(s == "", 0).otherwise(F.size(F.split(s, WORD_SPACES_PATTERN))))))
        return let(owners, lambda of: F.when(F.size(of) >= size, F.transform(F.array_distinct(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(of) - size), lambda w: at_border(of, w)),
            lambda w: F.shiftleft(F.get(of, w), 32) + F.get(of, w + (size - 1)))), lambda r: run(sentences, r))))

    def at_border(of: Column, w: Column) -> Column:
        """Whether ``size`` words from w on begin or end with a sentence."""
        return ((w == 0) | (F.get(of, w) != F.get(of, w - 1))
                | (w + size == F.size(of)) | (F.get(of, w + (size - 1)) != F.get(of, w + size)))

    def run(sentences: Column, ends: Column) -> Column:
        pos, last = F.shiftright(ends, 32).cast("int"), ends.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        return _window(False, pos, last, F.array_join(F.slice(sentences, pos + 1, last - pos + 1), "\n"))

    return let(F.transform(sentences_of(text), lambda s: F.btrim(s, F.lit(WORD_SPACES))), runs)


def repeats(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Documents with repeated windows: id, text_hash, and the indexes of ``lines`` and ``sentences`` that they cover.

    ``docs`` has id, text and text_hash, a short hash that tells rows with the same id apart.
    """
    none = F.array().cast(RUNS)
    text = F.col("text")
    both = F.concat(F.coalesce(line_windows(text, size), none), F.coalesce(passage_windows(text), none))
    windows = docs.where(F.col("id").isNotNull()).select("id", "text_hash", F.inline(both))
    places = Window.partitionBy("key", "check").orderBy("id", "text_hash", "pos", "last").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = windows.withColumn("first", F.first(F.struct("id", "text_hash", "last")).over(places))
    same_text = (F.col("id") == F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = seen.where(~same_text | (F.col("pos") > F.col("first.last")))

    def covered(of_lines: bool) -> Column:
        runs = F.collect_set(F.when(F.col("in_lines") == of_lines, F.struct("pos", "last")))
        return F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["pos"], r["last"]))))

    return later.groupBy("id", "text_hash").agg(covered(True).alias("lines"), covered(False).alias("sentences"))


def _without(text: Column, covered: Column) -> Column:
    """A text without the covered sentences. Their line breaks stay, so that lines keep their indexes."""

    def left(sentences: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(sentences) - 1), covered)
        breaks = F.filter(covered, lambda i: F.endswith(F.get(sentences, i), F.lit("\n")))
        parts = F.sort_array(F.concat(
            F.transform(kept, lambda i: F.struct(i.alias("i"), F.get(sentences, i).alias("part"))),
            F.transform(breaks, lambda i: F.struct(i.alias("i"), F.lit("\n").alias("part")))))
        return F.array_join(parts["part"], "")

    return let(sentences_of(text), left)


def _blank(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(WORD_SPACES))) == 0


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = WINDOW_LINES, removed_col: str | None = None) -> DataFrame:
    """Documents with their repeated passages cut out, all rows and all other columns unchanged.

    With ``removed_col``, also the number of lines that lost text in each. A
    copy of an earlier document ends up with an empty text, unless it is
    shorter than every window. A null text stays null, and a row without an
    id stays as it is. Rows with the same id are told apart by their texts; equal ones count as one
    document. An empty table gives an empty result.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.hash(text_col).alias("of_text"))
    known = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = repeats(known, size)
    same = (F.col("doc")[id_col] == F.col("id")) & (F.col("of_text") == F.col("text_hash"))
    packed = packed.join(found.hint("shuffle_hash"), same, "left")
    text = F.col("doc")[text_col]

    def cut(before: Column, after: Column) -> Column:
        """The lines that stay, and how many lost text."""
        kept = F.array_except(F.sequence(F.lit(0), F.size(before) - 1), F.col("lines"))
        whole = F.filter(kept, lambda i: F.get(before, i) == F.get(after, i))
        left = F.filter(kept, lambda i: _blank(F.get(before, i)) | ~_blank(F.get(after, i)))
        return F.struct(F.array_join(F.transform(left, lambda i: F.get(after, i)), "\n").alias("text"),
                        (F.size(before) - F.size(whole)).alias("removed"))

    after = F.when(F.size("sentences") == 0, text).otherwise(_without(text, F.col("sentences")))
    result = F.when(F.col("lines").isNotNull(), let(
        F.split(text, "\n"), lambda b: let(F.split(after, "\n"), lambda a: cut(b, a))))
    unchanged = F.struct(text.alias("text"), F.lit(0).alias("removed"))
    cleaned = packed.select("doc", F.coalesce(result, unchanged).alias("left"))
    out = [F.col("left.text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]
    if removed_col:
        out.append(F.col("left.removed").alias(removed_col))
    return cleaned.select(*out)
