"""Formatting preference data: a shared prompt with a chosen and a rejected completion.

The turns on which both conversations agree from the start are the prompt,
rendered once. What follows in each is its completion, with the character
spans of the assistant's words, the only ones to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN, ROLE_CLOSE, TURN_CLOSE = "<|", "|>\n", "\n"
ASSISTANT = "assistant"


def conversations_of(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text") -> DataFrame:
    """Turn rows gathered into one row per conversation: the id and ``turns``, an array of (role, text) in order.

    Exact copies of a row count once. Null roles and texts become empty.
    Rows without a conversation id are left out.
    """
    one = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                   F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conversation"))
            .agg(F.array_sort(F.collect_set(one)).alias("rows"))
            .select(F.col("conversation").alias(id_col),
                    F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("turns")))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns at the start that are equal in both conversations."""
    shortest = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(F.slice(chosen, 1, shortest), F.slice(rejected, 1, shortest),
                      lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    first_difference = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first_difference > 0, first_difference - 1).otherwise(shortest)


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_OPEN), turn["role"], F.lit(ROLE_CLOSE))


def rendered(turns: Column) -> Column:
    """Turns as one text in the chat template."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_CLOSE))), "")


def learned_spans(turns: Column) -> Column:
    """Character spans (start, end) of the assistant's words and turn ends in the rendered turns."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(_head(t))
        end = start + F.length(t["text"]) + len(TURN_CLOSE)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(t["role"] == ASSISTANT, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected") -> DataFrame:
    """Prompt and masked completions of pairs of conversations (arrays of (role, text)).

    Returns one row per pair: the id, ``prompt_turns``, ``prompt``,
    ``chosen`` and ``rejected`` (the rendered rest of each), and
    ``chosen_learned`` and ``rejected_learned`` (spans to learn from). Where
    both conversations are equal, everything is prompt and both completions
    are empty. A null conversation counts as one without turns. Repeated
    pairs are each formatted.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    both = pairs.select(F.col(id_col).alias("id"), F.coalesce(F.col(chosen_col), none).alias("c"),
                        F.coalesce(F.col(rejected_col), none).alias("r"))
    split = both.withColumn("n", common_turns(F.col("c"), F.col("r")))
    rest = {side: F.slice(side, F.col("n") + 1, F.size(side)) for side in ("c", "r")}
    parts = split.select("id", "n", F.slice("c", 1, F.col("n")).alias("p"), rest["c"].alias("c"), rest["r"].alias("r"))
    return parts.select(F.col("id").alias(id_col), F.col("n").alias("prompt_turns"), rendered(F.col("p")).alias("prompt"),
                        rendered(F.col("c")).alias("chosen"), rendered(F.col("r")).alias("rejected"),
                        learned_spans(F.col("c")).alias("chosen_learned"),
                        learned_spans(F.col("r")).alias("rejected_learned"))
