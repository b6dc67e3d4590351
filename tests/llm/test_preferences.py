"""Preference formatting on conversations made up for the test."""

from __future__ import annotations

from speechframes.llm.preferences import conversations_of, format_preferences

SCHEMA = ("conv_id long, chosen array<struct<role:string,text:string>>, "
          "rejected array<struct<role:string,text:string>>, n int, prompt string")


def test_common_turns_are_rendered_once(spark):
    # Invented chat turns.
    u, a, b = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "No")
    rows = [(1, [u, a], [u, b], 0, ""), (2, [u, a], [u, a], 0, ""), (3, [u, a, u, b], [u, a, u], 0, ""),
            (4, None, [u], 0, ""), (5, [a], [b], 0, ""), (6, [], [], 0, "")]
    got = {r.conv_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].prompt, got[1].chosen, got[1].rejected) == (
        "<|user|>\nHi\n", "<|assistant|>\nHello\n", "<|assistant|>\nNo\n")
    assert [got[1].chosen[s:e] for s, e in got[1].chosen_learned] == ["Hello\n"]
    assert got[2].prompt_turns == 2 and got[2].chosen == got[2].rejected == ""
    assert got[3].prompt_turns == 3 and got[3].rejected == "" and got[3].chosen.endswith("No\n")
    assert got[4].prompt == got[4].chosen == "" and got[4].rejected_learned == []
    assert got[5].prompt_turns == 0 and got[6].prompt == ""
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_come_in_order_without_copies(spark):
    # Invented chat turns, one row twice and one without text.
    rows = [(7, 1, "assistant", "b"), (7, 0, "user", "a"), (7, 0, "user", "a"), (7, 2, "user", None), (None, 0, "user", "x")]
    got = conversations_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [
        (7, [("user", "a"), ("assistant", "b"), ("user", "")])]
