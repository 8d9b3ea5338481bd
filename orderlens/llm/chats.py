"""Preference pairs for training: the turns that both conversations share become one prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _clean(text: Column) -> Column:
    """Text that can't be taken for a turn's start or end."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=im_(start|end)\|>)", "< |")


def _heading(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), _clean(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_clean(turn["text"]), F.lit(TURN_END + "\n"))


def _segments(turns: Column) -> Column:
    """Headings and bodies of turns in order; only what the assistant says is trained on."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_heading(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair_id of ``turns`` (pair_id, preferred, turn, role, text, ...).

    preferred says to which of a pair's two conversations a turn belongs; rows
    where it or pair_id is null are left out, other columns are ignored.
    Returns pair_id, prompt_turns, prompt, chosen and rejected.  prompt is the
    longest run of turns that both conversations begin with and that read the
    same, rendered once.  chosen and rejected are the turns after it as
    segments (text, trained): the loss is masked where trained is false.

    Turns are ordered by number, then role and text; null texts count as
    empty, and a repeated row is a turn of its own.  If a conversation is missing or is the other one's beginning, it
    has no segments.  Turn marks inside texts are broken up.
    """
    turn = F.struct("turn", "role", "text")
    both = turns.where("pair_id is not null").groupBy("pair_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("preferred"), turn))).alias("good"),
        F.array_sort(F.collect_list(F.when(~F.col("preferred"), turn))).alias("bad"))
    same = F.zip_with("good", "bad", lambda a, b: a.isNotNull() & b.isNotNull() & (_heading(a) == _heading(b)) & (_body(a) == _body(b)))
    first_difference = F.array_position(same, F.lit(False))
    shared = both.withColumn("prompt_turns", F.when(first_difference > 0, first_difference - 1).otherwise(F.least(F.size("good"), F.size("bad"))).cast("int"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
    return shared.select(
        "pair_id", "prompt_turns",
        F.array_join(F.transform(F.slice("good", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_heading(t), _body(t))), "").alias("prompt"),
        _segments(rest("good")).alias("chosen"), _segments(rest("bad")).alias("rejected"))
