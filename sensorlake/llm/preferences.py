"""Format pairs of conversations for preference training.

A chosen and a rejected conversation often share their first turns. The longest
common run of turns is rendered once as the prompt; what follows in each is
its completion, with the spans of the assistant's words that training may learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "array<struct<role: string, text: string>>"
LEARNT_ROLE = "assistant"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def rendered(turn: Column) -> Column:
    """A turn as text: its role, its words and an end mark."""
    return F.concat(_opening(turn), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, rendered), "")


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many first turns are the same in both; a null role or text equals only another null."""
    pairs = F.arrays_zip(chosen.alias("a"), rejected.alias("b"))
    same = F.transform(pairs, lambda p: p["a"].isNotNull() & p["a"].eqNullSafe(p["b"]))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def learnt_spans(turns: Column) -> Column:
    """`array<struct<first, last>>`: where the assistant's words and end marks stand in the rendered turns, `last` exclusive."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first: int, last: int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        end = done["at"] + F.length(rendered(turn))
        span = F.struct((done["at"] + F.length(_opening(turn))).alias("first"), (end - 1).alias("last"))
        spans = F.when(turn["role"].eqNullSafe(LEARNT_ROLE), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """`id, common_turns, prompt, chosen, chosen_mask, rejected, rejected_mask` for each pair.

    `pairs` has `id, chosen, rejected`, the latter two being arrays of turns
    (`role, text`). A missing conversation counts as one without turns. When one
    is the beginning of the other, or both are the same, a completion is
    empty. Masks list the spans of a completion to learn from, in characters.
    Repeated rows stay; other columns are not read.
    """
    none = F.array().cast(TURN)
    turns = pairs.select(
        F.col(id_col), F.coalesce(F.col("chosen").cast(TURN), none).alias("chosen"), F.coalesce(F.col("rejected").cast(TURN), none).alias("rejected")
    ).withColumn("common", common_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda c: F.slice(c, F.col("common") + 1, F.size(c) + 1)
    return turns.select(
        id_col, F.col("common").alias("common_turns"), _render(F.slice("chosen", F.lit(1), F.col("common"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), learnt_spans(rest("chosen")).alias("chosen_mask"),
        _render(rest("rejected")).alias("rejected"), learnt_spans(rest("rejected")).alias("rejected_mask"),
    )
