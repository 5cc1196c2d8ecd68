"""Preference pairs for training: one shared prompt and two completions with loss masks.

The turns that a chosen and a rejected conversation have in common at their start are rendered
once, as the prompt. What follows is rendered for each side, with the spans that a model is to
learn from: the assistant's words and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text", name: str = "turns") -> DataFrame:
    """``(conv_id, turns)``: each conversation as an array of ``(role, text)`` in turn order.

    A repeated row counts once; several texts for one turn follow each other in the order of
    role and text. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    one = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return (turns.filter(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv_id"))
            .agg(F.array_sort(F.collect_set(one)).alias("sorted"))
            .select("conv_id", F.transform("sorted", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(name)))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """The number of turns that both conversations start with."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differing = F.filter(places, lambda i: ~F.get(chosen, i).eqNullSafe(F.get(rejected, i)))
    return F.coalesce(F.get(differing, F.lit(0)), shorter)


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("")), F.lit("|>\n"))


def _content(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit("<|end|>"))


def render(turns: Column) -> Column:
    """Turns as text: each opens with its role and closes with an end mark and a line break."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _content(t), F.lit("\n"))), "")


def learned_spans(turns: Column) -> Column:
    """``(start, end)`` character offsets, in the rendered text, of what the assistant says."""
    spans = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, turn: Column) -> Column:
        start = state.at + F.length(_opening(turn))
        end = start + F.length(_content(turn))
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(turn.role.eqNullSafe(ASSISTANT), F.concat(state.spans, own)).otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), spans.alias("spans")), add, lambda state: state.spans)


def format_preferences(pairs: DataFrame, pair_id: str = "conv_id", chosen: str = "chosen",
                       rejected: str = "rejected") -> DataFrame:
    """Render preference pairs; ``chosen`` and ``rejected`` are arrays of ``(role, text)`` turns.

    Returns the id, ``prompt_turns`` (how many turns are shared), ``prompt``, and for each side
    its completion and learned spans. Where one side is the start of the other, or both are the
    same, a completion is empty. A null side counts as a conversation without turns. Repeated
    pairs are rendered each; other columns are not read.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select(F.col(pair_id).alias(pair_id), F.coalesce(F.col(chosen), none).alias("c"),
                         F.coalesce(F.col(rejected), none).alias("r"))
    rest = sides.withColumn("n", common_turns(F.col("c"), F.col("r"))).select(
        pair_id, "n", F.slice("c", F.lit(1), F.col("n")).alias("p"),
        F.slice("c", F.col("n") + 1, F.size("c")).alias("c"), F.slice("r", F.col("n") + 1, F.size("r")).alias("r"))
    return rest.select(pair_id, F.col("n").alias("prompt_turns"), render(F.col("p")).alias("prompt"),
                       render(F.col("c")).alias("chosen"), learned_spans(F.col("c")).alias("chosen_spans"),
                       render(F.col("r")).alias("rejected"), learned_spans(F.col("r")).alias("rejected_spans"))
