"""Preference pairs as one prompt and two completions, by DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``turns``, an array of (role, text) in order of ``turn``.

    Repeated rows count once; rows with a null conv_id or turn are left out. Null roles and texts are
    empty.
    """
    part = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", part("role"), part("text")).distinct()
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("")), F.lit("|>\n"), F.coalesce(turn.text, F.lit("")), F.lit("<|end|>\n"))


def _completion(turns: Column) -> Column:
    """The rendered turns and the spans to learn from: what the assistant writes, with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        stop = done.at + F.length(_rendered(turn))
        head = done.at + F.length(F.coalesce(turn.role, F.lit(""))) + 5
        span = F.array(F.struct(head.alias("start"), (stop - 1).alias("stop")))
        spans = F.when(turn.role == "assistant", F.concat(done.spans, span)).otherwise(done.spans)
        return F.struct(stop.alias("at"), spans.alias("spans"))

    text = F.array_join(F.transform(turns, _rendered), "")
    return F.struct(text.alias("text"), F.aggregate(turns, start, add, lambda done: done.spans).alias("learn"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Renders pairs of conversations that share their first turns.

    ``pairs`` has pair_id, chosen and rejected, both arrays of (role, text). The longest common prefix of
    turns is rendered once, as ``prompt``; ``chosen`` and ``rejected`` are what follows in either, as
    (text, learn), where ``learn`` lists the character spans (from 0, stop excluded) that count in
    training. Returns pair_id, n_shared, prompt, chosen, rejected. A null array is a conversation without
    turns; equal conversations leave two empty completions. Rows are formatted one by one, so repeats
    and null ids are kept; other columns are ignored.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select("pair_id", F.coalesce("chosen", none).alias("chosen"), F.coalesce("rejected", none).alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text), F.lit(False)))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    first_difference = F.array_position(same, False)
    shared = F.when(first_difference > 0, F.least(first_difference - 1, shorter)).otherwise(shorter).cast("int")
    rows = rows.withColumn("n_shared", shared)
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.size(c))
    return rows.select(
        "pair_id", "n_shared",
        F.array_join(F.transform(F.slice("chosen", 1, F.col("n_shared")), _rendered), "").alias("prompt"),
        _completion(rest("chosen")).alias("chosen"), _completion(rest("rejected")).alias("rejected"),
    )
