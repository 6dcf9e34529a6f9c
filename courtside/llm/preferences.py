"""Training rows for preference tuning: one prompt, two masked completions.

A preferred and a rejected conversation often share their first turns. The
longest common run of turns is rendered once as the prompt; what follows in each
conversation becomes its completion, with the places of the assistant's own words,
so that a trainer computes its loss on these alone. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"
END = f"{OPEN}end{CLOSE}\n"
TURNS = "array<struct<role:string,text:string>>"


def _plain(text: Column) -> Column:
    """``text`` with a space in anything that reads like the markup of a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _plain(turn["role"]), F.lit(f"{CLOSE}\n"))


def render(turns: Column) -> Column:
    """The turns as one text: role line, words, end mark."""
    return F.array_join(F.transform(turns, lambda x: F.concat(_head(x), _plain(x["text"]), F.lit(END))), "")


def assistant_spans(turns: Column) -> Column:
    """Where the assistant's words stand in ``render(turns)``: structs of start and end, in characters.

    The end mark belongs to the words, as the model has to learn when to stop.
    """
    start = F.struct(F.lit(0).cast("int").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_plain(turn["text"])) + len(END) - 1
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def conversation_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns): each conversation of a table (key, turn, role, text) as one ordered array; repeated rows count once."""
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy(key).agg(F.transform(ordered, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """(pair_id, n_common, prompt, chosen, chosen_spans, rejected, rejected_spans) for every row of ``pairs``.

    ``pairs`` holds (pair_id, chosen, rejected), the latter two as ordered arrays of
    (role, text). Turns are common if role and text agree, nulls included. Null
    conversations count as empty, a null role or text as an empty one. If one
    conversation continues the other, the shorter has an empty completion; equal
    ones both do. Rows are handled one by one. Other columns are ignored.
    """
    none = F.array().cast(TURNS)
    rows = pairs.select("pair_id", *(F.coalesce(F.col(c).cast(TURNS), none).alias(c) for c in ("chosen", "rejected")))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b) & a.isNotNull() & b.isNotNull())
    first = F.array_position(same, False)
    common = F.when(first > 0, first - 1).otherwise(F.least(F.size("chosen"), F.size("rejected"))).cast("int")
    rows = rows.withColumn("n_common", common)
    tail = {c: F.slice(c, F.col("n_common") + 1, F.greatest(F.size(c), F.lit(1))) for c in ("chosen", "rejected")}
    return rows.select(
        "pair_id", "n_common", render(F.slice("chosen", F.lit(1), F.col("n_common"))).alias("prompt"),
        render(tail["chosen"]).alias("chosen"), assistant_spans(tail["chosen"]).alias("chosen_spans"),
        render(tail["rejected"]).alias("rejected"), assistant_spans(tail["rejected"]).alias("rejected_spans"))
