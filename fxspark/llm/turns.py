"""Putting the rows of a table of conversations in order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.runtime import freeing_shuffles
from fxspark.operators.skew import rank_within_groups


def number_turns(turns: DataFrame, **derived: Column) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text``, with turns renumbered from 1. Runs jobs.

    Every row is a turn, also a repeated one. Null turns come first, rows that share a turn are
    ordered by role and text, and null roles and texts become empty. Rows without a ``conv_id`` are
    left out, and other columns are ignored. A long conversation is sorted in slices, by many tasks.

    Columns `derived` from role and text are stored with the sorted rows, so that queries on them
    needn't move the texts again.
    """
    filled = (
        F.expr(f"coalesce(string({name}), '') AS {name}") for name in ("role", "text")
    )
    known = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *filled
    )
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    with freeing_shuffles(turns.sparkSession):
        ranked = rank_within_groups(known.withColumns(derived), "conv_id", order)
    return ranked.select(
        "conv_id", F.col("place").alias("turn"), "role", "text", *derived
    )
