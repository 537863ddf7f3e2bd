"""Skew handling for groups too large for one task, such as all pairs of the most common base."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.session import materialize

# One salt per bit of a long. Adaptive execution splits any partition that is still too large.
NUM_SALTS = 64


def salt(*columns: str) -> Column:
    """Return a deterministic salt below `NUM_SALTS` to spread a key's rows across tasks."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("int")


def collect_salt_bitmask(*columns: str) -> Column:
    """Aggregate the salts present in a group into a bitmask for `explode_salts`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), salt(*columns))
    )


def explode_salts(mask: Column) -> Column:
    """Replicate a row for each salt in `mask`, so it can join to every row of its group."""
    return F.explode(
        F.filter(F.lit(list(range(NUM_SALTS))), lambda bit: F.bit_get(mask, bit) == 1)
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join `left` and `right`, salting the join key by the `spread_by` columns of `left`.

    Adaptive execution detects skew in a join's input, but not in its output. Rows of `right`
    are replicated only for the salts present, so rare keys add little overhead.
    """
    salted = left.withColumn("salt", salt(*spread_by))
    replicated = right.join(salted.select(*on, "salt").distinct(), list(on))
    return salted.join(replicated, [*on, "salt"]).drop("salt")


def assign_range_slices(
    rows: DataFrame, order: Sequence[Column | str], slices: int | None = None
) -> DataFrame:
    """Range-partition `rows` by `order` into slices of similar size. Triggers Spark jobs.

    Adds the partition ID as `slice`, and a `position` that is consecutive within each slice.
    Range boundaries are sampled, so the result is materialized to keep them stable.
    Spark picks the number of slices unless `slices` is given.
    """
    ranges = (
        rows.repartitionByRange(slices, *order)
        if slices
        else rows.repartitionByRange(*order)
    )
    return materialize(
        ranges.sortWithinPartitions(*order).withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )


def rank_within_groups(
    rows: DataFrame, group: str, order: Sequence[Column], slices: int | None = None
) -> DataFrame:
    """Add `place`, the 1-based row number by `order` per non-null `group`. Triggers Spark jobs.

    A window would sort a whole group in one task. Instead, each slice is sorted separately,
    and the window only computes offsets from the slice sizes.
    """
    sliced = assign_range_slices(rows, [group, *order], slices)
    running_window = Window.partitionBy(group).orderBy("slice")
    offset = F.sum("size").over(running_window) - F.col("last_position")
    offsets = (
        sliced.groupBy(group, "slice")
        .agg(F.count("*").alias("size"), F.max("position").alias("last_position"))
        .select(group, "slice", offset.alias("shift"))
    )
    row_number = F.col("position") + F.col("shift")
    return sliced.join(offsets, [group, "slice"]).select(
        *rows.columns, row_number.alias("place")
    )


def running_max(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace `column` with its running maximum per non-null `group`. Triggers Spark jobs.

    Windows run per slice, and each slice is seeded with the maximum of the preceding slices.
    """
    sliced = assign_range_slices(rows, [*group, *order])
    slice_keys = [*group, "slice"]
    preceding = (
        Window.partitionBy(*group)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = (
        sliced.groupBy(*slice_keys)
        .agg(F.max(column).alias(column))
        .select(*slice_keys, F.max(column).over(preceding).alias("carried"))
        .filter(F.col("carried").isNotNull())
    )
    slice_running_max = F.max(column).over(
        Window.partitionBy(*slice_keys).orderBy("position")
    )
    return (
        sliced.join(preceding_maxima, slice_keys, "left")
        .withColumn(column, F.greatest(slice_running_max, "carried"))
        .select(rows.columns)
    )
