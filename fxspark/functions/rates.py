"""Validation rules and percentage change calculations for rates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxspark.functions.dates import is_iso_date

DECIMALS = 4
RATE_STATUSES = ("missing", "non_finite", "non_positive", "valid")


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_finite_positive(value: Column) -> Column:
    """Return whether `value` is finite and positive, using a range to allow predicate pushdown."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def has_currency_codes() -> Column:
    """Return whether the base and quote currency codes are both non-null."""
    return F.col("base").isNotNull() & F.col("quote").isNotNull()


def is_valid_record() -> Column:
    """Check a raw row for both codes, a valid date and a finite positive rate; never null."""
    return (
        has_currency_codes()
        & is_finite_positive(F.col("rate"))
        & is_iso_date(F.col("date"))
    )


def classify_rate(rate: Column) -> Column:
    """Return the first status in `RATE_STATUSES` that applies to `rate`."""
    return (
        F.when(rate.isNull(), "missing")
        .when(~is_finite(rate), "non_finite")
        .when(rate <= 0, "non_positive")
        .otherwise("valid")
    )


def rejection_reason() -> Column:
    """Return the first validation failure for a raw row, or null if it is valid."""
    rate_status = classify_rate(F.col("rate"))
    return (
        F.when(~has_currency_codes(), "missing_code")
        .when(F.col("date").isNull(), "missing_date")
        .when(~is_iso_date(F.col("date")), "bad_date")
        .when(rate_status != "valid", F.concat(rate_status, F.lit("_rate")))
    )


def percent_change(rate: Column, prior_rate: Column) -> Column:
    """Return the unrounded percentage change from `prior_rate` to `rate`.

    The result is null if either input is null or non-finite, or if `prior_rate` is zero. Keep
    the order of operations: reordering changes the low-order bits of the floating-point result.
    """
    return F.when(
        is_finite(rate) & is_finite(prior_rate),
        F.try_divide(rate - prior_rate, prior_rate) * 100,
    )


def round_half_up(value: Column) -> Column:
    """Round `value` to the published precision of four decimal places, with ties away from zero.

    The result always matches Spark's ``round``. Its decimal string conversion is slow, so it is
    only used as a fallback for very large values and values close to a tie.
    """
    scaled = value * 10.0**DECIMALS
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(use_fast_path, rounded / 10.0**DECIMALS + 0.0).otherwise(
        F.round(value, DECIMALS)
    )


def rounded_change(rate: Column, prior_rate: Column) -> Column:
    """Return `percent_change` rounded to the published precision."""
    return round_half_up(percent_change(rate, prior_rate))


def row_median(*columns: Column) -> Column:
    """Return the row-wise median of `columns`, ignoring nulls; the upper median for even counts."""
    non_null_count = sum(column.isNotNull().cast("int") for column in columns)
    sorted_desc = F.sort_array(F.array(*columns), asc=False)
    return F.get(sorted_desc, F.shiftright(non_null_count - 1, 1))
