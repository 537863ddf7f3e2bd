import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fxspark.functions.dates import (
    timestamp_literal,
    iso_date,
    to_utc_date,
    in_date_range,
)
from fxspark.functions.rates import row_median, percent_change, round_half_up
from fxspark.session import create_literal_df
from tests.builders import day, collect_rows
from tests.odd_tables import BAD_DATES


def evaluate_expression(spark, schema, inputs, expression):
    return [
        value
        for (value,) in collect_rows(
            create_literal_df(spark, inputs, schema).select(expression)
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_iso_dates(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    valid_dates = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    inputs = [
        (text,) for text in (*valid_dates, *BAD_DATES, "2025-02-29", "12025-01-01")
    ]
    parsed = evaluate_expression(spark, "text string", inputs, iso_date(F.col("text")))
    assert parsed[: len(valid_dates)] == [
        date.fromisoformat(text) for text in valid_dates
    ]
    assert set(parsed[len(valid_dates) :]) == {None}


def test_utc_date_rolls_over_at_midnight(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2024, 9000)
    ] + [datetime(2025, 1, 1, tzinfo=timezone.utc)]
    dates = evaluate_expression(
        spark, "at timestamp", [(ts,) for ts in timestamps], to_utc_date(F.col("at"))
    )
    assert dates == [ts.date() for ts in timestamps]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 6, 1))


def test_date_range_bounds_are_inclusive_and_optional(spark):
    dates = [(day(n),) for n in (1, 2, 3, 4)]
    for start, end, expected_count in (
        (day(2), day(3), 2),
        (None, day(3), 3),
        (None, None, 4),
        (day(3), day(2), 0),
    ):
        assert (
            sum(
                evaluate_expression(
                    spark, "day date", dates, in_date_range(F.col("day"), start, end)
                )
            )
            == expected_count
        )


def test_percent_change_is_null_for_invalid_rates(spark):
    invalid_rates = (None, math.nan, math.inf, -math.inf)
    inputs = [
        (1.0, 0.0),
        *((1.0, rate) for rate in invalid_rates),
        *((rate, 1.0) for rate in invalid_rates),
    ]
    change = percent_change(F.col("rate"), F.col("earlier"))
    assert set(
        evaluate_expression(spark, "rate double, earlier double", inputs, change)
    ) == {None}
    negative_and_zero = [(1.0, -2.0), (0.0, 4.0)]
    assert evaluate_expression(
        spark, "rate double, earlier double", negative_and_zero, change
    ) == [-150, -100]


def test_rounds_ties_away_from_zero_and_avoids_negative_zero(spark):
    numbers = [(0.00005,), (-0.00005,), (1.00015,), (-0.00001,), (None,)]
    results = evaluate_expression(spark, "x double", numbers, round_half_up(F.col("x")))
    assert results == [0.0001, -0.0001, 1.0002, 0.0, None]
    assert math.copysign(1, results[3]) == 1


def test_fast_rounding_equals_decimal_rounding(spark):
    rng = random.Random(1)
    ties = [
        (rng.randrange(10**digits) + 0.5) / 1e4
        for digits in range(1, 16)
        for _ in range(400)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    random_values = [rng.random() * 10 ** rng.randrange(-8, 18) for _ in range(20_000)]
    numbers = [
        (sign * x,)
        for x in (*ties, *near_ties, *random_values, math.inf, math.nan, 1e308)
        for sign in (1, -1)
    ]
    df = create_literal_df(spark, numbers, "x double")
    assert (
        df.filter(~round_half_up(F.col("x")).eqNullSafe(F.round("x", 4))).count() == 0
    )


def test_median_skips_nulls(spark):
    inputs = [(3.0, 1.0, 2.0), (None, 1.0, 2.0), (None, None, 5.0), (None, None, None)]
    median = row_median(F.col("a"), F.col("b"), F.col("c"))
    assert evaluate_expression(
        spark, "a double, b double, c double", inputs, median
    ) == [2, 2, 5, None]
