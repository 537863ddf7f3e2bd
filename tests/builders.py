"""Helpers for building test data and collecting results."""

from datetime import date, datetime, timedelta, timezone

from fxspark import schemas
from fxspark.session import create_literal_df

RUN_TIME = datetime(2025, 6, 1, 8, tzinfo=timezone.utc)
RATES_SCHEMA = "base string, quote string, date date, rate double"


def day(day_of_year):
    """Return the date for a 1-based day of 2025."""
    return date(2024, 12, 31) + timedelta(days=day_of_year)


def make_delivery(seq, quote, rate_day, rate, base="EUR", received_at=RUN_TIME):
    """Build a feed row. `rate_day` is a 1-based day of 2025 or a raw date string."""
    date_str = day(rate_day).isoformat() if isinstance(rate_day, int) else rate_day
    return (seq, base, date_str, quote, rate, received_at)


def make_feed(spark, deliveries):
    return create_literal_df(spark, deliveries, schemas.FEED_SCHEMA)


def make_rate_series(spark, *rates, quote="USD", base="EUR"):
    """Build a DataFrame of clean rates for one currency pair on consecutive days."""
    return create_literal_df(
        spark,
        [(base, quote, day(n), rate) for n, rate in enumerate(rates, 1)],
        RATES_SCHEMA,
    )


def make_response(
    response_id,
    body,
    status=200,
    kind="history",
    request=None,
    quotes=("USD",),
    since=None,
):
    return (
        response_id,
        request or response_id,
        kind,
        "EUR",
        list(quotes),
        since,
        RUN_TIME,
        status,
        body,
    )


def make_response_log(spark, responses):
    return create_literal_df(spark, responses, schemas.RESPONSES_SCHEMA)


def collect_rows(df, *columns):
    """Collect rows as tuples, in the order Spark returns them."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df, *columns):
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is None, value) for value in row],
    )
