"""The month-end close of foreign-currency bookings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import month_start
from fxspark.operators.conversion import LEDGER_KEY, CURRENCY_COLUMNS, with_rates
from fxspark.session import materialize

VALUE_COLUMNS = ("opening_value", "booked_value", "settled_value", "closing_value")

_POSITION_KEY = ("company_id", *CURRENCY_COLUMNS)
_MOVEMENT_COLUMNS = ("payments", "amount", "booked_value", "settled_value")


def compute_monthly_close(
    bookings: DataFrame, rates: DataFrame, last_month: date
) -> DataFrame:
    """Per company and month up to `last_month`, the four `VALUES` and the `fx_result`. Runs jobs.

    A booking counts from its own month to that of its settlement. It enters at the rate of its
    booking day, leaves at that of its settlement day, and is valued at each month's end in between.
    The result is what the closing value lacks or has over the sum of those moves.

    Bookings in the home currency, without an amount or a booking rate, or settled before they were
    booked, are left out. Amounts are netted exactly per company and currency before they are rolled
    forward, so no booking is repeated for its months, and a window has one row per month.
    """
    rates = materialize(rates)
    last = month_start(F.lit(last_month))
    so_far = Window.partitionBy(*_POSITION_KEY).orderBy("month_start")
    positions = (
        _fill_missing_months(
            _aggregate_monthly_movements(bookings, rates).filter(
                F.col("month_start") <= last
            ),
            last,
        )
        .withColumns(
            {name: F.sum(name).over(so_far) for name in ("payments", "amount")}
        )
        .filter("payments > 0 OR settled_value IS NOT NULL")
    )
    valued = with_rates(
        positions, rates, "company_id", closing=F.last_day("month_start")
    )
    opening, booked, settled, closing = map(F.col, VALUE_COLUMNS)
    # After a month without bookings, the row before is the one in which the position closed at 0.
    return (
        valued.withColumn(
            "closing_value", F.col("amount").cast("double") / F.col("closing_rate")
        )
        .withColumn("opening_value", F.lag("closing_value").over(so_far))
        .groupBy(*LEDGER_KEY, "month_start")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in VALUE_COLUMNS)
        )
        .withColumn("fx_result", closing + settled - booked - opening)
    )


def _aggregate_monthly_movements(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Per position and month, the net `_MOVES` of the bookings that enter and leave it."""
    booked, settled, amount = map(F.col, ("booked_on", "settled_on", "amount"))

    def move(day: Column, sign: int, **values: Column) -> Column:
        figures = {"payments": F.lit(sign), "amount": amount * sign} | values
        columns = (
            figures.get(name, F.lit(None).cast("double")).alias(name)
            for name in _MOVEMENT_COLUMNS
        )
        return F.struct(month_start(day).alias("month_start"), *columns)

    enters = move(booked, 1, booked_value=amount.cast("double") / F.col("booking_rate"))
    leaves = move(
        settled, -1, settled_value=amount.cast("double") / F.col("settlement_rate")
    )
    counted = bookings.filter(F.col("home_currency") != F.col("currency")).filter(
        amount.isNotNull() & (settled.isNull() | (settled >= booked))
    )
    return (
        with_rates(counted, rates, booking=booked, settlement=settled)
        .dropna(subset="booking_rate")
        .select(*_POSITION_KEY, F.inline(F.array(enters, leaves)))
        .groupBy(*_POSITION_KEY, "month_start")
        .agg(*(F.sum(name).alias(name) for name in _MOVEMENT_COLUMNS))
    )


def _fill_missing_months(moves: DataFrame, last: Column) -> DataFrame:
    """Add the months without moves, with nulls, from each position's first up to `last`."""
    own = F.col("month_start")
    following = F.lead(own).over(Window.partitionBy(*_POSITION_KEY).orderBy(own))
    return (
        moves.withColumn("until", F.coalesce(F.add_months(following, -1), last))
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(until, month_start)))) AS later",
        )
        .select(
            *_POSITION_KEY,
            F.add_months(own, F.col("later")).alias("month_start"),
            *(
                F.when(F.col("later") == 0, F.col(name)).alias(name)
                for name in _MOVEMENT_COLUMNS
            ),
        )
    )
