"""Conversion of company bookings into their home currency.

The rate of a booking on a day is 1 if it is in the home currency. Otherwise it is the newest
rate of the pair (home currency, currency) dated that day or earlier, however old; inverse and
cross rates aren't used. Operators here expect `bookings` from `distinct_payments`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import month_start
from fxspark.operators.skew import salt
from fxspark.schemas import KEY, PAIR
from fxspark.session import materialize

BOOKING_COLUMNS = (
    "payment_id",
    "company_id",
    "kind",
    "home_currency",
    "currency",
    "amount",
    "booked_on",
    "settled_on",
)
CURRENCY_COLUMNS = ("home_currency", "currency")
LEDGER_KEY = ("company_id", "home_currency")


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Each payment once, without its free text. Rows that share an id must be copies."""
    return payments.select(*BOOKING_COLUMNS).distinct()


def join_rates_as_of(wanted: DataFrame, rates: DataFrame) -> DataFrame:
    """Give each `wanted` row the `rate` and `rate_date` of its pair in force on its `date`.

    This is an as-of join by sorting both sides into one timeline per pair, so that no
    row is compared with more than one rate. Keep `wanted` to a few rows per key.
    """
    timeline = (
        Window.partitionBy(*PAIR)
        .orderBy("date", F.isnull("rate"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carried = [
        F.last(name, True).over(timeline).alias(name) for name in ("rate", "rate_date")
    ]
    return (
        rates.select(*KEY, "rate", F.col("date").alias("rate_date"))
        .unionByName(wanted, allowMissingColumns=True)
        .select(*wanted.columns, F.isnull("rate").alias("is_wanted"), *carried)
        .filter("is_wanted")
        .drop("is_wanted")
    )


def with_rates(
    bookings: DataFrame, rates: DataFrame, spread_by: str = "payment_id", **days: Column
) -> DataFrame:
    """Append `<name>_rate` and `<name>_rate_date` for each of the named `days`.

    Rates are looked up once per pair, day and salt, and joined back on all three. So the
    bookings of the busiest pair and day are spread by `spread_by` over many tasks. The
    bookings are needed for both, so they are stored first. Runs a job.
    """
    is_foreign = F.col("home_currency") != F.col("currency")
    salted = materialize(bookings).withColumn("salt", salt(spread_by))
    wanted = (
        salted.filter(is_foreign)
        .select(*CURRENCY_COLUMNS, F.explode(F.array(*days.values())), "salt")
        .toDF(*KEY, "salt")
        .dropna(subset="date")
        .distinct()
    )
    found = join_rates_as_of(wanted, rates)
    for name, day in days.items():
        rate = f"{name}_rate"
        lookup = found.toDF(*CURRENCY_COLUMNS, "day", "salt", rate, f"{rate}_date")
        at_par = ~is_foreign & F.col("day").isNotNull()
        salted = (
            salted.withColumn("day", day)
            .join(lookup, [*CURRENCY_COLUMNS, "day", "salt"], "left")
            .withColumn(rate, F.when(at_par, 1.0).otherwise(F.col(rate)))
            .drop("day")
        )
    return salted.drop("salt")


def convert_payments(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Every booking at the rate of its booking day; null where there is no such rate."""
    return with_rates(bookings, rates, booking=F.col("booked_on")).select(
        "payment_id",
        "company_id",
        F.col("booking_rate_date").alias("rate_date"),
        F.col("booking_rate").alias("rate"),
        _convert_amount("booking_rate").alias("home_amount"),
    )


def find_conversion_exceptions(
    bookings: DataFrame, rates: DataFrame, stale_after_days: int = 4
) -> DataFrame:
    """The bookings that `convert_payments` can't value, or values at an old rate.

    The `reason` is ``missing_field`` (amount, booking day or a code), ``no_rate`` or
    ``stale_rate``, whichever applies first.
    """
    incomplete = F.greatest(*map(F.isnull, ("amount", "booked_on", *CURRENCY_COLUMNS)))
    age = F.datediff("booked_on", "booking_rate_date")
    reason = (
        F.when(incomplete, "missing_field")
        .when(F.isnull("booking_rate"), "no_rate")
        .when(age > stale_after_days, "stale_rate")
    )
    return (
        with_rates(bookings, rates, booking=F.col("booked_on"))
        .select(
            "payment_id",
            "company_id",
            *CURRENCY_COLUMNS,
            age.alias("rate_age_days"),
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def compute_monthly_cash_flows(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Per company and booking month, the converted `inflow` and `outflow`.

    Bookings that can't be converted are left out.
    """
    value = _convert_amount("booking_rate")
    return (
        with_rates(bookings, rates, booking=F.col("booked_on"))
        .filter(value.isNotNull())
        .groupBy(*LEDGER_KEY, month_start("booked_on").alias("month_start"))
        .agg(
            F.count("*").alias("payment_count"),
            *_sum_by_sign(value, "inflow", "outflow"),
        )
    )


def compute_realised_gains(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Per company and settlement month, the `gains` and `losses` between booking and settlement.

    Only bookings with an amount and a rate on both days count, and none settled too early.
    """
    settled = bookings.filter(F.col("settled_on") >= F.col("booked_on"))
    result = _convert_amount("settlement_rate") - _convert_amount("booking_rate")
    return (
        with_rates(
            settled, rates, booking=F.col("booked_on"), settlement=F.col("settled_on")
        )
        .filter(result.isNotNull())
        .groupBy(*LEDGER_KEY, month_start("settled_on").alias("month_start"))
        .agg(
            F.count("*").alias("payment_count"),
            *_sum_by_sign(result, "gains", "losses"),
        )
    )


def compute_open_exposure(
    bookings: DataFrame, rates: DataFrame, closing_day: date
) -> DataFrame:
    """Per company and foreign currency, the bookings open on `closing_day` and their value."""
    is_open = (F.col("booked_on") <= closing_day) & (
        F.isnull("settled_on") | (F.col("settled_on") > closing_day)
    )
    positions = (
        bookings.filter(is_open & (F.col("home_currency") != F.col("currency")))
        .dropna(subset="amount")
        .groupBy("company_id", *CURRENCY_COLUMNS)
        .agg(F.count("*").alias("open_payments"), F.sum("amount").alias("net_amount"))
    )
    known = rates.filter(F.col("date") <= closing_day)
    return with_rates(
        positions, known, spread_by="company_id", closing=F.lit(closing_day)
    ).select(
        *positions.columns,
        "closing_rate",
        _convert_amount("closing_rate", "net_amount").alias("home_value"),
    )


def compute_constant_currency_totals(
    bookings: DataFrame, rates: DataFrame, budget_day: date
) -> DataFrame:
    """Monthly totals of the bookings after `budget_day`, at actual rates and at that day's.

    The difference between the two is the currency effect.
    """
    later = bookings.filter(F.col("booked_on") > budget_day)
    at_budget = _convert_amount("budget_rate")
    return (
        with_rates(later, rates, booking=F.col("booked_on"), budget=F.lit(budget_day))
        .filter(at_budget.isNotNull())
        .groupBy(*LEDGER_KEY, "kind", month_start("booked_on").alias("month_start"))
        .agg(
            F.count("*").alias("payment_count"),
            F.sum(_convert_amount("booking_rate")).alias("actual_total"),
            F.sum(at_budget).alias("budget_total"),
        )
    )


def _convert_amount(rate: str, amount: str = "amount") -> Column:
    return F.col(amount).cast("double") / F.col(rate)


def _sum_by_sign(value: Column, positive: str, negative: str) -> tuple[Column, Column]:
    above = F.greatest(value, F.lit(0.0))
    below = F.least(value, F.lit(0.0))
    return F.sum(above).alias(positive), F.sum(below).alias(negative)
