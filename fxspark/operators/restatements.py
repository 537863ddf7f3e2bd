"""Bookings that were valued at a rate which later deliveries have overtaken."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.skew import running_max
from fxspark.schemas import KEY, PAIR
from fxspark.session import materialize

# Together these steps span more entries than there are days in 10,000 years.
_SEARCH_STEPS = [2**power for power in range(21, -1, -1)]
# So many of the newest due dates are tried before a booking goes through its whole calendar.
_LOOKBACK_DATES = 8


def find_restatements(payments: DataFrame, valid: DataFrame) -> DataFrame:
    """The foreign bookings whose `final_rate` differs from the `known_rate`. Runs jobs.

    The rate of a booking is the last of the `valid` deliveries for the newest date up to its
    booking day. The final rate is chosen among all deliveries, and the known one among those
    received by the time the booking was recorded. The `reason` is ``first_rate`` if none was
    known, ``revised`` if both are of the same date, and otherwise ``newer_rate``. `adjustment` is
    the change in the booking's home value.

    Bookings never meet single deliveries in a join. They pick both dates from their pair's
    calendar, by bisection. Those recorded before the known date's last delivery came are then
    sorted in between its deliveries.
    """
    dates = valid.groupBy(*KEY).agg(
        F.min("received_at").alias("known_from"),
        F.max_by("received_at", "ingest_seq").alias("final_from"),
        F.max_by("rate", "ingest_seq").alias("rate"),
    )
    entry = F.struct("date", "known_from", "final_from", "rate")
    calendars = dates.groupBy(*PAIR).agg(
        F.sort_array(F.collect_list(entry)).alias("calendar")
    )
    is_settled = F.col("known.final_from") <= F.col("recorded_at")
    kept = ("payment_id", "company_id", "amount", "recorded_at", *PAIR)
    bookings = materialize(
        payments.withColumnsRenamed({"home_currency": "base", "currency": "quote"})
        .filter(F.col("amount").isNotNull() & (F.col("base") != F.col("quote")))
        .select(*kept, "booked_on")
        .distinct()
        .join(calendars, list(PAIR))
        .withColumn("last_due", _find_last_effective_index())
        .select(
            *kept,
            F.get("calendar", "last_due").alias("final"),
            _find_last_known_entry().alias("known"),
        )
        .select(
            *kept,
            F.struct("final.date", "final.rate").alias("final"),
            "known.date",
            F.when(is_settled, F.col("known.rate")).alias("settled_rate"),
        )
    )
    is_open = F.isnotnull("date") & F.isnull("settled_rate")
    dated = materialize(bookings.filter(is_open).withColumnRenamed("recorded_at", "at"))
    deliveries = (
        valid.groupBy(*KEY, F.col("received_at").alias("at"))
        .agg(
            F.max("ingest_seq").alias("ingest_seq"),
            F.max_by("rate", "ingest_seq").alias("rate"),
        )
        .join(dated.select(*KEY).distinct(), list(KEY), "left_semi")
        .select(*KEY, "at", F.struct("ingest_seq", "rate").alias("known"))
    )
    timeline = materialize(dated.unionByName(deliveries, allowMissingColumns=True))
    valued = running_max(
        timeline, KEY, ["at", F.asc_nulls_first("payment_id")], "known"
    )

    amount = F.col("amount").cast("double")
    known_rate = F.coalesce("settled_rate", "known.rate")
    final_rate = F.col("final.rate")
    same_date = F.when(F.col("date") == F.col("final.date"), "revised").otherwise(
        "newer_rate"
    )
    return (
        valued.unionByName(bookings.filter(~is_open), allowMissingColumns=True)
        .filter(final_rate.isNotNull() & ~final_rate.eqNullSafe(known_rate))
        .select(
            "payment_id",
            "company_id",
            known_rate.alias("known_rate"),
            final_rate.alias("final_rate"),
            F.when(known_rate.isNull(), "first_rate")
            .otherwise(same_date)
            .alias("reason"),
            (amount / final_rate - F.coalesce(amount / known_rate, F.lit(0.0))).alias(
                "adjustment"
            ),
        )
    )


def _is_effective_by_booking_date(day: Column) -> Column:
    return day["date"] <= F.col("booked_on")


def _is_known_when_recorded(day: Column) -> Column:
    return _is_effective_by_booking_date(day) & (
        day["known_from"] <= F.col("recorded_at")
    )


def _find_last_effective_index() -> Column:
    """The place in `calendar` of the newest date up to the booking day, from 0; else -1."""

    def advance(place: Column, step: Column) -> Column:
        return F.when(
            _is_effective_by_booking_date(F.get("calendar", place + step)), place + step
        ).otherwise(place)

    return F.aggregate(F.lit(_SEARCH_STEPS), F.lit(-1), advance)


def _find_last_known_entry() -> Column:
    """The newest due entry of `calendar` that had a delivery when the booking was recorded."""
    near = (
        F.get("calendar", F.col("last_due") - back) for back in range(_LOOKBACK_DATES)
    )
    any_earlier = F.try_element_at(
        F.filter("calendar", _is_known_when_recorded), F.lit(-1)
    )
    return F.coalesce(
        *(F.when(_is_known_when_recorded(day), day) for day in near),
        F.when(F.col("last_due") >= _LOOKBACK_DATES, any_earlier),
    )
