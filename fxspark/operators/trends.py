"""Calendar-based time series transformations of each pair's rate history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import month_start
from fxspark.functions.rates import percent_change, rounded_change
from fxspark.operators.changes import pair_date_window, previous_rate
from fxspark.schemas import KEY, PAIR

WEEK_DAYS = 7


def compute_calendar_week_change(rates: DataFrame) -> DataFrame:
    """Compute each rate's change from the pair's latest record at least seven days earlier."""
    week_ago_window = (
        Window.partitionBy(*PAIR)
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -WEEK_DAYS)
    )
    return rates.select(
        *KEY,
        "rate",
        F.last("date").over(week_ago_window).alias("week_ago_date"),
        F.last("rate").over(week_ago_window).alias("week_ago_rate"),
    ).withColumn(
        "change_week_pct", rounded_change(F.col("rate"), F.col("week_ago_rate"))
    )


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill daily rates from `source_date` between each pair's first and last dates."""
    effective_days = F.coalesce(
        F.datediff(F.lead("date").over(pair_date_window()), "date"), F.lit(1)
    )
    return (
        rates.select(
            *PAIR,
            "rate",
            F.col("date").alias("source_date"),
            effective_days.alias("days"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .select(
            *PAIR,
            F.date_add("source_date", "age").alias("date"),
            "rate",
            "source_date",
            (F.col("age") > 0).alias("filled"),
        )
    )


def aggregate_monthly_rates(rates: DataFrame) -> DataFrame:
    """Compute the record count and open, close, min, max and average rate per pair and month."""
    return rates.groupBy(*PAIR, month_start("date").alias("month_start")).agg(
        F.count("*").alias("records"),
        F.min_by("rate", "date").alias("opening_rate"),
        F.max_by("rate", "date").alias("closing_rate"),
        F.min("rate").alias("minimum_rate"),
        F.max("rate").alias("maximum_rate"),
        F.avg("rate").alias("average_rate"),
    )


def compute_monthly_summary(rates: DataFrame) -> DataFrame:
    """Add the closing rate change to `aggregate_monthly_rates`, or null after a missing month."""
    month_window = Window.partitionBy(*PAIR).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    change = percent_change(
        F.col("closing_rate"), F.lag("closing_rate").over(month_window)
    )
    # One shuffle by pair serves both the monthly aggregate and the window over the months.
    monthly_rates = aggregate_monthly_rates(rates.repartition(*PAIR))
    return monthly_rates.withColumn(
        "monthly_change_pct", F.when(is_consecutive, change)
    )


def compute_rebased_index(rates: DataFrame, start: date) -> DataFrame:
    """Rebase each pair's rates to 100 at its first record on or after `start`.

    Earlier dates are included. Pairs that end before `start` have no anchor and are dropped.
    """
    pair_window = Window.partitionBy(*PAIR)
    candidate_date = F.when(F.col("date") >= start, F.col("date"))
    anchor_rate = F.min_by("rate", candidate_date).over(pair_window)
    return rates.select(
        *KEY,
        F.min(candidate_date).over(pair_window).alias("anchor_date"),
        (F.col("rate") / anchor_rate * 100).alias("rate_index"),
    ).filter(F.col("anchor_date").isNotNull())


def strength_index(rates: DataFrame) -> DataFrame:
    """Compute a daily index of each base currency's value against all of its quotes.

    The index is 100 times the geometric mean, over all pairs of the base, of the effective rate
    divided by the pair's first rate. A pair is treated as unchanged before its first record, during
    gaps and after its last record. The index therefore has no discontinuities, and returns to 100
    whenever the pairs return to their first rates. `quotes` counts the pairs that have both a
    record on the date and a previous rate.
    """
    running_window = Window.partitionBy("base").orderBy("date")
    base_window = Window.partitionBy("base")
    return (
        previous_rate(rates.filter(F.col("base") != F.col("quote")))
        .groupBy("base", "date")
        .agg(
            F.count("previous_rate").alias("quotes"),
            F.count_if(F.isnull("previous_rate")).alias("new_pairs"),
            F.sum(F.log("rate") - F.log("previous_rate")).alias("move"),
        )
        .withColumn(
            "mean_move",
            F.sum("move").over(running_window) / F.sum("new_pairs").over(base_window),
        )
        .filter(F.col("quotes") > 0)
        .select(
            "base", "date", "quotes", (F.exp("mean_move") * 100).alias("strength_index")
        )
    )


def find_movement_streaks(rates: DataFrame, min_records: int = 3) -> DataFrame:
    """Find the maximal streaks of consecutive rate increases or decreases for each pair.

    The total change is measured from the rate just before the streak. Calendar gaps don't
    break a streak, but an unchanged rate does.
    """
    rate = F.col("rate")
    prev_rate = F.col("previous_rate")
    direction = F.col("direction")
    direction_changed = ~direction.eqNullSafe(F.lag(direction).over(pair_date_window()))
    running_window = pair_date_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        previous_rate(rates)
        .withColumn(
            "direction", F.when(rate > prev_rate, "up").when(rate < prev_rate, "down")
        )
        .withColumn("turned_on", F.when(direction_changed, F.col("date")))
        .withColumn("start_date", F.max("turned_on").over(running_window))
        .filter(direction.isNotNull())
        .groupBy(*PAIR, "start_date", "direction")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("records"),
            percent_change(F.max_by(rate, "date"), F.min_by(prev_rate, "date")).alias(
                "total_change_pct"
            ),
        )
        .filter(F.col("records") >= min_records)
        .select(
            *PAIR, "start_date", "end_date", "direction", "records", "total_change_pct"
        )
    )
