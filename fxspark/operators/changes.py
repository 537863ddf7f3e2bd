"""Rate changes relative to earlier records of the same currency pair.

Offsets are row-based and ignore calendar gaps: "daily" is a lag of one record and "7 days" is
a lag of seven. See `trends.compute_calendar_week_change` for a calendar-based offset.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxspark.functions.rates import rounded_change
from fxspark.operators.cleaning import dedupe_rates
from fxspark.schemas import CHANGE_COLUMNS, KEY, PAIR

WEEK_RECORDS = 7


def pair_date_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by ascending date."""
    return Window.partitionBy(*PAIR).orderBy("date")


def lag_rate(records: int = 1) -> Column:
    """Return the rate lagged by `records` rows within each pair. Nulls are not skipped."""
    return F.lag("rate", records).over(pair_date_window())


def previous_rate(rates: DataFrame) -> DataFrame:
    """Append `previous_rate`, which is null on a pair's first record."""
    return rates.withColumn("previous_rate", lag_rate())


def lagged_rate(rates: DataFrame, records: int = WEEK_RECORDS) -> DataFrame:
    """Append `rate_<records>_days_ago`, which is null on a pair's first `records` records."""
    return rates.withColumn(f"rate_{records}_days_ago", lag_rate(records))


def daily_change(rates: DataFrame) -> DataFrame:
    """Append `previous_rate` and the rounded `daily_change_pct` relative to it."""
    return previous_rate(rates).withColumn(
        "daily_change_pct", _change_from("previous_rate")
    )


def period_change(rates: DataFrame, records: int = WEEK_RECORDS) -> DataFrame:
    """Append `rate_<records>_days_ago` and the rounded `change_<records>d_pct` relative to it."""
    change = _change_from(f"rate_{records}_days_ago")
    return lagged_rate(rates, records).withColumn(f"change_{records}d_pct", change)


def analyse(rates: DataFrame) -> DataFrame:
    """Append the four columns of `daily_change` and `period_change` in one window pass."""
    return (
        lagged_rate(previous_rate(rates))
        .withColumn("daily_change_pct", _change_from("previous_rate"))
        .withColumn("change_7d_pct", _change_from("rate_7_days_ago"))
        .select(*rates.columns, *CHANGE_COLUMNS)
    )


def latest_n_records(rates: DataFrame, records: int) -> DataFrame:
    """Return the latest `records` rows for each pair."""
    row_num = F.row_number().over(Window.partitionBy(*PAIR).orderBy(F.desc("date")))
    return rates.withColumn("age", row_num).filter(F.col("age") <= records).drop("age")


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest row for each pair regardless of age, so dates may differ across pairs."""
    return dedupe_rates(rates, key=PAIR, order_by=("date",))


def analyse_latest(rates: DataFrame) -> DataFrame:
    """Compute ``latest_rates(analyse(rates))`` using only the latest eight records per pair."""
    return latest_rates(analyse(latest_n_records(rates, WEEK_RECORDS + 1)))


def reanalyse(
    rates: DataFrame, changed_keys: DataFrame, max_lag: int = WEEK_RECORDS
) -> DataFrame:
    """Recompute the rows that the inserted, updated or deleted `changed_keys` may affect.

    These are each pair's first record on or after a changed date and the next `max_lag` records.
    """
    is_record = F.col("is_touch").isNull()
    markers_first_window = Window.partitionBy(*PAIR).orderBy("date", is_record)
    running_window = markers_first_window.rowsBetween(Window.unboundedPreceding, 0)
    change_markers = changed_keys.select(*KEY, F.lit(True).alias("is_touch"))
    count_at_last_change = F.max(F.when(~is_record, F.col("records"))).over(
        running_window
    )
    flagged_rates = (
        rates.unionByName(change_markers, allowMissingColumns=True)
        .withColumn("records", F.count_if(is_record).over(running_window))
        .withColumn("in_reach", F.col("records") - count_at_last_change <= max_lag + 1)
        .filter(is_record)
        .select(*rates.columns, "in_reach")
    )
    return analyse(flagged_rates).filter("in_reach").drop("in_reach")


def months_to_scan(
    monthly_counts: DataFrame, changed_months: DataFrame, max_lag: int
) -> DataFrame:
    """Return each pair's months covering `changed_months` plus `max_lag` records on either side.

    Both inputs have the pair columns and ``month``. `monthly_counts` must list every month of a
    pair, and its ``records`` must not sum to more than the actual row count. Gaps of any length
    are skipped.
    """
    months = (
        monthly_counts.join(changed_months, list(PAIR), "left_semi")
        .unionByName(
            changed_months.withColumn("is_touch", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*PAIR, "month")
        .agg(
            F.expr("greatest(sum(records), 0) AS records"),
            F.max("is_touch").alias("is_touch"),
        )
    )
    for direction, sort_order in (
        ("after", F.asc("month")),
        ("before", F.desc("month")),
    ):
        running_window = Window.partitionBy(*PAIR).orderBy(sort_order)
        count_at_change = F.max(F.when(F.col("is_touch"), F.col(direction))).over(
            running_window
        )
        months = months.withColumn(direction, F.sum("records").over(running_window))
        months = months.withColumn(
            direction, F.col(direction) - F.col("records") - count_at_change < max_lag
        )
    return months.filter("after OR before").select(*PAIR, "month")


def _change_from(baseline_col: str) -> Column:
    return rounded_change(F.col("rate"), F.col(baseline_col))
