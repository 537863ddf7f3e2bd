"""Summaries for many saved combinations of dashboard slicers at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.functions.dates import month_start, in_date_range
from fxspark.operators.skew import salted_join
from fxspark.operators.trends import aggregate_monthly_rates
from fxspark.schemas import KEY, PAIR
from fxspark.session import materialize

_RATE_STAT_COLUMNS = (
    "opening_rate",
    "closing_rate",
    "minimum_rate",
    "maximum_rate",
    "average_rate",
)


def summarise_views(rates: DataFrame, views: DataFrame) -> DataFrame:
    """Per view and quote: the number, mean, range, first and last of the selected rates.

    A view selects its base's rates within its dates, a null bound being open. A null or
    empty list of quotes selects them all.

    Joining views to single rates would cost views times days. Instead the months inside a
    range come from monthly totals, and only its first and last month are read day by day.
    Both joins spread the views of a popular pair over many tasks. `rates` are read three times,
    so pass a stored table. Runs jobs.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    selected = materialize(_resolve_view_pairs(rates, views))
    inner_months = (
        salted_join(selected, aggregate_monthly_rates(rates), PAIR, ["view_id"])
        .filter(
            in_date_range(
                F.col("month_start"), F.last_day(start) + 1, month_start(end) - 1
            )
        )
        .select(
            "view_id",
            "quote",
            F.col("month_start").alias("date"),
            "records",
            *_RATE_STAT_COLUMNS
        )
    )
    edges = F.array_distinct(F.array(month_start(start), month_start(end)))
    edge_months = selected.withColumn("month", F.explode(edges))
    days = rates.select(*KEY, "rate", month_start("date").alias("month"))
    edge_days = (
        salted_join(edge_months, days, [*PAIR, "month"], ["view_id"])
        .filter(in_date_range(F.col("date"), start, end))
        .withColumns(
            {"records": F.lit(1), **dict.fromkeys(_RATE_STAT_COLUMNS, F.col("rate"))}
        )
        .select(inner_months.columns)
    )
    records = F.sum("records")
    return (
        inner_months.unionByName(edge_days)
        .groupBy("view_id", "quote")
        .agg(
            records.alias("records"),
            (F.sum(F.col("average_rate") * F.col("records")) / records).alias(
                "average_rate"
            ),
            F.min("minimum_rate").alias("minimum_rate"),
            F.max("maximum_rate").alias("maximum_rate"),
            F.min_by("opening_rate", "date").alias("first_rate"),
            F.max_by("closing_rate", "date").alias("last_rate"),
        )
    )


def _resolve_view_pairs(rates: DataFrame, views: DataFrame) -> DataFrame:
    """One row per view and pair that it selects, with the view's dates."""
    lists_quotes = F.coalesce(F.array_size("quotes"), F.lit(0)) > 0
    listed = views.withColumn("quote", F.explode(F.array_distinct("quotes"))).drop(
        "quotes"
    )
    pairs = rates.select(*PAIR).distinct()
    unlisted = salted_join(
        pairs, views.filter(~lists_quotes).drop("quotes"), ["base"], ["quote"]
    )
    return listed.unionByName(unlisted)
