"""How rates changed from delivery to delivery, and what was known when."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import month_start, to_utc_date
from fxspark.operators.skew import assign_range_slices
from fxspark.schemas import KEY, PAIR
from fxspark.session import materialize


def build_revision_history(valid: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per version of each rate that was ever revised. Runs jobs.

    A version is a run of deliveries with the same rate, so returning to an old value makes
    a new one. It is `known_from` its first arrival and `known_to` that of the next version.

    One key may have any number of deliveries. Runs are therefore found within ordered
    slices, and only each slice's edges meet in a window over the key.
    """
    deliveries = _find_revised_deliveries(valid)
    runs = _group_runs_within_slices(
        assign_range_slices(deliveries, [*KEY, "ingest_seq"], slices)
    )
    numbered = runs.join(
        _compute_slice_start_versions(runs), [*KEY, "slice"]
    ).withColumn("version", (F.col("opening_version") + F.col("run")).cast("int"))
    # Every run also reports to the version before it, whose end is the earliest such start.
    own = F.col("steps_back") == 0
    return (
        numbered.withColumn("steps_back", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(*KEY, (F.col("version") - F.col("steps_back")).alias("version"))
        .agg(
            F.max(F.when(own, F.col("rate"))).alias("rate"),
            F.sum(F.when(own, F.col("deliveries"))).alias("deliveries"),
            F.min_by("known_from", F.when(own, F.col("first_seq"))).alias("known_from"),
            F.min_by("known_from", F.when(~own, F.col("first_seq"))).alias("known_to"),
        )
        .filter(F.col("version") > 0)
    )


def get_monthly_point_in_time_rates(
    valid: DataFrame, first_month: date, last_month: date, utc_hour: int = 8
) -> DataFrame:
    """Each pair's latest rate as it was known at `utc_hour` on the first day of each month.

    Among the deliveries received by then, the greatest date wins, then the last delivered.
    Each delivery only counts towards the first cut-off that sees it; the winners are then
    carried forward, so the feed isn't multiplied by the number of cut-offs.
    """
    first = F.lit(first_month.replace(day=1))
    last = F.lit(last_month.replace(day=1))
    # A delivery at the very cut-off still belongs to the month that it closes.
    shifted = F.col("received_at") - F.lit(timedelta(hours=utc_hour, microseconds=1))
    first_seen = F.greatest(F.add_months(month_start(to_utc_date(shifted)), 1), first)
    in_order = Window.partitionBy(*PAIR).orderBy("seen_from")
    seen_until = F.coalesce(F.add_months(F.lead("seen_from").over(in_order), -1), last)
    months = F.months_between("seen_until", "seen_from").cast("int")
    return (
        valid.withColumn("seen_from", first_seen)
        .filter(F.col("seen_from") <= last)
        .groupBy(*PAIR, "seen_from")
        .agg(F.max(F.struct("date", "ingest_seq", "rate")).alias("newest"))
        .withColumns(
            {"newest": F.max("newest").over(in_order), "seen_until": seen_until}
        )
        .withColumn("month", F.explode(F.sequence(F.lit(0), months)))
        .select(
            F.add_months("seen_from", "month").alias("cutoff_date"),
            *PAIR,
            "newest.date",
            "newest.rate",
        )
    )


def _find_revised_deliveries(valid: DataFrame) -> DataFrame:
    """The distinct deliveries of the keys that have more than one rate.

    The keys are materialized, so that the join can broadcast them or split a crowded key.
    """
    revised = materialize(
        valid.groupBy(*KEY)
        .agg((F.min("rate") < F.max("rate")).alias("revised"))
        .filter("revised")
        .select(*KEY)
    )
    deliveries = valid.select(*KEY, "ingest_seq", "rate", "received_at")
    return deliveries.join(revised, list(KEY), "left_semi").distinct()


def _group_runs_within_slices(sliced: DataFrame) -> DataFrame:
    """One row per run of equal rates within a key and slice, numbered from 0."""
    in_order = Window.partitionBy(*KEY, "slice").orderBy("ingest_seq")
    return (
        sliced.withColumn("changed", F.col("rate") != F.lag("rate").over(in_order))
        .withColumn("run", F.count_if("changed").over(in_order))
        .groupBy(*KEY, "slice", "run", "rate")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("ingest_seq").alias("first_seq"),
            F.min_by("received_at", "ingest_seq").alias("known_from"),
        )
    )


def _compute_slice_start_versions(runs: DataFrame) -> DataFrame:
    """Per key and slice, the version of its first run, which may continue the slice before."""
    in_order = Window.partitionBy(*KEY).orderBy("slice")
    continues = F.col("opening_rate").eqNullSafe(F.lag("closing_rate").over(in_order))
    return (
        runs.groupBy(*KEY, "slice")
        .agg(
            F.max("run").alias("changes"),
            F.min_by("rate", "run").alias("opening_rate"),
            F.max_by("rate", "run").alias("closing_rate"),
        )
        .withColumn("versions", F.col("changes") + F.when(continues, 0).otherwise(1))
        .withColumn(
            "opening_version", F.sum("versions").over(in_order) - F.col("changes")
        )
        .select(*KEY, "slice", "opening_version")
    )
