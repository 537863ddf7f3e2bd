"""Audits of what the feed delivers: gaps, delays, disagreements between extracts and volume."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import month_start, to_utc_date
from fxspark.operators.changes import pair_date_window
from fxspark.operators.cleaning import dedupe_rates
from fxspark.operators.quality import total
from fxspark.operators.responses import HISTORY
from fxspark.operators.skew import rank_within_groups
from fxspark.schemas import KEY, PAIR, QUOTES_PER_REQUEST, REQUEST_COLUMNS
from fxspark.session import materialize

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def find_date_gaps(rates: DataFrame) -> DataFrame:
    """The stretches of dates that a pair lacks although other pairs of its base have them.

    Days on which the whole base is silent, and days outside a pair's life, aren't missing.
    Runs a job.
    """
    rates = materialize(rates.select(*PAIR, "date"))
    in_order = Window.partitionBy("base").orderBy("date")
    calendar = (
        rates.select("base", "date")
        .distinct()
        .withColumns(
            {
                "number": F.row_number().over(in_order),
                "day_before": F.lag("date").over(in_order),
                "day_after": F.lead("date").over(in_order),
            }
        )
    )
    opening = calendar.select(
        "base",
        "date",
        F.col("number").alias("left_at"),
        F.col("day_after").alias("gap_start"),
    )
    closing = calendar.select(
        "base",
        F.col("date").alias("resumed_on"),
        F.col("number").alias("resumed_at"),
        F.col("day_before").alias("gap_end"),
    )
    missing = (F.col("resumed_at") - F.col("left_at") - 1).cast("bigint")
    return (
        rates.select(*KEY, F.lead("date").over(pair_date_window()).alias("resumed_on"))
        .filter(F.datediff("resumed_on", "date") > 1)
        .join(opening, ["base", "date"])
        .filter(F.col("gap_start") < F.col("resumed_on"))
        .join(closing, ["base", "resumed_on"])
        .select(*PAIR, "gap_start", "gap_end", missing.alias("missing_dates"))
    )


def build_refetch_requests(
    gaps: DataFrame, quotes_per_request: int = QUOTES_PER_REQUEST
) -> DataFrame:
    """History requests that cover all `gaps`, ready to be sent to the rate service. Runs jobs.

    The pairs of a base are batched in the order of their first gap, so that a request
    reaches back no further than it must.
    """
    pairs = gaps.groupBy(*PAIR).agg(F.min("gap_start").alias("from_date"))
    numbered = rank_within_groups(pairs, "base", [F.col("from_date"), F.col("quote")])
    batch = F.floor((F.col("place") - 1) / quotes_per_request).alias("batch")
    requests = numbered.groupBy(F.lit(HISTORY).alias("kind"), "base", batch).agg(
        F.sort_array(F.collect_list("quote")).alias("quotes"),
        F.min("from_date").alias("from_date"),
    )
    requests = rank_within_groups(requests, "kind", [F.col("base"), F.col("batch")])
    return requests.withColumnRenamed("place", "request_id").select(*REQUEST_COLUMNS)


def compute_feed_freshness(
    valid: DataFrame, run_day: date, stale_after_days: int = 4, due_days: int = 1
) -> DataFrame:
    """Per pair, the age of its newest rate and how late its rates came.

    A rate's delay runs from its date to the UTC day of its first arrival, so redeliveries
    never make it late.
    """
    age = F.datediff(F.lit(run_day), F.max("date"))
    delay = F.datediff(to_utc_date(F.col("first_received_at")), "date")
    return (
        valid.groupBy(*KEY)
        .agg(F.min("received_at").alias("first_received_at"))
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("records"),
            F.max("date").alias("latest_date"),
            age.alias("age_days"),
            (age > stale_after_days).alias("stale"),
            F.count_if(delay > due_days).alias("late_records"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def reconcile_snapshot(snapshot: DataFrame, valid_history: DataFrame) -> DataFrame:
    """Compare each clean snapshot rate with the history's rate of the same key.

    The `status` is ``match``, ``differs``, ``ahead`` if the history of the pair ends
    earlier, or else ``missing``.
    """
    # At most one row per calendar day, whatever the volume. It keeps all other days of the
    # history out of the shuffle.
    polled_days = F.broadcast(snapshot.select("date").distinct())
    polled_history = dedupe_rates(valid_history.join(polled_days, "date", "left_semi"))
    history_ends = valid_history.groupBy(*PAIR).agg(F.max("date").alias("history_end"))
    status = (
        F.when(F.col("history_rate") == F.col("snapshot_rate"), "match")
        .when(F.col("history_rate").isNotNull(), "differs")
        .when(F.col("history_end") < F.col("date"), "ahead")
        .otherwise("missing")
    )
    return (
        snapshot.select(*KEY, F.col("rate").alias("snapshot_rate"))
        .join(
            polled_history.select(*KEY, F.col("rate").alias("history_rate")),
            list(KEY),
            "left",
        )
        .join(history_ends, list(PAIR), "left")
        .select(*KEY, "snapshot_rate", "history_rate", status.alias("status"))
    )


def approx_feed_cardinality(valid: DataFrame) -> DataFrame:
    """Rows and estimated distinct pairs and keys per UTC month of arrival, and for ``all``.

    Only sketches of fixed size are shuffled, and the overall row merges the monthly ones.
    """
    month = month_start(to_utc_date(F.col("received_at")))
    monthly = valid.groupBy(month.alias("month")).agg(
        F.count("*").alias("total_rows"),
        F.hll_sketch_agg(F.xxhash64(*PAIR), _SKETCH_BITS).alias("pairs"),
        F.hll_sketch_agg(F.xxhash64(*KEY), _SKETCH_BITS).alias("keys"),
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        total("total_rows").alias("total_rows"),
        F.hll_union_agg("pairs").alias("pairs"),
        F.hll_union_agg("keys").alias("keys"),
    )
    period = F.substring(F.col("month").cast("string"), 1, len("yyyy-MM"))
    return (
        monthly.select(period.alias("period"), "total_rows", "pairs", "keys")
        .unionByName(overall)
        .select(
            "period",
            "total_rows",
            F.hll_sketch_estimate("pairs").alias("approx_pairs"),
            F.hll_sketch_estimate("keys").alias("approx_keys"),
        )
    )
