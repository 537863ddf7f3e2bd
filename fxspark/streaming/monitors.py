"""Streaming monitors for the rate feed: latest movers, large-move alerts and data quality."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxspark import tables
from fxspark.functions.rates import rounded_change
from fxspark.operators.changes import WEEK_RECORDS, latest_n_records
from fxspark.operators.cleaning import clean_rates, filter_valid_rates
from fxspark.operators.quality import compute_daily_feed_quality
from fxspark.plans.incremental import reanalyse_silver, upsert_silver
from fxspark.schemas import KEY, PAIR
from fxspark.sources.warehouse import (
    DELETED,
    INSERTED,
    OUTCOME,
    STORED,
    UPDATED,
    Warehouse,
    differs_from_stored,
)
from fxspark.streaming.runner import start_foreach_batch

_MAX_RECENT_RECORDS = WEEK_RECORDS + 1


def stream_movers(
    feed: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    num_buckets: int = tables.MOVER_BUCKETS,
) -> StreamingQuery:
    """Maintain a table of each pair's latest rate and its one-record and seven-record changes.

    A pair's row also stores its eight latest records in `recent`. Late or revised rates older
    than these cannot affect the result, so the state stays bounded over time.

    A batch reads and rewrites only the buckets containing its pairs, so scale `num_buckets` with
    the number of pairs. A value that would map a stored pair to a different bucket is rejected.
    """
    movers_table = tables.current_movers_table(num_buckets)
    warehouse.check_partitioning(movers_table)

    def upsert_movers(batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = latest_n_records(
            clean_rates(batch_df, keep=["ingest_seq"]), _MAX_RECENT_RECORDS
        )
        incoming = latest_df.groupBy(*PAIR).agg(
            F.collect_list(F.struct("date", "ingest_seq", "rate")).alias("recent")
        )
        combined_records = F.concat("recent", F.coalesce("stored.recent", F.array()))
        changes = (
            warehouse.beside_stored(movers_table, incoming)
            .withColumn("recent", F.sort_array(combined_records, asc=False))
            .withColumn("recent", _deduplicate_recent_records(F.col("recent")))
            .filter(differs_from_stored("recent"))
        )
        warehouse.merge(movers_table, _build_mover_rows(changes))

    return start_foreach_batch(
        feed, warehouse, movers_table, upsert_movers, trigger_interval
    )


def stream_active_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    threshold_pct: float,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the rates whose absolute daily change is at least `threshold_pct`.

    An incoming rate, however late, can create, update or clear the alert for its own record and
    the next one. This stream therefore also maintains the silver table, and must be its only
    writer. After each batch, ``standing_alerts_changes`` lists what that batch changed.
    """
    measures = ("rate", "previous_rate", "daily_change_pct")
    is_alert = F.coalesce(F.abs("daily_change_pct") >= threshold_pct, F.lit(False))
    outcome = (
        F.when(~is_alert, DELETED).when(F.isnull(STORED), INSERTED).otherwise(UPDATED)
    )

    def merge_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_silver(warehouse, batch_df, datetime.now(timezone.utc))
        affected_df = reanalyse_silver(
            warehouse, filter_valid_rates(batch_df), reach=1
        ).select(*KEY, *measures)
        changes = (
            warehouse.beside_stored(tables.ACTIVE_ALERTS, affected_df)
            .filter(
                F.when(is_alert, differs_from_stored(*measures)).otherwise(
                    ~F.isnull(STORED)
                )
            )
            .select(*KEY, *measures, outcome.alias(OUTCOME))
        )
        warehouse.merge(tables.ACTIVE_ALERTS, changes)

    return start_foreach_batch(
        feed, warehouse, tables.ACTIVE_ALERTS, merge_alerts, trigger_interval
    )


def monitor_feed_quality(
    feed: DataFrame,
    warehouse: Warehouse,
    max_invalid_pct: float = 5,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain total and invalid row counts per ingestion date and base currency, with alerts."""

    def upsert_counts(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.merge(tables.FEED_QUALITY, batch_df)

    counts = compute_daily_feed_quality(feed, max_invalid_pct)
    return start_foreach_batch(
        counts, warehouse, tables.FEED_QUALITY, upsert_counts, trigger_interval
    )


def _deduplicate_recent_records(records: Column) -> Column:
    """Keep the last ingested record for each of the eight latest dates.

    `records` must be sorted by date and ingestion order, both descending.
    """
    deduplicated = F.filter(
        records,
        lambda record, i: ~record["date"].eqNullSafe(F.get(records, i - 1)["date"]),
    )
    return F.slice(deduplicated, 1, _MAX_RECENT_RECORDS)


def _build_mover_rows(pairs: DataFrame) -> DataFrame:
    latest, previous, week_ago = (
        F.get("recent", offset) for offset in (0, 1, WEEK_RECORDS)
    )
    return pairs.select(
        *PAIR,
        latest["date"].alias("date"),
        latest["rate"].alias("rate"),
        rounded_change(latest["rate"], previous["rate"]).alias("daily_change_pct"),
        rounded_change(latest["rate"], week_ago["rate"]).alias("change_7d_pct"),
        "recent",
    )
