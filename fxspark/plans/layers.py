"""Build the bronze (raw), silver (cleaned) and gold (analysed) layers, and the snapshot."""

import logging
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark import tables
from fxspark.functions.dates import timestamp_literal, month_start
from fxspark.functions.rates import has_currency_codes, is_finite_positive
from fxspark.operators.changes import analyse, latest_rates
from fxspark.operators.cleaning import (
    to_silver,
    ingest_order_columns,
    parse_rate_date,
    ordering_key,
    with_lineage,
)
from fxspark.operators.marts import (
    currency_summary,
    daily_movers,
    merged_latest,
    merged_summary,
    monthly_sums,
)
from fxspark.operators.quality import total
from fxspark.operators.responses import (
    HISTORY,
    LATEST,
    decode_responses,
    has_ok_status,
    explode_observations,
)
from fxspark.operators.sieve import filter_bloom_matches
from fxspark.schemas import KEY, PAIR, SILVER_COLUMNS
from fxspark.session import (
    MetricsGetter,
    run_concurrently,
    materialize,
    materialize_with,
    observe_metrics,
    create_literal_df,
    temporary_steps,
)
from fxspark.sources.warehouse import (
    DELETED,
    OUTCOME,
    UPDATED,
    TableValidator,
    Table,
    Warehouse,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResponseAudit:
    """Response, error and record counts for an extract."""

    responses: int
    bad_status: int
    bad_body: int
    records: int


@dataclass(frozen=True)
class ExtractAudit:
    """Data quality metrics for an extract, taken after date parsing and before deduplication."""

    total_rows: int
    missing_base: int
    missing_date: int
    missing_quote: int
    missing_rate: int
    duplicate_rows: int
    invalid_rows: int
    clean_rows: int


Audit = TypeVar("Audit", ResponseAudit, ExtractAudit)

# The target table and metric column names for each audit type.
_AUDIT_TABLES = {
    ResponseAudit: (tables.RESPONSE_AUDITS, "responses bad_status bad_body records"),
    ExtractAudit: (
        tables.EXTRACT_AUDITS,
        "total_rows null_base null_date null_quote null_rate "
        "duplicate_rows invalid_rows stored_rows",
    ),
}


def build_bronze(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the bronze table with unmodified `raw`, so downstream layers can be replayed."""
    warehouse.replace(tables.BRONZE, raw)


def land_responses(
    warehouse: Warehouse, responses: DataFrame, run_at: datetime | None = None
) -> ResponseAudit:
    """Overwrite the bronze table with the raw observations from usable `responses`.

    A failed load leaves the table unchanged. The audit is saved under `run_at` (default: now).
    """
    raw, get_metrics = _get_observations_with_metrics(responses)
    build_bronze(warehouse, raw)
    return _save_audit(
        warehouse,
        HISTORY,
        run_at or datetime.now(timezone.utc),
        ResponseAudit(**get_metrics()),
    )


def append_responses(
    warehouse: Warehouse, responses: DataFrame, run_at: datetime
) -> DataFrame:
    """Append the new observations in `responses` to bronze, and return the full batch."""
    raw, get_metrics = _get_observations_with_metrics(responses)
    batch = new_rows = materialize(raw)
    _save_audit(warehouse, HISTORY, run_at, ResponseAudit(**get_metrics()))
    if warehouse.exists(tables.BRONZE):
        min_id = batch.agg(F.min("response_id")).first()[0]
        stored = warehouse.read(tables.BRONZE).filter(
            F.col("response_id") >= F.lit(min_id)
        )
        new_rows = batch.join(stored, ["response_id", "ordinal"], "left_anti").select(
            batch.columns
        )
    warehouse.append(tables.BRONZE, new_rows)
    return batch


def land_snapshot(
    warehouse: Warehouse, responses: DataFrame, run_at: datetime
) -> ResponseAudit:
    """Overwrite the snapshot table with the cleaned rates from usable `responses`."""
    raw, get_metrics = _get_observations_with_metrics(responses)
    with temporary_steps():
        build_snapshot(warehouse, materialize(raw), run_at)
    return _save_audit(warehouse, LATEST, run_at, ResponseAudit(**get_metrics()))


def build_silver(
    warehouse: Warehouse,
    raw: DataFrame,
    run_at: datetime,
    validator: TableValidator | None = None,
) -> ExtractAudit:
    """Overwrite the silver table with the cleaned rates from `raw`, timestamped with `run_at`.

    Each rate keeps the lineage of its delivery, which later upserts need. Retracted deliveries
    are excluded from both the table and the audit.
    """
    audit = _load_clean(
        warehouse, tables.SILVER, exclude_retracted(warehouse, raw), run_at, validator
    )
    return _save_audit(warehouse, HISTORY, run_at, audit)


def exclude_retracted(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Filter out the deliveries in `raw` that a stored verdict marks as errors."""
    if "ingest_seq" not in raw.columns or not warehouse.exists(tables.VERDICTS):
        return raw
    retracted = warehouse.read(tables.VERDICTS).filter("is_error")
    return raw.join(retracted, "ingest_seq", "left_anti").select(raw.columns)


def build_snapshot(
    warehouse: Warehouse, raw: DataFrame, run_at: datetime
) -> ExtractAudit:
    """Overwrite the snapshot table with the cleaned rates from a latest-rates extract."""
    return _save_audit(
        warehouse, LATEST, run_at, _load_clean(warehouse, tables.SNAPSHOT, raw, run_at)
    )


def build_gold(
    warehouse: Warehouse, silver: DataFrame, validator: TableValidator | None = None
) -> DataFrame:
    """Overwrite the main gold table with the analysis of `silver`, and read it back.

    If a silver table exists, `silver` must match its rows. Gold then tracks its changes, using an
    index built from the gold files, which are clustered by pair.
    """
    warehouse.replace(
        tables.ANALYSIS, analyse(silver.select(*SILVER_COLUMNS)), validator
    )
    if warehouse.exists(tables.SILVER):
        warehouse.build_index(tables.SILVER, twin=tables.ANALYSIS)
        warehouse.caught_up(tables.SILVER, tables.GOLD_READER)
    return warehouse.read(tables.ANALYSIS)


def build_summary(warehouse: Warehouse, analysis: DataFrame) -> DataFrame:
    """Overwrite the summary table, and read it back."""
    return _write_and_read_back(warehouse, tables.SUMMARY, currency_summary(analysis))


def build_latest(warehouse: Warehouse, analysis: DataFrame) -> DataFrame:
    """Overwrite the table of each pair's latest analysed record, and read it back."""
    return _write_and_read_back(warehouse, tables.LATEST_RATES, latest_rates(analysis))


def build_movers(warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily-movers table from the stored latest rates, and read it back."""
    with temporary_steps():
        return _write_and_read_back(
            warehouse, tables.MOVERS, daily_movers(warehouse.read(tables.LATEST_RATES))
        )


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild the three per-pair gold tables with a single scan of the main gold table."""
    for table in tables.MARTS:
        warehouse.drop_followers(table)
    pair_months = _write_and_read_back(
        warehouse, tables.PAIR_MONTHS, monthly_sums(warehouse.read(tables.ANALYSIS))
    )
    _store_marts(warehouse, merged_summary(pair_months), merged_latest(pair_months))


def update_marts(warehouse: Warehouse) -> None:
    """Incrementally update the per-pair gold tables from pending changes to the main gold table.

    Only the changed months are read from the main table. Their sums are merged with the stored
    sums for the other months of the same pairs.
    """
    changes = warehouse.pending(tables.ANALYSIS, tables.MARTS_READER)
    if changes is None or not all(map(warehouse.exists, tables.MARTS)):
        build_marts(warehouse)
        return
    sums_table = tables.PAIR_MONTHS
    with temporary_steps():
        stale_keys, metrics = materialize_with(
            changes.select(*PAIR, month_start("date").alias("month_start")).distinct(),
            months=F.collect_set(F.expr(sums_table.partitioning.expression)),
        )
        if not metrics["months"]:
            return
        analysis = warehouse.read(tables.ANALYSIS, metrics["months"])
        with_month = analysis.withColumn("month_start", month_start("date"))
        new_sums = monthly_sums(
            filter_bloom_matches(with_month, stale_keys, sums_table.key).select(
                analysis.columns
            )
        )
        outcome = F.when(F.isnull("sums"), DELETED).otherwise(UPDATED).alias(OUTCOME)
        updates = stale_keys.join(new_sums, list(sums_table.key), "left")
        warehouse.merge(sums_table, updates.select(*new_sums.columns, outcome))

        def with_unchanged_pairs(table: Table, df: DataFrame) -> DataFrame:
            stored = warehouse.read(table)
            return df.unionByName(stored.join(stale_keys, list(PAIR), "left_anti"))[
                stored.columns
            ]

        pair_months = warehouse.read(sums_table).join(
            stale_keys, list(PAIR), "left_semi"
        )
        summary = with_unchanged_pairs(tables.SUMMARY, merged_summary(pair_months))
        latest = with_unchanged_pairs(tables.LATEST_RATES, merged_latest(pair_months))
        _store_marts(warehouse, summary, latest)


def _store_marts(warehouse: Warehouse, summary: DataFrame, latest: DataFrame) -> None:
    def store_latest_and_movers() -> None:
        warehouse.replace(tables.LATEST_RATES, latest)
        build_movers(warehouse)

    store_summary = partial(warehouse.replace, tables.SUMMARY, summary)
    run_concurrently(warehouse.spark, store_summary, store_latest_and_movers)
    warehouse.caught_up(tables.ANALYSIS, tables.MARTS_READER)


def _save_audit(
    warehouse: Warehouse, feed: str, run_at: datetime, audit: Audit
) -> Audit:
    """Upsert `audit` into its audit table, keyed by `run_at` and `feed`."""
    log.info("%s: %s", feed, audit)
    table, metric_names = _AUDIT_TABLES[type(audit)]
    schema = ", ".join(f"{name} bigint" for name in metric_names.split())
    audit_df = create_literal_df(warehouse.spark, [astuple(audit)], schema).select(
        timestamp_literal(run_at).alias("run_at"), F.lit(feed).alias("feed"), "*"
    )
    if warehouse.exists(table):
        is_other_run = (F.col("run_at") != timestamp_literal(run_at)) | (
            F.col("feed") != feed
        )
        audit_df = warehouse.read(table).filter(is_other_run).unionByName(audit_df)
    warehouse.replace(table, audit_df.coalesce(1))
    return audit


def _get_observations_with_metrics(
    responses: DataFrame,
) -> tuple[DataFrame, MetricsGetter]:
    """Return the raw observations and a getter for the `ResponseAudit` metrics collected on write.

    Write the rows as is: without an intervening shuffle, a retried task can't double-count.
    """
    decoded, get_metrics = observe_metrics(
        decode_responses(responses),
        responses=F.count("*"),
        bad_status=F.count_if(~has_ok_status()),
        bad_body=F.count_if(has_ok_status() & F.isnull("records")),
        records=total("records"),
    )
    return explode_observations(decoded), get_metrics


def _write_and_read_back(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    warehouse.replace(table, df)
    return warehouse.read(table)


def _load_clean(
    warehouse: Warehouse,
    table: Table,
    raw: DataFrame,
    run_at: datetime,
    validator: TableValidator | None = None,
) -> ExtractAudit:
    """Audit and clean `raw` in one aggregation, and overwrite `table` with the result.

    The write tasks collect the metrics, and Spark counts only one attempt per task. If the clean
    row count still differs from the stored table, the metrics are recomputed in a separate job.
    """
    by_key = _aggregate_deliveries_by_key(raw)
    aggregates = _audit_aggregates()
    observed, get_metrics = observe_metrics(by_key, **aggregates)
    warehouse.replace(
        table, with_lineage(to_silver(observed.filter(_is_clean()), run_at)), validator
    )
    audit = ExtractAudit(**get_metrics())
    if audit.clean_rows == warehouse.read(table).count():
        return audit
    [recount] = by_key.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()
    return ExtractAudit(**recount.asDict())


def _aggregate_deliveries_by_key(raw: DataFrame) -> DataFrame:
    """Return counts and the latest delivery with a valid rate per key, including invalid keys."""
    is_valid_rate = is_finite_positive(F.col("rate"))
    order_columns = ingest_order_columns(raw)
    sort_key = F.when(is_valid_rate, ordering_key(order_columns))
    latest_values = [
        (
            F.max(sort_key) if order_columns == (name,) else F.max_by(name, sort_key)
        ).alias(name)
        for name in raw.columns
        if name not in KEY
    ]
    return (
        parse_rate_date(raw)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count("rate").alias("given_rates"),
            F.count_if(is_valid_rate).alias("good_rates"),
            *latest_values,
        )
    )


def _is_clean() -> Column:
    return has_currency_codes() & F.col("date").isNotNull() & (F.col("good_rates") > 0)


def _audit_aggregates() -> dict[str, Column]:
    """Return the `ExtractAudit` fields as aggregates over `_aggregate_deliveries_by_key`."""
    deliveries = F.col("deliveries")

    def count_nulls(name: str) -> Column:
        return total(F.when(F.isnull(name), deliveries))

    return {
        "total_rows": total(deliveries),
        "missing_base": count_nulls("base"),
        "missing_date": count_nulls("date"),
        "missing_quote": count_nulls("quote"),
        "missing_rate": total(deliveries - F.col("given_rates")),
        "duplicate_rows": total(deliveries - 1),
        "invalid_rows": total(
            deliveries - F.when(_is_clean(), F.col("good_rates")).otherwise(0)
        ),
        "clean_rows": F.count_if(_is_clean()),
    }
