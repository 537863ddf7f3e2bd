"""Cleaning of raw rate records: type casting, validation and deduplication."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.functions.dates import timestamp_literal, iso_date, strict_iso_date
from fxspark.functions.rates import is_valid_record, rejection_reason
from fxspark.schemas import KEY, LINEAGE, RAW_COLUMNS, SILVER_COLUMNS

# Columns that define ingestion order for decoded feeds and response bodies, respectively.
_INGEST_ORDERS = (("ingest_seq",), ("response_id", "ordinal"))


def ingest_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the ordering columns that identify the most recently ingested record.

    Falls back to the rate for extracts without sequence columns, to keep reruns deterministic.
    """
    candidates = (
        order_cols
        for order_cols in _INGEST_ORDERS
        if set(order_cols) <= set(df.columns)
    )
    return next(candidates, ("rate",))


def has_ingest_order(df: DataFrame) -> bool:
    """Return whether `df` has ingestion order columns."""
    return ingest_order_columns(df) in _INGEST_ORDERS


def ingested_after(other: str) -> Column:
    """Check whether a silver row was ingested after the one in the struct column `other`.

    Records from the same source are compared by sequence number, others by `received_at`. A row
    with neither is treated as older than any row that has them.
    """
    comparisons = []
    for order_cols in _INGEST_ORDERS:
        other_cols = [f"{other}.{name}" for name in order_cols]
        is_comparable = F.isnotnull(order_cols[0]) & F.isnotnull(other_cols[0])
        comparisons.append(
            F.when(is_comparable, ordering_key(order_cols) > ordering_key(other_cols))
        )
    other_received_at = F.col(f"{other}.received_at")
    return F.coalesce(
        *comparisons,
        F.col("received_at") > other_received_at,
        other_received_at.isNull(),
    )


def ordering_key(order_by: Sequence[str]) -> Column:
    """Combine `order_by` into a sort key. A single column is left unwrapped to allow hash aggregation."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def parse_rate_date(
    df: DataFrame, column: str = "date", strict: bool = False
) -> DataFrame:
    """Parse `column` from string to date. Invalid dates become null, or fail the job if `strict`."""
    parse = strict_iso_date if strict else iso_date
    return df.withColumn(column, parse(F.col(column)))


def with_extracted_at(df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Append `extracted_at`, set to `run_ts` if given and the current timestamp otherwise."""
    return df.withColumn(
        "extracted_at",
        F.current_timestamp() if run_ts is None else timestamp_literal(run_ts),
    )


def to_silver(rates: DataFrame, run_ts: datetime) -> DataFrame:
    """Add `extracted_at` and select the silver columns followed by the lineage columns."""
    lineage_cols = [name for name in rates.columns if name not in SILVER_COLUMNS]
    return with_extracted_at(rates, run_ts).select(*SILVER_COLUMNS, *lineage_cols)


def with_lineage(rates: DataFrame) -> DataFrame:
    """Conform `rates` to the silver table schema, filling missing lineage columns with nulls."""
    lineage_cols = (
        (F.col(name) if name in rates.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in LINEAGE.items()
    )
    return rates.select(*SILVER_COLUMNS, *lineage_cols)


def dedupe_rates(
    df: DataFrame, key: Sequence[str] = KEY, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the greatest `order_by`.

    Null keys are grouped like any other value, and rows that tie on `order_by` are assumed to
    be exact duplicates. Uses an aggregation rather than a window so that a heavily duplicated
    key is reduced to one row per task before the shuffle.
    """
    order_by = order_by or ingest_order_columns(df)
    agg_exprs = [
        (
            F.max(name)
            if name == order_by[0]
            else F.max_by(name, ordering_key(order_by))
        ).alias(name)
        for name in df.columns
        if name not in key
    ]
    return (
        df.groupBy(*key).agg(*agg_exprs).select(df.columns)
        if agg_exprs
        else df.distinct()
    )


def filter_valid_rates(raw: DataFrame) -> DataFrame:
    """Keep records with both currency codes, a valid date and a finite positive rate; cast `date`."""
    return raw.filter(is_valid_record()).withColumn(
        "date", F.col("date").try_cast("date")
    )


def clean_rates(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid record per pair and date, with the extra columns listed in `keep`.

    Validation runs before deduplication, so a later invalid record never replaces a valid rate.
    Currency codes are compared exactly, without trimming or case folding.
    """
    return dedupe_rates(filter_valid_rates(raw)).select(*KEY, "rate", *keep)


def filter_by_date_range(raw: DataFrame, start: date, end: date) -> DataFrame:
    """Keep raw records dated from `start` to `end` inclusive, so only that range is cleaned.

    Valid dates sort lexicographically, so the filter can be pushed down to the scan before parsing.
    """
    return raw.filter(F.col("date").between(start.isoformat(), end.isoformat()))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return deduplicated invalid records with their raw values and first rejection `reason`."""
    order_cols = ingest_order_columns(raw)
    lineage_cols = [name for name in order_cols if name not in RAW_COLUMNS]
    return (
        raw.filter(~is_valid_record())
        .select(*lineage_cols, *RAW_COLUMNS)
        .dropDuplicates(lineage_cols or None)
        .withColumn("reason", rejection_reason())
    )
