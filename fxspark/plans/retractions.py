"""Retract deliveries from the stored tables when analysts mark them as errors."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark import tables
from fxspark.operators.cleaning import dedupe_rates, filter_valid_rates
from fxspark.operators.sieve import bloom_semi_join
from fxspark.plans.incremental import silver_rows
from fxspark.plans.refresh import pass_on_changes
from fxspark.schemas import KEY
from fxspark.session import materialize, temporary_steps
from fxspark.sources.database import Database
from fxspark.sources.warehouse import (
    DELETED,
    INSERTED,
    OUTCOME,
    STORED,
    UNCHANGED,
    UPDATED,
    Warehouse,
)


def apply_verdicts(
    warehouse: Warehouse,
    reviews: DataFrame,
    run_at: datetime,
    database: Database | None = None,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Retract deliveries whose latest verdict marks them as errors, and return the gold changes.

    Each key falls back to its latest remaining valid delivery, or is deleted. A later review can
    restore a delivery. `deliveries` is the feed that silver was built from (default: the bronze
    table) and is not modified. Reviews of deliveries not yet received apply once they arrive.

    Verdicts are persisted, so later upserts and refreshes respect them, and `reviews` need only
    contain new ones. Reapplying them is idempotent and completes an interrupted run.
    """
    deliveries = warehouse.read(tables.BRONZE) if deliveries is None else deliveries
    if "ingest_seq" not in deliveries.columns:
        raise ValueError(
            "Reviews name deliveries by ingest_seq, which these don't have."
        )
    new_verdicts = reviews.dropna(subset="is_error").select(
        "ingest_seq", "review_id", "is_error"
    )
    all_verdicts = new_verdicts
    if warehouse.exists(tables.VERDICTS):
        all_verdicts = warehouse.read(tables.VERDICTS).unionByName(new_verdicts)
    warehouse.replace(
        tables.VERDICTS, dedupe_rates(all_verdicts, ["ingest_seq"], ["review_id"])
    )

    with temporary_steps():
        reviewed = bloom_semi_join(deliveries, new_verdicts, ["ingest_seq"])
        keys = materialize(filter_valid_rates(reviewed).select(*KEY).distinct())
        raw_keys = keys.withColumn("date", F.col("date").cast("string"))
        latest_valid = silver_rows(
            warehouse, bloom_semi_join(deliveries, raw_keys, KEY), run_at
        )
        candidates = keys.join(latest_valid, list(KEY), "left").select(
            latest_valid.columns
        )
        warehouse.merge(tables.SILVER, _compute_corrections(warehouse, candidates))
    return pass_on_changes(warehouse, database)


def _compute_corrections(warehouse: Warehouse, candidates: DataFrame) -> DataFrame:
    """Compute silver changes from each reviewed key's latest valid delivery (nulls if none).

    A stored rate changes only if it was retracted or the candidate is newer, so a valid delivery
    upserted from another source is never overwritten by an older one.
    """
    retracted = (
        warehouse.read(tables.VERDICTS)
        .filter("is_error")
        .selectExpr("ingest_seq AS wrong_seq")
    )
    has_candidate = F.isnotnull("rate")
    is_same_rate = F.col("rate") == F.col("stored.rate")
    is_newer = has_candidate & (
        F.isnull(STORED) | (F.col("ingest_seq") > F.col("stored.ingest_seq"))
    )
    outcome = (
        F.when(~has_candidate, DELETED)
        .when(F.isnull(STORED), INSERTED)
        .when(is_same_rate, UNCHANGED)
    )
    extracted_at = F.when(is_same_rate, F.col("stored.extracted_at")).otherwise(
        F.col("extracted_at")
    )
    return (
        warehouse.beside_stored(tables.SILVER, candidates)
        .join(retracted, F.col("stored.ingest_seq") == F.col("wrong_seq"), "left")
        .filter(F.isnotnull("wrong_seq") | is_newer)
        .withColumns(
            {"extracted_at": extracted_at, OUTCOME: outcome.otherwise(UPDATED)}
        )
        .drop("wrong_seq")
    )
