"""Streaming jobs that process all available input and return the resulting table.

When rerun with the same `warehouse`, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from fxspark import tables
from fxspark.jobs.common import clean_history
from fxspark.schemas import KEY, RAW_COLUMNS
from fxspark.session import materialize, temporary_steps
from fxspark.sources.inputs import stream_input
from fxspark.sources.warehouse import Warehouse
from fxspark.streaming import ingest, monitors
from fxspark.streaming.payments import keep_payment_totals


def stream_responses_to_bronze(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the observations from each valid history response to bronze, exactly once."""
    warehouse = warehouse or Warehouse.scratch(spark)
    responses = stream_input(spark, data_dir, "api_responses")
    ingest.append_to_bronze(responses, warehouse).awaitTermination()
    return warehouse.read(tables.STREAMED_BRONZE).select(
        "response_id", "ordinal", *RAW_COLUMNS
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the rate stream, emitting only previously unseen rates and revisions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest.stream_deduplicated_rates(
        _read_rate_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tables.NEW_VALUES).select(*KEY, "rate")


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new, late-arriving and revised rates into the silver table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest.stream_to_silver(
        _read_rate_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tables.SILVER).select(
        *KEY, "rate", "ingest_seq", "received_at"
    )


def stream_gold_tables(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update silver and all four gold tables from the stream, and return the movers table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest.stream_to_gold(
        _read_rate_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tables.MOVERS)


def stream_latest_movers(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain each currency pair's latest rate and its changes over one and seven records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    monitors.stream_movers(
        _read_rate_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tables.current_movers_table()).drop("recent")


def stream_large_move_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_pct: float = 2,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain alerts for large daily moves, retracting those invalidated by corrections."""
    warehouse = warehouse or Warehouse.scratch(spark)
    rate_stream = _read_rate_stream(spark, data_dir)
    monitors.stream_active_alerts(
        rate_stream, warehouse, threshold_pct
    ).awaitTermination()
    return warehouse.read(tables.ACTIVE_ALERTS)


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerated_pct: float = 5,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count total and invalid rows by arrival date and base currency; flag days over tolerance."""
    warehouse = warehouse or Warehouse.scratch(spark)
    monitors.monitor_feed_quality(
        _read_rate_stream(spark, data_dir), warehouse, tolerated_pct
    ).awaitTermination()
    return warehouse.read(tables.FEED_QUALITY)


def stream_payment_totals(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert incoming bookings and maintain each company's monthly inflow and outflow totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = stream_input(spark, data_dir, "payments")
    with temporary_steps():
        rates = materialize(clean_history(spark, data_dir))
        keep_payment_totals(payments, rates, warehouse).awaitTermination()
    return warehouse.read(tables.PAYMENT_TOTALS).drop("batch_id")


def _read_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "rate_feed")
