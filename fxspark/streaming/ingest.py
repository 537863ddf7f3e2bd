"""Streaming ingestion of API responses and the rate feed."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxspark import tables
from fxspark.operators.cleaning import filter_valid_rates
from fxspark.operators.responses import (
    HISTORY,
    decode_responses,
    explode_observations,
    filter_by_kind,
)
from fxspark.plans.incremental import upsert_silver
from fxspark.plans.refresh import pass_on_changes
from fxspark.schemas import KEY
from fxspark.sources.database import Database
from fxspark.sources.warehouse import Warehouse
from fxspark.streaming.runner import (
    deduplicate_stream,
    start_foreach_batch,
    build_stream_writer,
)


def append_to_bronze(
    responses: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the observations of each valid history response to a bronze table.

    Spark's file sink logs the files of committed batches, and readers see only those.
    """
    table = tables.STREAMED_BRONZE
    observations = explode_observations(
        decode_responses(filter_by_kind(responses, HISTORY))
    )
    return build_stream_writer(
        observations, warehouse, table, trigger_interval
    ).toTable(warehouse.name(table), warehouse.file_format, path=warehouse.path(table))


def stream_deduplicated_rates(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid rates deduplicated by key and rate, so consumers see revisions but not reloads.

    Each micro-batch writes its own partition, which a replay overwrites; consumers can read
    the table incrementally by `batch_id`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        warehouse.replace_partitions(tables.NEW_VALUES, [batch_id], output_df)

    unique_rates = deduplicate_stream(filter_valid_rates(feed).select(*KEY, "rate"))
    return start_foreach_batch(
        unique_rates, warehouse, tables.NEW_VALUES, write_batch, trigger_interval
    )


def stream_to_silver(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of the feed into the silver table."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_silver(warehouse, batch_df, datetime.now(timezone.utc))

    return start_foreach_batch(
        feed, warehouse, tables.SILVER, upsert_batch, trigger_interval
    )


def stream_to_gold(
    feed: DataFrame,
    warehouse: Warehouse,
    database: Database | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into silver, then update the four gold tables and their replicas.

    A replayed batch leaves silver unchanged and processes any keys that its first attempt left in
    the outboxes. This stream must be the only writer of these tables.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_silver(warehouse, batch_df, datetime.now(timezone.utc))
        pass_on_changes(warehouse, database)

    return start_foreach_batch(
        feed, warehouse, tables.ANALYSIS, process_batch, trigger_interval
    )
