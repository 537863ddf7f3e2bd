"""Shared helpers for starting streaming queries and deduplicating streams."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fxspark.session import temporary_steps
from fxspark.sources.warehouse import Table, Warehouse

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore."
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}rocksdb.trackTotalNumberOfRows": "false",
}


def build_stream_writer(
    stream: DataFrame, warehouse: Warehouse, table: Table, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer for `table` with its trigger and checkpoint location set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{warehouse.location}/checkpoints/{table.name}"
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_path
    )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` with each micro-batch and its ID.

    Intermediate tables created by the callback are removed after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            process_batch(batch_df, batch_id)

    writer = build_stream_writer(stream, warehouse, table, trigger_interval).outputMode(
        "update"
    )
    with _use_state_store_defaults(stream.sparkSession):
        return writer.foreachBatch(process_with_cleanup).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of `stream` once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    duplicates before the shuffle. Its state holds the timestamps of the first and last batches
    containing the row, which are equal only in the first batch.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
