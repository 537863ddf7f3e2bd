"""Spark helpers for the operators: checkpointing, document ID deduplication and Arrow mapping."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxspark.session import materialize

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Groups = Iterator[Iterator[tuple]]


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and clean up the shuffle files used to compute them.

    Downstream steps read the stored table, so losing an executor recomputes at most one step.
    """
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in this context as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def dedupe_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by ``doc_id``. Triggers a Spark job over the IDs.

    Rows with a null ``doc_id`` are dropped. Among rows with the same ID, the one whose text sorts
    last is kept. Texts are shuffled only if there are duplicate IDs.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    sort_key = F.struct(text_bytes(), F.to_json(F.struct("*")))
    max_row = F.max_by(F.struct("*"), sort_key)
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a size.

    Tasks allocate several numbers per input byte, and Spark's default batch size is far larger.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "2m")


def release_memory() -> None:
    """Return freed memory to the OS, since Python workers would otherwise hold it across tasks."""
    pa.default_memory_pool().release_unused()
    # Only glibc retains freed memory, and only glibc provides malloc_trim.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def map_batches(
    rows: DataFrame, work: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply `work` to the Arrow columns of each batch. It must return columns matching `schema`."""
    use_small_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(work(*batch.columns), arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    work: Callable[[Groups], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Repartition `rows` by `key` and stream each partition's groups through `work`.

    Each group is an iterator of tuples sorted by `order`. Unlike ``applyInArrow``, this has
    negligible per-group overhead and does not need to hold an entire group in memory.
    """
    use_small_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    key_index = rows.columns.index(key)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        results = iter(
            work(group for _, group in groupby(records, lambda row: row[key_index]))
        )
        while chunk := list(islice(results, 10_000)):
            yield _to_record_batch(list(zip(*chunk)), arrow_schema)
        release_memory()

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, schema)
    )


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
