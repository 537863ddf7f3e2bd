"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory in `data_dir`."""

import re

from pyspark.sql import DataFrame, SparkSession

from fxspark.schemas import INPUT_SCHEMAS
from fxspark.session import path_exists, set_default_partition_sizes


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table `name` with its declared schema. Calls `set_default_partition_sizes`."""
    set_default_partition_sizes(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API response log for parsing.

    Response bodies are small on disk but slow to parse, so repartition first to balance the tasks.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_input(spark, data_dir, "api_responses").repartition(
        num_partitions, "response_id"
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Read input table `name` as a file stream, in micro-batches of up to roughly `batch_bytes`.

    The table must exist, even if only as an empty directory. Without this check, a stream on a
    mistyped path would wait forever.
    """
    path = f"{data_dir}/{name}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"There is no input table at {path}.")
    set_default_partition_sizes(spark)
    # The file stream source accepts a single file only through a glob pattern.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
