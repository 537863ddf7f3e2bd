"""Spark session setup, shared scratch storage and materialization that survives executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
COMPRESSION = "zstd"

MetricsGetter = Callable[[], dict[str, Any]]

# Maps each DataFrame returned by `materialize` in this run to its backing directory.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Materialized DataFrames that the innermost active `temporary_steps` block will clean up.
_TEMPORARY_FRAMES: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary", default=None
)

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of each column expression costs about a dozen JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rate data compresses to about 10% of its size in files and 25% in shuffles. With Spark's default
# partition sizes, a single task would aggregate or sort up to ten million rows.
_PARTITION_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def build_session(
    name: str = "fxspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Configure resources through `settings` or ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_partition_sizes(spark: SparkSession) -> None:
    """Apply each default partition size unless the session already configures it."""
    for key, size in _PARTITION_SIZE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@cache
def local_scratch() -> str:
    """Return a per-process temporary directory that is deleted on exit."""
    scratch_dir = tempfile.mkdtemp(prefix="fxspark-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return scratch_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    return local_scratch()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in the directory `path`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [entry.getPath().getName() for entry in entries]


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at `path`, including parent directories, unless it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent `steps` concurrently so that small jobs don't leave the cluster idle.

    Returns their results. If a step fails, its exception is raised after all steps have finished.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(step)) for step in steps
        ]
    return [future.result() for future in futures]


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a directory or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back, truncating lineage.

    Unlike a checkpoint, the result has accurate size statistics. Spark checks them before
    broadcasting, and size estimates don't compound across loop iterations.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/{unique_name('rows')}"
    rows.write.parquet(path, compression=COMPRESSION)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    if (temp_dfs := _TEMPORARY_FRAMES.get()) is not None:
        temp_dfs.append(materialized_df)
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the directories backing materialized DataFrames that are no longer needed."""
    for df in dfs:
        fs, hadoop_path = _resolve_hadoop_path(
            df.sparkSession, _MATERIALIZED_PATHS.pop(df)
        )
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything that `materialize` wrote within the block, even on failure.

    Write results out before the block exits, or pass a materialized DataFrame to the yielded
    function to promote it to the enclosing scope.
    """
    outer_dfs, temp_dfs = _TEMPORARY_FRAMES.get(), []

    def retain(df: DataFrame) -> DataFrame:
        temp_dfs.remove(df)
        if outer_dfs is not None:
            outer_dfs.append(df)
        return df

    token = _TEMPORARY_FRAMES.set(temp_dfs)
    try:
        yield retain
    finally:
        _TEMPORARY_FRAMES.reset(token)
        drop_materialized(*(df for df in temp_dfs if df in _MATERIALIZED_PATHS))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, MetricsGetter]:
    """Attach aggregate `metrics` to `rows`, to be computed during the next action.

    Call the returned getter after that action. Counts are exact only if no shuffle follows,
    because Spark counts one attempt per result task but every attempt of an upstream stage.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]

    def get_metrics() -> dict[str, Any]:
        try:
            return observation.get
        except Py4JJavaError:
            # Spark prunes empty stages from the plan, along with their observed metrics.
            return rows.agg(*metric_cols).collect()[0].asDict()

    return rows.observe(observation, *metric_cols), get_metrics


def materialize_with(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute exact aggregate `metrics` in the same pass."""
    rows, get_metrics = observe_metrics(rows, **metrics)
    return materialize(rows), get_metrics()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal `rows` without starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)
