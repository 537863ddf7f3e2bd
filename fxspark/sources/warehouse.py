"""Named tables stored under one directory and registered in one catalog namespace.

Every table is rewritten through Spark's staging directory, so a failed job or a lost executor
leaves the existing rows in place; only the final directory renames aren't atomic.

A buffered table is a merge-on-read view over two `Parts`: a base table (`folded`) and a change log
(`recent`). Merges append to the change log, and a base partition is only compacted once enough of
its rows have changed. Merge cost therefore scales with batch size, regardless of how many
partitions late-arriving rows touch. There are two sets of parts, for odd and even generations. A
full replacement writes the inactive set and commits atomically by advancing the generation.

A consumer that maintains derived data can subscribe to a table. Changed keys are then written to
that consumer's outbox before the changes commit, and stay there until it acknowledges them.
"""

import os
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import in_date_range
from fxspark.operators.sieve import filter_bloom_matches, exclude_bloom_matches
from fxspark.session import (
    COMPRESSION,
    run_concurrently,
    get_folder_size,
    list_folder,
    materialize,
    observe_metrics,
    path_exists,
    shared_folder,
    temporary_steps,
    unique_name,
)
from fxspark.sources.generations import Generations

# Change metadata columns in the input to `Warehouse.merge`; not written to the target table.
STORED = "stored"
OUTCOME = "outcome"

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"

# A partition is compacted when its change log exceeds this fraction of its base row count.
COMPACTION_RATIO = 0.25
# Scan a partition with an IN filter if a batch has at most this many `indexed_by` values in it.
MAX_FILTER_VALUES = 200
# Base tables up to this size are faster to shuffle than to Bloom-filter against the change log.
SMALL_SIZE_BYTES = 4 * 1024**2

# Spark only stages partition overwrites, so an unpartitioned table is stored as a single
# partition of its parent directory, with this column name and value.
_SINGLE_PARTITION = ("copy", "current")


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that computes its integer value."""

    column: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table's name and layout. Merging into it requires both a key and a partitioning.

    A buffered table can maintain an index of the partitions containing each `indexed_by` value.
    Its files are then also sorted by these columns, which enables data skipping on selective scans.
    """

    name: str
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    buffered: bool = False
    indexed_by: tuple[str, ...] = ()

    def parts(self, generation: int) -> "Parts":
        """Return the physical tables that store `generation` of a buffered table."""
        suffix = "_odd" * (generation % 2)
        partitioning = self.partitioning
        base_name, log_name, index_name = (
            f"{self.name}_{part}{suffix}" for part in Parts._fields
        )
        return Parts(
            Table(base_name, self.key, partitioning, indexed_by=self.indexed_by),
            Table(log_name, self.key, partitioning),
            Table(
                index_name,
                partitioning=Partitioning(partitioning.column, partitioning.column),
            ),
        )

    def outbox(self, consumer: str) -> "Table":
        """Return the table that queues changed keys for `consumer`."""
        return Table(f"{self.name}_outbox_{consumer}")


class Parts(NamedTuple):
    """A buffered table's base table, change log (sequenced by ``merge_number``) and base index."""

    folded: Table
    recent: Table
    index: Table


# Validates a buffered table's new rows after they are written; raises to prevent the commit.
TableValidator = Callable[[Table, DataFrame], None]


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by the calendar month of `date_column`, with values such as 202505."""
    return Partitioning(
        "month", f"year(`{date_column}`) * 100 + month(`{date_column}`)"
    )


def month_partition_value(day: date) -> int:
    """Return the partition value that `partition_by_month` assigns to `day`."""
    return day.year * 100 + day.month


class Warehouse:
    """Stores tables as ``<location>/<name>`` and registers them as ``<namespace>.<name>``.

    A namespace maps to one location, and each table must have one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = "fx",
        file_format: str = "parquet",
    ) -> None:
        if not namespace.isidentifier():
            raise ValueError(f"Not a plain name for a namespace: {namespace!r}")
        is_uri = bool(urlparse(location).scheme)
        self.spark = spark
        self.location = location.rstrip("/") if is_uri else os.path.abspath(location)
        self.namespace = namespace
        self.file_format = file_format
        self._views: dict[str, str] = {}
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {{at}}",
            at=self.location,
        )
        registered_uri = spark.catalog.getDatabase(namespace).locationUri
        if not _is_same_folder(registered_uri, self.location):
            raise ValueError(
                f"The namespace {namespace} already belongs to {registered_uri}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        name = unique_name("fx")
        return cls(spark, f"{shared_folder(spark)}/{name}", name)

    def name(self, table: Table) -> str:
        """Return the qualified SQL name of `table`."""
        return f"{self.namespace}.{table.name}"

    def path(self, table: Table) -> str:
        """Return the storage path of `table`."""
        return f"{self.location}/{table.name}"

    def parts(self, table: Table) -> Parts:
        """Return the parts of a buffered table's current generation."""
        return table.parts(self._generations(table).current())

    def exists(self, table: Table) -> bool:
        """Return whether `table` exists in storage, re-registering it in the catalog if needed."""
        catalog = self.spark.catalog
        if table.buffered:
            return self._renew_view(table)
        if not path_exists(self.spark, self.path(table)):
            return False
        if catalog.tableExists(self.name(table)):
            return True
        try:
            path = self._folder(table) if self._has_folder(table) else self.path(table)
            catalog.createTable(
                self.name(table), path, self.file_format, compression=COMPRESSION
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        if table.partitioning:
            catalog.recoverPartitions(self.name(table))
        return True

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read `table` by name, or only the given `partitions`, without the partition column."""
        if not self.exists(table):
            raise LookupError(f"The table {self.name(table)} has not been built yet.")
        if table.partitioning is None:
            return self.spark.table(self.name(table))
        read_fn = (
            self._read_sifted
            if self._is_worth_sifting(table)
            else self._read_partitions
        )
        return read_fn(table, partitions).drop(table.partitioning.column)

    def read_dates(
        self, table: Table, start: date | None, end: date | None
    ) -> DataFrame:
        """Read a `partition_by_month` table from `start` to `end`, pruning all other months."""
        first = month_partition_value(start or date.min)
        last = month_partition_value(end or date.max)
        months = [month for month in self.partitions(table) if first <= month <= last]
        return self.read(table, months).filter(in_date_range(F.col("date"), start, end))

    def partitions(self, table: Table) -> list[int]:
        """Return the sorted partition values of `table`."""
        if table.buffered:
            base, change_log, _ = self.parts(table)
            return sorted({*self.partitions(base), *self.partitions(change_log)})
        entries = (
            name.partition("=") for name in list_folder(self.spark, self.path(table))
        )
        partition_col = table.partitioning.column
        return sorted(int(value) for name, _, value in entries if name == partition_col)

    def build_index(self, table: Table, twin: Table | None = None) -> None:
        """Build the current generation's index if it is missing. Later writes keep it up to date.

        `twin` is a table with the same keys and partitions, in files clustered by `indexed_by`.
        Counting its rows shuffles far less, and is valid while the change log of `table` is empty.
        """
        generations = self._generations(table)
        parts = self.parts(table)
        if self.exists(table) and not self._is_indexed(table):
            count_source = None if self.partitions(parts.recent) else twin
            self._create(parts.index, self._index_entries(parts.folded, count_source))
            generations.mark_indexed()

    def occupancy(self, table: Table) -> DataFrame:
        """Return the partitions of each `indexed_by` value, using only the index and change log.

        Every partition containing the value is listed, possibly more than once. The sum of
        ``records`` over these entries is a lower bound on the actual row count.
        """
        self.build_index(table)
        _, change_log, index = self.parts(table)
        index_cols = [*table.indexed_by, table.partitioning.column]
        entries = self.spark.table(self.name(index)).select(*index_cols, "records")
        if not self.exists(change_log):
            return entries
        changes = self.spark.table(self.name(change_log))
        return entries.union(
            changes.select(*index_cols, -F.col("is_deleted").cast("bigint"))
        )

    def pending(self, table: Table, consumer: str) -> DataFrame | None:
        """Return the distinct keys that may have changed since `consumer` last called `caught_up`.

        Return None if it needs a full refresh, because it has never called `caught_up` or the
        table has since been rebuilt.
        """
        if consumer not in self._generations(table).followers():
            return None
        if not self.exists(table.outbox(consumer)):
            return self.read(table).select(*table.key).limit(0)
        return self.read(table.outbox(consumer)).distinct()

    def caught_up(self, table: Table, consumer: str) -> None:
        """Acknowledge all changes to `table` for `consumer`, and subscribe it to later ones."""
        outbox = table.outbox(consumer)
        if self.exists(outbox):
            self._create(outbox, self._nothing_like(self.read(outbox)))
        self._generations(table).add_follower(consumer)

    def drop_followers(self, table: Table) -> None:
        """Unsubscribe all consumers of an unbuffered table, forcing them to do a full refresh."""
        if table.buffered:
            raise ValueError(
                f"The followers of {table.name} go only when it is replaced."
            )
        if self._generations(table).followers():
            self._generations(table).advance()

    def check_partitioning(self, table: Table) -> None:
        """Raise if a stored row's partition doesn't match the partition expression. Runs a job."""
        if not self.exists(table):
            return
        partitioning = table.partitioning
        is_misplaced = F.col(partitioning.column) != F.expr(partitioning.expression)
        if not self.spark.table(self.name(table)).filter(is_misplaced).isEmpty():
            raise ValueError(
                f"{self.name(table)} is not partitioned by {partitioning.expression}."
            )

    def replace(
        self, table: Table, df: DataFrame, approve: TableValidator | None = None
    ) -> None:
        """Create or fully overwrite `table` with `df`, which may be derived from the table itself.

        A buffered table is replaced atomically. Consumers of an unpartitioned table receive the
        keys of the rows that differ; consumers of any other table need a full refresh.

        A buffered table is written without an extra shuffle: each task writes one file for each
        partition in which it has rows.
        """
        if table.buffered:
            self._replace_generation(table, df, approve)
        elif approve:
            raise ValueError(
                f"{table.name} isn't buffered, so its rows can't wait for approval."
            )
        elif not self.exists(table):
            self.drop_followers(table)
            self._create(table, df)
        elif table.partitioning is None:
            with temporary_steps():
                self._replace_whole(table, self._post_differences(table, df))
        else:
            self.drop_followers(table)
            if self.read(table).dtypes == df.dtypes:
                self._overwrite(table, self.partitions(table), df)
                return
            with temporary_steps():
                self._create(table, materialize(df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to an unbuffered table, creating the table if needed."""
        if self.exists(table):
            aligned_df = df.select(self.read(table).columns)
            _cluster_for_write(table, aligned_df).write.insertInto(self.name(table))
        else:
            self._create(table, df)

    def replace_partitions(
        self,
        table: Table,
        partitions: Collection[int],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df` plus any existing rows passed in `retained_df`.

        Other partitions aren't touched. Retained rows are copied without a shuffle.
        """
        if not self.exists(table):
            self.replace(table, df)
            return
        if table.buffered:
            # Compact first: after a failure, leftover change records would override the new rows.
            self.fold(
                table, set(partitions) & set(self.partitions(self.parts(table).recent))
            )
        generations = self._generations(table)
        if generations.followers() or generations.is_indexed():
            affected_df = self.read(table, partitions).unionByName(df)
            self._post(table, affected_df)
            self._blank_index(table, partitions, affected_df)
        self._overwrite(table, partitions, df, retained_df)

    def beside_stored(self, table: Table, df: DataFrame) -> DataFrame:
        """Left join `df` to `table` by key, adding the matching row (or null) as struct `stored`.

        `df` is materialized once in ``<name>_incoming``. Only the table partitions it touches are
        read, and a Bloom filter limits their shuffle to little more than the matching rows.
        """
        if not self.exists(table):
            return df.withColumn(STORED, F.lit(None).cast(df.schema.toNullable()))
        incoming, partitions = self._stage(table, "incoming", df)
        existing = self._read_near(table, incoming, partitions)
        matches = filter_bloom_matches(existing, incoming, table.key).select(
            F.struct("*").alias(STORED)
        )
        return incoming.join(
            matches, _key_join_conditions(table, incoming, matches[STORED]), "left"
        )

    def merge(self, table: Table, changes: DataFrame) -> DataFrame:
        """Upsert `changes`, one row per key, touching only the affected partitions.

        A row whose `OUTCOME` is `DELETED` deletes its key instead. The changes are materialized
        once in ``<name>_changes``, with any `STORED` rows that they replace. That table is
        returned, and stays valid until the next merge.
        """
        change_feed, partitions = self._stage(table, "changes", changes)
        upserts = staged = change_feed.drop(STORED)
        if OUTCOME in staged.columns:
            upserts = staged.filter(F.col(OUTCOME) != DELETED).drop(OUTCOME)
        if not self.exists(table):
            self.replace(table, upserts)
        elif partitions and table.buffered:
            self._buffer(table, staged, partitions)
        elif partitions:
            existing = self.read(table, partitions)
            retained_df = existing.join(
                staged, _key_join_conditions(table, existing, staged), "left_anti"
            )
            self._post(table, staged)
            self._overwrite(table, partitions, upserts, retained_df)
        return change_feed

    def first_merge(self, table: Table, df: DataFrame) -> DataFrame:
        """Create `table` from `df`, and return its rows as inserts in the format of `merge`.

        The result reads from the table itself, so there is no copy in ``<name>_changes``. It stays
        valid until the table next changes.
        """
        self.replace(table, df)
        null_struct = F.lit(None).cast(df.schema.toNullable())
        return self.read(table).withColumns(
            {STORED: null_struct, OUTCOME: F.lit(INSERTED)}
        )

    def fold(self, table: Table, partitions: Collection[int] | None = None) -> None:
        """Compact a buffered table's change log into its base for `partitions` (default: all)."""
        partitions = (
            self.partitions(self.parts(table).recent)
            if partitions is None
            else partitions
        )
        if partitions:
            self._overwrite(table, partitions, self.read(table, partitions))

    def tables(self) -> list[Table]:
        """List the tables and views registered in the namespace."""
        entries = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        return [Table(row["tableName"]) for row in entries if not row["isTemporary"]]

    def table_row_counts(self, tables: Sequence[Table] | None = None) -> DataFrame:
        """Return the `row_count` and latest date-typed `date` of each table (default: all)."""
        stats = (
            _compute_table_stats(table, self.spark.table(self.name(table)))
            for table in tables or self.tables()
        )
        return reduce(DataFrame.unionByName, stats)

    def _generations(self, table: Table) -> Generations:
        return Generations(self.spark, f"{self.location}/generations/{table.name}")

    def _nothing_like(self, df: DataFrame) -> DataFrame:
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
        )
        return self.spark.range(0).select(*columns)

    def _folder(self, table: Table) -> str:
        return (
            self.path(table)
            if table.partitioning
            else f"{self.path(table)}/{'='.join(_SINGLE_PARTITION)}"
        )

    def _has_folder(self, table: Table) -> bool:
        return path_exists(self.spark, self._folder(table))

    def _create(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite `table` in place. Only safe when its existing data can be discarded."""
        _cluster_for_write(table, df, rebalance).write.saveAsTable(
            self.name(table),
            self.file_format,
            "overwrite",
            table.partitioning.column if table.partitioning else None,
            path=self._folder(table),
            partitionOverwriteMode="static",
            compression=COMPRESSION,
        )
        self.spark.catalog.refreshTable(self.name(table))

    def _replace_generation(
        self, table: Table, df: DataFrame, approve: TableValidator | None
    ) -> None:
        # After a failure, the view may still point to the parts that are about to be overwritten.
        self._renew_view(table)
        generations = self._generations(table)
        base, change_log, _ = table.parts(generations.current() + 1)
        # Skip the rebalance to avoid shuffling the whole table again.
        self._create(base, df, False)
        if path_exists(self.spark, self.path(change_log)):
            self._create(change_log, _to_change_records(self._nothing_like(df), 0))
        if approve:
            approve(table, self.read(base))
        generations.advance()
        self._renew_view(table, is_own_change=True)

    def _is_indexed(self, table: Table) -> bool:
        return self._generations(table).is_indexed() and self.exists(
            self.parts(table).index
        )

    def _index_entries(self, base: Table, twin: Table | None = None) -> DataFrame:
        index_cols = [*base.indexed_by, base.partitioning.column]
        df = self.spark.table(self.name(twin or base))
        return df.groupBy(index_cols).agg(F.count("*").alias("records"))

    def _blank_index(
        self, table: Table, partitions: Collection[int], df: DataFrame
    ) -> None:
        """Write zero-count index entries for `df`, valid whether or not its rows are stored."""
        index = self.parts(table).index
        partition_col = table.partitioning.column
        if self._is_indexed(table):
            entries = (
                _with_partition_column(table, df)
                .select(*table.indexed_by, partition_col)
                .distinct()
            )
            self._overwrite(index, partitions, entries.selectExpr("*", "0L AS records"))

    def _read_partitions(
        self, table: Table, partitions: Collection[int] | None
    ) -> DataFrame:
        df = self.spark.table(self.name(table))
        partition_col = table.partitioning.column
        return (
            df
            if partitions is None
            else df.filter(F.col(partition_col).isin(*partitions))
        )

    def _is_worth_sifting(self, table: Table) -> bool:
        if not table.buffered:
            return False
        base, change_log, _ = self.parts(table)
        has_changes = bool(self.partitions(change_log)) and self.exists(change_log)
        return (
            has_changes
            and get_folder_size(self.spark, self.path(base)) > SMALL_SIZE_BYTES
        )

    def _read_sifted(
        self, table: Table, partitions: Collection[int] | None
    ) -> DataFrame:
        """Return the rows of `_view_query`, shuffling only the base rows that may have changed."""
        base_df, changes = (
            self._read_partitions(part, partitions) for part in self.parts(table)[:2]
        )
        keys = [*table.key, table.partitioning.column]
        keys_match = [
            F.col(f"old.`{name}`").eqNullSafe(F.col(f"new.`{name}`")) for name in keys
        ]
        retained_df = (
            filter_bloom_matches(base_df, changes, keys)
            .alias("old")
            .join(changes.alias("new"), keys_match, "left_anti")
        )
        row_num = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("merge_number"))
        )
        latest_upserts = changes.withColumn("age", row_num).filter(
            "age = 1 AND NOT is_deleted"
        )
        return (
            exclude_bloom_matches(base_df, changes, keys)
            .union(retained_df)
            .union(latest_upserts.select(base_df.columns))
        )

    def _read_near(
        self, table: Table, df: DataFrame, partitions: list[int]
    ) -> DataFrame:
        """Read `partitions`, where possible skipping rows that cannot match a key in `df`."""
        if not table.indexed_by or len(partitions) < 2:
            return self.read(table, partitions)
        partition_col = table.partitioning.column
        row_num = F.row_number().over(
            Window.partitionBy(partition_col).orderBy(*table.indexed_by)
        )
        entries = (
            _with_partition_column(table, df)
            .select(partition_col, *table.indexed_by)
            .distinct()
        )
        entries = (
            entries.withColumn("place", row_num)
            .filter(F.col("place") <= MAX_FILTER_VALUES + 1)
            .collect()
        )
        full_scan_partitions = {
            row[partition_col]
            for row in entries
            if row["place"] > MAX_FILTER_VALUES or None in row
        }
        filtered_df = self.read(table, set(partitions) - full_scan_partitions)
        for name in table.indexed_by:
            filter_values = {
                row[name]
                for row in entries
                if row[partition_col] not in full_scan_partitions
            }
            filtered_df = filtered_df.filter(F.col(name).isin(*filter_values))
        return self.read(table, full_scan_partitions).union(filtered_df)

    def _overwrite(
        self,
        table: Table,
        partitions: Collection[int],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> set[int]:
        """Like `replace_partitions`, without notifying consumers. Return all rewritten partitions."""
        if table.buffered:
            parts = self.parts(table)
            rewritten = self._overwrite(parts.folded, partitions, df, retained_df)
            if self._is_indexed(table):
                is_rewritten = F.col(table.partitioning.column).isin(*rewritten)
                entries = self._index_entries(parts.folded).filter(is_rewritten)
                self._overwrite(parts.index, rewritten, entries)
            self._empty(parts.recent, rewritten)
            self._renew_view(table, is_own_change=True)
            return rewritten
        name = self.name(table)
        partition_col = table.partitioning.column
        output_df = _cluster_for_write(table, df)
        if retained_df is not None:
            output_df = _with_partition_column(table, retained_df).unionByName(
                output_df
            )
        output_df, get_metrics = observe_metrics(
            output_df, partitions=F.collect_set(partition_col)
        )
        output_df.write.option("partitionOverwriteMode", "dynamic").save(
            self.path(table),
            self.file_format,
            "overwrite",
            partition_col,
            compression=COMPRESSION,
        )
        written = set(get_metrics()["partitions"])
        if written:
            specs = " ".join(
                f"PARTITION ({partition_col} = {value})" for value in sorted(written)
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        # Dynamic overwrite skips partitions with no output rows, so truncate those explicitly.
        self._empty(table, set(partitions) - written)
        self.spark.catalog.refreshTable(name)
        return written | set(partitions)

    def _post(self, table: Table, changes: DataFrame) -> None:
        """Append the keys of `changes` to every consumer's outbox, skipping `UNCHANGED` rows."""
        if OUTCOME in changes.columns:
            changes = changes.filter(F.col(OUTCOME) != UNCHANGED)
        outboxes = map(table.outbox, self._generations(table).followers())
        appends = (
            partial(self.append, outbox, changes.select(*table.key))
            for outbox in outboxes
        )
        run_concurrently(self.spark, *appends)

    def _post_differences(self, table: Table, df: DataFrame) -> DataFrame:
        """Notify consumers of keys where `df` differs from `table`. Return `df`, computed once."""
        if not self._generations(table).followers():
            return df
        existing = self.read(table)
        if not table.key or existing.dtypes != df.dtypes:
            self.drop_followers(table)
            return df
        df = materialize(df)
        self._post(
            table, df.union(existing).groupBy(df.columns).count().filter("count = 1")
        )
        return df

    def _replace_whole(self, table: Table, df: DataFrame) -> None:
        partition_col, value = _SINGLE_PARTITION
        observed_df, get_metrics = observe_metrics(df, size=F.count("*"))
        output_df = observed_df.withColumn(partition_col, F.lit(value))
        output_df.write.option("partitionOverwriteMode", "dynamic").save(
            self.path(table),
            self.file_format,
            "overwrite",
            partition_col,
            compression=COMPRESSION,
        )
        if not get_metrics()["size"]:
            self._create(table, self._nothing_like(df))
            return
        # The table is external, so dropping and recreating it only updates the catalog schema.
        self.spark.sql(f"DROP TABLE {self.name(table)}")
        schema = df.schema.toNullable()
        self.spark.catalog.createTable(
            self.name(table),
            self._folder(table),
            self.file_format,
            schema,
            compression=COMPRESSION,
        )

    def _empty(self, table: Table, partitions: Collection[int]) -> None:
        for value in set(partitions) & set(self.partitions(table)):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(table)} "
                f"PARTITION ({table.partitioning.column} = {value}) TABLE {{nothing}}",
                nothing=self._nothing_like(self.read(table)),
            )

    def _buffer(self, table: Table, changes: DataFrame, partitions: list[int]) -> None:
        change_log = self.parts(table).recent
        plan_compaction = partial(self._overfull, table, changes, partitions)
        publish_changes = partial(self._post, table, changes)
        (to_compact, last_merge), _ = run_concurrently(
            self.spark, plan_compaction, publish_changes
        )
        self.append(change_log, _to_change_records(changes, last_merge + 1))
        self._renew_view(table, is_own_change=True)
        self.fold(table, to_compact)

    def _overfull(
        self, table: Table, changes: DataFrame, partitions: list[int]
    ) -> tuple[list[int], int]:
        """Return the partitions to compact once `changes` are added, and the last merge number.

        Merge numbers only order changes within a partition, so scanning `partitions` is enough.
        """
        partition_col = table.partitioning.column
        incoming_weights = _with_partition_column(table, changes).selectExpr(
            partition_col, "1D", "0L"
        )
        weights = self._loads(table, partitions).union(incoming_weights)
        totals = (
            weights.groupBy(partition_col)
            .agg(F.sum("excess"), F.max("merge_number"))
            .collect()
        )
        to_compact = [partition for partition, excess, _ in totals if excess > 0]
        return to_compact, max(merge_number for _, _, merge_number in totals)

    def _loads(self, table: Table, partitions: Collection[int]) -> DataFrame:
        """Return rows whose ``excess`` sums to each partition's changes over its compaction limit.

        If there is an index, it supplies the base row counts without a scan of the base table.
        """
        (base, change_log, index), partition_col = (
            self.parts(table),
            table.partitioning.column,
        )
        count_source, count_expr = (
            (index, "records") if self._is_indexed(table) else (base, "1")
        )
        weights = self.spark.table(self.name(count_source)).selectExpr(
            partition_col,
            f"-{COMPACTION_RATIO}D * {count_expr} AS excess",
            "0L AS merge_number",
        )
        if self.exists(change_log):
            changes = self.spark.table(self.name(change_log))
            weights = weights.union(
                changes.selectExpr(partition_col, "1D", "merge_number")
            )
        return weights.filter(F.col(partition_col).isin(*partitions))

    def _renew_view(self, table: Table, is_own_change: bool = False) -> bool:
        """Point the view at the current generation, and return whether that generation exists."""
        generation = self._generations(table).current()
        name = self.name(table)
        parts = table.parts(generation)
        catalog = self.spark.catalog
        has_changes = bool(self.partitions(parts.recent))
        expected_comment = (
            f"Generation {generation}" + " with recent changes" * has_changes
        )
        if self._views.get(name) == expected_comment:
            return True
        if not is_own_change and catalog.tableExists(name):
            self._views[name] = catalog.getTable(name).description
            if self._views[name] == expected_comment:
                return True
            # The parts are external tables, so this only refreshes their catalog metadata.
            for part in parts:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(part)}")
                self.exists(part)
        if not self.exists(parts.folded):
            return False
        query = self._view_query(
            table, parts, has_changes and self.exists(parts.recent)
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{expected_comment}' AS {query}"
        )
        self._views[name] = expected_comment
        return True

    def _view_query(self, table: Table, parts: Parts, has_changes: bool) -> str:
        """Build the merge-on-read query that applies each key's latest change to the base rows."""
        base_name = self.name(parts.folded)
        log_name = self.name(parts.recent)
        query = f"SELECT * FROM {base_name}"
        if has_changes:
            columns = ", ".join(
                f"`{name}`" for name in self.spark.table(base_name).columns
            )
            keys = [f"`{name}`" for name in (*table.key, table.partitioning.column)]
            query = f"""
                SELECT {columns} FROM {base_name} AS old
                ANTI JOIN {log_name} AS new ON {" AND ".join(f"old.{k} <=> new.{k}" for k in keys)}
                UNION ALL
                SELECT {columns} FROM (
                    SELECT *, row_number() OVER (
                        PARTITION BY {", ".join(keys)} ORDER BY merge_number DESC
                    ) AS age
                    FROM {log_name}
                )
                WHERE age = 1 AND NOT is_deleted
            """
        return query

    def _stage(
        self, table: Table, suffix: str, df: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Write `df` to a staging table; return its rows and the affected partitions of `table`."""
        staging_table = Table(f"{table.name}_{suffix}")
        df, get_metrics = observe_metrics(
            df, partitions=F.collect_set(F.expr(table.partitioning.expression))
        )
        self._create(staging_table, df)
        return self.read(staging_table), get_metrics()["partitions"]


def differs_from_stored(*columns: str) -> Column:
    """Check whether a row from `beside_stored` is new or differs in `columns` (null-safe)."""
    is_unchanged = F.struct(*columns) == F.struct(
        *(f"{STORED}.{name}" for name in columns)
    )
    return F.isnull(STORED) | ~is_unchanged


def _to_change_records(df: DataFrame, merge_number: int) -> DataFrame:
    is_deleted = F.col(OUTCOME) == DELETED if OUTCOME in df.columns else F.lit(False)
    metadata_cols = {
        "is_deleted": is_deleted,
        "merge_number": F.lit(merge_number).cast("bigint"),
    }
    return df.withColumns(metadata_cols).drop(OUTCOME)


def _is_same_folder(registered_uri: str, requested_uri: str) -> bool:
    """Compare locations, allowing for the catalog adding the file system and URL-encoding paths."""
    registered, requested = (
        urlparse(unquote(uri)) for uri in (registered_uri, requested_uri)
    )
    same_path = os.path.normpath(registered.path) == os.path.normpath(requested.path)
    return same_path and requested.netloc in ("", registered.netloc)


def _key_join_conditions(
    table: Table, left: DataFrame, right: DataFrame | Column
) -> list[Column]:
    return [left[column].eqNullSafe(right[column]) for column in table.key]


def _with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumn(
        table.partitioning.column, F.expr(table.partitioning.expression)
    )


def _cluster_for_write(
    table: Table, df: DataFrame, rebalance: bool = True
) -> DataFrame:
    """Cluster `df` for writing. `rebalance` costs a shuffle but produces fewer, larger files."""
    if table.partitioning is None:
        return df
    partition_col = table.partitioning.column
    output_df = _with_partition_column(table, df)
    if rebalance:
        output_df = output_df.hint("rebalance", partition_col)
    if table.indexed_by:
        return output_df.sortWithinPartitions(partition_col, *table.indexed_by)
    return output_df


def _compute_table_stats(table: Table, df: DataFrame) -> DataFrame:
    has_date_column = ("date", "date") in df.dtypes
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        (F.max("date") if has_date_column else F.lit(None).cast("date")).alias(
            "latest_date"
        ),
    )
