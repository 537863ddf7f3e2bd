"""JDBC access to the reporting database."""

import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from hashlib import sha256
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.session import is_single_process, local_scratch, unique_name

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.fxspark.database."
LOAD_ATTEMPTS = 3
EVERY_ROW, NO_ROW = "1 = 1", "1 = 0"

# A constant query in standard SQL; not every database allows a SELECT without FROM.
CONNECTION_TEST = (
    'SELECT "connection_test" FROM (VALUES (1)) AS probe ("connection_test")'
)

_ROWS_PER_BATCH = "10000"
# Suffixes of the staging tables for full replacements, upserted rows and keys to delete.
_STAGING_SUFFIXES = ("staged", "added", "removed")
# Rename statements for dialects that don't use ALTER TABLE, keyed by JDBC subprotocol.
_RENAME_SQL_BY_DIALECT = dict.fromkeys(("derby", "db2"), "RENAME TABLE {} TO {}")
# Keys that share a prefix of this length are treated as duplicate candidates.
_COMPARED_CHARACTERS = 100


class DatabaseError(RuntimeError):
    """The reporting database is unreachable, or its contents don't match what was written."""


class RowCountMismatchError(DatabaseError):
    """A table failed row count validation, so no changes were applied."""


class ChangeSet(NamedTuple):
    """Keys to delete (`removed`), rows to then insert (`added`) and final row count (`total`)."""

    removed: DataFrame
    added: DataFrame
    total: int


@dataclass(frozen=True, repr=False)
class Database:
    """JDBC connection settings. The password is redacted from the repr and connection errors.

    `connections` limits read and write parallelism, and `options` are passed through to
    Spark's JDBC source. With `keep_tables`, a full replacement copies rows into the existing
    table, which is slower than renaming but preserves grants, indexes and dependent views.
    """

    url: str
    user: str | None = None
    password: str | None = None
    connections: int = 8
    test_query: str = CONNECTION_TEST
    options: Mapping[str, str] = field(default_factory=dict)
    keep_tables: bool = False

    def __repr__(self) -> str:
        return f"Database({self.address!r}, user={self.user!r})"

    @property
    def address(self) -> str:
        """The URL, stripped of any parts that could contain a password."""
        if "@" in self.url:
            return ":".join(self.url.split(":")[:2])
        return re.split(r"[?;]", self.url)[0]

    @property
    def reader(self) -> str:
        """The ID of this database as a downstream reader of warehouse tables."""
        sanitized_url = re.sub(r"(?i)//.*@|(password|pwd)=[^;&]*", "", self.url)
        return "db" + sha256(f"{sanitized_url} {self.user}".encode()).hexdigest()[:10]

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Build connection settings from the ``spark.fxspark.database.*`` session config.

        The keys are ``url``, ``user``, ``password``, ``connections`` and ``keepTables``. Without
        a URL, a local-mode session falls back to an `embedded` database.
        """

        def get_conf(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        if get_conf("url"):
            connections = int(get_conf("connections") or cls.connections)
            credentials = (get_conf("user"), get_conf("password"))
            keep_tables = get_conf("keepTables") == "true"
            return cls(
                get_conf("url"), *credentials, connections, keep_tables=keep_tables
            )
        if not is_single_process(spark):
            raise DatabaseError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach."
            )
        return cls.embedded()

    @classmethod
    def embedded(cls) -> "Database":
        """Return settings for a new, empty schema in Spark's bundled Derby, for local experiments.

        The database runs in the driver JVM and opens no port, so other processes can't connect.
        """
        # Derby stores unbounded strings as CLOBs, which it can't compare, so disable pushdown.
        return cls(
            f"jdbc:derby:{local_scratch()}/reporting;create=true",
            user=unique_name("fx"),
            connections=4,
            options={"pushDownPredicate": "false", "batchsize": "1000"},
        )

    def jdbc_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC source."""
        credentials = {"user": self.user, "password": self.password}
        return {
            "url": self.url,
            "batchsize": _ROWS_PER_BATCH,
            "fetchsize": _ROWS_PER_BATCH,
            **{name: value for name, value in credentials.items() if value is not None},
            **self.options,
        }


def check_connection(spark: SparkSession, database: Database) -> None:
    """Run the connection test query, raising `DatabaseError` on failure."""
    with _redact_errors(database):
        read_jdbc_query(spark, database, database.test_query).collect()


def read_jdbc_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Push `query` down to the database and read its result."""
    return (
        spark.read.format("jdbc").options(**database.jdbc_options(), query=query).load()
    )


def read_jdbc_table(
    spark: SparkSession, database: Database, table: str, partition_by: str | None = None
) -> DataFrame:
    """Read a full table, optionally partitioned on the date or numeric column `partition_by`."""
    reader = spark.read.format("jdbc").options(**database.jdbc_options(), dbtable=table)
    if partition_by:
        bounds_query = f'SELECT MIN("{partition_by}") AS low, MAX("{partition_by}") AS high FROM {table}'
        lower_bound, upper_bound = read_jdbc_query(
            spark, database, bounds_query
        ).collect()[0]
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=database.connections,
            )
    return reader.load()


def count_jdbc_table(
    spark: SparkSession, database: Database, table: str, where: str = EVERY_ROW
) -> int:
    """Count the rows of `table` that match `where`, pushing the count down to the database."""
    query = f"SELECT COUNT(*) AS total FROM {table} WHERE {where}"
    return read_jdbc_query(spark, database, query).collect()[0][0]


def build_date_range_predicate(
    column: str, dates: Collection[date], max_ranges: int = 32
) -> str:
    """Build a SQL predicate on `column` that covers `dates` with at most `max_ranges` ranges.

    Databases limit statement length, so only the largest gaps between dates are excluded and the
    predicate may match additional dates.
    """
    sorted_dates = sorted(set(dates))
    if not sorted_dates:
        return NO_ROW
    gaps = (gap for gap in pairwise(sorted_dates) if (gap[1] - gap[0]).days > 1)
    largest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        sorted_dates[0],
        *(day for gap in largest_gaps for day in gap),
        sorted_dates[-1],
    ]
    return " OR ".join(
        f""""{column}" BETWEEN {{d '{start}'}} AND {{d '{end}'}}"""
        for start, end in zip(bounds[::2], bounds[1::2])
    )


def write_jdbc_table(df: DataFrame, database: Database, table: str) -> None:
    """Overwrite `table` with `df`. Each partition is written in its own transaction."""
    options = {**database.jdbc_options(), "numPartitions": str(database.connections)}
    df.write.format("jdbc").mode("overwrite").options(**options, dbtable=table).save()


def jdbc_table_exists(spark: SparkSession, database: Database, table: str) -> bool:
    """Return whether `table` is readable. Check the connection first: outages also return False."""
    try:
        read_jdbc_table(spark, database, table)
    except (Py4JJavaError, PySparkException):
        return False
    return True


def replace_jdbc_tables(
    spark: SparkSession, database: Database, contents: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Atomically replace all tables in `contents` and return their row counts.

    Executors load staging tables, which are validated by row count and swapped in within a single
    transaction.
    """
    with _cleanup_staging_tables(spark, database, list(contents)):
        row_counts = {
            name: _load_and_verify(df, database, f"{name}_staged")
            for name, df in contents.items()
        }
        existing_tables = {
            name for name in contents if jdbc_table_exists(spark, database, name)
        }
        rename_template = _RENAME_SQL_BY_DIALECT.get(
            database.url.split(":")[1], "ALTER TABLE {} RENAME TO {}"
        )
        with _transaction(spark, database) as connection:
            metadata = connection.getMetaData()
            has_transactional_ddl = (
                metadata.supportsDataDefinitionAndDataManipulationTransactions()
            )
            # Handle new tables first: on some databases a rename implicitly commits.
            for name in sorted(contents, key=existing_tables.__contains__):
                rename_sql = rename_template.format(f"{name}_staged", name)
                if name not in existing_tables:
                    _execute(connection, rename_sql)
                elif has_transactional_ddl and not database.keep_tables:
                    _execute(connection, f"DROP TABLE {name}", rename_sql)
                else:
                    insert_sql = _build_insert_select(
                        f"{name}_staged", name, contents[name].columns
                    )
                    _execute(connection, f"DELETE FROM {name}", insert_sql)
    return row_counts


def change_jdbc_tables(
    spark: SparkSession, database: Database, changes: Mapping[str, ChangeSet]
) -> None:
    """Apply all `changes` atomically. Keys must not be null.

    Executors load staging tables, then a single transaction runs the deletes and inserts. It is
    rolled back unless every table ends up with its expected row count. The operation is idempotent.
    """
    with _cleanup_staging_tables(spark, database, list(changes)):
        statements_per_table = [
            _stage_change(database, name, change) for name, change in changes.items()
        ]
        with _transaction(spark, database) as connection:
            for statements, (name, change) in zip(
                statements_per_table, changes.items()
            ):
                _execute(connection, *statements)
                count_result = connection.createStatement().executeQuery(
                    f"SELECT COUNT(*) FROM {name}"
                )
                count_result.next()
                if count_result.getLong(1) != change.total:
                    raise _row_count_error(name, count_result.getLong(1), change.total)


def find_duplicate_candidates(
    spark: SparkSession,
    database: Database,
    table: str,
    key: Sequence[str],
    where: str = EVERY_ROW,
) -> DataFrame:
    """Return the `key` columns of each row in `table` whose key the database considers a duplicate.

    The result includes all true duplicates, but Spark must rule out false positives: a database may
    ignore case or trailing spaces, and can group long strings only by prefix. Only rows that match
    `where` are checked.
    """
    varchar_type = f"VARCHAR({_COMPARED_CHARACTERS})"
    prefix_exprs = [
        f"""COALESCE(CAST(t."{name}" AS {varchar_type}), '')""" for name in key
    ]
    aliases = [f"part{i}" for i in range(len(key))]
    select_list = ", ".join(
        f"{expr} AS {alias}" for expr, alias in zip(prefix_exprs, aliases)
    )
    keys_subquery = (
        f"(SELECT {_quote_columns(key)}, {select_list} FROM {table} t WHERE {where})"
    )
    group_cols = ", ".join(aliases)
    duplicates_query = f"SELECT {group_cols} FROM {keys_subquery} grouped GROUP BY {group_cols} HAVING COUNT(*) > 1"
    join_condition = " AND ".join(
        f"suspects.{alias} = stored.{alias}" for alias in aliases
    )
    # Return early: some databases would run the join even when there are no duplicate keys.
    if not count_jdbc_table(spark, database, f"({duplicates_query}) suspects"):
        return read_jdbc_table(spark, database, table).select(*key).limit(0)
    # Without these hints, Derby uses a nested loop join. Other databases parse them as comments.
    query = (
        f"SELECT {_quote_columns(key)} FROM -- DERBY-PROPERTIES joinOrder=FIXED\n"
        f"{keys_subquery} stored, ({duplicates_query}) suspects -- DERBY-PROPERTIES joinStrategy=HASH\n"
        f"WHERE {join_condition}"
    )
    return read_jdbc_query(spark, database, query)


def _load_and_verify(df: DataFrame, database: Database, table: str) -> int:
    """Write `df` to `table`, retrying on a row count mismatch, and return the row count.

    If an executor is lost just after a task commits, the task is retried and duplicates its rows.
    No failure can drop rows silently, so matching counts guarantee an exact copy.
    """
    expected_count = df.count()
    for _ in range(LOAD_ATTEMPTS):
        write_jdbc_table(df, database, table)
        actual_count = count_jdbc_table(df.sparkSession, database, table)
        log.info(
            "%s: %d rows sent, %d in %s",
            table,
            expected_count,
            actual_count,
            database.address,
        )
        if actual_count == expected_count:
            return actual_count
    raise _row_count_error(table, actual_count, expected_count)


def _stage_change(database: Database, table: str, change: ChangeSet) -> list[str]:
    """Load `change` into staging tables and return the SQL statements that apply it."""
    removed_df, added_df, _ = change
    string_cols = [name for name, dtype in removed_df.dtypes if dtype == "string"]
    byte_length = F.greatest(*map(F.octet_length, string_cols), F.lit(1), F.lit(1))
    max_length = removed_df.agg(F.max(byte_length)).first()[0]
    if max_length is None and added_df.isEmpty():
        return []
    varchar_type = f"VARCHAR({max_length or 1})"
    options = {**database.jdbc_options(), "numPartitions": str(database.connections)}
    if string_cols:
        options["createTableColumnTypes"] = ", ".join(
            f"{name} {varchar_type}" for name in string_cols
        )
    removed_df.write.save(
        None, "jdbc", "overwrite", dbtable=f"{table}_removed", **options
    )
    _load_and_verify(added_df, database, f"{table}_added")

    def build_match_condition(name: str) -> str:
        staged_col = f'gone."{name}"'
        target_col = f'{table}."{name}"'
        if name not in string_cols:
            return f"{staged_col} = {target_col}"
        # Some databases can't compare their largest string type, and some ignore trailing spaces.
        return f"{staged_col} = CAST({target_col} AS {varchar_type}) AND LENGTH({staged_col}) = LENGTH({target_col})"

    date_cols = [name for name, dtype in removed_df.dtypes if dtype == "date"]
    # Date columns are also looked up on their own, so they lead the index to avoid a full scan.
    index_cols = _quote_columns(
        sorted(removed_df.columns, key=lambda name: name not in date_cols)
    )
    index_statements = [
        f"CREATE INDEX {table}_removed_key ON {table}_removed ({index_cols})"
    ]
    join_condition = " AND ".join(map(build_match_condition, removed_df.columns))
    delete_predicate = (
        f"EXISTS (SELECT 1 FROM {table}_removed gone WHERE {join_condition})"
    )
    # Not every database can index long strings, but a date index alone avoids most of the scan.
    for date_col in date_cols:
        delete_predicate = f'"{date_col}" IN (SELECT "{date_col}" FROM {table}_removed) AND {delete_predicate}'
        if not _has_index(removed_df.sparkSession, database, table, date_col):
            index_statements.append(
                f'CREATE INDEX {unique_name(table)} ON {table} ("{date_col}")'
            )
    insert_sql = _build_insert_select(f"{table}_added", table, added_df.columns)
    return [
        *index_statements,
        f"DELETE FROM {table} WHERE {delete_predicate}",
        insert_sql,
    ]


def _has_index(
    spark: SparkSession, database: Database, table: str, column: str
) -> bool:
    with _transaction(spark, database) as connection:
        metadata = connection.getMetaData()
        table_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        index_info = metadata.getIndexInfo(
            None, connection.getSchema(), table_name, False, True
        )
        return any(
            index_info.getString("COLUMN_NAME") == column
            for _ in iter(index_info.next, False)
        )


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _build_insert_select(source: str, target: str, columns: Sequence[str]) -> str:
    return f"INSERT INTO {target} ({_quote_columns(columns)}) SELECT {_quote_columns(columns)} FROM {source}"


def _row_count_error(table: str, actual: int, expected: int) -> RowCountMismatchError:
    return RowCountMismatchError(
        f"{table} has {actual} rows in the database instead of {expected}."
    )


def _execute(connection: JavaObject, *statements: str) -> None:
    for statement in statements:
        connection.createStatement().executeUpdate(statement)


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    """Yield a JDBC connection that commits on success and rolls back on failure.

    A direct connection is needed because Spark's JDBC source can only read and insert.
    """
    properties = spark._jvm.java.util.Properties()
    for name, value in database.jdbc_options().items():
        properties.setProperty(name, value)
    with _redact_errors(database):
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            database.url, properties
        )
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


@contextmanager
def _cleanup_staging_tables(
    spark: SparkSession, database: Database, tables: Sequence[str]
) -> Iterator[None]:
    """Drop the staging tables for `tables` on exit, including any left by an interrupted run."""
    try:
        yield
    finally:
        staging_tables = (
            f"{table}_{suffix}" for table in tables for suffix in _STAGING_SUFFIXES
        )
        drop_statements = [
            f"DROP TABLE {name}"
            for name in staging_tables
            if jdbc_table_exists(spark, database, name)
        ]
        if drop_statements:
            with _transaction(spark, database) as connection:
                _execute(connection, *drop_statements)


@contextmanager
def _redact_errors(database: Database) -> Iterator[None]:
    """Re-raise failures as a short, redacted `DatabaseError`; the original may leak the full URL."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        cause = str(getattr(error, "java_exception", error)).splitlines()[0]
        cause = cause.replace(database.url, database.address)
        if database.password:
            cause = cause.replace(database.password, "***")
        raise DatabaseError(f"Can't reach {database.address}: {cause}") from None
