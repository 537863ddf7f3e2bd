"""Test JDBC publishing against the Derby database embedded in the test session's JVM."""

import re
import traceback
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from fxspark.session import create_literal_df
from fxspark.sources import database as databases
from fxspark.sources.database import (
    SETTINGS_PREFIX,
    ChangeSet,
    Database,
    DatabaseError,
    change_jdbc_tables,
    check_connection,
    build_date_range_predicate,
    read_jdbc_query,
    read_jdbc_table,
    replace_jdbc_tables,
    find_duplicate_candidates,
    write_jdbc_table,
)
from fxspark.sources.warehouse import Table
from tests.builders import (
    RATES_SCHEMA,
    day,
    collect_rows,
    make_rate_series,
    collect_sorted_rows,
)

COPIED_TABLE = Table("copied", ("base", "quote", "date"))

# Dummy value for tests, not a real credential.
PASSWORD = "not-a-real-password"


@pytest.fixture
def database():
    return Database.embedded()


def list_tables(spark, database):
    query = (
        "SELECT tablename FROM sys.systables JOIN sys.sysschemas USING (schemaid) "
        f"WHERE schemaname = '{database.user.upper()}'"
    )
    return {
        name.lower()
        for (name,) in collect_rows(read_jdbc_query(spark, database, query))
    }


def read_copied_rates(spark, database, table_name=COPIED_TABLE.name):
    return [
        rate
        for (rate,) in collect_sorted_rows(
            read_jdbc_table(spark, database, table_name), "rate"
        )
    ]


def build_rate_grid(spark, quotes, days, rate=1.0):
    return create_literal_df(
        spark, [("EUR", q, day(n), rate) for q in quotes for n in days], RATES_SCHEMA
    )


def measure_peak_row_count(connection, statement):
    """Execute `statement` and return the highest row count of any step in Derby's query plan."""
    cursor = connection.createStatement()
    cursor.setQueryTimeout(30)
    cursor.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
    if cursor.execute(statement):
        list(iter(cursor.getResultSet().next, False))
    plan = cursor.executeQuery("VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()")
    plan.next()
    return max(
        map(int, re.findall(r"(?:Rows seen = |rows visited=)(\d+)", plan.getString(1)))
    )


def test_parallel_read_preserves_edge_case_values(spark, database):
    edge_case_rows = [
        ("EUR", "USD", day(1), 1e-300),
        ("EUR", "USD ", day(90), 0.1),
        (None, "😀", None, None),
    ]
    write_jdbc_table(
        create_literal_df(spark, edge_case_rows, RATES_SCHEMA), database, "odd"
    )
    jdbc_df = read_jdbc_table(spark, database, "odd", partition_by="date")
    assert jdbc_df.rdd.getNumPartitions() == database.connections
    assert collect_sorted_rows(jdbc_df) == edge_case_rows
    assert collect_rows(jdbc_df.filter("quote = 'USD '"), "rate") == [(0.1,)]


@pytest.mark.parametrize(
    "url",
    [
        f"jdbc:nothing://host/reports?user=etl&password={PASSWORD}",
        f"jdbc:nothing://etl:{PASSWORD}@host/reports",
        f"jdbc:nothing://etl:{PASSWORD}?/@host/reports",
        f"jdbc:derby:memory:missing;password={PASSWORD}",
    ],
)
def test_unreachable_database_raises_without_leaking_password(spark, url):
    database = Database(url)
    with pytest.raises(DatabaseError, match="Can't reach jdbc:") as exc_info:
        check_connection(spark, database)
    assert PASSWORD not in "".join(traceback.format_exception(exc_info.value)) + repr(
        database
    )


def test_settings_are_read_from_session_config(spark, settings):
    config = {
        "url": "jdbc:any:db",
        "user": "etl",
        "password": PASSWORD,
        "connections": "3",
    }
    for name, value in config.items():
        settings(SETTINGS_PREFIX + name, value)
    database = Database.from_session(spark)
    assert database == Database("jdbc:any:db", "etl", PASSWORD, 3)
    assert PASSWORD not in f"{database} {database!r}"


def test_cluster_does_not_fall_back_to_embedded_database():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="local-cluster[2,1,1024]")
    )
    with pytest.raises(DatabaseError, match="all executors reach"):
        Database.from_session(cluster_session)


@pytest.mark.parametrize("keep_tables", [False, True])
def test_multi_table_replace_is_atomic(spark, database, monkeypatch, keep_tables):
    database, execute = replace(database, keep_tables=keep_tables), databases._execute
    old_df = make_rate_series(spark, 1.0)
    new_df = make_rate_series(spark, 2.0, 3.0)
    replace_jdbc_tables(spark, database, {"one": old_df, "two": old_df})

    def get_database_state():
        table_rates = (
            read_copied_rates(spark, database, name) for name in ("one", "two")
        )
        return list_tables(spark, database), *table_rates

    def fail_during_swap(connection, *statements):
        execute(connection, *statements)
        if statements[0].endswith(" two"):
            raise ConnectionError

    failing_df = new_df.withColumn("rate", F.raise_error("lost").cast("double"))
    with pytest.raises(PySparkException, match="lost"):
        replace_jdbc_tables(spark, database, {"one": new_df, "two": failing_df})
    assert get_database_state() == ({"one", "two"}, [1], [1])
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(databases, "_execute", fail_during_swap)
        replace_jdbc_tables(spark, database, {"one": new_df, "two": new_df})
    assert get_database_state() == ({"one", "two"}, [1], [1])

    write_jdbc_table(old_df, database, "two_added")
    assert replace_jdbc_tables(spark, database, {"one": new_df, "two": new_df}) == {
        "one": 2,
        "two": 2,
    }
    assert get_database_state() == ({"one", "two"}, [2, 3], [2, 3])


def test_applying_changes_does_not_rescan_keys_for_each_row(
    spark, database, monkeypatch
):
    write_jdbc_table(
        build_rate_grid(spark, ["Q1", "Q1 "], range(1, 51)), database, COPIED_TABLE.name
    )
    # Use enough keys to exceed Derby's hash table size limit.
    changed_df = build_rate_grid(
        spark, [f"Q{n}" for n in range(4000)], [2, *range(50, 59)], rate=2.0
    )
    peak_row_counts, execute = [], databases._execute

    def measure_deletions(connection, *statements):
        for statement in statements:
            if statement.startswith("DELETE"):
                peak_row_counts.append(measure_peak_row_count(connection, statement))
            else:
                execute(connection, statement)

    monkeypatch.setattr(databases, "_execute", measure_deletions)
    change_set = ChangeSet(
        changed_df.select(*COPIED_TABLE.key), changed_df, total=40_098
    )
    change_jdbc_tables(spark, database, {COPIED_TABLE.name: change_set})
    assert read_copied_rates(spark, database) == [1] * 98 + [2] * 40_000
    assert max(peak_row_counts) <= change_set.total


def test_password_change_preserves_consumer_id():
    old_db, new_db = (
        Database(f"jdbc:any://host/reports?password={PASSWORD}{n}") for n in range(2)
    )
    assert old_db.reader == new_db.reader != Database("jdbc:any://host/other").reader


def test_duplicate_audit_does_not_rescan_published_table(spark, database, monkeypatch):
    # Use enough rows to exceed Derby's hash table size limit.
    rates_df = build_rate_grid(
        spark, [*(f"Q{n}" for n in range(100)), "Q1 "], range(1, 151)
    )
    write_jdbc_table(rates_df, database, COPIED_TABLE.name)
    peak_row_counts = []

    def measure_query(spark, database, query):
        with databases._transaction(spark, database) as connection:
            peak_row_counts.append(
                measure_peak_row_count(connection, f"SELECT * FROM ({query}) wrapped")
            )
        return read_jdbc_query(spark, database, query)

    monkeypatch.setattr(databases, "read_jdbc_query", measure_query)
    candidates_df = find_duplicate_candidates(
        spark, database, COPIED_TABLE.name, COPIED_TABLE.key
    )
    assert collect_sorted_rows(candidates_df) == collect_sorted_rows(
        rates_df.filter("quote IN ('Q1', 'Q1 ')"), *COPIED_TABLE.key
    )
    assert max(peak_row_counts) <= rates_df.count()


@pytest.mark.parametrize(
    "wanted, max_ranges, covered",
    [
        ([], 1, []),
        ([9, 2, 3, 3, 5], 3, [2, 3, 5, 9]),
        ([9, 2, 3, 3, 5], 2, [2, 3, 4, 5, 9]),
        ([2, 5], 1, [2, 3, 4, 5]),
        (range(1, 65, 2), 32, range(1, 65, 2)),
    ],
)
def test_date_range_predicate_excludes_widest_gaps(
    spark, database, wanted, max_ranges, covered
):
    write_jdbc_table(make_rate_series(spark, *[1.0] * 70), database, COPIED_TABLE.name)
    predicate = build_date_range_predicate("date", [day(n) for n in wanted], max_ranges)
    matched_df = read_jdbc_query(
        spark, database, f'SELECT "date" FROM {COPIED_TABLE.name} WHERE {predicate}'
    )
    assert collect_sorted_rows(matched_df) == [(day(n),) for n in covered]
