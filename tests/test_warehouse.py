from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fxspark.session import (
    CHECKPOINT_DIR,
    materialize,
    shared_folder,
    create_literal_df,
    unique_name,
)
from fxspark.sources.warehouse import Table, Warehouse, partition_by_month
from tests.builders import day, collect_rows, collect_sorted_rows

NOTES_TABLE = Table("notes", ("code", "date"), partition_by_month("date"))
NOTES_SCHEMA = "code string, date date, value int"
JANUARY = day(5)
FEBRUARY = day(40)
MARCH = day(70)


@pytest.fixture
def stored(spark, warehouse):
    rows = [("a", JANUARY, 1), (None, FEBRUARY, 2), ("b", FEBRUARY, 3), ("c", MARCH, 4)]
    warehouse.replace(NOTES_TABLE, create_literal_df(spark, rows, NOTES_SCHEMA))
    return warehouse


def list_partition_files(warehouse, month):
    return sorted(Path(warehouse.path(NOTES_TABLE), f"month={month}").glob("*.parquet"))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_overwrites_all_partitions(spark, stored, settings, mode):
    settings("spark.sql.sources.partitionOverwriteMode", mode)
    stored.replace(
        NOTES_TABLE, create_literal_df(spark, [("z", JANUARY, 9)], NOTES_SCHEMA)
    )
    assert collect_rows(stored.read(NOTES_TABLE)) == [("z", JANUARY, 9)]
    assert collect_rows(
        spark.sql(f"SELECT code, month FROM {stored.name(NOTES_TABLE)}")
    ) == [("z", 202501)]


def test_replace_allows_schema_change(spark, stored):
    stored.replace(
        NOTES_TABLE, create_literal_df(spark, [("z", MARCH)], "code string, date date")
    )
    assert collect_rows(stored.read(NOTES_TABLE)) == [("z", MARCH)]


def test_merge_upserts_and_deletes_only_in_affected_partitions(spark, stored):
    january_files = list_partition_files(stored, 202501)
    changes = [
        (None, FEBRUARY, 20, "updated"),
        ("c", MARCH, 4, "deleted"),
        ("d", day(100), 5, "inserted"),
    ]
    for _ in range(2):
        stored.merge(
            NOTES_TABLE,
            create_literal_df(spark, changes, f"{NOTES_SCHEMA}, outcome string"),
        )
        assert collect_sorted_rows(stored.read(NOTES_TABLE), "code", "value") == [
            ("a", 1),
            ("b", 3),
            ("d", 5),
            (None, 20),
        ]
    assert list_partition_files(stored, 202501) == january_files != []


def test_join_to_stored_rows_is_null_safe(spark, stored):
    incoming_df = create_literal_df(
        spark, [(None, FEBRUARY, 20), ("a", FEBRUARY, 10)], NOTES_SCHEMA
    )
    joined_df = stored.beside_stored(NOTES_TABLE, incoming_df)
    assert collect_sorted_rows(joined_df, "value", "stored.value") == [
        (10, None),
        (20, 2),
    ]


def test_failed_replace_preserves_existing_rows(stored):
    original_rows = collect_sorted_rows(stored.read(NOTES_TABLE))
    failing_df = stored.read(NOTES_TABLE).withColumn(
        "value", F.raise_error("lost").cast("int")
    )
    with pytest.raises(PySparkException, match="lost"):
        stored.replace(NOTES_TABLE, failing_df)
    assert collect_sorted_rows(stored.read(NOTES_TABLE)) == original_rows


def test_new_namespace_discovers_existing_table_files(spark, stored):
    reopened = Warehouse(spark, stored.location, unique_name("fx"))
    assert collect_sorted_rows(reopened.read(NOTES_TABLE)) == collect_sorted_rows(
        stored.read(NOTES_TABLE)
    )
    assert collect_rows(reopened.read(NOTES_TABLE, [202503]), "code") == [("c",)]
    assert not reopened.exists(Table("other"))
    with pytest.raises(LookupError, match="has not been built"):
        reopened.read(Table("other"))


def test_namespace_cannot_be_shared_between_locations(spark, stored, tmp_path):
    assert Warehouse(spark, f"file://{stored.location}/", stored.namespace).exists(
        NOTES_TABLE
    )
    with pytest.raises(ValueError, match="already belongs to"):
        Warehouse(spark, str(tmp_path), stored.namespace)


def test_failed_initial_write_does_not_create_table(spark, warehouse):
    notes_df = create_literal_df(spark, [("a", JANUARY, 1)], NOTES_SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(
            NOTES_TABLE, notes_df.repartition(2).filter(F.raise_error("lost").isNull())
        )
    Path(warehouse.path(NOTES_TABLE), "_temporary").mkdir(parents=True, exist_ok=True)
    assert not warehouse.exists(NOTES_TABLE)
    warehouse.merge(NOTES_TABLE, notes_df)
    assert collect_rows(warehouse.read(NOTES_TABLE)) == [("a", JANUARY, 1)]


def test_row_counts_cover_every_listed_table(spark, stored):
    stored.replace(Table("plain"), spark.range(3))
    assert collect_sorted_rows(stored.table_row_counts()) == [
        ("notes", 4, MARCH),
        ("plain", 3, None),
    ]


def test_supports_orc_format_and_special_characters_in_path(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's 100% here"), unique_name("fx"), "orc"
    )
    for value in (1, 2):
        warehouse.merge(
            NOTES_TABLE, create_literal_df(spark, [("a", JANUARY, value)], NOTES_SCHEMA)
        )
    assert collect_rows(warehouse.read(NOTES_TABLE)) == [("a", JANUARY, 2)]
    assert list(tmp_path.rglob("*.orc"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_DIR) in path for path in files)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("value", ["value", "text"])
def test_failed_write_preserves_unpartitioned_table(spark, warehouse, value):
    table = Table("plain")
    warehouse.replace(table, spark.range(3).toDF("value"))
    fail_on_last_row = F.when(F.col("id") == 999, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(
            table, spark.range(1000).select(fail_on_last_row.alias(value))
        )
    assert collect_sorted_rows(spark.table(warehouse.name(table))) == [(0,), (1,), (2,)]
    warehouse.replace(table, warehouse.read(table).filter("value > 1").toDF(value))
    reopened = Warehouse(spark, warehouse.location, unique_name("fx"))
    assert (reopened.read(table).columns, collect_rows(reopened.read(table))) == (
        [value],
        [(2,)],
    )
    warehouse.replace(table, warehouse.read(table).limit(0))
    assert collect_rows(warehouse.read(table)) == []


def test_buffered_changes_are_visible_before_and_after_compaction(spark, warehouse):
    table = Table("buffered", NOTES_TABLE.key, NOTES_TABLE.partitioning, buffered=True)
    expected = {f"n{n}": n for n in range(40)}
    warehouse.replace(
        table,
        create_literal_df(
            spark,
            [(code, MARCH, value) for code, value in expected.items()],
            NOTES_SCHEMA,
        ),
    )
    base_files = warehouse.read(warehouse.parts(table).folded).inputFiles()

    def read_values_by_code(source_warehouse):
        return dict(collect_rows(source_warehouse.read(table), "code", "value"))

    for change in (
        ("n1", MARCH, 7, "updated"),
        ("n1", MARCH, 8, "updated"),
        ("n2", MARCH, 0, "deleted"),
    ):
        warehouse.merge(
            table, create_literal_df(spark, [change], f"{NOTES_SCHEMA}, outcome string")
        )
    expected["n1"] = 8
    del expected["n2"]
    assert (
        read_values_by_code(Warehouse(spark, warehouse.location, unique_name("fx")))
        == expected
    )
    assert warehouse.read(warehouse.parts(table).folded).inputFiles() == base_files
    warehouse.fold(table)
    assert read_values_by_code(warehouse) == expected
    assert collect_rows(warehouse.read(warehouse.parts(table).recent)) == []

    warehouse.merge(table, create_literal_df(spark, [("n3", MARCH, 9)], NOTES_SCHEMA))
    warehouse.replace(table, create_literal_df(spark, [("n3", MARCH, 1)], NOTES_SCHEMA))
    assert read_values_by_code(warehouse) == {"n3": 1}
