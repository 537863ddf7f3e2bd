"""Test that buffered tables are replaced atomically and their consumers see every change."""

from itertools import count

import pytest

from fxspark.session import create_literal_df, unique_name
from fxspark.sources.generations import Generations
from fxspark.sources.warehouse import Table, Warehouse, partition_by_month
from tests.builders import day, collect_rows, collect_sorted_rows

NOTES_TABLE = Table(
    "notes",
    ("code", "date"),
    partition_by_month("date"),
    buffered=True,
    indexed_by=("code",),
)
NOTES_SCHEMA = "code string, date date, value int"
OLD = [("a", day(n), 1) for n in range(20, 45)]
NEW = [("a", day(20), 7), ("b", day(70), 7)]


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def merge_row(warehouse, *row):
    warehouse.merge(
        NOTES_TABLE,
        create_literal_df(warehouse.spark, [row], f"{NOTES_SCHEMA}, outcome string"),
    )


def read_catalog_rows(warehouse):
    return collect_sorted_rows(
        warehouse.spark.table(warehouse.name(NOTES_TABLE)).drop("month")
    )


@pytest.fixture
def updated(spark, warehouse):
    warehouse.replace(NOTES_TABLE, create_literal_df(spark, OLD, NOTES_SCHEMA))
    merge_row(warehouse, "a", day(20), 2, "updated")
    return warehouse


@pytest.mark.parametrize("last_step", range(3))
def test_replace_is_atomic_on_failure_after_any_step(
    spark, updated, monkeypatch, last_step
):
    """Fail after each step: writing new rows, clearing stale changes and switching generations."""
    updated.replace(NOTES_TABLE, updated.read(NOTES_TABLE))
    merge_row(updated, "a", day(20), 3, "updated")
    original_rows = read_catalog_rows(updated)
    step_counter = count()

    def inject_failure(step):
        return lambda *args: step(*args) or (next(step_counter) == last_step and stop())

    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(Warehouse, "_create", inject_failure(Warehouse._create))
        patched.setattr(Generations, "advance", inject_failure(Generations.advance))
        updated.replace(NOTES_TABLE, create_literal_df(spark, NEW, NOTES_SCHEMA))
    assert read_catalog_rows(updated) == original_rows
    committed_rows = NEW if last_step == 2 else original_rows
    reopened = Warehouse(spark, updated.location, unique_name("fx"))
    assert collect_sorted_rows(reopened.read(NOTES_TABLE)) == committed_rows

    with pytest.raises(SimulatedFailure):
        updated.replace(
            NOTES_TABLE, create_literal_df(spark, NEW[:1], NOTES_SCHEMA), approve=stop
        )
    assert read_catalog_rows(updated) == committed_rows
    updated.replace(NOTES_TABLE, create_literal_df(spark, NEW, NOTES_SCHEMA))
    assert read_catalog_rows(updated) == NEW


def test_changes_from_earlier_generations_are_not_reapplied(spark, updated):
    other_warehouse = Warehouse(spark, updated.location, unique_name("fx"))
    assert other_warehouse.read(NOTES_TABLE).count() == len(OLD)
    for _ in range(2):
        updated.replace(
            NOTES_TABLE,
            updated.read(NOTES_TABLE).selectExpr("code", "date", "value + 10 AS value"),
        )
    merge_row(updated, "a", day(21), 0, "deleted")
    for reader in (updated, other_warehouse):
        assert collect_sorted_rows(reader.read(NOTES_TABLE))[:2] == [
            ("a", day(20), 22),
            ("a", day(22), 21),
        ]


def test_changes_are_logged_for_consumers_before_being_applied(
    spark, updated, monkeypatch
):
    assert updated.pending(NOTES_TABLE, "reader") is None
    updated.caught_up(NOTES_TABLE, "reader")
    merge_row(updated, "a", day(21), 1, "unchanged")
    merge_row(updated, "a", day(22), 0, "deleted")
    updated.fold(NOTES_TABLE)
    append = updated.append
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(updated, "append", lambda *args: stop(append(*args)))
        merge_row(updated, "a", day(23), 5, "updated")
    assert collect_sorted_rows(updated.pending(NOTES_TABLE, "reader")) == [
        ("a", day(22)),
        ("a", day(23)),
    ]
    updated.caught_up(NOTES_TABLE, "reader")
    assert collect_rows(updated.pending(NOTES_TABLE, "reader")) == []
    updated.replace(NOTES_TABLE, create_literal_df(spark, NEW, NOTES_SCHEMA))
    assert updated.pending(NOTES_TABLE, "reader") is None


def test_index_lists_every_month_and_never_overcounts(updated):
    def get_index_counts():
        return collect_sorted_rows(
            updated.occupancy(NOTES_TABLE).groupBy("code", "month").sum("records")
        )

    merge_row(updated, "a", day(22), 0, "deleted")
    merge_row(updated, "b", day(40), 0, "inserted")
    assert get_index_counts() == [
        ("a", 202501, 11),
        ("a", 202502, 13),
        ("b", 202502, 0),
    ]
    updated.fold(NOTES_TABLE)
    assert get_index_counts() == [
        ("a", 202501, 11),
        ("a", 202502, 13),
        ("b", 202502, 1),
    ]
    assert not any(
        "folded" in path for path in updated.occupancy(NOTES_TABLE).inputFiles()
    )


def test_index_stays_valid_after_failed_backfill(spark, updated, monkeypatch):
    updated.build_index(NOTES_TABLE)
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(Warehouse, "_index_entries", stop)
        updated.replace_partitions(
            NOTES_TABLE,
            [202502],
            create_literal_df(spark, [("c", day(40), 1)], NOTES_SCHEMA),
        )
    february_df = updated.occupancy(NOTES_TABLE).filter("month = 202502")
    assert collect_sorted_rows(february_df, "code", "records") == [("a", 0), ("c", 0)]


def test_compaction_threshold_uses_index_of_merged_months(spark, updated):
    updated.build_index(NOTES_TABLE)
    merge_row(updated, "a", day(40), 2, "updated")
    loads_df = updated._loads(NOTES_TABLE, [202501])
    assert not any("folded" in path for path in loads_df.inputFiles())
    # January has twelve compacted rows, so it can buffer three changes. One is already buffered.
    assert collect_rows(loads_df.groupBy("month").sum("excess")) == [(202501, -2)]
    buffered_counts = []
    for value in (3, 4, 5):
        merge_row(updated, "a", day(20), value, "updated")
        buffered_counts.append(
            updated.read(updated.parts(NOTES_TABLE).recent, [202501]).count()
        )
    assert buffered_counts == [2, 3, 0]


def test_read_returns_latest_change_regardless_of_merge_count_per_month(spark, updated):
    merge_row(updated, "a", day(20), 3, "updated")
    merge_row(updated, "a", day(40), 4, "updated")
    latest_rows = [("a", day(20), 5), ("a", day(40), 5)]
    updated.merge(NOTES_TABLE, create_literal_df(spark, latest_rows, NOTES_SCHEMA))
    assert updated.read(updated.parts(NOTES_TABLE).recent).count() == 5
    assert (
        collect_sorted_rows(updated.read(NOTES_TABLE).filter("value > 1"))
        == latest_rows
    )
