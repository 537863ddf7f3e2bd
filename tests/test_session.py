"""Tests that cleanup drops intermediate tables after use and leaves all other tables intact."""

from pathlib import Path

import pytest

from fxspark import session
from fxspark.session import (
    run_concurrently,
    drop_materialized,
    materialize,
    temporary_steps,
)


@pytest.fixture
def folder(monkeypatch, tmp_path):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    return tmp_path


def count_tables(directory: Path) -> int:
    return len(list(directory.iterdir()))


def test_scope_exit_preserves_only_preexisting_and_retained_tables(spark, folder):
    existing_df = materialize(spark.range(3))
    with temporary_steps() as retain:
        drop_materialized(materialize(existing_df))
        result_df = retain(materialize(materialize(existing_df).filter("id > 0")))
        assert count_tables(folder) == 3
    assert (count_tables(folder), existing_df.count(), result_df.count()) == (2, 3, 2)


def test_outer_scope_drops_table_retained_by_inner_scope(spark, folder):
    with temporary_steps():
        with temporary_steps() as retain:
            result_df = retain(materialize(spark.range(3)))
        assert result_df.count() == 3
    assert count_tables(folder) == 0


def test_scope_drops_intermediate_tables_on_error(spark, folder):
    with pytest.raises(ZeroDivisionError), temporary_steps():
        materialize(spark.range(1)).count() / 0
    assert count_tables(folder) == 0


def test_concurrent_steps_all_finish_and_share_enclosing_scope(spark, folder):
    materialized_dfs = []
    with pytest.raises(ZeroDivisionError), temporary_steps():
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: materialized_dfs.append(materialize(spark.range(1))),
        )
    assert (len(materialized_dfs), count_tables(folder)) == (1, 0)


def test_input_table_is_never_dropped(spark, folder):
    spark.range(3).write.parquet(str(folder / "input"))
    with temporary_steps():
        input_df = spark.read.parquet(str(folder / "input"))
    with pytest.raises(KeyError):
        drop_materialized(input_df)
    assert input_df.count() == 3
