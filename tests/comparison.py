"""Order-independent result comparison, with a tolerance for floating-point columns."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from fxspark.jobs.sql import expected_sql
from fxspark.schemas import INPUT_SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerances: dict | None = None
):
    """Assert that both tables have the same schema and rows, ignoring row order.

    `tolerances` overrides a column's absolute tolerance with a number, or with a function that
    takes the expected table and returns per-row tolerances.
    """
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if not pa.types.is_floating(actual_col.type):
            assert actual_col.equals(expected_col), name
            continue
        assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
        atol = (tolerances or {}).get(name, ABSOLUTE_TOLERANCE)
        atol = atol(expected) if callable(atol) else atol
        actual_col = actual_col.to_numpy()
        expected_col = expected_col.to_numpy()
        mismatches = ~np.isclose(
            actual_col, expected_col, RELATIVE_TOLERANCE, atol, equal_nan=True
        )
        assert not mismatches.any(), (
            name,
            actual_col[mismatches],
            expected_col[mismatches],
        )


def _normalise_table(table: pa.Table) -> pa.Table:
    def normalise_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_list(dtype):
            return pa.list_(dtype.value_type)
        return pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype

    table = table.cast(
        pa.schema([(field.name, normalise_type(field.type)) for field in table.schema])
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def get_expected_rows(data_dir: str, job: str) -> pa.Table:
    """Run the job's reference SQL in DuckDB and return the result."""
    return run_duckdb_query(data_dir, expected_sql(job))


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()
