"""Tests for jobs that have a reference SQL query, using dirty tables full of edge cases."""

import pytest

from fxspark.jobs.sql import list_jobs_with_sql
from tests.comparison import get_expected_rows


@pytest.mark.parametrize("job", list_jobs_with_sql())
def test_reference_sql_returns_rows_for_edge_case_tables(odd_dir, job):
    assert get_expected_rows(odd_dir, job).num_rows > 0
