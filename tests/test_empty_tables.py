"""Test that jobs with data-dependent steps handle empty input tables."""

import pytest

from fxspark.jobs.catalog import all_jobs
from tests import odd_tables
from tests.builders import collect_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write_empty(data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "consistent_euro_values",
        "conversion_routes",
    ],
)
def test_job_returns_no_rows(spark, empty_dir, job):
    assert collect_rows(all_jobs()[job](spark, empty_dir)) == []


def test_overall_cardinality_is_reported_for_empty_input(spark, empty_dir):
    assert collect_rows(all_jobs()["approx_feed_cardinality"](spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]
