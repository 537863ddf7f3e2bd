"""Test the physical plan properties that determine whether the jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from fxspark import tables
from fxspark.jobs import analytics, dashboard, extracts, treasury
from fxspark.jobs.common import analysed_history, read_raw_history
from fxspark.operators.changes import analyse
from fxspark.operators.cleaning import clean_rates, filter_by_date_range
from tests.builders import day


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "2000")


def test_raw_deliveries_are_partially_aggregated_before_shuffle(spark, odd_dir):
    plan = get_query_plan(analysed_history(spark, odd_dir))
    pre_shuffle_plan = plan[plan.rindex("Exchange ") :]
    assert "HashAggregate" in pre_shuffle_plan
    assert "partial_max_by" in pre_shuffle_plan
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "job",
    [
        analytics.calendar_week_change,
        analytics.largest_drawdown,
        analytics.monthly_rate_summary,
        analytics.movement_streaks,
        analytics.rate_anomalies,
        analytics.weighted_volatility,
    ],
)
def test_series_jobs_shuffle_once_by_key_and_once_by_pair(spark, odd_dir, job):
    assert count_shuffles(job(spark, odd_dir)) == 2


def test_slicer_and_date_filters_are_pushed_down(spark, odd_dir):
    assert "In(quote, [" in get_query_plan(dashboard.dashboard_slice(spark, odd_dir))
    single_day_df = clean_rates(
        filter_by_date_range(read_raw_history(spark, odd_dir), day(9), day(9))
    )
    assert "GreaterThanOrEqual(date,2025-01-09)" in get_query_plan(single_day_df)


def test_daily_top_movers_apply_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(dashboard.top_movers_by_day(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job", [extracts.parse_rate_payloads, extracts.fetch_latest_rates]
)
def test_response_bodies_are_parsed_in_single_plan_node(spark, odd_dir, job):
    assert (
        sum(
            "from_json(" in line
            for line in get_query_plan(job(spark, odd_dir)).splitlines()
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        treasury.realised_fx_gains,
        dashboard.saved_view_summaries,
        analytics.basket_correlations,
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, odd_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|memo", get_query_plan(job(spark, odd_dir))
    )


def test_ewma_volatility_block_windows_share_one_sort(spark, odd_dir):
    plan = get_query_plan(analytics.weighted_volatility(spark, odd_dir))
    assert len(re.findall(r"\bSort \[", plan)) == 2
