import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from fxspark.jobs import analytics, audits
from fxspark.jobs.common import analysed_history, valid_history
from fxspark.operators import risk
from fxspark.operators.changes import analyse
from fxspark.operators.cleaning import filter_valid_rates
from fxspark.operators.forecasting import project_trend
from fxspark.operators.revisions import get_monthly_point_in_time_rates
from tests.builders import (
    day,
    make_delivery,
    make_feed,
    collect_rows,
    make_rate_series,
    collect_sorted_rows,
)


@pytest.mark.parametrize(("decay", "records"), [(0.94, 12_000), (0.01, 300)])
def test_ewma_volatility_matches_recursive_formula_on_long_series(
    spark, decay, records
):
    rng = random.Random(2)
    volatile_rates = [1 + rng.random() for _ in range(records // 2)]
    constant_rates = [1.0] * (records // 3)
    analysis_df = analyse(
        make_rate_series(
            spark, *volatile_rates, *constant_rates, *volatile_rates[: records // 6]
        )
    )
    expected, variance = [], None
    for _, change in collect_sorted_rows(analysis_df, "date", "daily_change_pct")[1:]:
        variance = (
            change**2
            if variance is None
            else decay * variance + (1 - decay) * change**2
        )
        expected.append(math.sqrt(variance))
    actual = collect_sorted_rows(
        risk.compute_ewma_volatility(analysis_df, decay), "date", "volatility_pct"
    )
    assert [value for _, value in actual] == pytest.approx(expected, rel=1e-9, abs=0)


def test_outlier_does_not_affect_rolling_stats_after_twenty_records(spark):
    rolling_df = risk.compute_rolling_volatility(
        analyse(make_rate_series(spark, 1.0, 1e15, *[0.25] * 21))
    )
    assert collect_sorted_rows(rolling_df, "date", "moving_average", "volatility_pct")[
        -1
    ] == (day(23), 0.25, 0)


def test_constant_baseline_produces_no_anomalies(spark):
    assert (
        collect_rows(
            risk.detect_rate_anomalies(
                analyse(make_rate_series(spark, *[1.0] * 30, 5.0))
            )
        )
        == []
    )


def test_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    drawdown_df = risk.compute_max_drawdown(
        make_rate_series(spark, 1.0, 4.0, 4.0, 2.0, 3.0, 2.0, 4.0, 8.0, 4.0)
    )
    assert collect_rows(drawdown_df) == [("EUR", "USD", -50.0, day(2), day(4), day(7))]


def test_forecast_of_constant_series_equals_input_rate(spark):
    assert set(
        collect_rows(
            project_trend(make_rate_series(spark, *[163.17] * 9)), "forecast_rate"
        )
    ) == {(163.17,)}


def test_point_in_time_rates_include_deliveries_at_but_not_after_cutoff(spark):
    cutoff = datetime(2025, 2, 1, 8, tzinfo=timezone.utc)
    deliveries = [
        make_delivery(1, "USD", 20, 1.0, received_at=cutoff),
        make_delivery(
            2, "USD", 20, 2.0, received_at=cutoff + timedelta(microseconds=1)
        ),
        make_delivery(3, "USD", 10, 3.0, received_at=cutoff + timedelta(days=40)),
    ]
    as_of_df = get_monthly_point_in_time_rates(
        filter_valid_rates(make_feed(spark, deliveries)),
        date(2025, 1, 1),
        date(2025, 4, 1),
    )
    assert collect_sorted_rows(as_of_df, "cutoff_date", "rate") == [
        (date(2025, 2, 1), 1.0),
        (date(2025, 3, 1), 2.0),
        (date(2025, 4, 1), 2.0),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_quantile_estimates_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    changes_pdf = (
        analysed_history(spark, data_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="daily_change_pct")
    )
    changes_by_base = {
        base: sorted(group)
        for base, group in changes_pdf.groupby("base")["daily_change_pct"]
    }
    estimates = collect_rows(analytics.approx_change_quantiles(spark, data_dir))
    assert {base: count for base, count, *_ in estimates} == {
        b: len(v) for b, v in changes_by_base.items()
    }
    for base, count, *quantiles in estimates:
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.002) * count))
            max_rank = min(count, math.ceil((probability + 0.002) * count + 1))
            assert (
                changes_by_base[base][min_rank - 1]
                <= estimate
                <= changes_by_base[base][max_rank - 1]
            )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_cardinality_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    keys_by_period = {}
    for *key, received_at in collect_rows(
        valid_history(spark, data_dir), "base", "quote", "date", "received_at"
    ):
        for period in ("all", f"{received_at.astimezone(timezone.utc):%Y-%m}"):
            keys_by_period.setdefault(period, []).append(tuple(key))
    estimates = collect_rows(audits.approx_feed_cardinality(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(keys_by_period)
    for period, total_rows, approx_pair_count, approx_key_count in estimates:
        period_keys = keys_by_period[period]
        assert total_rows == len(period_keys)
        assert approx_pair_count == pytest.approx(
            len({key[:2] for key in period_keys}), rel=0.05, abs=2
        )
        assert approx_key_count == pytest.approx(len(set(period_keys)), rel=0.05, abs=2)
