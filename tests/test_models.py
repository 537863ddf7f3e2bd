"""Test the forecasting and clustering models. Forecasts are evaluated on held-out rows."""

import logging
import math
import random

import numpy as np
import pytest
from fxspark.operators.behaviour import SHARE_COLUMNS, cluster_profiles
from fxspark.operators.forecasting import evaluate_forecasts, forecast_next_rates
from fxspark.session import create_literal_df
from tests.builders import day, collect_rows, make_rate_series, collect_sorted_rows


def generate_autocorrelated_rates(num_records):
    """Yield rates with positively autocorrelated log returns."""
    rng, log_return, rate = random.Random(8), 0.0, 1.0
    for _ in range(num_records):
        log_return = 0.4 * log_return + rng.gauss(0, 0.005)
        rate *= math.exp(log_return)
        yield rate


def test_model_learns_momentum_and_outlier_reversion(spark):
    rates = [
        rate * 10 if n % 50 == 0 else rate
        for n, rate in enumerate(generate_autocorrelated_rates(3000), 1)
    ]
    forecasts_df = forecast_next_rates(
        make_rate_series(spark, *rates), train_before=day(2000)
    )
    [(_, model_error, baseline_error)] = collect_rows(evaluate_forecasts(forecasts_df))
    assert model_error < 0.6 * baseline_error
    inliers_df = forecasts_df.filter("rate / previous_rate BETWEEN 0.5 AND 2")
    [(_, model_error, baseline_error)] = collect_rows(evaluate_forecasts(inliers_df))
    assert model_error < 0.97 * baseline_error


def test_forecast_has_no_lookahead_leakage(spark):
    rates = list(generate_autocorrelated_rates(300))
    perturbed_rates = rates[:249] + [rate * 7 for rate in rates[249:]]
    original_forecasts, perturbed_forecasts = (
        collect_sorted_rows(
            forecast_next_rates(make_rate_series(spark, *values), day(200)),
            "date",
            "predicted_rate",
        )
        for values in (rates, perturbed_rates)
    )
    assert [forecast_date for forecast_date, _ in original_forecasts] == [
        day(n) for n in range(200, 301)
    ]
    assert original_forecasts[:51] == perturbed_forecasts[:51]
    assert original_forecasts[51] != perturbed_forecasts[51]


def test_forecast_falls_back_to_previous_rate_without_training_data(spark):
    forecasts_df = forecast_next_rates(
        make_rate_series(spark, *generate_autocorrelated_rates(10)), train_before=day(1)
    )
    assert [
        a == b for a, b in collect_rows(forecasts_df, "previous_rate", "predicted_rate")
    ] == [True, True]


@pytest.mark.parametrize("flat_shares", [[1.0], [1.0] * 5, [0.0, 1.0, 0.5] * 2])
def test_cluster_ids_follow_descending_flat_share_with_fewer_profiles_than_clusters(
    spark, flat_shares
):
    profiles = [
        ("EUR", f"Q{n}", share, 0.0, 0.0) for n, share in enumerate(flat_shares)
    ]
    schema = "base string, quote string, " + ", ".join(
        f"{name} double" for name in SHARE_COLUMNS
    )
    clustered_df = cluster_profiles(create_literal_df(spark, profiles, schema))
    expected = enumerate(sorted(set(flat_shares), reverse=True))
    assert set(collect_rows(clustered_df, "cluster_id", "flat_share")) == set(expected)
