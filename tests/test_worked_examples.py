"""Tests that check operators against hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from fxspark import schemas
from fxspark.operators import conversion
from fxspark.operators.alerts import alert_digests
from fxspark.operators.cleaning import filter_valid_rates
from fxspark.operators.closing import compute_monthly_close
from fxspark.operators.cross_rates import find_cross_rate_deviations, derive_cross_rates
from fxspark.operators.exposure import value_at_risk
from fxspark.operators.feed_audits import (
    find_date_gaps,
    reconcile_snapshot,
    build_refetch_requests,
)
from fxspark.operators.restatements import find_restatements
from fxspark.operators.risk import compute_basket_correlations
from fxspark.operators.saved_views import summarise_views
from fxspark.operators.trends import aggregate_monthly_rates, strength_index
from fxspark.session import create_literal_df
from tests.builders import (
    RATES_SCHEMA,
    RUN_TIME,
    day,
    make_delivery,
    make_feed,
    collect_rows,
    make_rate_series,
    collect_sorted_rows,
)


def make_payment(payment_id, amount, booked, settled=None, recorded_at=RUN_TIME):
    dates = day(booked), settled and day(settled)
    return (
        payment_id,
        1,
        "revenue",
        "EUR",
        "USD",
        Decimal(amount),
        *dates,
        recorded_at,
        None,
    )


def build_distinct_payments(spark, *payments):
    return conversion.deduplicate_payments(
        create_literal_df(spark, payments, schemas.PAYMENTS_SCHEMA)
    )


def test_strength_index_returns_to_100_when_rates_revert(spark):
    rates = [("EUR", quote, day(n), 1.0) for quote in "ABCD" for n in (1, 3)]
    index_df = strength_index(
        create_literal_df(spark, [*rates, ("EUR", "A", day(2), 16.0)], RATES_SCHEMA)
    )
    assert collect_sorted_rows(index_df, "date", "quotes", "strength_index") == [
        (day(2), 1, pytest.approx(200)),
        (day(3), 4, pytest.approx(100)),
    ]


def test_monthly_close_rolls_balances_forward_and_skips_inactive_months(spark):
    rates_by_day = {1: 2.0, 31: 4.0, 65: 5.0, 151: 10.0}
    rates_df = create_literal_df(
        spark,
        [("EUR", "USD", day(n), rate) for n, rate in rates_by_day.items()],
        RATES_SCHEMA,
    )
    included = make_payment(1, 100, 10, settled=70), make_payment(
        2, -50, 125, settled=160
    )
    excluded = (
        make_payment(3, 7, 0),
        make_payment(4, 7, 20, settled=19),
        make_payment(5, 7, 152),
    )
    close_df = compute_monthly_close(
        build_distinct_payments(spark, *included, *included, *excluded),
        rates_df,
        day(125),
    )
    assert collect_sorted_rows(close_df.drop("company_id", "home_currency")) == [
        (day(1), 0, 50, 0, 25, -25),
        (day(32), 25, 0, 0, 25, 0),
        (day(60), 25, 0, 20, 0, -5),
        (day(121), 0, -10, 0, -5, 5),
    ]


def test_value_at_risk_excludes_spikes_and_gaps_from_scenarios(spark):
    rates_by_day = {n: 1.0 for n in range(1, 31)} | {
        10: 1.1,
        20: 10.0,
        40: 1.15,
        41: 1.0,
        42: 0.01,
    }
    rates_df = create_literal_df(
        spark,
        [("EUR", "USD", day(n), rate) for n, rate in rates_by_day.items()],
        RATES_SCHEMA,
    )
    # Of 32 rate changes, three involve a spike and one spans a date gap. The loss tail holds two of the
    # remaining 28: the rise to 1.1, a loss of 1100 * (1 - 1 / 1.1), and a day with no change.
    risk_df = value_at_risk(
        build_distinct_payments(spark, make_payment(1, 1100, 5)), rates_df, day(42)
    )
    columns = (
        "scenarios",
        "value_at_risk",
        "expected_shortfall",
        "spike_moves",
        "gap_moves",
    )
    assert collect_rows(risk_df, *columns) == [(28, 0, pytest.approx(50), 3, 1)]
    short_history_risk_df = value_at_risk(
        build_distinct_payments(spark, make_payment(1, 1100, 5)), rates_df, day(12)
    )
    assert collect_rows(short_history_risk_df, "scenarios", "value_at_risk") == [
        (11, None)
    ]


def test_restatements_compare_point_in_time_and_latest_rates(spark):
    def at_hour(offset):
        return RUN_TIME + timedelta(hours=offset)

    deliveries = [
        make_delivery(1, "USD", 1, 2.0, received_at=at_hour(1)),
        make_delivery(2, "USD", 2, 4.0, received_at=at_hour(2)),
        make_delivery(4, "USD", 2, 5.0, received_at=at_hour(3)),
        make_delivery(3, "USD", 2, 8.0, received_at=at_hour(4)),
    ]
    payments = [
        make_payment(n, 100, 3, recorded_at=at_hour(n)) for n in (0, 1, 2, 2, 3, 4)
    ]
    restatements_df = find_restatements(
        create_literal_df(spark, payments, schemas.PAYMENTS_SCHEMA),
        filter_valid_rates(make_feed(spark, deliveries)),
    )
    assert collect_sorted_rows(restatements_df) == [
        (0, 1, None, 5.0, "first_rate", 20.0),
        (1, 1, 2.0, 5.0, "newer_rate", -30.0),
        (2, 1, 4.0, 5.0, "revised", -5.0),
    ]


def test_refetch_requests_batch_gaps_by_base(spark):
    gaps = [
        (base, quote, day(n))
        for base in ("CHF", "EUR")
        for n, quote in enumerate("CBA", 1)
    ]
    requests_df = build_refetch_requests(
        create_literal_df(spark, gaps, "base string, quote string, gap_start date"), 2
    )
    assert sorted(
        collect_rows(requests_df, "request_id", "base", "quotes", "from_date")
    ) == [
        (1, "CHF", ["B", "C"], day(1)),
        (2, "CHF", ["A"], day(3)),
        (3, "EUR", ["B", "C"], day(1)),
        (4, "EUR", ["A"], day(3)),
    ]


def test_view_summary_combines_partial_and_full_months(spark):
    views_df = create_literal_df(
        spark, [(1, "EUR", ["USD"], day(30), day(61))], schemas.SAVED_VIEWS_SCHEMA
    )
    summary_df = summarise_views(
        make_rate_series(spark, *map(float, range(1, 71))), views_df
    )
    assert collect_rows(summary_df) == [(1, "USD", 32, 45.5, 30, 61, 30, 61)]


def test_computes_realised_gains_open_exposure_and_constant_currency_totals(spark):
    rates_df = make_rate_series(spark, 1.0, 2.0, 4.0, 5.0)
    payments_df = build_distinct_payments(
        spark, make_payment(1, 100, 2, settled=3), make_payment(2, -200, 3)
    )
    assert collect_rows(
        conversion.compute_realised_gains(payments_df, rates_df), "gains", "losses"
    ) == [(0, 25 - 50)]
    exposure_df = conversion.compute_open_exposure(payments_df, rates_df, day(4))
    assert collect_rows(exposure_df, "open_payments", "home_value") == [(1, -40)]
    totals_df = conversion.compute_constant_currency_totals(
        payments_df, rates_df, day(1)
    )
    assert collect_rows(totals_df, "actual_total", "budget_total") == [(50 - 50, -100)]


def test_conversion_exceptions_report_missing_and_stale_rates(spark):
    payments_df = build_distinct_payments(
        spark, make_payment(1, 1, 0), make_payment(2, 1, 5), make_payment(3, 1, 6)
    )
    exceptions_df = conversion.find_conversion_exceptions(
        payments_df, make_rate_series(spark, 1.0)
    )
    assert collect_sorted_rows(exceptions_df, "payment_id", "reason") == [
        (1, "no_rate"),
        (3, "stale_rate"),
    ]


def test_derives_cross_rates_and_flags_deviating_quote(spark):
    quoted_rates = [
        ("EUR", "USD", 2.0),
        ("EUR", "GBP", 0.5),
        ("USD", "GBP", 0.5),
        ("USD", "EUR", 0.5),
    ]
    rates_df = create_literal_df(
        spark,
        [(base, quote, day(1), rate) for base, quote, rate in quoted_rates],
        RATES_SCHEMA,
    )
    cross_rates_df = derive_cross_rates(rates_df, ["USD"])
    assert collect_sorted_rows(cross_rates_df, "quote", "rate") == [
        ("EUR", 0.5),
        ("GBP", 0.25),
    ]
    deviations_df = find_cross_rate_deviations(rates_df)
    assert collect_rows(deviations_df, "quote", "implied_rate", "deviation_pct") == [
        ("GBP", 0.25, 100)
    ]


def test_gap_detection_ignores_dates_when_base_has_no_rates(spark):
    days_by_quote = {"USD": (1, 2, 4, 5), "GBP": (1, 5)}
    rates = [
        ("EUR", quote, day(n), 1.0)
        for quote, day_numbers in days_by_quote.items()
        for n in day_numbers
    ]
    gaps_df = find_date_gaps(create_literal_df(spark, rates, RATES_SCHEMA))
    assert collect_rows(gaps_df, "quote", "gap_start", "gap_end") == [
        ("GBP", day(2), day(4))
    ]


def test_monthly_aggregation_computes_ohlc_and_average(spark):
    monthly_df = aggregate_monthly_rates(make_rate_series(spark, 3.0, 1.0, 6.0, 2.0))
    columns = (
        "opening_rate",
        "closing_rate",
        "minimum_rate",
        "maximum_rate",
        "average_rate",
    )
    assert collect_rows(monthly_df, *columns) == [(3, 2, 1, 6, 3)]


CHANGES_SCHEMA = "base string, quote string, date date, daily_change_pct double"


def test_digest_reports_alert_count_and_largest_change(spark):
    changes = [("USD", 2.0), ("USD", 2.0), ("JPY", 3.0), ("GBP", -3.0)]
    alerts = [("desk", "EUR", quote, day(1), change) for quote, change in changes]
    digests_df = alert_digests(
        create_literal_df(spark, alerts, f"recipient string, {CHANGES_SCHEMA}")
    )
    assert collect_rows(digests_df, "alerts", "pairs", "quote", "daily_change_pct") == [
        (4, 3, "GBP", -3)
    ]


def test_snapshot_reconciliation_assigns_status_to_each_row(spark):
    history = [make_delivery(1, "USD", 1, 9.0), make_delivery(2, "USD", 1, 1.0)]
    history += [make_delivery(3, "USD", 2, 9.0), make_delivery(4, "USD", 4, 4.0)]
    snapshot_df = make_rate_series(spark, 1.0, 2.0, 3.0, 4.0, 5.0)
    reconciled_rows = collect_sorted_rows(
        reconcile_snapshot(snapshot_df, filter_valid_rates(make_feed(spark, history))),
        "date",
        "status",
    )
    assert [status for _, status in reconciled_rows] == [
        "match",
        "differs",
        "missing",
        "match",
        "ahead",
    ]


def test_correlations_of_inverse_partly_correlated_and_constant_series(spark):
    changes_by_quote = {
        "USD": (1, 0, -1),
        "MIRROR": (-2, 0, 2),
        "HALF": (1, -1, 0),
        "FLAT": (0, 0, 0),
    }
    changes = [
        ("EUR", quote, day(n), float(change))
        for quote in changes_by_quote
        for n, change in enumerate(changes_by_quote[quote])
    ]
    correlations_df = compute_basket_correlations(
        create_literal_df(spark, changes, CHANGES_SCHEMA), quotes=["USD"], min_dates=3
    )
    expected = {"USD": 1, "MIRROR": -1, "HALF": 0.5, "FLAT": None}
    assert dict(collect_rows(correlations_df, "quote", "correlation")) == pytest.approx(
        expected
    )
