import pytest

from fxspark.jobs import dashboard
from fxspark.operators import quality
from fxspark.operators.cleaning import clean_rates
from tests.builders import make_delivery, make_feed, collect_rows


@pytest.fixture
def grid(spark):
    """Return a complete grid of cleaned rates for six currencies over 539 dates."""
    quotes = ("AUD", "CAD", "CHF", "GBP", "JPY", "USD")
    deliveries = [
        make_delivery(n * 6 + quote_index, quote, n, 1.0 + quote_index)
        for n in range(1, 540)
        for quote_index, quote in enumerate(quotes)
    ]
    return clean_rates(make_feed(spark, deliveries))


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (dashboard.rate_trend, ("date", "base", "quote")),
        (dashboard.daily_change_series, ("date", "base", "quote")),
        (dashboard.rows_per_currency, ("quote",)),
        (dashboard.latest_rate_ranking, ("base", "place")),
    ],
)
def test_rows_are_sorted_in_code_point_order(spark, odd_dir, settings, job, order):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = job(spark, odd_dir).collect()
    sort_keys = [tuple(row[name] for name in order) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_complete_grid_passes_all_audits(grid):
    assert collect_rows(quality.duplicate_audit(grid)) == [(3234, 3234, 0)]
    assert collect_rows(quality.audit_grid_completeness(grid)) == [
        ("EUR", 539, 6, 3234, 3234, True)
    ]
    assert (
        collect_rows(quality.audit_balanced_counts(grid), "row_count", "ok")
        == [(539, True)] * 6
    )
