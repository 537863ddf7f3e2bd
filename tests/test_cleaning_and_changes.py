import math
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from fxspark.operators import changes, cleaning
from fxspark.schemas import CHANGE_COLUMNS, KEY, RAW_COLUMNS
from tests.builders import (
    RUN_TIME,
    day,
    make_delivery,
    make_feed,
    collect_rows,
    make_rate_series,
    collect_sorted_rows,
)

# Covers weekend gaps, an unchanged rate, a revised rate, a series that ends early and a single-row series.
USD = (
    (2, 1.0),
    (3, 1.02),
    (6, 1.01),
    (7, 1.01),
    (8, 1.05),
    (9, 1.04),
    (10, 1.08),
    (13, 1.1),
    (14, 1.0),
)
MANUAL_DELIVERIES = [
    *(
        make_delivery(seq, "USD", day_number, rate)
        for seq, (day_number, rate) in enumerate(USD)
    ),
    make_delivery(10, "JPY", 10, 160.0),
    make_delivery(11, "JPY", 13, 161.0),
    make_delivery(12, "JPY", 13, 164.0),
    make_delivery(13, "GBP", 14, 0.84),
]


@pytest.fixture
def analysis(spark):
    return changes.analyse(cleaning.clean_rates(make_feed(spark, MANUAL_DELIVERIES)))


def test_analysis_matches_hand_computed_values(analysis):
    assert collect_sorted_rows(analysis, "quote", "date", "rate", *CHANGE_COLUMNS) == [
        ("GBP", day(14), 0.84, None, None, None, None),
        ("JPY", day(10), 160.0, None, None, None, None),
        ("JPY", day(13), 164.0, 160.0, 2.5, None, None),
        ("USD", day(2), 1.0, None, None, None, None),
        ("USD", day(3), 1.02, 1.0, 2.0, None, None),
        ("USD", day(6), 1.01, 1.02, -0.9804, None, None),
        ("USD", day(7), 1.01, 1.01, 0.0, None, None),
        ("USD", day(8), 1.05, 1.01, 3.9604, None, None),
        ("USD", day(9), 1.04, 1.05, -0.9524, None, None),
        ("USD", day(10), 1.08, 1.04, 3.8462, None, None),
        ("USD", day(13), 1.1, 1.08, 1.8519, 1.0, 10.0),
        ("USD", day(14), 1.0, 1.1, -9.0909, 1.02, -1.9608),
    ]


def test_chained_transforms_match_analysis(spark, analysis):
    chained_df = changes.period_change(
        changes.daily_change(cleaning.clean_rates(make_feed(spark, MANUAL_DELIVERIES)))
    )
    assert collect_sorted_rows(chained_df) == collect_sorted_rows(analysis)


def test_period_change_supports_custom_lag(spark):
    result_df = changes.period_change(make_rate_series(spark, 1.0, 5.0, 3.0), records=2)
    assert collect_sorted_rows(result_df, "rate_2_days_ago", "change_2d_pct")[0] == (
        1.0,
        200.0,
    )


def test_analyse_latest_matches_latest_rows_of_full_analysis(spark, analysis):
    latest_df = changes.analyse_latest(
        cleaning.clean_rates(make_feed(spark, MANUAL_DELIVERIES))
    )
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        changes.latest_rates(analysis)
    )


def test_reanalyse_recomputes_updated_rate_and_next_seven_records(spark):
    rates_df = make_rate_series(spark, *map(float, range(1, 21)))
    affected_df = changes.reanalyse(rates_df, rates_df.filter("rate = 9"))
    assert collect_sorted_rows(affected_df, "rate", "rate_7_days_ago") == [
        (n, n - 7) for n in range(9, 17)
    ]


def test_strict_parsing_reports_invalid_date(spark):
    valid_df = make_feed(
        spark, [make_delivery(1, "USD", 5, 1.0), make_delivery(2, "USD", None, 1.0)]
    )
    assert collect_rows(cleaning.parse_rate_date(valid_df, strict=True), "date") == [
        (day(5),),
        (None,),
    ]
    with pytest.raises(PySparkException, match="2025-1-5"):
        invalid_df = make_feed(spark, [make_delivery(1, "USD", "2025-1-5", 1.0)])
        cleaning.parse_rate_date(invalid_df, strict=True).collect()


def test_extracted_at_uses_run_time_or_defaults_to_now(spark):
    rates_df = make_rate_series(spark, 1.0)
    assert collect_rows(
        cleaning.with_extracted_at(rates_df, RUN_TIME), "extracted_at"
    ) == [(RUN_TIME,)]
    [(extracted_at,)] = collect_rows(
        cleaning.with_extracted_at(rates_df), "extracted_at"
    )
    assert abs(datetime.now(timezone.utc) - extracted_at).total_seconds() < 600


def test_deduplication_keeps_highest_rate_without_ingest_seq(spark):
    raw_df = make_feed(
        spark, [make_delivery(1, "USD", 1, 2.0), make_delivery(2, "USD", 1, 1.0)]
    ).select(*RAW_COLUMNS)
    assert collect_rows(cleaning.clean_rates(raw_df), "rate") == [(2.0,)]


def test_rejected_rows_are_deduplicated_without_ingest_seq(spark):
    deliveries = [
        make_delivery(1, "USD", 1, 0.0),
        make_delivery(2, "USD", 1, 0.0),
        make_delivery(3, "GBP", 1, 0.0),
    ]
    rejected_df = cleaning.rejected_rows(
        make_feed(spark, deliveries).select(*RAW_COLUMNS)
    )
    assert collect_sorted_rows(rejected_df, "quote", "reason") == [
        ("GBP", "non_positive_rate"),
        ("USD", "non_positive_rate"),
    ]


DELIVERIES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["USD", "usd", None]),
        st.sampled_from([1, 2, 3, "2025-1-2", None]),
        st.sampled_from([1.0, 2.0, 3.0, 0.0, None, math.inf]),
    ),
    max_size=30,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(records=DELIVERIES_STRATEGY, rng=st.randoms())
def test_keeps_latest_valid_delivery_regardless_of_input_order(spark, records, rng):
    expected = {
        ("EUR", quote, day(day_number)): rate
        for quote, day_number, rate in records
        if quote and isinstance(day_number, int) and rate and math.isfinite(rate)
    }
    deliveries = [make_delivery(seq, *fields) for seq, fields in enumerate(records)] * 2
    rng.shuffle(deliveries)
    clean_df = cleaning.clean_rates(make_feed(spark, deliveries).repartition(3))
    actual = collect_sorted_rows(clean_df, *KEY, "rate")
    assert actual == sorted((*key, rate) for key, rate in expected.items())
    assert collect_sorted_rows(cleaning.dedupe_rates(clean_df), *KEY, "rate") == actual
