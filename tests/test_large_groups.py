"""Test that operators that split a skewed group across tasks match a single-pass computation."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fxspark import schemas
from fxspark.operators import saved_views
from fxspark.operators.alerts import match_alert_rules
from fxspark.operators.changes import analyse
from fxspark.operators.cleaning import filter_valid_rates
from fxspark.operators.conversion import convert_payments
from fxspark.operators.revisions import build_revision_history
from fxspark.operators.skew import (
    assign_range_slices,
    rank_within_groups,
    running_max,
    salted_join,
)
from fxspark.session import create_literal_df
from tests.builders import (
    RUN_TIME,
    day,
    make_delivery,
    make_feed,
    collect_rows,
    make_rate_series,
    collect_sorted_rows,
)


@pytest.fixture
def contestants():
    """Return currency pairs skewed towards one base, with mostly tied or null scores."""
    rng = random.Random(3)
    bases = ["EUR"] * 8 + ["AAA", "ZZZ"]
    scores = (None, 0.0, 0.0, 0.0, -1.0, 2.5)
    return [(rng.choice(bases), f"Q{n}", rng.choice(scores)) for n in range(2000)]


@pytest.mark.parametrize("slices", [None, 13])
def test_ranks_are_consecutive_across_slices(spark, contestants, slices):
    df = create_literal_df(
        spark, contestants, "base string, quote string, score double"
    )
    ranked_df = rank_within_groups(
        df, "base", [F.desc_nulls_last("score"), F.asc("quote")], slices
    )
    sorted_rows = sorted(
        contestants, key=lambda row: (row[0], row[2] is None, -(row[2] or 0), row[1])
    )
    expected = [
        (base, rank, quote)
        for base, group_rows in groupby(sorted_rows, lambda row: row[0])
        for rank, (_, quote, _) in enumerate(group_rows, 1)
    ]
    assert collect_sorted_rows(ranked_df, "base", "place", "quote") == expected


def test_tied_rows_in_skewed_group_are_split_across_slices(spark, contestants):
    df = create_literal_df(
        spark, contestants, "base string, quote string, score double"
    )
    slice_sizes = collect_rows(
        assign_range_slices(df, ["base", "score", "quote"], 10)
        .groupBy("slice")
        .count(),
        "count",
    )
    assert max(slice_sizes)[0] < len(contestants) / 5


def test_salted_join_matches_unsalted_join(spark, contestants):
    left_df = create_literal_df(
        spark, contestants, "base string, quote string, score double"
    )
    right_df = create_literal_df(
        spark, [("EUR", 1), ("EUR", 2), ("AAA", 3), (None, 4)], "base string, id int"
    )
    salted_df = salted_join(left_df, right_df, ["base"], ["quote"])
    assert collect_sorted_rows(salted_df, "quote", "id") == collect_sorted_rows(
        left_df.join(right_df, "base"), "quote", "id"
    )


@pytest.fixture
def largest_share(settings):
    """Return a function measuring the largest partition's row share (16 partitions, AQE off)."""
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "16")

    def measure_largest_share(df, expected_count):
        sizes = [
            size
            for (size,) in collect_rows(
                df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        assert sum(sizes) == expected_count
        return max(sizes) / expected_count

    return measure_largest_share


def test_payment_conversion_spreads_hot_key_across_partitions(spark, largest_share):
    bookings_df = spark.range(5000).selectExpr(
        "id AS payment_id",
        "1 AS company_id",
        "'EUR' AS home_currency",
        "'USD' AS currency",
        "10 AS amount",
        "DATE '2025-01-09' AS booked_on",
    )
    converted_df = convert_payments(
        bookings_df, make_rate_series(spark, 1.0, 2.0)
    ).filter("home_amount = 5")
    assert largest_share(converted_df, 5000) < 0.2


def test_saved_view_joins_spread_hot_key_across_partitions(
    spark, largest_share, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        saved_views,
        "salted_join",
        lambda *args: joined_dfs.append(salted_join(*args)) or joined_dfs[-1],
    )
    views = [(n, "EUR", ["USD"], day(2), None) for n in range(2500)]
    saved_views.summarise_views(
        make_rate_series(spark, 1.0, 2.0),
        create_literal_df(spark, views, schemas.SAVED_VIEWS_SCHEMA),
    )
    _, monthly_join_df, daily_join_df = joined_dfs
    assert largest_share(monthly_join_df, 2500) < 0.2
    assert largest_share(daily_join_df, 5000) < 0.2


def test_running_max_carries_across_slices(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    rows = [(n % 10 == 0, n, n * 7919 % 1000 if n % 3 else None) for n in range(600)]
    running_max_df = running_max(
        create_literal_df(spark, rows, "kind boolean, at int, value int"),
        ["kind"],
        ["at"],
        "value",
    )
    for kind, position, value in collect_rows(running_max_df):
        assert value == max(
            (v for k, _, v in rows[: position + 1] if k == kind and v), default=None
        )


def test_alert_rule_matching_spreads_hot_key_across_partitions(spark, largest_share):
    rules = [(n, "desk", "EUR", "USD", "both", 1.0, None, None) for n in range(2500)]
    changes_df = analyse(make_rate_series(spark, 1.0, 2.0, 1.0))
    alerts_df = match_alert_rules(
        changes_df, create_literal_df(spark, rules, schemas.ALERT_RULES_SCHEMA)
    )
    assert largest_share(alerts_df, 5000) < 0.2


@pytest.mark.parametrize("stickiness", [0.3, 0.99])
def test_revision_history_of_hot_key_spans_slices(spark, stickiness):
    rng, rate, events = random.Random(5), 1.0, []
    for seq in range(1500):
        rate = rate if rng.random() < stickiness else rng.choice((1.0, 2.0, 3.0))
        events.append(
            (seq * 10**9, rate, RUN_TIME + timedelta(seconds=rng.randrange(10**6)))
        )
    deliveries = [
        make_delivery(seq, "USD", 1, rate, received_at=ts) for seq, rate, ts in events
    ]
    never_revised = [make_delivery(-n, "GBP", 1, 0.8) for n in range(1, 50)]
    valid_df = filter_valid_rates(
        make_feed(spark, deliveries + deliveries[::3] + never_revised)
    )

    runs = [list(run) for _, run in groupby(events, lambda row: row[1])]
    end_times = [run[0][2] for run in runs[1:]] + [None]
    expected = [
        (version, run[0][1], len(run), run[0][2], end_time)
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1)
    ]
    columns = ("version", "rate", "deliveries", "known_from", "known_to")
    assert (
        collect_sorted_rows(build_revision_history(valid_df, slices=23), *columns)
        == expected
    )
