"""Test how much data the jobs shuffle, materialize and sort, which drives cost on large feeds."""

from datetime import timedelta

import pytest

from fxspark import tables
from fxspark.operators import restatements
from fxspark.operators.cleaning import filter_valid_rates
from fxspark.plans import layers
from fxspark.schemas import RATE_REVIEWS_SCHEMA
from fxspark.session import create_literal_df
from tests.builders import (
    RUN_TIME,
    day,
    make_delivery,
    make_feed,
    make_rate_series,
    collect_sorted_rows,
)


def test_replacing_buffered_table_does_not_repartition(spark, warehouse):
    repartitioned_df = make_rate_series(spark, *[1.0] * 30).repartition(3)
    warehouse.replace(tables.ANALYSIS, repartitioned_df)
    stored_df = warehouse.read(tables.ANALYSIS)
    assert len(stored_df.inputFiles()) == 3
    assert sorted(row["date"] for row in stored_df.collect()) == [
        day(n) for n in range(1, 31)
    ]


def test_load_audit_does_not_materialize_groups(spark, warehouse, steps_left):
    deliveries = [make_delivery(n, "USD", n % 2 + 1, 1.0) for n in range(4)] + [
        make_delivery(9, "GBP", 1, None)
    ]
    materialized_steps = []
    audit = layers.build_silver(
        warehouse,
        make_feed(spark, deliveries),
        RUN_TIME,
        lambda *_: materialized_steps.append(steps_left()),
    )
    assert materialized_steps == [[]]
    assert audit == layers.ExtractAudit(5, 0, 0, 0, 1, 2, 1, 2)


def test_only_bookings_with_pending_revisions_use_delivery_timeline(spark, monkeypatch):
    def at_hour(hours):
        return RUN_TIME + timedelta(hours=hours)

    # Day n arrives at hour n with rate n, and day 20 is revised at hour 50.
    deliveries = [
        make_delivery(n, "USD", n, float(n), received_at=at_hour(n))
        for n in range(1, 41)
    ]
    deliveries.append(make_delivery(99, "USD", 20, 0.5, received_at=at_hour(50)))
    booking_times = [
        (40, 39),
        (40, 32),
        (9, 1),
        (400, 3),
        (40, 0),
        (0, 60),
        (20, 30),
        (20, 50),
    ]
    payments = [
        (n, 1, "EUR", "USD", 1, day(booked_day), at_hour(recorded_hour))
        for n, (booked_day, recorded_hour) in enumerate(booking_times)
    ]
    schema = (
        "payment_id bigint, company_id bigint, home_currency string, currency string, "
        "amount int, booked_on date, recorded_at timestamp"
    )
    running_max = restatements.running_max
    timeline_sizes = []
    monkeypatch.setattr(
        restatements,
        "running_max",
        lambda *args: timeline_sizes.append(args[0].count()) or running_max(*args),
    )
    restatements_df = restatements.find_restatements(
        create_literal_df(spark, payments, schema),
        filter_valid_rates(make_feed(spark, deliveries)),
    )
    assert collect_sorted_rows(
        restatements_df, "payment_id", "known_rate", "final_rate", "reason"
    ) == [
        (0, 39.0, 40.0, "newer_rate"),
        (1, 32.0, 40.0, "newer_rate"),
        (2, 1.0, 9.0, "newer_rate"),
        (3, 3.0, 40.0, "newer_rate"),
        (4, None, 40.0, "first_rate"),
        (6, 20.0, 0.5, "revised"),
    ]
    assert timeline_sizes == [3]
