from datetime import timedelta

import pytest

from fxspark import schemas, tables
from fxspark.plans.retractions import apply_verdicts
from fxspark.session import create_literal_df
from tests.builders import RUN_TIME, make_delivery, make_feed

REVIEW_TIME = RUN_TIME + timedelta(days=1)
CORRECT_DELIVERIES = [make_delivery(n, "USD", n, 1.0) for n in (1, 2, 4)]
INCORRECT_DELIVERIES = [
    make_delivery(10, "USD", 2, 10.0),
    make_delivery(11, "USD", 3, 2.0),
    *[make_delivery(12, "GBP", 1, 5.0)] * 2,
]


def apply_reviews(warehouse, *reviews):
    return apply_verdicts(
        warehouse,
        create_literal_df(warehouse.spark, reviews, schemas.RATE_REVIEWS_SCHEMA),
        REVIEW_TIME,
    )


def test_reviews_require_ingest_seq_column(spark, warehouse):
    warehouse.replace(
        tables.BRONZE, make_feed(spark, CORRECT_DELIVERIES).drop("ingest_seq")
    )
    with pytest.raises(ValueError, match="by ingest_seq"):
        apply_reviews(warehouse, (1, 1, True))
