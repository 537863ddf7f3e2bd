"""Test the rate service data source via ``spark.read``, with stubbed, synthetic HTTP responses."""

from dataclasses import replace

import pytest

from fxspark.operators.responses import decode_responses
from fxspark.schemas import RAW_COLUMNS
from fxspark.sources.inputs import read_input
from fxspark.sources.rate_source import (
    FORMAT,
    parse_observations,
    read_rates,
    register_rate_source,
)
from fxspark.sources.service import read_rate_history
from tests.builders import day, collect_rows, collect_sorted_rows
from tests.test_service import SERVICE, URL, answer


@pytest.fixture
def calls(spark, tmp_path):
    """Register the source and yield a function listing the URLs requested since its last call."""
    log_path = tmp_path / "calls.txt"
    log_path.touch()

    def send(url, timeout):
        with log_path.open("a") as log_file:
            log_file.write(url + "\n")
        return answer(url, timeout)

    register_rate_source(spark, replace(SERVICE, send=send))
    with log_path.open() as log_file:
        yield lambda: sorted(
            line.strip().removeprefix(URL) for line in log_file.readlines()
        )


def read(spark, **options):
    return spark.read.format(FORMAT).options(**options).load()


def test_history_matches_client_and_has_one_partition_per_connection(spark, calls):
    quotes = [f"Q{n}" for n in range(60)] + ["A&B"]
    history_df = read(spark, bases="EUR,USD", quotes=",".join(quotes), start=day(9))
    expected_df = read_rate_history(spark, SERVICE, ["EUR", "USD"], quotes, day(9))
    assert collect_sorted_rows(history_df, *RAW_COLUMNS) == collect_sorted_rows(
        expected_df, *RAW_COLUMNS
    )
    assert (len(calls()), history_df.rdd.getNumPartitions()) == (4, SERVICE.connections)


def test_filter_pushdown_narrows_requests_without_affecting_other_queries(spark, calls):
    history_df = read_rates(spark, bases="EUR,CHF", quotes="USD,GBP,JPY", start=day(1))
    filtered_df = history_df.filter(
        "base = 'EUR' AND quote IN ('JPY', 'USD', 'XXX') AND date > '2025-01-09'"
    )
    assert collect_sorted_rows(filtered_df, "quote", "rate") == [
        ("JPY", 10),
        ("USD", 10),
    ]
    assert calls() == ["?from=2025-01-09&base=EUR&quotes=USD,JPY"]
    assert (collect_rows(history_df.filter("quote = 'XXX'")), calls()) == ([], [])
    assert len(collect_rows(history_df)) == 2 * 3 * 10
    direct_read_df = read(spark, quotes="USD,GBP")
    assert (
        len(collect_rows(direct_read_df.filter("quote = 'USD'"))),
        len(collect_rows(direct_read_df)),
    ) == (1, 2)


def test_failed_request_raises_or_is_reported(spark, calls):
    with pytest.raises(Exception, match="DOWN and USD got status 503 at attempt 2"):
        read(spark, bases="EUR,DOWN", quotes="USD").collect()
    reported_df = read(spark, bases="EUR,DOWN", quotes="USD", onFailure="report")
    assert collect_sorted_rows(reported_df, "base", "rate", "failure") == [
        ("DOWN", None, "status 503 at attempt 2"),
        ("EUR", 10, None),
    ]
    assert "?base=DOWN&quotes=USD" in calls()


def test_parse_observations_matches_spark_decoding(spark, odd_dir):
    responses_df = read_input(spark, odd_dir, "api_responses").filter(
        "status_code = 200"
    )
    decoded_df = decode_responses(responses_df.selectExpr("*", "body AS sent"))
    for body, observations in collect_rows(decoded_df, "sent", "observations"):
        expected = observations and [
            tuple(row[name] for name in RAW_COLUMNS) for row in observations
        ]
        assert parse_observations(body) == expected
