"""Tests for the rate service client with a stubbed HTTP transport. All URLs and responses are synthetic."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse

import pytest

from fxspark import tables
from fxspark.jobs.extracts import fetch_rate_history, live_rate_extract
from fxspark.plans.extraction import run_extract, load_extract
from fxspark.sources import service
from fxspark.sources.inputs import read_input
from fxspark.sources.service import ExtractError, RateService
from tests.builders import (
    day,
    make_response,
    make_response_log,
    collect_rows,
    collect_sorted_rows,
)

URL = "https://rates.invalid/rates"


def answer(url, _timeout):
    """Return stub rates from the first ten days of 2025, or HTTP 503 if the base is ``DOWN``."""
    params = {
        name: values[0] for name, values in parse_qs(urlparse(url).query, True).items()
    }
    if params["base"] == "DOWN":
        return 503, "busy"
    days = [
        n
        for n in range(1, 11)
        if day(n).isoformat() >= params.get("from", "2025-01-10")
    ]
    observations = [
        {"date": day(n).isoformat(), "base": params["base"], "quote": quote, "rate": n}
        for n in days
        for quote in params["quotes"].split(",")
    ]
    return 200, json.dumps(observations)


SERVICE = RateService(URL, attempts=2, backoff_seconds=0, connections=2, send=answer)


@pytest.mark.parametrize(
    ("answers", "attempts"),
    [
        ([(200, "[]")], 1),
        ([(404, "no such base")], 1),
        ([(None, None), (429, ""), (200, "[{"), (200, "[]")], 4),
        ([(500, "")] * 9, 5),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, attempts):
    delays, response_iter = [], iter(answers)
    monkeypatch.setattr(service.time, "sleep", delays.append)
    client = RateService(URL, attempts=5, send=lambda *_: next(response_iter))
    assert [attempt[2:] for attempt in client.attempts_at(URL)] == answers[:attempts]
    assert delays == [1, 2, 4, 8][: attempts - 1]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            HTTPError(URL, 404, "Not Found", {}, io.BytesIO(b"no such base")),
            (404, "no such base"),
        ),
        (URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_status_and_body(monkeypatch, failure, expected):
    def raise_failure(*_, **__):
        raise failure

    monkeypatch.setattr(service, "urlopen", raise_failure)
    assert service.http_get(URL, 1) == expected


def test_latest_rates_are_null_for_failed_requests(spark):
    latest_df = service.read_latest_rates(spark, SERVICE, ["EUR", "DOWN"], ["A&B"])
    assert collect_sorted_rows(latest_df) == [
        ("DOWN", None, "A&B", None),
        ("EUR", "2025-01-10", "A&B", 10.0),
    ]


def test_batched_history_requests_return_each_rate_once(spark):
    quotes = [f"Q{n:03}" for n in range(120)]
    history_df = service.read_rate_history(
        spark, SERVICE, ["EUR", "USD"], quotes, day(3), day(4)
    )
    assert collect_sorted_rows(history_df, "base", "quote", "rate") == [
        (base, quote, rate)
        for base in ("EUR", "USD")
        for quote in quotes
        for rate in (3, 4)
    ]


def test_partial_history_raises_by_default_and_warns_when_accepted(spark, caplog):
    args = (spark, SERVICE, ["EUR", "DOWN"], ["USD"], day(10))
    with pytest.raises(ExtractError, match="1 requests .* DOWN"):
        service.read_rate_history(*args)
    assert collect_rows(
        service.read_rate_history(*args, accept_partial=True), "base"
    ) == [("EUR",)]
    assert "got no usable answer" in caplog.text


def test_extract_records_request_outcomes_and_rejects_partial_or_inconsistent_reads(
    spark, warehouse
):
    _, valid_body = answer("?base=EUR&quotes=USD", 1)
    attempts = [
        make_response(1, valid_body, status=503, request=1),
        make_response(2, valid_body, request=1),
        make_response(3, None, status=None, request=1),
        make_response(4, valid_body, quotes=["USD", "GBP", "GBP", None]),
        make_response(5, valid_body, since=day(11)),
        make_response(6, valid_body[:-1], request=6),
        make_response(7, None, status=None, request=6),
    ]
    outcomes_df = run_extract(warehouse, make_response_log(spark, attempts)).outcomes
    assert collect_sorted_rows(outcomes_df.drop("kind", "base")) == [
        (1, 2, 200, 1, 0, "ok"),
        (4, 1, 200, 1, 1, "incomplete"),
        (5, 1, 200, 1, 1, "incomplete"),
        (6, 2, None, None, 1, "failed"),
    ]
    extract = load_extract(warehouse)
    with pytest.raises(ExtractError, match="1 requests failed and 2 were incomplete"):
        extract.rates()
    assert collect_sorted_rows(extract.rates(accept_partial=True), "request_id") == [
        (1,),
        (4,),
        (5,),
    ]

    stale_outcomes_df = spark.createDataFrame(
        warehouse.read(tables.REQUEST_OUTCOMES).toArrow()
    )
    assert (
        run_extract(warehouse, make_response_log(spark, attempts[:2])).rates().count()
        == 1
    )
    warehouse.replace(tables.REQUEST_OUTCOMES, stale_outcomes_df)
    with pytest.raises(ExtractError, match="different fetches"):
        load_extract(warehouse)


def test_live_extract_sends_each_logged_request_once(spark, odd_dir, warehouse):
    extracted_df = live_rate_extract(
        spark, odd_dir, service=SERVICE, warehouse=warehouse
    )
    log_df = read_input(spark, odd_dir, "api_responses")
    assert extracted_df.dtypes == log_df.dtypes
    assert collect_sorted_rows(extracted_df, "request_id") == sorted(
        set(collect_rows(log_df, "request_id"))
    )


def test_live_extract_requires_service_url(spark, odd_dir):
    with pytest.raises(RuntimeError, match=service.SERVICE_URL):
        live_rate_extract(spark, odd_dir)


def test_unanswered_history_requests_are_reported(spark, odd_dir, warehouse, caplog):
    fetch_rate_history(spark, odd_dir, warehouse=warehouse)
    unanswered_count = warehouse.read(tables.UNANSWERED).count()
    assert (
        f"{unanswered_count} of 60 history requests got no usable answer" in caplog.text
    )
