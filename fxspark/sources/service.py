"""HTTP client that calls the rate service from Spark executors.

``GET <url>?base=EUR&quotes=USD,GBP`` returns the latest rates, and adding ``from=<date>`` returns
all rates since that date. Responses are kept raw, one row per attempt, using the schema of the
response log that `fxspark.operators.responses` parses.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from itertools import product
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators.responses import (
    HISTORY,
    LATEST,
    get_request_answers,
    select_requested_history,
    select_requested_latest,
    find_unanswered_requests,
)
from fxspark.schemas import (
    QUOTES_PER_REQUEST,
    RAW_COLUMNS,
    REQUEST_COLUMNS,
    REQUESTS_SCHEMA,
)
from fxspark.session import materialize, create_literal_df, temporary_steps

log = logging.getLogger(__name__)

SERVICE_URL = "spark.fxspark.service.url"

# The status code and body of one attempt; both are None if no response was received.
HttpResult = tuple[int | None, str | None]

_ATTEMPT_SCHEMA = pa.schema(
    [
        ("attempt", pa.int32()),
        ("requested_at", pa.timestamp("us", "UTC")),
        ("status_code", pa.int32()),
        ("body", pa.string()),
    ]
)


class ExtractError(RuntimeError):
    """The extract is empty or partial and must not be treated as complete."""


def http_get(url: str, timeout_seconds: float) -> HttpResult:
    """Send a GET request and return its status and body, even for an HTTP error status.

    Returns (None, None) only on a connection failure.
    """
    try:
        try:
            response = urlopen(url, timeout=timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class RateService:
    """The rate service's endpoint and retry policy. `connections` limits concurrent requests."""

    url: str
    timeout_seconds: float = 30
    attempts: int = 4
    backoff_seconds: float = 1
    connections: int = 8
    send: Callable[[str, float], HttpResult] = http_get

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RateService":
        """Create a client for the URL in the `SERVICE_URL` session config."""
        url = spark.conf.get(SERVICE_URL, None)
        if not url:
            raise RuntimeError(f"Set {SERVICE_URL} to the address of the rate service.")
        return cls(url)

    def attempts_at(
        self, url: str
    ) -> Iterator[tuple[int, datetime, int | None, str | None]]:
        """Call `url` and yield each attempt, retrying transient errors with exponential backoff."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            sent_at = datetime.now(timezone.utc)
            status, body = self.send(url, self.timeout_seconds)
            yield attempt, sent_at, status, body
            if not _is_retryable(status, body):
                return


def build_rate_requests(
    spark: SparkSession,
    bases: Sequence[str],
    quotes: Sequence[str],
    since: date | None = None,
) -> DataFrame:
    """Build latest-rate requests for `quotes` per base, plus history requests if `since` is set."""
    chunk_size = QUOTES_PER_REQUEST
    chunks = [
        list(quotes[i : i + chunk_size]) for i in range(0, len(quotes), chunk_size)
    ]
    request_kinds = [(LATEST, None), (HISTORY, since)] if since else [(LATEST, None)]
    rows = [
        (request_id, kind, base, chunk, start)
        for request_id, ((kind, start), base, chunk) in enumerate(
            product(request_kinds, bases, chunks), 1
        )
    ]
    return create_literal_df(spark, rows, REQUESTS_SCHEMA)


def call_service(requests: DataFrame, service: RateService) -> DataFrame:
    """Send `requests` from the executors and return a response log with one row per attempt.

    Every action on the result calls the service again, so materialize it before use. Response IDs
    are offset by the current time in nanoseconds, so later extracts get higher IDs.
    """

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                attempts = [
                    dict(zip(_ATTEMPT_SCHEMA.names, attempt))
                    for attempt in service.attempts_at(url)
                ]
                response_batch = pa.RecordBatch.from_pylist(attempts, _ATTEMPT_SCHEMA)
                request_batch = batch.take([row_index] * len(attempts)).drop_columns(
                    "url"
                )
                yield pa.RecordBatch.from_arrays(
                    request_batch.columns + response_batch.columns,
                    request_batch.schema.names + _ATTEMPT_SCHEMA.names,
                )

    output_schema = f"{REQUESTS_SCHEMA}, attempt int, requested_at timestamp, status_code int, body string"
    response_id = (
        time.time_ns() + F.col("request_id") * service.attempts + F.col("attempt")
    )
    return (
        requests.select(*REQUEST_COLUMNS, _build_request_url(service.url).alias("url"))
        .repartition(service.connections, "request_id")
        .mapInArrow(send_requests, output_schema)
        .select(response_id.alias("response_id"), "*")
        .drop("attempt")
    )


def read_latest_rates(
    spark: SparkSession,
    service: RateService,
    bases: Sequence[str],
    quotes: Sequence[str],
) -> DataFrame:
    """Fetch the latest raw rate per pair, with null date and rate if missing. Triggers Spark jobs."""
    responses_df = _fetch_answers(
        build_rate_requests(spark, bases, quotes), service, accept_partial=True
    )
    return select_requested_latest(responses_df).select(*RAW_COLUMNS)


def read_rate_history(
    spark: SparkSession,
    service: RateService,
    bases: Sequence[str],
    quotes: Sequence[str],
    start: date,
    end: date | None = None,
    accept_partial: bool = False,
) -> DataFrame:
    """Fetch each pair's raw rates from `start` through `end` (default: latest). Triggers Spark jobs.

    Rows retain their delivery order so they can be upserted. A request with no valid response
    raises `ExtractError`, or logs a warning if `accept_partial` is set.
    """
    requests = build_rate_requests(spark, bases, quotes, start).filter(
        F.col("kind") == HISTORY
    )
    history_df = select_requested_history(
        _fetch_answers(requests, service, accept_partial)
    )
    return history_df.filter(F.col("date") <= (end or date.max).isoformat()).drop(
        "request_id"
    )


def _fetch_answers(
    requests: DataFrame, service: RateService, accept_partial: bool
) -> DataFrame:
    with temporary_steps() as retain:
        responses_df = materialize(
            get_request_answers(materialize(call_service(requests, service)))
        )
        failure_summary_df = find_unanswered_requests(responses_df).agg(
            F.count("*"), F.min("base")
        )
        failed_count, sample_base = failure_summary_df.first()
        if failed_count:
            message = f"{failed_count} requests got no usable answer, among them one for {sample_base}."
            if not accept_partial:
                raise ExtractError(message)
            log.warning(message)
        return retain(responses_df)


def _build_request_url(endpoint: str) -> Column:
    encoded_quotes = F.transform(
        F.array_distinct(F.array_compact("quotes")), F.url_encode
    )
    query_string = F.concat_ws(
        "&",
        F.concat(F.lit("from="), F.col("from_date").cast("string")),
        F.concat(F.lit("base="), F.url_encode("base")),
        F.concat(F.lit("quotes="), F.array_join(encoded_quotes, ",")),
    )
    return F.concat(F.lit(endpoint + ("&" if "?" in endpoint else "?")), query_string)


def _is_retryable(status: int | None, body: str | None) -> bool:
    """Return True for no response, throttling, 5xx or a body that is clearly not a complete array."""
    if status == HTTPStatus.OK:
        text = (body or "").strip()
        return not (text.startswith("[") and text.endswith("]"))
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
