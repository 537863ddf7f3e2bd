"""Python data source for the rate service, used as ``spark.read.format("fx_rates")``.

The options are ``url``, ``bases`` and ``quotes`` (comma-separated lists), ``start``, ``pushDown``
and ``onFailure``. If ``start`` is set, the source reads historical rates from that date onward;
otherwise it reads the latest rates. Every action calls the service again.

With ``pushDown=true``, filters on ``base`` and ``quote`` and lower bounds on ``date`` are pushed
down to the requests, which avoids fetching rows the query would discard. Pushdown is off by default
because, for an unfiltered query, Spark 4.1 reuses the requests of the last filtered query on the
same DataFrame. `read_rates` enables pushdown and works around this.

By default, a request with no valid response fails the query. With ``onFailure=report``, it instead
yields one row per quote, with the reason in ``failure`` and a null date and rate.
"""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from itertools import product
from typing import NamedTuple
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
)
from pyspark.sql.types import StructType

from fxspark.operators.responses import HTTP_OK
from fxspark.schemas import EURO, MAJOR_QUOTES, QUOTES_PER_REQUEST
from fxspark.sources.service import ExtractError, RateService

FORMAT = "fx_rates"
SOURCE_SCHEMA = (
    "base string, date string, quote string, rate double, "
    "response_id bigint, ordinal int, received_at timestamp, failure string"
)


def register_rate_source(
    spark: SparkSession, service: RateService | None = None
) -> None:
    """Register the `FORMAT` data source and enable filter pushdown for Python data sources.

    `service` provides the retry policy, the transport and the default URL.
    """

    class RateSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return SOURCE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return RateReader(service, self.options)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RateSource)


def read_rates(spark: SparkSession, **options: object) -> DataFrame:
    """Read the registered data source with filter pushdown enabled."""
    rates_df = spark.read.format(FORMAT).options(**options, pushDown=True).load()
    # This always-true predicate gives every query a filter, so Spark can't reuse stale requests.
    return rates_df.filter("base IS NOT NULL")


class Request(NamedTuple):
    response_id: int
    base: str
    quotes: list[str]


@dataclass
class RequestPartition(InputPartition):
    """The requests that a single task sends sequentially."""

    requests: list[Request]


class RateReader(DataSourceReader):
    def __init__(self, service: RateService | None, options: Mapping[str, str]) -> None:
        if "url" in options:
            service = replace(service or RateService(""), url=options["url"])
        if service is None:
            raise ValueError(
                "The option url must give the address of the rate service."
            )
        if options.get("onFailure", "fail") not in ("fail", "report"):
            raise ValueError("The option onFailure must be fail or report.")
        self.service = service
        self.bases = _parse_codes(options.get("bases", EURO))
        self.quotes = _parse_codes(options.get("quotes", ",".join(MAJOR_QUOTES)))
        self.start = (
            date.fromisoformat(options["start"]) if "start" in options else None
        )
        self.reports_failures = options.get("onFailure") == "report"
        self.narrows = options.get("pushDown") == "true"

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Push supported filters down to the requests. Spark still evaluates all `filters`."""
        for predicate in filters if self.narrows else ():
            if isinstance(predicate, (EqualTo, In)):
                allowed_values = (
                    predicate.value if isinstance(predicate, In) else (predicate.value,)
                )
                if predicate.attribute == ("base",):
                    self.bases = [code for code in self.bases if code in allowed_values]
                if predicate.attribute == ("quote",):
                    self.quotes = [
                        code for code in self.quotes if code in allowed_values
                    ]
            is_lower_bound = isinstance(
                predicate, (EqualTo, GreaterThan, GreaterThanOrEqual)
            )
            if is_lower_bound and self.start and predicate.attribute == ("date",):
                self.start = max(
                    self.start, _parse_iso_date(predicate.value) or self.start
                )
        return filters

    def partitions(self) -> Sequence[RequestPartition]:
        """Distribute the requests across partitions, up to the service's connection limit.

        Response IDs start at the current timestamp, so later reads get higher IDs.
        """
        chunk_size = QUOTES_PER_REQUEST
        chunks = [
            self.quotes[i : i + chunk_size]
            for i in range(0, len(self.quotes), chunk_size)
        ]
        request_params = enumerate(product(self.bases, chunks), time.time_ns())
        requests = [
            Request(response_id, base, quotes)
            for response_id, (base, quotes) in request_params
        ]
        num_partitions = max(min(self.service.connections, len(requests)), 1)
        return [
            RequestPartition(requests[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: RequestPartition) -> Iterator[tuple]:
        for request in partition.requests:
            yield from self._rows(request)

    def _rows(self, request: Request) -> Iterator[tuple]:
        response_id, base, quotes = request
        *_, (attempt, sent_at, status, body) = self.service.attempts_at(
            self._url(request)
        )
        observations = parse_observations(body) if status == HTTP_OK else None
        if observations is None:
            reason = {None: "no answer", HTTP_OK: "a broken body"}.get(
                status, f"status {status}"
            )
            failure = f"{reason} at attempt {attempt + 1}"
            if not self.reports_failures:
                raise ExtractError(
                    f"The request for {base} and {','.join(quotes)} got {failure}."
                )
            for quote in quotes:
                yield base, None, quote, None, response_id, None, sent_at, failure
        for ordinal, (response_base, rate_date, quote, rate) in enumerate(
            observations or (), 1
        ):
            in_date_range = (
                self.start is None
                or (_parse_iso_date(rate_date) or date.min) >= self.start
            )
            if response_base == base and quote in quotes and in_date_range:
                yield base, rate_date, quote, rate, response_id, ordinal, sent_at, None

    def _url(self, request: Request) -> str:
        query_params = [f"from={self.start}"] if self.start else []
        query_params.append(f"base={quote_plus(request.base)}")
        query_params.append(f"quotes={','.join(map(quote_plus, request.quotes))}")
        return (
            self.service.url
            + ("&" if "?" in self.service.url else "?")
            + "&".join(query_params)
        )


def parse_observations(body: str | None) -> list[tuple] | None:
    """Parse `body` into (base, date, quote, rate) tuples, or None if not a JSON array of objects.

    Fields with an unexpected JSON type become None, matching how Spark parses the response log.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} isn't JSON.")

    try:
        items = json.loads(body or "", parse_int=float, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return None
    field_types = {"base": str, "date": str, "quote": str, "rate": float}
    return [
        tuple(
            item[key] if isinstance(item.get(key), field_type) else None
            for key, field_type in field_types.items()
        )
        for item in items
    ]


def _parse_codes(codes_csv: str) -> list[str]:
    return list(dict.fromkeys(codes_csv.split(",")))


def _parse_iso_date(value: object) -> date | None:
    with suppress(TypeError, ValueError):
        if (parsed_date := date.fromisoformat(value)).isoformat() == value:
            return parsed_date
    return None
