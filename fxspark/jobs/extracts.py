"""Jobs that fetch rates from the service, then parse and prepare them without validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fxspark.functions.rates import has_currency_codes
from fxspark.jobs.common import read_raw_history
from fxspark.jobs.defaults import RUN_TIME
from fxspark.operators import cleaning, responses
from fxspark.operators.changes import analyse
from fxspark.plans.extraction import (
    extract_responses,
    fetch_history,
    log_http_statuses,
    run_extract,
)
from fxspark.schemas import RAW_COLUMNS
from fxspark.sources.inputs import read_input, read_responses
from fxspark.sources.service import RateService
from fxspark.sources.warehouse import Warehouse


def live_rate_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    service: RateService | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replay the logged requests against the live rate service and store the raw responses.

    Requires network access and a service URL, taken from `service` or the session config.
    """
    service = service or RateService.from_session(spark)
    requests = responses.get_logged_requests(
        read_input(spark, data_dir, "api_responses")
    )
    raw_responses = extract_responses(
        warehouse or Warehouse.scratch(spark), requests, service
    )
    log_http_statuses(raw_responses)
    return raw_responses


def extract_request_outcomes(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the responses to all logged requests and return the request outcomes."""
    response_log = read_responses(spark, data_dir)
    return run_extract(warehouse or Warehouse.scratch(spark), response_log).outcomes


def fetch_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate per requested pair from each logged request's first usable attempt."""
    response_log = responses.filter_by_kind(
        read_responses(spark, data_dir), responses.LATEST
    )
    return responses.select_requested_latest(
        responses.get_request_answers(response_log)
    )


def fetch_rate_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the requested rate history from each logged request's first usable attempt.

    Requests with no usable response are stored for retry, and their count is logged.
    """
    response_log = read_responses(spark, data_dir)
    history = fetch_history(warehouse or Warehouse.scratch(spark), response_log)
    return history.drop("response_id", "received_at")


def parse_rate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response log into observations, with an error row for each unusable response."""
    return responses.parse_rate_payloads(read_responses(spark, data_dir))


def parse_rate_dates(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME, strict: bool = False
) -> DataFrame:
    """Parse feed dates and add the run time. Invalid dates become null, or raise if `strict`."""
    parsed_df = cleaning.parse_rate_date(
        read_raw_history(spark, data_dir), strict=strict
    )
    return cleaning.with_extracted_at(parsed_df.select("ingest_seq", *RAW_COLUMNS), at)


def dedupe_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last ingested record per key, valid or not; null key values compare as equal."""
    parsed_df = cleaning.parse_rate_date(read_raw_history(spark, data_dir))
    return cleaning.dedupe_rates(parsed_df.select(*RAW_COLUMNS, "ingest_seq"))


def changes_with_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes over unvalidated rates; a missing rate or zero prior rate yields null."""
    deduped_df = (
        dedupe_rates(spark, data_dir).filter(has_currency_codes()).dropna(subset="date")
    )
    return analyse(deduped_df.select(*RAW_COLUMNS))
