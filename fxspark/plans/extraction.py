"""Extract rates from the live rate service or a recorded response log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark import tables
from fxspark.operators.quality import audit_fetch_statuses
from fxspark.operators.responses import (
    FAILED,
    HISTORY,
    INCOMPLETE,
    filter_by_kind,
    get_request_answers,
    summarise_request_outcomes,
    select_requested_history,
    find_unanswered_requests,
)
from fxspark.session import materialize, materialize_with, temporary_steps, unique_name
from fxspark.sources.service import ExtractError, RateService, call_service
from fxspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extract:
    """A stored extract with its request `outcomes` and counts of failed and incomplete requests."""

    outcomes: DataFrame
    failed: int
    incomplete: int
    _observations: DataFrame

    def rates(self, accept_partial: bool = False) -> DataFrame:
        """Return the raw observations, each with its ``request_id``.

        Raises `ExtractError` if any request failed or was incomplete. With `accept_partial`,
        logs a warning instead.
        """
        if self.failed or self.incomplete:
            if not accept_partial:
                raise ExtractError(self.shortfall)
            log.warning(self.shortfall)
        return self._observations

    @property
    def shortfall(self) -> str:
        return f"{self.failed} requests failed and {self.incomplete} were incomplete."


def run_extract(warehouse: Warehouse, responses: DataFrame) -> Extract:
    """Store the observations and the outcome of each request in the `responses` log.

    Failed requests don't stop the extract. For live data, pass the result of `extract_responses`.
    """
    fetch_id = F.lit(unique_name("fetch")).alias("fetch")
    with temporary_steps():
        answers = materialize(get_request_answers(responses))
        lineage_columns = ("request_id", "response_id", "received_at")
        observations = answers.select(*lineage_columns, F.inline("observations"))
        outcomes = summarise_request_outcomes(responses, answers)
        warehouse.replace(tables.EXTRACTED, observations.select("*", fetch_id))
        warehouse.replace(tables.REQUEST_OUTCOMES, outcomes.select("*", fetch_id))
    extract = load_extract(warehouse)
    level = logging.WARNING if extract.failed or extract.incomplete else logging.INFO
    log.log(
        level, "%s See %s.", extract.shortfall, warehouse.name(tables.REQUEST_OUTCOMES)
    )
    return extract


def load_extract(warehouse: Warehouse) -> Extract:
    """Load the last `run_extract` result. Raise `ExtractError` if only one table was written."""
    observations, outcomes = map(
        warehouse.read, (tables.EXTRACTED, tables.REQUEST_OUTCOMES)
    )
    record_counts = outcomes.select("fetch", "records", "outcome").unionByName(
        observations.selectExpr("fetch", "-1L AS records"), allowMissingColumns=True
    )
    error_counts = (
        F.count_if(F.col("outcome") == name).alias(name)
        for name in (FAILED, INCOMPLETE)
    )
    fetches = (
        record_counts.groupBy("fetch")
        .agg(F.sum("records").alias("balance"), *error_counts)
        .collect()
    )
    if any(fetch["balance"] for fetch in fetches):
        raise ExtractError(
            "The stored rates and outcomes are of different fetches; extract again."
        )
    failed, incomplete = (
        sum(fetch[name] for fetch in fetches) for name in (FAILED, INCOMPLETE)
    )
    return Extract(
        outcomes.drop("fetch"), failed, incomplete, observations.drop("fetch")
    )


def extract_responses(
    warehouse: Warehouse, requests: DataFrame, service: RateService
) -> DataFrame:
    """Send `requests` to the live `service`, overwrite the response log, and read it back.

    Failed attempts are also stored.
    """
    warehouse.replace(tables.RESPONSE_LOG, call_service(requests, service))
    return warehouse.read(tables.RESPONSE_LOG)


def log_http_statuses(responses: DataFrame) -> None:
    """Log each HTTP status in `responses`, as a warning if any of its responses is unusable."""
    for status in audit_fetch_statuses(responses).collect():
        level = logging.INFO if status["ok"] else logging.WARNING
        log.log(level, "%s: %s", tables.RESPONSE_LOG.name, status.asDict())


def fetch_history(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return the rates requested and received by each history request in the `responses` log.

    Overwrites `tables.UNANSWERED` with the requests that got no usable response, for later retry.
    """
    answers, counts = materialize_with(
        get_request_answers(filter_by_kind(responses, HISTORY)),
        requests=F.count("*"),
        unanswered=F.count_if(~F.col("answered")),
    )
    unanswered = find_unanswered_requests(answers).withColumn("kind", F.lit(HISTORY))
    warehouse.replace(tables.UNANSWERED, unanswered)
    if counts["unanswered"]:
        log.warning(
            "%d of %d history requests got no usable answer; see %s",
            counts["unanswered"],
            counts["requests"],
            warehouse.name(tables.UNANSWERED),
        )
    return select_requested_history(answers)
