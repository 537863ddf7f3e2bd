"""Parse the rate service's response log into observations.

A response is usable if its status is 200 and its body is a single valid JSON array of objects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.functions.dates import iso_date, in_date_range
from fxspark.functions.payloads import (
    ALLOW_DUPLICATE_KEYS_CONF,
    as_observation,
    body_objects,
    parse_body,
    body_sentinel,
)
from fxspark.functions.rates import is_finite_positive
from fxspark.schemas import RAW_COLUMNS

HTTP_OK = 200
HISTORY = "history"
LATEST = "latest"
OK = "ok"
INCOMPLETE = "incomplete"
FAILED = "failed"


def has_ok_status() -> Column:
    """Return whether the response has status 200; false for a timeout."""
    return F.col("status_code").eqNullSafe(HTTP_OK)


def filter_by_kind(responses: DataFrame, kind: str) -> DataFrame:
    """Filter responses by request kind, either `HISTORY` or `LATEST`."""
    return responses.filter(F.col("kind") == kind)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with `observations` and their count, `records`; both are null if unusable.

    Avoid filtering on the new columns: Spark would parse each body again for the filter.
    Already decoded input is returned unchanged, so several jobs can share a persisted log.
    """
    if "body" not in responses.columns and "observations" in responses.columns:
        return responses
    responses.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel = F.col("seal")
    return (
        responses.withColumn("body", F.when(has_ok_status(), F.col("body")))
        .withColumn("seal", body_sentinel(F.col("body")))
        .withColumn("body", parse_body(F.col("body"), sentinel))
        .withColumn("body", body_objects(F.col("body"), sentinel))
        .withColumn("records", F.array_size("body"))
        .withColumn("observations", F.transform("body", as_observation))
        .drop("body", "seal")
    )


def explode_observations(decoded: DataFrame) -> DataFrame:
    """Return one raw row per decoded observation, with its response ID and arrival time."""
    # A plain `inline` makes Spark add a filter on the array, which parses every body again.
    received_at = F.col("requested_at").alias("received_at")
    exploded = decoded.select(
        "response_id", received_at, F.inline_outer("observations")
    )
    return exploded.filter(F.col("ordinal").isNotNull())


def parse_rate_payloads(responses: DataFrame) -> DataFrame:
    """Return all raw observations, plus one error row with ordinal 0 per unusable response.

    The `error` column indicates whether the ``status`` or the ``body`` was invalid.
    """
    error = F.when(~has_ok_status(), "status").when(F.col("records").isNull(), "body")
    return (
        decode_responses(responses)
        .select("response_id", error.alias("error"), "observations")
        .select("response_id", "error", F.inline_outer("observations"))
        .filter(F.col("ordinal").isNotNull() | F.col("error").isNotNull())
        .select(
            "response_id",
            F.ifnull("ordinal", F.lit(0)).alias("ordinal"),
            *RAW_COLUMNS,
            "error",
        )
    )


def get_logged_requests(responses: DataFrame) -> DataFrame:
    """Return one row per logged request, with the parameters of its first attempt."""
    return responses.groupBy("request_id", "kind").agg(*_first_attempt_aggregates())


def get_request_answers(responses: DataFrame) -> DataFrame:
    """Return one row per request, with the `observations` of its first usable response (answer).

    `answered` is false if all attempts failed. Each task keeps and shuffles only one response
    per request, regardless of the number of retries.
    """
    usable_id = F.when(F.col("records").isNotNull(), F.col("response_id"))
    return (
        decode_responses(responses)
        .groupBy("request_id")
        .agg(
            *_first_attempt_aggregates(),
            F.count("*").alias("attempts"),
            (F.count("records") > 0).alias("answered"),
            F.min(usable_id).alias("response_id"),
            F.min_by("requested_at", usable_id).alias("received_at"),
            F.min_by("observations", usable_id).alias("observations"),
        )
    )


def summarise_request_outcomes(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """Summarise each request in `responses`, given the `answers` from `get_request_answers`.

    `attempts` counts attempts up to and including the answer; `status_code` comes from the last
    of them. `missing_quotes` counts the distinct requested quotes for which the answer has no valid
    rate on or after `from_date`. `outcome` is `FAILED` if there is no answer, `INCOMPLETE` if quotes
    are missing, and `OK` otherwise.
    """

    def is_valid_for_request(observation: Column) -> Column:
        rate_date = iso_date(observation["date"])
        is_in_range = rate_date.isNotNull() & in_date_range(
            rate_date, F.col("from_date"), None
        )
        return (
            (observation["base"] == F.col("base"))
            & is_finite_positive(observation["rate"])
            & is_in_range
        )

    attempt_stats = (
        responses.join(
            answers.selectExpr("request_id", "response_id AS answer_id"), "request_id"
        )
        .filter("answer_id IS NULL OR response_id <= answer_id")
        .groupBy("request_id")
        .agg(
            F.min_by("kind", "response_id").alias("kind"),
            F.count("*").alias("attempts"),
            F.max_by("status_code", "response_id").alias("status_code"),
        )
    )
    valid_quotes = F.coalesce(
        F.filter("observations", is_valid_for_request)["quote"], F.array()
    )
    missing_count = F.array_size(
        F.array_except(F.array_compact("quotes"), valid_quotes)
    ).cast("bigint")
    outcome = (
        F.when(~F.col("answered"), FAILED)
        .when(missing_count > 0, INCOMPLETE)
        .otherwise(OK)
    )
    outcomes = answers.select(
        "request_id",
        "base",
        F.array_size("observations").cast("bigint").alias("records"),
        missing_count.alias("missing_quotes"),
        outcome.alias("outcome"),
    )
    return attempt_stats.join(outcomes, "request_id").select(
        "request_id", "kind", "base", "attempts", "status_code", *outcomes.columns[2:]
    )


def select_requested_latest(answers: DataFrame) -> DataFrame:
    """Return one row per request and requested quote, with the pair's last observation.

    `date` and `rate` are null if the request is unanswered or its answer lacks that pair.
    """
    # Add a placeholder at ordinal 0 for each requested quote; any real observation supersedes it.
    placeholders = F.transform("quotes", _placeholder_observation)
    candidates = F.concat(placeholders, F.coalesce("observations", F.array()))
    observation = F.col("seen")
    return (
        answers.select(
            "request_id", "base", "answered", F.explode_outer(candidates).alias("seen")
        )
        .filter(
            (observation["base"] == F.col("base")) & observation["quote"].isNotNull()
        )
        .groupBy("request_id", "base", "answered", observation["quote"].alias("quote"))
        .agg(
            F.min(observation["ordinal"]).alias("first"),
            F.max_by(observation, observation["ordinal"]).alias("last"),
        )
        .filter(F.col("first") == 0)
        .select("request_id", "base", "quote", "last.date", "last.rate", "answered")
    )


def select_requested_history(answers: DataFrame) -> DataFrame:
    """Return the raw observations in each answer that match its request.

    A match has the requested base, a requested quote, and a valid date on or after `from_date`.
    """
    observation = F.col("seen")
    rate_date = iso_date(observation["date"])
    return (
        answers.withColumn("seen", F.explode_outer("observations"))
        .filter(
            (observation["base"] == F.col("base"))
            & F.array_contains("quotes", observation["quote"])
        )
        .filter(
            rate_date.isNotNull() & in_date_range(rate_date, F.col("from_date"), None)
        )
        .select("request_id", "response_id", "received_at", "seen.*")
    )


def find_unanswered_requests(answers: DataFrame) -> DataFrame:
    """Return requests without a usable response so they can be retried."""
    answer_columns = ("answered", "response_id", "received_at", "observations")
    return answers.filter(~F.col("answered")).drop(*answer_columns)


def _first_attempt_aggregates() -> list[Column]:
    return [
        F.min_by(name, "response_id").alias(name)
        for name in ("base", "quotes", "from_date")
    ]


def _placeholder_observation(quote: Column) -> Column:
    return F.struct(
        F.lit(0).alias("ordinal"),
        F.col("base"),
        F.lit(None).cast("string").alias("date"),
        quote.alias("quote"),
        F.lit(None).cast("double").alias("rate"),
    )
