"""Data-quality checks. Each returns a report and leaves it to the caller to act on it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import month_start, to_utc_date
from fxspark.functions.rates import (
    RATE_STATUSES,
    has_currency_codes,
    is_finite_positive,
    is_valid_record,
    classify_rate,
)
from fxspark.operators.cleaning import parse_rate_date
from fxspark.operators.responses import decode_responses, has_ok_status
from fxspark.operators.skew import salt
from fxspark.schemas import KEY, PAIR, RAW_COLUMNS
from fxspark.session import materialize


def total(count: Column | str) -> Column:
    """The sum of `count`, which is 0 instead of null if there is nothing to add."""
    return F.coalesce(F.sum(count), F.lit(0))


def null_profile(rows: DataFrame) -> DataFrame:
    """One row with the number of nulls in every column. NaN and empty text aren't null."""
    return rows.agg(*(F.count_if(F.isnull(name)).alias(name) for name in rows.columns))


def duplicate_audit(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row with the numbers of rows, of distinct keys and of surplus rows.

    Null counts as a value in the key.
    """
    return (
        rows.groupBy(*key)
        .count()
        .agg(total("count").alias("total_rows"), F.count("*").alias("unique_rows"))
        .withColumn("duplicate_rows", F.col("total_rows") - F.col("unique_rows"))
    )


def audit_fetch_statuses(responses: DataFrame) -> DataFrame:
    """Per HTTP status, null being a timeout: the responses, the usable ones and their records."""
    return (
        decode_responses(responses)
        .groupBy("status_code")
        .agg(
            F.count("*").alias("responses"),
            F.count("records").alias("usable_responses"),
            total("records").alias("records"),
        )
        .withColumn("ok", F.col("usable_responses") == F.col("responses"))
    )


def rate_validity_audit(raw: DataFrame) -> DataFrame:
    """The number of rows with each verdict on the rate, including verdicts that don't occur."""
    verdict = classify_rate(F.col("rate"))
    counts = raw.agg(
        *(F.count_if(verdict == name).alias(name) for name in RATE_STATUSES)
    )
    return counts.unpivot([], list(RATE_STATUSES), "verdict", "row_count")


def audit_balanced_counts(rates: DataFrame) -> DataFrame:
    """Per pair, whether it has as many records as the fullest pair of its base. Runs a job."""
    counts = materialize(rates.groupBy(*PAIR).agg(F.count("*").alias("row_count")))
    salted = counts.withColumn("salt", salt("quote"))
    # The greatest count is found per salt first, so that no task gets all pairs of a base.
    fullest = F.max(F.max("row_count")).over(Window.partitionBy("base"))
    expected = salted.groupBy("base", "salt").agg(fullest.alias("expected_rows"))
    ok = F.col("row_count") == F.col("expected_rows")
    return salted.join(expected, ["base", "salt"]).select(
        *PAIR, "row_count", "expected_rows", ok.alias("ok")
    )


def audit_grid_completeness(rates: DataFrame) -> DataFrame:
    """Per base, whether its dates times its currencies equals its number of records.

    The days of a pair and month are counted as the bits of one number. Pairs are brought together
    first, since a task with scattered rates would hold a group for nearly each of them.
    """
    day = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("date"))
    is_first = F.row_number().over(Window.partitionBy(*PAIR).orderBy("month")) == 1
    expected = F.col("dates") * F.col("currencies")
    return (
        rates.repartition(*PAIR)
        .groupBy(*PAIR, month_start("date").alias("month"))
        .agg(F.bit_or(day).alias("days"), F.count("*").alias("records"))
        .withColumn("new_quote", F.when(is_first, F.col("quote")))
        .groupBy("base", "month")
        .agg(
            F.bit_count(F.bit_or("days")).alias("dates"),
            F.count("new_quote").alias("currencies"),
            F.sum("records").alias("actual_rows"),
        )
        .groupBy("base")
        .agg(
            *(
                total(name).alias(name)
                for name in ("dates", "currencies", "actual_rows")
            )
        )
        .withColumn("expected_rows", expected)
        .withColumn("ok", expected == F.col("actual_rows"))
        .select("base", "dates", "currencies", "expected_rows", "actual_rows", "ok")
    )


def compute_daily_feed_quality(raw: DataFrame, tolerated_pct: float = 5) -> DataFrame:
    """Per UTC day of arrival and base: all rows, the invalid ones, and whether to `alert`.

    It works on streams as well.
    """
    return (
        raw.groupBy(to_utc_date(F.col("received_at")).alias("received_on"), "base")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(~is_valid_record()).alias("invalid_rows"),
        )
        .withColumn(
            "alert", F.col("invalid_rows") * 100 > F.col("total_rows") * tolerated_pct
        )
    )


def build_quality_checklist(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per check, with the numbers `checked` and `failed`, and whether it `passed`.

    - ``http_status``: responses without status 200.
    - ``missing_values``: deliveries with a null field.
    - ``date_type``: deliveries whose date is there but isn't a real date.
    - ``numeric_rate``: deliveries whose rate is there but isn't finite and positive.
    - ``duplicates``: surplus deliveries per key.
    - ``equal_counts``: pairs with fewer clean records than another pair of their base.
    """
    statuses = responses.agg(
        F.count("*").alias("responses"), F.count_if(~has_ok_status()).alias("refused")
    )
    deliveries = F.col("deliveries")
    feed_checks = {
        "missing_values": (deliveries, F.col("incomplete")),
        "date_type": (deliveries, F.col("bad_dates")),
        "numeric_rate": (deliveries, F.col("bad_rates")),
        "duplicates": (deliveries, deliveries - F.col("keys")),
        "equal_counts": (F.col("pairs"), F.col("pairs") - F.col("full_pairs")),
    }
    status_check = {"http_status": (F.col("responses"), F.col("refused"))}
    return (
        _unpivot_checks(statuses, status_check)
        .unionByName(_unpivot_checks(_aggregate_feed_totals(raw), feed_checks))
        .withColumn("passed", F.col("failed") == 0)
    )


def _aggregate_feed_totals(raw: DataFrame) -> DataFrame:
    """The counts behind the feed checks, from one scan: by key, by pair, by base, overall."""
    rate = F.col("rate")
    sums = ("deliveries", "incomplete", "bad_dates", "bad_rates", "keys")
    carried = [total(name).alias(name) for name in sums]
    has_null = F.greatest(*(F.isnull(name) for name in RAW_COLUMNS))
    flagged = raw.withColumns(
        {"has_null": has_null, "has_date": F.col("date").isNotNull()}
    )
    by_key = (
        parse_rate_date(flagged)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if("has_null").alias("incomplete"),
            F.count_if(F.col("has_date") & F.isnull("date")).alias("bad_dates"),
            F.count_if(rate.isNotNull() & ~is_finite_positive(rate)).alias("bad_rates"),
            F.lit(1).alias("keys"),
            F.bool_or(is_finite_positive(rate)).alias("has_rate"),
        )
    )
    is_clean = has_currency_codes() & F.col("date").isNotNull() & F.col("has_rate")
    by_pair = by_key.groupBy(*PAIR).agg(*carried, F.count_if(is_clean).alias("records"))
    by_length = by_pair.groupBy("base", "records").agg(
        *carried, F.count_if(F.col("records") > 0).alias("pairs")
    )
    by_base = by_length.groupBy("base").agg(
        *carried,
        F.sum("pairs").alias("pairs"),
        F.max_by("pairs", "records").alias("full_pairs")
    )
    return by_base.agg(
        *(total(name).alias(name) for name in (*sums, "pairs", "full_pairs"))
    )


def _unpivot_checks(
    totals: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            checked.alias("checked"),
            failed.alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return totals.select(F.inline(F.array(*rows)))
