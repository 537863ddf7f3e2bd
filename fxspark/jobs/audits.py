"""Jobs that check the quality, completeness and timeliness of the feeds."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.jobs.common import clean_history, read_raw_history, valid_history
from fxspark.jobs.defaults import RUN_TIME
from fxspark.operators import feed_audits, quality, revisions
from fxspark.operators.cleaning import clean_rates, parse_rate_date
from fxspark.operators.cross_rates import find_cross_rate_deviations
from fxspark.schemas import RAW_COLUMNS
from fxspark.sources.inputs import read_input, read_responses


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six pass/fail data quality checks on the responses and feed records."""
    responses = read_input(spark, data_dir, "api_responses")
    return quality.build_quality_checklist(read_raw_history(spark, data_dir), responses)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in both extracts, treating invalid dates as missing."""
    return _audit_both_feeds(spark, data_dir, quality.null_profile)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and duplicates in both extracts."""
    return _audit_both_feeds(spark, data_dir, quality.duplicate_audit)


def fetch_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total responses, usable responses and received records per HTTP status."""
    return quality.audit_fetch_statuses(read_responses(spark, data_dir))


def rate_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, non-finite, non-positive and valid rates in the raw feed."""
    return quality.rate_validity_audit(read_raw_history(spark, data_dir))


def balanced_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair's clean rate count matches the maximum for its base currency."""
    return quality.audit_balanced_counts(clean_history(spark, data_dir))


def grid_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each base has a clean rate for every combination of its dates and quotes."""
    return quality.audit_grid_completeness(clean_history(spark, data_dir))


def missing_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing for a pair but present for other pairs with the same base."""
    return feed_audits.find_date_gaps(clean_history(spark, data_dir))


def gap_refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history requests to backfill all missing dates, batched by base currency."""
    return feed_audits.build_refetch_requests(missing_date_gaps(spark, data_dir))


def feed_freshness_audit(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_TIME.date()
) -> DataFrame:
    """Report staleness and the number of late-arriving rates for each pair."""
    return feed_audits.compute_feed_freshness(valid_history(spark, data_dir), run_day)


def snapshot_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each rate in the latest-rates snapshot against the history."""
    snapshot = clean_rates(read_input(spark, data_dir, "latest_feed"))
    return feed_audits.reconcile_snapshot(snapshot, valid_history(spark, data_dir))


def cross_rate_consistency(
    spark: SparkSession, data_dir: str, *, tolerance_pct: float = 0.5
) -> DataFrame:
    """Find rates for non-euro bases that deviate from the same day's euro-implied cross rates."""
    return find_cross_rate_deviations(clean_history(spark, data_dir), tolerance_pct)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct pairs and keys, per arrival month and overall."""
    return feed_audits.approx_feed_cardinality(valid_history(spark, data_dir))


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised rate with its validity interval."""
    return revisions.build_revision_history(valid_history(spark, data_dir))


def rates_as_known_at(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2024, 5, 1),
    last_month: date = RUN_TIME.date(),
) -> DataFrame:
    """Return the latest rates as of each month's first daily run, excluding later revisions."""
    valid_df = valid_history(spark, data_dir)
    return revisions.get_monthly_point_in_time_rates(
        valid_df, first_month, last_month, RUN_TIME.hour
    )


def _audit_both_feeds(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def audit_feed(feed_name: str, table_name: str) -> DataFrame:
        parsed_df = parse_rate_date(read_input(spark, data_dir, table_name)).select(
            *RAW_COLUMNS
        )
        return audit(parsed_df).select(F.lit(feed_name).alias("feed"), "*")

    return audit_feed("history", "rate_feed").unionByName(
        audit_feed("latest", "latest_feed")
    )
