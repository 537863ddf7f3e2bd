"""Rate history processing stages shared by most jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators.changes import analyse, analyse_latest
from fxspark.operators.cleaning import to_silver, clean_rates, filter_valid_rates
from fxspark.sources.inputs import read_input


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw records from the history feed."""
    return read_input(spark, data_dir, "rate_feed")


def valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed records, including duplicates."""
    return filter_valid_rates(read_raw_history(spark, data_dir))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rates, deduplicated by pair and date."""
    return clean_rates(read_raw_history(spark, data_dir))


def build_silver_history(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    """Return the clean rates in the silver table's schema."""
    return to_silver(clean_history(spark, data_dir), run_time)


def analysed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rates with their change metrics."""
    return analyse(clean_history(spark, data_dir))


def analysed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest clean rate for each pair with its change metrics."""
    return analyse_latest(clean_history(spark, data_dir))
