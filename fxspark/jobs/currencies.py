"""Jobs that derive relationships between currencies with no directly quoted pair."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxspark.jobs.common import analysed_history, clean_history, read_raw_history
from fxspark.jobs.defaults import VALUATION_DATE
from fxspark.operators import network
from fxspark.operators.changes import latest_rates
from fxspark.operators.cleaning import clean_rates, filter_by_date_range
from fxspark.operators.cross_rates import derive_cross_rates
from fxspark.operators.valuation import fit_currency_values
from fxspark.schemas import MAJOR_QUOTES


def cross_rates(
    spark: SparkSession, data_dir: str, *, new_bases: Sequence[str] = MAJOR_QUOTES
) -> DataFrame:
    """Derive cross rates for additional base currencies from each day's euro rates."""
    return derive_cross_rates(clean_history(spark, data_dir), new_bases)


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each currency against the euro using the shortest path through the latest rates."""
    return network.conversion_routes(latest_rates(clean_history(spark, data_dir)))


def pegged_currency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of currencies that are linked by pegs and therefore share the same risk."""
    return network.find_pegged_groups(analysed_history(spark, data_dir))


def consistent_euro_values(
    spark: SparkSession, data_dir: str, *, day: date = VALUATION_DATE
) -> DataFrame:
    """Fit one value per currency to all quotes on `day`, so that cross rates are consistent."""
    return fit_currency_values(
        clean_rates(filter_by_date_range(read_raw_history(spark, data_dir), day, day))
    )
