"""Jobs that analyse exchange-rate trends, risk and correlations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxspark import tables
from fxspark.jobs.common import analysed_history, clean_history
from fxspark.jobs.defaults import YEAR_START
from fxspark.operators import risk, trends
from fxspark.operators.alerts import alert_digests, match_alert_rules
from fxspark.sources.inputs import read_input
from fxspark.sources.warehouse import Warehouse


def calendar_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate changes over seven calendar days, rather than the gold table's seven records."""
    return trends.compute_calendar_week_change(clean_history(spark, data_dir))


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill rates across weekends, holidays and gaps to cover every calendar day."""
    return trends.forward_fill_rates(clean_history(spark, data_dir))


def monthly_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, close, range, average and change for each pair and month."""
    return trends.compute_monthly_summary(clean_history(spark, data_dir))


def rebased_rate_index(
    spark: SparkSession, data_dir: str, *, start: date = YEAR_START
) -> DataFrame:
    """Rebase each pair to 100 at `start` so that pairs can be compared on one chart."""
    return trends.compute_rebased_index(clean_history(spark, data_dir), start)


def currency_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a strength index for each base currency against its basket of quote currencies."""
    return trends.strength_index(clean_history(spark, data_dir))


def movement_streaks(
    spark: SparkSession, data_dir: str, *, min_records: int = 3
) -> DataFrame:
    """Find streaks of consecutive rate changes in the same direction."""
    return trends.find_movement_streaks(clean_history(spark, data_dir), min_records)


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, records: int = 20
) -> DataFrame:
    """Return each rate with its rolling average and volatility."""
    return risk.compute_rolling_volatility(analysed_history(spark, data_dir), records)


def weighted_volatility(
    spark: SparkSession, data_dir: str, *, decay: float = 0.94
) -> DataFrame:
    """Compute each pair's EWMA volatility, which gives more weight to recent changes."""
    return risk.compute_ewma_volatility(analysed_history(spark, data_dir), decay)


def largest_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown and recovery date."""
    return risk.compute_max_drawdown(clean_history(spark, data_dir))


def rate_anomalies(
    spark: SparkSession, data_dir: str, *, limit: float = 4
) -> DataFrame:
    """Detect daily changes that are outliers relative to the pair's recent history."""
    return risk.detect_rate_anomalies(analysed_history(spark, data_dir), limit=limit)


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's correlation with each of the six major euro rates."""
    return risk.compute_basket_correlations(analysed_history(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily change quantiles per base currency, for setting alert thresholds."""
    return risk.estimate_change_quantiles(analysed_history(spark, data_dir))


def large_move_alerts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Evaluate subscriber rules against the history and store the alerts without sending them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    rules = read_input(spark, data_dir, "alert_rules")
    warehouse.replace(
        tables.ALERTS, match_alert_rules(analysed_history(spark, data_dir), rules)
    )
    return warehouse.read(tables.ALERTS)


def daily_alert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts into one digest per recipient and date, with the largest move first."""
    rules = read_input(spark, data_dir, "alert_rules")
    return alert_digests(match_alert_rules(analysed_history(spark, data_dir), rules))
