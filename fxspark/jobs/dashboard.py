"""Jobs that serve the dashboard's cards, charts and slicers.

Given a `warehouse`, a job reads its gold tables instead of the feed. Otherwise, it computes the
result directly from the feed, which suits ad hoc queries.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fxspark import tables
from fxspark.jobs.common import (
    analysed_history,
    analysed_latest,
    clean_history,
    build_silver_history,
    valid_history,
)
from fxspark.jobs.defaults import QUARTER_END, RUN_TIME, YEAR_START
from fxspark.operators import reports
from fxspark.operators.changes import latest_rates
from fxspark.operators.saved_views import summarise_views
from fxspark.plans import layers
from fxspark.plans.serving import serve_all
from fxspark.schemas import MAJOR_QUOTES
from fxspark.session import materialize
from fxspark.sources.inputs import read_input
from fxspark.sources.warehouse import Table, Warehouse


def dashboard_from_stored_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = RUN_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return all nine reports in one table, building gold tables first if no warehouse is given."""
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        analysis = layers.build_gold(
            warehouse, build_silver_history(spark, data_dir, at)
        )
        layers.build_summary(warehouse, analysis)
        layers.build_latest(warehouse, analysis)
    return serve_all(warehouse)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the three dashboard KPIs: latest date, record count and currency count."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.ANALYSIS, clean_history
    )
    return reports.dashboard_kpis(rates)


def date_coverage(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the earliest and latest dates with a valid rate."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.ANALYSIS, valid_history
    )
    return reports.date_coverage(rates)


def rows_per_currency(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the clean rates for each quote currency."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.ANALYSIS, clean_history
    )
    return reports.rows_per_currency(rates)


def rate_trend(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the full history with change metrics in chronological order, for the trend chart."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.ANALYSIS, analysed_history
    )
    return reports.rate_trend(rates)


def daily_change_series(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the daily change time series, for comparing currencies on different scales."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.ANALYSIS, analysed_history
    )
    return reports.daily_change_series(rates)


def latest_rate_ranking(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank each base's quote currencies by latest rate, in descending order."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.LATEST_RATES, _latest_clean_rates
    )
    return reports.latest_rate_ranking(rates)


def latest_daily_ranking(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank each base's quotes by latest daily change, for the daily movers chart."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.LATEST_RATES, analysed_latest
    )
    return reports.latest_daily_ranking(rates)


def latest_7d_ranking(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank each base's quotes by latest seven-record change, for the weekly movers chart."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.LATEST_RATES, analysed_latest
    )
    return reports.latest_7d_ranking(rates)


def top_movers_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 3,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the top gainers and losers for each base currency and date."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.ANALYSIS, analysed_history
    )
    return reports.top_movers_by_day(rates, places)


def dashboard_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = YEAR_START,
    end: date | None = QUARTER_END,
    quotes: Sequence[str] | None = MAJOR_QUOTES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Filter the analysed history by date range and quote currency; None disables a filter."""
    if warehouse:
        filtered_df = warehouse.read_dates(tables.ANALYSIS, start, end)
    else:
        filtered_df = reports.slice_dates(analysed_history(spark, data_dir), start, end)
    return reports.slice_currencies(filtered_df, quotes).select(*reports.TREND_COLUMNS)


def saved_view_summaries(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the summary table for each saved view's filters."""
    rates = _read_or_build_gold(
        spark, data_dir, warehouse, tables.ANALYSIS, _materialize_clean_history
    )
    return summarise_views(rates, read_input(spark, data_dir, "saved_views"))


def _read_or_build_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    table: Table,
    from_feed: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    return warehouse.read(table) if warehouse else from_feed(spark, data_dir)


def _latest_clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rates(clean_history(spark, data_dir))


def _materialize_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(clean_history(spark, data_dir))
