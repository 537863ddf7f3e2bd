"""Read-only dashboard reports served from the stored gold tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark import tables
from fxspark.operators import reports
from fxspark.sources.warehouse import Table, Warehouse

_COLUMN_TYPES = {"base": "string", "quote": "string", "date": "date", "value": "double"}


@dataclass(frozen=True)
class Report:
    """A report definition: its transformation, source table and main metric column."""

    make: Callable[[DataFrame], DataFrame]
    table: Table
    figure: str
    takes_slicers: bool = False


REPORTS = {
    "trend": Report(reports.rate_trend, tables.ANALYSIS, "rate", True),
    "changes": Report(
        reports.daily_change_series, tables.ANALYSIS, "daily_change_pct", True
    ),
    "latest_rate": Report(reports.latest_rate_ranking, tables.LATEST_RATES, "rate"),
    "latest_daily": Report(
        reports.latest_daily_ranking, tables.LATEST_RATES, "daily_change_pct"
    ),
    "latest_7d": Report(
        reports.latest_7d_ranking, tables.LATEST_RATES, "change_7d_pct"
    ),
    "summary": Report(reports.summary_report, tables.SUMMARY, "average_rate"),
    "latest_date": Report(
        reports.kpi_latest_date, tables.LATEST_RATES, "latest_data_date"
    ),
    "total_records": Report(
        reports.kpi_total_records, tables.ANALYSIS, "total_records"
    ),
    "currencies": Report(
        reports.kpi_currency_count, tables.LATEST_RATES, "number_of_currencies"
    ),
}


def serve(
    warehouse: Warehouse,
    name: str,
    start: date | None = None,
    end: date | None = None,
    quotes: Sequence[str] | None = None,
) -> DataFrame:
    """Return a report from `REPORTS` in its sort order. A date range prunes month partitions."""
    report = REPORTS[name]
    if not (start or end or quotes):
        return report.make(warehouse.read(report.table))
    if not report.takes_slicers:
        raise ValueError(f"The {name} report can't be sliced.")
    in_range = warehouse.read_dates(report.table, start, end)
    return report.make(reports.slice_currencies(in_range, quotes))


def serve_all(warehouse: Warehouse) -> DataFrame:
    """Union every report's main metric as `report`, `base`, `quote`, `date` and `value`."""

    def select_metric(name: str, report: Report) -> DataFrame:
        df = serve(warehouse, name)
        if report.table == tables.LATEST_RATES and "quote" in df.columns:
            dates = warehouse.read(report.table).select("base", "quote", "date")
            df = df.drop("date").join(dates, ["base", "quote"])
        is_date = (report.figure, "date") in df.dtypes
        df = df.withColumn("date" if is_date else "value", F.col(report.figure))
        columns = (
            (F.col(column) if column in df.columns else F.lit(None))
            .cast(dtype)
            .alias(column)
            for column, dtype in _COLUMN_TYPES.items()
        )
        return df.select(F.lit(name).alias("report"), *columns)

    return reduce(
        DataFrame.unionByName, (select_metric(*entry) for entry in REPORTS.items())
    )
