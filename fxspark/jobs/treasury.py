"""Jobs that value companies' foreign-currency bookings in their home currency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxspark.jobs.common import clean_history, valid_history
from fxspark.jobs.defaults import BUDGET_DATE, LAST_CLOSED_MONTH, QUARTER_END
from fxspark.operators import conversion
from fxspark.operators.closing import compute_monthly_close
from fxspark.operators.exposure import value_at_risk
from fxspark.operators.restatements import find_restatements
from fxspark.sources.inputs import read_input


def convert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each booking at the rate effective on its booking date."""
    return conversion.convert_payments(
        _read_bookings(spark, data_dir), clean_history(spark, data_dir)
    )


def conversion_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings that can't be converted or use a stale rate, for accounting review."""
    rates = clean_history(spark, data_dir)
    return conversion.find_conversion_exceptions(_read_bookings(spark, data_dir), rates)


def realised_fx_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly realised FX gains and losses from booking to settlement."""
    return conversion.compute_realised_gains(
        _read_bookings(spark, data_dir), clean_history(spark, data_dir)
    )


def open_exposure_revaluation(
    spark: SparkSession, data_dir: str, *, closing_day: date = QUARTER_END
) -> DataFrame:
    """Revalue each company's unsettled foreign-currency bookings as of `closing_day`."""
    rates = clean_history(spark, data_dir)
    return conversion.compute_open_exposure(
        _read_bookings(spark, data_dir), rates, closing_day
    )


def month_end_fx_close(
    spark: SparkSession, data_dir: str, *, last_month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Compute the monthly roll-forward of each company's foreign-currency bookings."""
    return compute_monthly_close(
        _read_bookings(spark, data_dir), clean_history(spark, data_dir), last_month
    )


def exposure_value_at_risk(
    spark: SparkSession, data_dir: str, *, closing_day: date = QUARTER_END
) -> DataFrame:
    """Compute one-day value at risk of each company's open bookings from the past year's moves."""
    return value_at_risk(
        _read_bookings(spark, data_dir), clean_history(spark, data_dir), closing_day
    )


def booking_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restatements for bookings recorded before their rate arrived or was revised."""
    return find_restatements(
        read_input(spark, data_dir, "payments"), valid_history(spark, data_dir)
    )


def constant_currency_totals(
    spark: SparkSession, data_dir: str, *, budget_day: date = BUDGET_DATE
) -> DataFrame:
    """Compute monthly revenues and costs at both actual rates and `budget_day` rates."""
    rates = clean_history(spark, data_dir)
    return conversion.compute_constant_currency_totals(
        _read_bookings(spark, data_dir), rates, budget_day
    )


def _read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.deduplicate_payments(read_input(spark, data_dir, "payments"))
