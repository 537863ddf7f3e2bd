"""Date expressions that don't depend on the session's time zone or parser policy."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A cast alone also accepts padding, single-digit months and days, a time component, and year 0.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_iso_date(text: Column) -> Column:
    """Return whether `text` is a valid date in exact ``yyyy-MM-dd`` format; false for null."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def iso_date(text: Column) -> Column:
    """Parse `text` as a date, returning null if it fails `is_iso_date`."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def strict_iso_date(text: Column) -> Column:
    """Parse `text` like `iso_date`, but fail the job on invalid dates. Nulls are preserved."""
    error_message = F.concat(F.lit("Not a yyyy-MM-dd date: '"), text, F.lit("'"))
    return F.coalesce(
        iso_date(text), F.when(text.isNotNull(), F.raise_error(error_message))
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. A time zone is required for consistency across machines."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.lit(timestamp)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return F.trunc(date_col, "month")


def in_date_range(
    date_col: Column, start: Column | date | None, end: Column | date | None
) -> Column:
    """Return whether `date_col` is between `start` and `end` inclusive, ignoring null bounds."""
    start_date = F.lit(start).cast("date")
    end_date = F.lit(end).cast("date")
    return (start_date.isNull() | (date_col >= start_date)) & (
        end_date.isNull() | (date_col <= end_date)
    )
