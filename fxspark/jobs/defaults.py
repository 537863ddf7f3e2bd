"""Default run time and reporting dates for jobs."""

from datetime import date, datetime, timezone

RUN_TIME = datetime(2025, 6, 1, 8, tzinfo=timezone.utc)

YEAR_START = date(2025, 1, 1)
QUARTER_END = date(2025, 3, 31)
BUDGET_DATE = date(2024, 12, 31)
LAST_CLOSED_MONTH = date(2025, 5, 1)
VALUATION_DATE = date(2025, 5, 30)


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)
