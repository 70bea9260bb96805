"""Strict date parsing and date ranges.

``parse_date`` only accepts years 1 to 9999. A table with one row per parsed date therefore has
at most 3,652,059 rows, and a few thousand in practice, regardless of input size. Other modules call
such a table or group *calendar-bounded* when they broadcast it or use a single window partition.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbell.conventions import HORIZON_DAYS
from quarterbell.functions.text import ColumnOrName, as_column, null_if_empty

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Matches the date range covered by the client's subscription plan in an API error message.
_COVERED_PERIOD_PATTERN = r"(?U)(\d{4}-\d{2}-\d{2})\s*~\s*(\d{4}-\d{2}-\d{2})"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``2024-01-05`` or ``2024-1-5``; return null for anything else.

    A plain cast would also accept a bare year, surrounding whitespace and a time component.
    """
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def iso_date(value: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return as_column(value).cast("date").cast("string")


def effective_date_text(
    scheduled_date: ColumnOrName, announcement_date: ColumnOrName
) -> Column:
    """Return the scheduled date, falling back to the announcement date; null if both are missing."""
    return F.coalesce(null_if_empty(scheduled_date), null_if_empty(announcement_date))


def horizon_end(run_date: ColumnOrName, days: int = HORIZON_DAYS) -> Column:
    """Return the last date covered by a calendar built on ``run_date``."""
    return F.date_add(run_date, days)


def is_within_horizon(
    day: ColumnOrName, run_date: date, days: int = HORIZON_DAYS
) -> Column:
    """Check whether ``day`` is between the run date and the end of its horizon, inclusive."""
    return as_column(day).between(F.lit(run_date), horizon_end(F.lit(run_date), days))


def extract_covered_period(message: ColumnOrName) -> tuple[Column, Column]:
    """Extract the bounds of the first ``date ~ date`` as unvalidated strings; null if no match."""
    start, end = (
        null_if_empty(F.regexp_extract(message, _COVERED_PERIOD_PATTERN, group))
        for group in (1, 2)
    )
    return start, end
