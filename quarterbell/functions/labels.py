"""Titles and UIDs for calendar events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbell.conventions import ANNOUNCEMENT_PREFIX
from quarterbell.functions.dates import iso_date
from quarterbell.functions.text import ColumnOrName, empty_if_null, null_if_empty


def announcement_title(
    code: ColumnOrName = "code",
    name: ColumnOrName = "company_name",
    quarter: ColumnOrName = "fiscal_quarter",
    year: ColumnOrName = "fiscal_year",
) -> Column:
    """Format ``[決算] name (code)``, followed by the quarter and year if present."""
    return F.concat_ws(
        " ",
        F.lit(ANNOUNCEMENT_PREFIX),
        empty_if_null(name),
        F.concat(F.lit("("), empty_if_null(code), F.lit(")")),
        null_if_empty(quarter),
        null_if_empty(year),
    )


def announcement_uid(
    code: ColumnOrName = "code", day: ColumnOrName = "event_date"
) -> Column:
    """Build a deterministic UID, so that reruns do not create duplicates for subscribers."""
    return F.concat(empty_if_null(code), F.lit("-announcement-"), iso_date(day))


def closure_uid(day: ColumnOrName) -> Column:
    return F.concat(F.lit("holiday-"), iso_date(day))


def event_type_from_uid(uid: ColumnOrName) -> Column:
    """Derive the event type, ``announcement`` or ``holiday``, from a UID."""
    is_announcement = F.contains(uid, F.lit("-announcement-"))
    return F.when(is_announcement, "announcement").when(~is_announcement, "holiday")
