"""Translate API request parameters into a Spark predicate."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbell.functions.text import ColumnOrName, as_column


def matches_request(
    day: ColumnOrName,
    *,
    on_date: date | str | None = None,
    from_date: date | str | None = None,
    to_date: date | str | None = None,
    **equality_filters: str | int | None,
) -> Column:
    """Build a predicate from the date filters on ``day`` and the per-column ``equality_filters``.

    ``None`` and ``''`` disable a filter, while ``0`` is a valid value. Ranges are inclusive.
    """
    day = as_column(day)
    predicate = F.lit(True)
    if on_date:
        predicate &= day == on_date
    if from_date:
        predicate &= day >= from_date
    if to_date:
        predicate &= day <= to_date
    for column, value in equality_filters.items():
        if value not in (None, ""):
            predicate &= F.col(column) == value
    return predicate
