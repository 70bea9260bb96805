"""Backward and forward as-of joins on a date column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *,
    before: Mapping[str, Column] | None = None,
    onward: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates of the earlier or later ``right`` rows with the same ``keys`` to ``left``.

    Aggregates in ``before`` cover strictly earlier dates; those in ``onward`` cover the row's own
    date and later. Both sides are unioned and windowed by key, which avoids a range join. Reduce
    each side to one row per key and date first, so the number of dates bounds each partition's size.
    """
    combined = left.withColumn("_is_row", F.lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    key_window = Window.partitionBy(*keys)
    epoch_day = F.unix_date(date_col)
    backward_window = key_window.orderBy(epoch_day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = key_window.orderBy(epoch_day.desc()).rangeBetween(
        Window.unboundedPreceding, 0
    )
    agg_cols = [
        aggregate.over(window).alias(name)
        for window, aggregates in ((backward_window, before), (forward_window, onward))
        for name, aggregate in (aggregates or {}).items()
    ]
    return (
        combined.select(*left.columns, *agg_cols, "_is_row")
        .filter("_is_row")
        .drop("_is_row")
    )


def join_as_of_date(
    df: DataFrame, date_col: str, lookup: DataFrame, lookup_date_col: str
) -> DataFrame:
    """Left join each row to the latest ``lookup`` row on or before its date.

    ``lookup`` must have one row per parsed date. Even when exploded to one row per day of validity,
    its size is bounded by the date range, so it is broadcast to avoid shuffling ``df``.
    """
    valid_until = F.coalesce(
        F.date_sub(F.lead(lookup_date_col).over(Window.orderBy(lookup_date_col)), 1),
        lookup_date_col,
    )
    intervals = lookup.withColumn("_until", valid_until)
    daily_lookup = intervals.select(
        *lookup.columns, F.explode(F.sequence(lookup_date_col, "_until")).alias("_day")
    )
    # Unlike F.max, this leaves the query plan of ``lookup`` unchanged, so its shuffle is reused.
    max_lookup_date = lookup.agg(F.array_max(F.collect_list(lookup_date_col))).scalar()
    keyed = df.withColumn(
        "_day", F.when(F.col(date_col).isNotNull(), F.least(date_col, max_lookup_date))
    )
    return keyed.join(F.broadcast(daily_lookup), "_day", "left").drop("_day")
