"""Operators for the exchange's trading calendar.

``known_days`` aggregates the input to one row per date. Downstream row counts are bounded by the
number of calendar days, so unpartitioned windows and broadcast joins are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.conventions import CLOSED_DIVISIONS
from quarterbell.functions.dates import parse_date
from quarterbell.functions.text import is_non_empty
from quarterbell.operators.asof import join_as_of_date


def read_day_flags(records: DataFrame) -> DataFrame:
    """Cast the flags of API records. A division must be a JSON integer or a string of digits."""
    division = F.col("holiday_division")
    flag = F.col("is_trading_day")
    json_type = F.schema_of_variant(division)
    division_text = division.try_cast("string")
    is_integer = (json_type == "BIGINT") | (
        (json_type == "STRING") & division_text.rlike(r"\A[0-9]+\z")
    )
    is_boolean = F.schema_of_variant(flag) == "BOOLEAN"
    return records.withColumns(
        {
            "holiday_division": F.when(is_integer, division_text.try_cast("int")),
            "is_trading_day": F.when(is_boolean, flag.try_cast("boolean")),
        }
    )


def is_closed_day(closed_divisions: Sequence[str] = CLOSED_DIVISIONS) -> Column:
    """Return true if the division or trading flag marks the day closed. Nulls count as open."""
    is_closed_division = (
        F.col("holiday_division").cast("string").isin(*closed_divisions)
    )
    return F.coalesce(is_closed_division | ~F.col("is_trading_day"), F.lit(False))


def known_days(
    df: DataFrame, closed_divisions: Sequence[str] = CLOSED_DIVISIONS
) -> DataFrame:
    """Return one row per valid ``market_date``, flagged ``closed`` if any of its rows is closed."""
    by_date = df.groupBy(parse_date("market_date").alias("market_date"))
    any_closed = F.max(is_closed_day(closed_divisions))
    return by_date.agg(any_closed.alias("closed")).filter("market_date is not null")


def find_conflicting_days(archived: DataFrame, landed: DataFrame) -> DataFrame:
    """Return dates marked both open and closed, with row counts per source and state."""
    sources = {"archived": archived, "landed": landed}
    day_state = F.when(is_closed_day(), "closed").otherwise("open")
    archived_states, landed_states = (
        df.select(parse_date("market_date"), F.concat(F.lit(f"n_{source}_"), day_state))
        for source, df in sources.items()
    )
    states = archived_states.union(landed_states).toDF("market_date", "vote").dropna()
    count_columns = [
        f"n_{source}_{state}" for source in sources for state in ("closed", "open")
    ]
    counts = (
        states.groupBy("market_date").pivot("vote", count_columns).count().fillna(0)
    )
    return counts.filter(
        "n_archived_closed + n_landed_closed > 0 and n_archived_open + n_landed_open > 0"
    )


def get_closed_days(days: DataFrame) -> DataFrame:
    return days.filter("closed").select("market_date")


def open_days(days: DataFrame) -> DataFrame:
    """Return the open days with a 1-based ``open_ordinal`` in date order."""
    ordinal = F.row_number().over(Window.orderBy("market_date"))
    return days.filter("not closed").select(
        "market_date", ordinal.alias("open_ordinal")
    )


def is_closure_with_invalid_date() -> Column:
    """Return true for a closed-day row whose date is non-empty but cannot be parsed."""
    return (
        is_closed_day()
        & is_non_empty("market_date")
        & parse_date("market_date").isNull()
    )


def build_day_index(days: DataFrame) -> DataFrame:
    """Build a date spine over the known range, with each day's state and adjacent open days."""
    date_window = Window.orderBy("market_date")
    span_end = F.coalesce(
        F.date_sub(F.lead("market_date").over(date_window), 1), "market_date"
    )
    spans = days.select(
        F.col("market_date").alias("known"), "closed", span_end.alias("until")
    )
    date_spine = spans.withColumn(
        "market_date", F.explode(F.sequence("known", "until"))
    )
    state = (
        F.when(F.col("market_date") != F.col("known"), "unknown")
        .when(F.col("closed"), "closed")
        .otherwise("open")
    )
    open_day = F.when(F.col("day_state") == "open", F.col("market_date"))
    earlier_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    later_window = Window.orderBy(F.desc("market_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return date_spine.select("market_date", state.alias("day_state")).withColumns(
        {
            "open_ordinal": F.count(open_day).over(date_window).cast("int"),
            "previous_open": F.max(open_day).over(earlier_window),
            "next_open": F.min(open_day).over(later_window),
        }
    )


def find_closure_spans(days: DataFrame) -> DataFrame:
    """Group consecutive closed days into spans (gaps and islands), each with its next open day."""
    closed_days = build_day_index(days).filter("day_state = 'closed'")
    span_id = F.unix_date("market_date") - F.row_number().over(
        Window.orderBy("market_date")
    )
    spans = (
        closed_days.withColumn("run", span_id)
        .groupBy("run")
        .agg(
            F.min("market_date").alias("first_date"),
            F.max("market_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            F.count_if(F.weekday("market_date") < 5).cast("int").alias("n_weekdays"),
            F.max("next_open").alias("reopens_on"),
        )
    )
    return spans.drop("run")


def filter_on_closed_days(df: DataFrame, date_col: str, days: DataFrame) -> DataFrame:
    """Keep rows whose ``date_col`` is a closed day, adding the previous and next open days."""
    closed_days = build_day_index(days).filter("day_state = 'closed'")
    lookup = closed_days.select(
        F.col("market_date").alias(date_col), "previous_open", "next_open"
    )
    return df.join(F.broadcast(lookup), date_col)


def with_open_ordinal(df: DataFrame, date_col: str, days: DataFrame) -> DataFrame:
    """Add ``<date_col>_ordinal`` (open days through that date) and ``<date_col>_is_open``."""
    matched = join_as_of_date(df, date_col, open_days(days), "market_date")
    return matched.select(
        *df.columns,
        F.coalesce("open_ordinal", F.lit(0)).alias(f"{date_col}_ordinal"),
        F.col("market_date").eqNullSafe(F.col(date_col)).alias(f"{date_col}_is_open"),
    )
