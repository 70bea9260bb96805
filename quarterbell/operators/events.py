"""Build calendar events and diff them between runs."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.conventions import MARKET_CLOSURE_SUMMARY, HORIZON_DAYS, HTTP_OK
from quarterbell.functions.dates import (
    extract_covered_period,
    horizon_end,
    parse_date,
    is_within_horizon,
)
from quarterbell.functions.labels import (
    announcement_title,
    announcement_uid,
    closure_uid,
)
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.market_days import get_closed_days
from quarterbell.runtime import checkpoint
from quarterbell.sources.schemas import MARKET_DAYS
from quarterbell.sources.service_pages import extract_error_message

EVENT_COLUMNS = ["uid", "summary", "event_date", "kind"]


def announcements_to_events(
    announcements: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Build one event per announcement, also selecting ``extra_cols``."""
    return announcements.select(
        announcement_uid().alias("uid"),
        announcement_title().alias("summary"),
        "event_date",
        F.lit("announcement").alias("kind"),
        *extra_cols,
    )


def closures_to_events(closures: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Build one event per closed ``market_date``, also selecting ``extra_cols``."""
    return closures.select(
        closure_uid("market_date").alias("uid"),
        F.lit(MARKET_CLOSURE_SUMMARY).alias("summary"),
        F.col("market_date").alias("event_date"),
        F.lit("holiday").alias("kind"),
        *extra_cols,
    )


def get_upcoming_closures(
    market_days: DataFrame, run_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    return get_closed_days(market_days).filter(
        is_within_horizon("market_date", run_date, horizon_days)
    )


def get_closures_with_fallback(
    market_days: DataFrame,
    responses: DataFrame,
    run_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return upcoming closures, or those the subscription covers if the horizon has no data.

    The covered period is parsed from the latest error response of the market days endpoint.
    """
    market_days = checkpoint(market_days)
    if not market_days.filter(
        is_within_horizon("market_date", run_date, horizon_days)
    ).isEmpty():
        return get_upcoming_closures(market_days, run_date, horizon_days)
    error_responses = responses.filter(
        (F.col("endpoint") == MARKET_DAYS.name) & (F.col("status") != HTTP_OK)
    )
    message = error_responses.agg(
        F.max_by(extract_error_message(), "response_id")
    ).first()[0]
    start_date, end_date = map(parse_date, extract_covered_period(F.lit(message or "")))
    return get_closed_days(market_days).filter(
        F.col("market_date").between(start_date, end_date)
    )


def union_calendar_events(announcements: DataFrame, closures: DataFrame) -> DataFrame:
    """Union merged announcements and closures into one calendar. Their UIDs are already unique."""
    return announcements_to_events(announcements).unionByName(
        closures_to_events(closures)
    )


def stamp_all_day_events(
    events: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Convert events to all-day events with a shared ``created_at``, which defaults to now."""
    return events.withColumns(
        {
            "event_date": F.col("event_date").cast("date"),
            "all_day": F.lit(True),
            "created_at": F.lit(created_at) if created_at else F.current_timestamp(),
        }
    )


def deduplicate_by_uid(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``uid``, keeping the one whose ``summary`` sorts first."""
    return keep_first(events, ["uid"], ["summary"])


def replicate_closures_per_feed(feeds: DataFrame, closures: DataFrame) -> DataFrame:
    """Replicate closure events for each ``feed``. The dates are few enough to collect into one array."""
    closure_dates = closures.agg(F.collect_list("market_date")).scalar()
    feeds_with_dates = feeds.select("feed", closure_dates.alias("days"))
    return closures_to_events(
        feeds_with_dates.withColumn("market_date", F.explode("days")), "feed"
    )


def diff_calendars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the events that were ``added``, ``removed`` or ``retitled`` between two calendars."""
    join_keys = ["uid", "event_date", "kind"]
    joined = old.select(*join_keys, F.col("summary").alias("old_summary")).join(
        new.select(*join_keys, F.col("summary").alias("new_summary")), join_keys, "full"
    )
    change_type = (
        F.when(F.isnull("old_summary"), "added")
        .when(F.isnull("new_summary"), "removed")
        .when(F.col("old_summary") != F.col("new_summary"), "retitled")
    )
    return joined.withColumn("change", change_type).filter("change is not null")


def apply_changes(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``diff_calendars`` to a calendar. This operation is idempotent."""
    upserts = changes.filter("change != 'removed'").withColumnRenamed(
        "new_summary", "summary"
    )
    return (
        events.join(changes, "uid", "left_anti")
        .select(*EVENT_COLUMNS)
        .union(upserts.select(*EVENT_COLUMNS))
    )


def count_events_per_run(
    run_dates: DataFrame,
    announcements: DataFrame,
    market_days: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count the events that a calendar built on each ``run_date`` could have contained.

    To avoid joining runs to events, each event emits a +1 delta on the first run date that counts
    it and a -1 delta after the last. The deltas are aggregated to one row per date, which keeps the
    global window small, and their running totals give the counts.
    """

    def make_delta(counter: str, date_col: Column, amount: Column | int = 1) -> Column:
        return F.struct(
            F.lit(counter).alias("counter"),
            date_col.alias("day"),
            F.lit(amount).alias("size"),
        )

    def make_horizon_deltas(
        counter: str, date_col: str, known_from: Column | None = None
    ) -> list[Column]:
        start_date = F.greatest(F.date_sub(date_col, horizon_days), F.lit(known_from))
        amount = (start_date <= F.col(date_col)).cast("int")
        return [
            make_delta(counter, start_date, amount),
            make_delta(counter, F.date_add(date_col, 1), -amount),
        ]

    def explode_deltas(df: DataFrame, *delta_cols: Column) -> DataFrame:
        return df.select(F.inline(F.array(*delta_cols)))

    first_seen_date = F.to_date("first_seen")
    upcoming_deltas = make_horizon_deltas("n_upcoming", "event_date", first_seen_date)
    deltas = (
        explode_deltas(
            announcements,
            make_delta("n_announcements", first_seen_date),
            *upcoming_deltas,
        )
        .union(
            explode_deltas(
                get_closed_days(market_days),
                *make_horizon_deltas("n_closures", "market_date"),
            )
        )
        .union(explode_deltas(run_dates, make_delta("n_runs", F.col("run_date"))))
    )
    count_cols = ["n_closures", "n_announcements", "n_upcoming"]
    sum_exprs = (
        F.expr(f"sum(if(counter = '{name}', size, 0)) {name}")
        for name in ["n_runs", *count_cols]
    )
    daily_deltas = deltas.groupBy(F.col("day").alias("run_date")).agg(*sum_exprs)
    cumulative_window = Window.orderBy("run_date")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_cols}
    )
    return running_totals.filter("n_runs > 0").select(
        "run_date",
        horizon_end("run_date", horizon_days).alias("horizon_end"),
        *count_cols,
    )
