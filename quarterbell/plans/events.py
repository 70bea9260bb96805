"""Jobs that build and maintain the calendar as a table of events."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.conventions import HORIZON_DAYS
from quarterbell.operators import events
from quarterbell.operators.announcements import (
    merge_candidates,
    merge_full_codes,
    filter_reportable_rejects,
    tag_reject_reasons,
    union_candidates,
)
from quarterbell.operators.market_days import (
    get_closed_days,
    is_closure_with_invalid_date,
)
from quarterbell.plans.archive import Archive
from quarterbell.runtime import resolve_output_dir
from quarterbell.sinks.tables import Table, partition_by_period, overwrite_all
from quarterbell.sources.schemas import MARKET_DAYS


def event_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    horizon_days: int = HORIZON_DAYS,
    use_service: bool = True,
    use_workbooks: bool = True,
    canonical_codes: bool = False,
    created_at: datetime | None = None,
) -> DataFrame:
    """Build the calendar of all archived earnings dates and the market closures within the horizon.

    Overwrites the ``events`` table and returns it. Rows with an unparseable date are written to
    ``event_rejects``; rows with no date are dropped silently. With ``canonical_codes``, an
    issuer's short and full codes are deduplicated into a single event. ``run_date`` defaults to
    today.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    api_rows = archive.raw("api_announcements", use_service)
    sheet_rows = archive.raw("workbook_rows", use_workbooks)
    merge_fn = merge_full_codes if canonical_codes else merge_candidates
    calendar = events.union_calendar_events(
        merge_fn(union_candidates(api_rows, sheet_rows)),
        events.get_upcoming_closures(
            archive.days(), run_date or date.today(), horizon_days
        ),
    )
    closure_rejects = (
        archive.raw("market_days")
        .filter(is_closure_with_invalid_date())
        .selectExpr(
            "'market_days' as source",
            "'bad_date' as reason",
            "market_date as date_text",
        )
    )
    rejects = filter_reportable_rejects(
        tag_reject_reasons(api_rows, sheet_rows)
    ).filter("date_text != ''")
    events_table = Table(spark, f"{output_root}/events")
    overwrite_all(
        {
            events_table: events.stamp_all_day_events(calendar, created_at),
            Table(spark, f"{output_root}/event_rejects"): rejects.unionByName(
                closure_rejects, True
            ),
        }
    )
    return events_table.read()


def holiday_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    created_at: datetime | None = None,
) -> DataFrame:
    """Convert all known market closures to all-day events for a closures-only calendar.

    Closure rows with a non-empty but unparseable date are written to ``holiday_rejects``.
    """
    archive = Archive(spark, data_dir)
    rejects_table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/holiday_rejects"
    )
    rejects_table.overwrite(
        archive.raw("market_days").filter(is_closure_with_invalid_date())
    )
    closures = events.closures_to_events(get_closed_days(archive.days()))
    return events.stamp_all_day_events(closures, created_at).drop("kind")


def calendar_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    previous_run_date: date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Incrementally update the stored calendar and return the changes visible to subscribers.

    If the ``stored_calendar`` table does not exist, it is first initialised as of
    ``previous_run_date``. The diff is written to ``calendar_changes`` and then merged, rewriting
    only the affected year partitions. ``run_date`` defaults to today and ``previous_run_date`` to
    the day before ``run_date``.
    """
    run_date = run_date or date.today()
    previous_run_date = previous_run_date or run_date - timedelta(1)
    archive = Archive(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    candidates = archive.candidates()
    market_days = archive.days()

    def build_calendar(candidate_rows: DataFrame, as_of_date: date) -> DataFrame:
        closures = events.get_upcoming_closures(market_days, as_of_date, horizon_days)
        return events.union_calendar_events(merge_candidates(candidate_rows), closures)

    calendar_table = Table(
        spark,
        f"{output_root}/stored_calendar",
        partition_by_period("event_date", "year"),
    )
    if not calendar_table.exists():
        previous_candidates = candidates.filter(
            F.to_date("fetched_at") < previous_run_date
        )
        calendar_table.overwrite(build_calendar(previous_candidates, previous_run_date))
    changes_table = Table(spark, f"{output_root}/calendar_changes")
    changes_table.overwrite(
        events.diff_calendars(
            calendar_table.read(), build_calendar(candidates, run_date)
        )
    )
    calendar_table.merge(changes_table.read(), events.apply_changes)
    return changes_table.read().select(
        "uid", "change", "event_date", "old_summary", "new_summary"
    )


def backfill_calendar_runs(
    spark: SparkSession, data_dir: str, *, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count the calendar events available as of each date the market-days endpoint was called."""
    archive = Archive(spark, data_dir)
    requests = archive.raw("api_requests").filter(F.col("endpoint") == MARKET_DAYS.name)
    run_dates = requests.select(F.to_date("requested_at").alias("run_date"))
    announcements = merge_candidates(archive.candidates())
    return events.count_events_per_run(
        run_dates, announcements, archive.days(), horizon_days
    )
