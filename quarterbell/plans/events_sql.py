"""DuckDB reference queries for the calendar jobs."""

from quarterbell.plans.archive_sql import (
    SOURCE_PRIORITY_ORDER,
    SUMMARY,
    UID,
    build_statement,
)


def _build_calendar_query(run_date: str, candidate_filter: str = "true") -> str:
    return f"""
        select {UID} as uid, {SUMMARY} as summary, event_date, 'announcement' as kind
        from candidates where {candidate_filter}
        qualify row_number() over (partition by code, event_date order by {SOURCE_PRIORITY_ORDER}) = 1
        union all
        from closure_events where event_date - date '{run_date}' between 0 and 365"""


# The next two queries omit ``created_at`` because it depends on when the job runs.
UNSTAMPED_EVENT_CALENDAR = build_statement(
    f"select *, true as all_day from ({_build_calendar_query('2025-01-01')})"
)

UNSTAMPED_HOLIDAY_EVENTS = build_statement(
    "select * exclude (kind), true as all_day from closure_events"
)

CALENDAR_CHANGES = build_statement(f"""
    select uid,
        case when earlier.uid is null then 'added' when later.uid is null then 'removed'
            else 'retitled' end as change,
        event_date, earlier.summary as old_summary, later.summary as new_summary
    from ({_build_calendar_query("2024-10-10", "fetched_at < date '2024-10-10'")}) earlier
    full join ({_build_calendar_query("2025-01-01")}) later using (uid, event_date)
    where earlier.summary is distinct from later.summary""")

BACKFILL_CALENDAR_RUNS = build_statement("""
    select run_date, run_date + 365 as horizon_end,
        (select count(*) from closure_events where event_date between run_date and run_date + 365)
            as n_closures,
        (select count(*) from merged where first_seen::date <= run_date) as n_announcements,
        (select count(*) from merged where first_seen::date <= run_date
            and event_date between run_date and run_date + 365) as n_upcoming
    from (
        select distinct requested_at::date as run_date
        from api_requests where endpoint = 'market_days')""")
