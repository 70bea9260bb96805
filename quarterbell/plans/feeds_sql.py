"""DuckDB reference queries for the results that the feed jobs read back from published files."""

from quarterbell.plans.archive_sql import SUMMARY, UID, build_statement

WRITE_ICS_FEEDS = build_statement(rf"""
    select code as feed,
        (row_number() over (partition by code order by event_date))::int as event_pos,
        regexp_replace({UID}, '\r\n?', chr(10), 'g') as uid, event_date,
        regexp_replace({SUMMARY}, '\r\n?', chr(10), 'g') as summary
    from issuer_dates""")

WRITE_SECTOR_FEEDS = build_statement("""
    select feed, count(event_date) as n_announcements,
        (select count(*) from closure_events where event_date - date '2025-01-01' between 0 and 365)
            as n_closures,
        min(event_date) as first_date, max(event_date) as last_date
    from (
        select coalesce(nullif(sector17_code, ''), 'unknown') as feed, event_date from listed_dates
        union all
        select sector17_code, null from listed_info where sector17_code <> '')
    group by feed""")
