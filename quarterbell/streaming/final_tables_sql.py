"""DuckDB SQL for the expected final table of each streaming job after all input is processed."""

from quarterbell.plans.archive_sql import (
    SUMMARY,
    TYPED_NUMBERS,
    UID,
    day,
    period_end,
    records,
    build_statement,
)
from quarterbell.sources.schemas import QUOTES

STREAM_CALENDAR_REFRESH = build_statement(f"""
    select {UID} as uid, event_date, {SUMMARY} as summary, source from merged""")

STREAM_RESCHEDULE_TRACKER = build_statement("""
    select code, fiscal_year_end, fiscal_quarter, arg_min(event_date, edition) as first_date,
        arg_max(event_date, edition) as latest_date,
        (count(*) filter (event_date <> old_date))::int as n_moves,
        max(fetched_at) filter (event_date <> old_date) as last_moved_at
    from plan_rows group by all having n_moves > 0""")

STREAM_DISCLOSURE_MATCHES = build_statement(f"""
    select distinct code, event_date, disclosure_number, disclosed_date,
        (disclosed_date - event_date)::int as days_late
    from service_rows
    join (select * replace ({day("disclosed_date")} as disclosed_date) from fin_statements)
        on code = local_code and disclosed_date between event_date and event_date + 7
    where code <> '' and disclosure_number <> ''
        and contains(type_of_document, 'FinancialStatements')""")

STREAM_QUOTE_INGEST = build_statement(f"""
    select pull_id, code, quote_date, open_price, high_price, low_price, close_price, volume
    from (
        select * replace ({day("quote_date")} as quote_date, {TYPED_NUMBERS})
        from ({records(QUOTES, "all_records")}))
    where quote_date is not null and code <> ''
    qualify row_number() over (
        partition by pull_id, code, quote_date order by response_id, row_pos) = 1""")

STREAM_LATEST_QUOTES = build_statement(
    """
    select code, quote_date, close_price, volume, fetched_at from fetches where close_price > 0
    qualify row_number() over (
        partition by code order by quote_date desc, fetched_at desc, record_id desc) = 1"""
)

STREAM_REQUEST_ERROR_RATES = build_statement(f"""
    select endpoint, date_trunc('hour', requested_at) as window_start, count(*) as n_requests,
        count(*) filter (status <> 200) as n_failed,
        count({period_end("message", 1)}) filter (status <> 200) as n_plan_limited,
        n_failed / n_requests as failure_rate
    from api_requests group by endpoint, window_start""")
