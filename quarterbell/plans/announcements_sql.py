"""Equivalent DuckDB SQL queries for the announcement jobs."""

from quarterbell.plans.archive_sql import (
    DISCLOSURE_ORDER,
    UID,
    amount,
    day,
    build_statement,
)

MERGE_BY_SOURCE_PRIORITY = build_statement("""
    select code, event_date, company_name, fiscal_quarter, fiscal_year, fiscal_year_end, source
    from merged""")

MERGE_CANONICAL_CODES = build_statement("""
    select code, event_date, company_name, fiscal_quarter, fiscal_year, source, n_spellings,
        first_seen
    from canonical""")

REJECT_ANNOUNCEMENT_ROWS = build_statement("""
    select source, source_file, row_pos, 'bad_date' as reason, date_text
    from service_rows where date_text is not null and event_date is null
    union
    select source, source_file, row_pos, if(event_date is null, 'not_a_date', 'no_code'),
        cells[1].text
    from mapped_rows where event_date is null or cells[2] is null""")

ANNOUNCEMENT_RESCHEDULES = build_statement("""
    select source_file, row_pos, code, fiscal_year_end, fiscal_quarter, fetched_at, old_date,
        event_date as new_date, (event_date - old_date)::int as days_moved,
        (old_date - fetched_at::date)::int as notice_days
    from plan_rows where event_date <> old_date""")

CURRENT_SCHEDULE = build_statement(f"""
    select * exclude (dates), {UID} as uid,
        coalesce(array_to_string(list_sort([d for d in dates if d <> event_date]), ','), '')
            as superseded_dates
    from (
        select code, fiscal_year_end, fiscal_quarter, arg_max(event_date, edition) as event_date,
            arg_max(company_name, edition) as company_name, list(distinct event_date) as dates
        from plan_rows group by all)""")

ANNOUNCEMENTS_ON_CLOSED_DAYS = build_statement(
    """
    select code, event_date, company_name, source,
        (select max(market_date) from open_dates where market_date < event_date) as previous_open,
        (select min(market_date) from open_dates where market_date > event_date) as next_open
    from issuer_dates where event_date in (select market_date from known_days where closed)"""
)

ANNOUNCEMENTS_WITH_LISTING = build_statement("from listed_dates")

ANNOUNCEMENT_PEAK_DAYS = build_statement(
    """
    select *, n_announcements / sum(n_announcements) over season as quarter_share,
        (rank() over (season order by n_announcements desc))::int as day_rank
    from (
        select 'market' as scope, coalesce(market_code, '') as market_code, event_date,
            count(*) as n_announcements
        from listed_dates group by all
        union all
        select 'all', '', event_date, count(*) from listed_dates group by all)
    window season as (partition by scope, market_code, date_trunc('quarter', event_date))"""
)

SCHEDULE_VS_DISCLOSURE = build_statement(f"""
    select a.code, event_date, disclosure_number, disclosed_date,
        (disclosed_date - event_date)::int as days_late,
        case sign(days_late) when -1 then 'early' when 0 then 'on_time' when 1 then 'late'
            else 'unmatched' end as outcome
    from issuer_dates a
    left join reports r on r.code = a.code and abs(disclosed_date - event_date) <= 30
    qualify row_number() over (partition by a.code, event_date
        order by abs(disclosed_date - event_date), {DISCLOSURE_ORDER}) = 1""")

UNANNOUNCED_REPORTS = build_statement(f"""
    select r.code, period_end, disclosure_number, disclosed_date, first_seen
    from reports r left join issuer_dates a on a.code = r.code and event_date = disclosed_date
    qualify row_number() over (partition by r.code, period_end order by {DISCLOSURE_ORDER}) = 1
        and (first_seen < disclosed_date) is not true""")

DAYS_TO_NEXT_ANNOUNCEMENT = build_statement("""
    select *, (next_date - quote_date)::int as calendar_days,
        if(next_date is null, null, (select count(*)::int from open_dates
            where market_date > quote_date and market_date <= next_date)) as open_days
    from (
        select b.code, quote_date, min(event_date) as next_date
        from bars b left join issuer_dates a
            on a.code = b.code and event_date >= quote_date and first_seen::date < quote_date
        group by all)""")

EARNINGS_PREVIEW = build_statement(
    f"""
    select code, event_date, company_name, sector17_code, market_code, quote_date, close_price,
        period_end, period_type, profit, forecast_year_end, forecast_profit,
        if(forecast_profit > 0 and forecast_year_end = year_end, profit / forecast_profit, null)
            as progress
    from (
        from listed_dates join issuer_dates using (code, event_date)
        where event_date - date '2025-01-01' between 0 and 365
        qualify row_number() over (partition by code order by event_date) = 1)
    left join (
        select code, max(quote_date) as quote_date, arg_max(close_price, quote_date) as close_price
        from bars where close_price > 0 group by code) using (code)
    left join (
        select code, period_end, type_of_current_period as period_type,
            {amount("profit")} as profit, {day("current_fiscal_year_end_date")} as year_end
        from reports qualify row_number() over (
            partition by code order by period_end desc, {DISCLOSURE_ORDER} desc) = 1) using (code)
    left join (
        select code, fiscal_year_end as forecast_year_end, forecast as forecast_profit
        from forecasts qualify row_number() over (
            partition by code order by fiscal_year_end desc, {DISCLOSURE_ORDER} desc) = 1)
        using (code)""",
    fetched_before="2025-01-01",
)
