"""DuckDB SQL equivalents of the jobs that process the data service's JSON pages."""

from quarterbell.conventions import SOURCE_API
from quarterbell.plans.archive_sql import QUOTE_NUMBERS, day, records, build_statement
from quarterbell.sources import schemas

_SELECT_STORED_COLUMNS = "select * exclude (pull_id, fetched_at)"

LOAD_API_ANNOUNCEMENTS = build_statement(
    f"{_SELECT_STORED_COLUMNS} from ({records(schemas.ANNOUNCEMENTS)})"
)

LOAD_STATEMENTS = build_statement(
    f"{_SELECT_STORED_COLUMNS} from ({records(schemas.STATEMENTS)})"
)

LOAD_LISTED_INFO = build_statement(f"""
    {_SELECT_STORED_COLUMNS} replace ({day("snapshot_date")} as snapshot_date)
    from ({records(schemas.LISTINGS)})""")

LOAD_DAILY_QUOTES = build_statement(
    f"""
    select response_id, row_pos, code, {QUOTE_NUMBERS}, quote_date, source from landed_quotes"""
)

LOAD_MARKET_DAYS = build_statement(f"""
    select response_id, row_pos, {day("(record->>'Date')")} as market_date,
        if(regexp_full_match((record->'HolidayDivision')::varchar, '-?[0-9]+|"[0-9]+"'),
            try_cast(record->>'HolidayDivision' as int), null) as holiday_division,
        case (record->'IsTradingDay')::varchar when 'true' then true when 'false' then false end
            as is_trading_day,
        record->>'MarketCode' as market_code, '{SOURCE_API}' as source
    from first_records where endpoint = 'market_days'""")

SCAN_API_ANNOUNCEMENTS = LOAD_API_ANNOUNCEMENTS
SCAN_STATEMENTS = LOAD_STATEMENTS
SCAN_LISTED_INFO = LOAD_LISTED_INFO
SCAN_DAILY_QUOTES = LOAD_DAILY_QUOTES
SCAN_MARKET_DAYS = LOAD_MARKET_DAYS

RESPONSE_SCHEMA_DRIFT = build_statement("""
    select endpoint, field_name,
        case when stored_as in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
            when stored_as = 'VARCHAR' then 'string' else lower(stored_as) end as json_type,
        count(*) as n_records, count(*) / max(total) as share,
        min(fetched_at) as first_seen, max(fetched_at) as last_seen
    from (
        select endpoint, fetched_at, total, unnest(json_keys(record)) as field_name,
            unnest(json_type(record, '$.*')) as stored_as
        from (select *, count(*) over (partition by endpoint) as total from all_records))
    group by all""")

FOLLOW_PAGE_CURSORS = build_statement(
    """
    with recursive links as (
        select pull_id, sent_key, body->>'pagination_key' as next_key, len(elements) as n
        from good_pages
        qualify row_number() over (partition by pull_id, sent_key order by response_id) = 1),
    chain as (
        from links where sent_key is null
        union
        select l.* from chain c join links l on l.pull_id = c.pull_id and l.sent_key = c.next_key),
    pulls as (
        select c.pull_id, count(*) as walked, sum(c.n) as n, bool_or(c.next_key is null) as ended,
            max(c.next_key) filter (l.pull_id is null) as resume_key
        from chain c left join links l on l.pull_id = c.pull_id and l.sent_key = c.next_key
        group by all)
    select pull_id,
        case when walked is null then 'not_started' when ended then 'complete'
            when resume_key is null then 'loop' else 'interrupted' end as pull_state,
        coalesce(walked, 0)::int as n_pages, coalesce(n, 0)::bigint as n_records,
        (coalesce(landed, 0) - n_pages)::int as n_orphans, resume_key
    from (select distinct pull_id from api_responses)
    left join pulls using (pull_id)
    left join (select pull_id, count(*) as landed from links group by all) using (pull_id)"""
)
