"""DuckDB SQL for the cleaned views of the input tables.

The ``*_sql`` modules state what the jobs return in the plainest SQL, with no regard for scale. The
tests compare the two.
"""

import re
from textwrap import dedent

from quarterbell.conventions import (
    ANNOUNCEMENT_PREFIX,
    MARKET_CLOSURE_SUMMARY,
    SOURCE_API,
    SOURCE_EXCEL,
)
from quarterbell.sources import schemas

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x85]"
_DATE_PATTERN = r"(\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2})"


def day(text: str) -> str:
    is_date = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')"
    return f"if({is_date} and {text} not like '0000%', try_cast({text} as date), null)"


def number(text: str, data_type: str = "double") -> str:
    shape = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_number = (
        f"regexp_full_match({text}, '{shape}') and isfinite(try_cast({text} as double))"
    )
    return f"if({is_number}, try_cast({text} as {data_type}), null)"


def amount(text: str) -> str:
    return number(text, "decimal(24,4)")


def strip_whitespace(text: str) -> str:
    return f"coalesce(regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def period_end(message: str, end: int) -> str:
    return f"nullif(regexp_extract({message}, '{_DATE_PATTERN}{_WHITESPACE_PATTERN}*~{_WHITESPACE_PATTERN}*{_DATE_PATTERN}', {end}), '')"


def records(endpoint: schemas.Endpoint, view: str = "first_records") -> str:
    fields = (
        f"""record->>'$."{name}"' as {column}"""
        for column, name in endpoint.json_names.items()
    )
    return f"""
        select response_id, pull_id, fetched_at, row_pos, {", ".join(fields)}, '{SOURCE_API}' as source
        from {view} where endpoint = '{endpoint.name}'"""


QUOTE_NUMBERS = ", ".join(schemas.QUOTE_NUMERIC_FIELDS)
TYPED_NUMBERS = ", ".join(
    f"{number(name)} as {name}" for name in schemas.QUOTE_NUMERIC_FIELDS
)
FULL_CODE = "if(length(code) = 4, code || '0', code)"
UID = "code || '-announcement-' || event_date"
SUMMARY = f"""'{ANNOUNCEMENT_PREFIX} ' || company_name || ' (' || code || ')'
    || if(fiscal_quarter = '', '', ' ' || fiscal_quarter)
    || if(fiscal_year = '', '', ' ' || fiscal_year)"""
SOURCE_PRIORITY_ORDER = f"source <> '{SOURCE_API}', source_file, row_pos"
DISCLOSURE_ORDER = "(disclosed_date, disclosed_time, disclosure_number)"

_ORDER_BY_LATEST_FETCH = "order by fetched_at desc, record_id desc"
_ARCHIVE_TABLES = (
    "api_announcements",
    "workbook_rows",
    "listed_info",
    "daily_quotes",
    "fin_statements",
)

# Each view may use those above it.
_VIEWS = {
    "mapped_rows": f"""
        select source_file, row_pos, fetched_at, cells,
            if(cells[2].kind = 'number' and isfinite(cells[2].num),
                printf('%04d', trunc(cells[2].num)::hugeint), {strip_whitespace("cells[2].text")}) as code,
            if(cells[1].kind = 'date', cells[1].ts::date, null) as event_date,
            {strip_whitespace("cells[3].text")} as company_name,
            coalesce(if(cells[5].kind = 'date', cells[5].ts::date::varchar, null),
                cells[5].text, '') as fiscal_year_end,
            {strip_whitespace("cells[8].text")} as fiscal_quarter,
            split_part(fiscal_year_end, '-', 1) as fiscal_year,
            '{SOURCE_EXCEL}' as source
        from workbook_rows""",
    "parsed_rows": "from mapped_rows where event_date is not null and cells[2] is not null",
    "service_rows": f"""
        select record_id, scheduled_date, announcement_date, fetched_at,
            coalesce(columns('^(code|company_name|fiscal_quarter|fiscal_year)$'), ''),
            coalesce(nullif(scheduled_date, ''), nullif(announcement_date, '')) as date_text,
            {day("date_text")} as event_date,
            '{SOURCE_API}' as source, '' as source_file, record_id as row_pos
        from api_announcements""",
    "candidates": """
        select code, event_date, company_name, fiscal_quarter, fiscal_year, fiscal_year_end,
            source, source_file, row_pos, fetched_at
        from (from service_rows union all by name from parsed_rows)
        where event_date is not null""",
    "merged": f"""
        select *, min(fetched_at) over (partition by code, event_date) as first_seen
        from candidates
        qualify row_number() over (partition by code, event_date order by {SOURCE_PRIORITY_ORDER}) = 1""",
    "canonical": f"""
        select *, min(fetched_at) over event as first_seen,
            (count(distinct spelling) over event)::int as n_spellings
        from (select * replace ({FULL_CODE} as code), code as spelling from candidates)
        window event as (partition by code, event_date)
        qualify row_number() over (event order by {SOURCE_PRIORITY_ORDER}) = 1""",
    "issuer_dates": "from canonical where code <> ''",
    "plan_rows": f"""
        select *, lag(event_date) over plan as old_date, row_number() over plan as edition
        from (select distinct * exclude (cells) replace ({FULL_CODE} as code) from parsed_rows)
        where '' not in (code, fiscal_year_end, fiscal_quarter)
        window plan as (partition by code, fiscal_year_end, fiscal_quarter
            order by fetched_at, source_file, row_pos)""",
    "known_days": f"""
        select market_date, list(holiday_division) as divisions,
            coalesce(bool_or(holiday_division = '0' or not is_trading_day), false) as closed
        from (select * replace ({day("market_date")} as market_date) from market_days)
        where market_date is not null group by market_date""",
    "open_dates": "select market_date from known_days where not closed",
    "closure_events": f"""
        select 'holiday-' || market_date as uid, '{MARKET_CLOSURE_SUMMARY}' as summary,
            market_date as event_date, 'holiday' as kind
        from known_days where closed""",
    "listings": f"""
        from (select * replace ({day("snapshot_date")} as snapshot_date) from listed_info)
        where snapshot_date is not null and code <> ''
        qualify row_number() over (partition by snapshot_date, code {_ORDER_BY_LATEST_FETCH}) = 1""",
    "snapshots": """
        select snapshot_date, lead(snapshot_date) over (order by snapshot_date) as next_date,
            row_number() over (order by snapshot_date) as snapshot_no
        from (select distinct snapshot_date from listings)""",
    "listed_dates": """
        select a.code, event_date, s.snapshot_date, l.code is not null as listed,
            company_name_english, sector17_code, scale_category, market_code
        from issuer_dates a
        asof left join snapshots s on a.event_date >= s.snapshot_date
        left join listings l on l.snapshot_date = s.snapshot_date and l.code = a.code""",
    "typed_quotes": f"""
        select * replace ({day("quote_date")} as quote_date, {TYPED_NUMBERS}) from daily_quotes""",
    "fetches": "select distinct * from typed_quotes where code <> '' and quote_date is not null",
    "bars": f"from fetches qualify row_number() over (partition by code, quote_date {_ORDER_BY_LATEST_FETCH}) = 1",
    "factored": "select *, if(adjustment_factor > 0, adjustment_factor, 1) as factor from bars",
    "adjusted": """
        select *, close_price * cumulative_factor as adjusted_close,
            volume / cumulative_factor as adjusted_volume
        from (
            select *, coalesce(product(factor) over (partition by code order by quote_date
                rows between 1 following and unbounded following), 1) as cumulative_factor
            from factored)""",
    "growths": """
        select code, quote_date,
            close_price / (lag(close_price) over (partition by code order by quote_date) * factor)
                as growth
        from factored where close_price > 0 qualify growth is not null""",
    "versions": f"""
        from fin_statements where disclosure_number <> ''
        qualify row_number() over (partition by disclosure_number {_ORDER_BY_LATEST_FETCH}) = 1""",
    "disclosures": f"""
        from (
            select local_code as code, * replace ({day("disclosed_date")} as disclosed_date,
                coalesce(disclosed_time, '') as disclosed_time)
            from versions)
        where code <> '' and disclosed_date is not null""",
    "reports": f"""
        select *, {day("current_period_end_date")} as period_end from disclosures
        where contains(type_of_document, 'FinancialStatements') and period_end is not null""",
    "forecasts": f"""
        from (
            select code, disclosed_date, disclosed_time, disclosure_number,
                unnest([{day("current_fiscal_year_end_date")}, nullif(
                    {day("next_fiscal_year_end_date")}, {day("current_fiscal_year_end_date")})])
                    as fiscal_year_end,
                unnest([{amount("forecast_profit")}, {amount("next_forecast_profit")}]) as forecast
            from disclosures)
        where fiscal_year_end is not null and forecast is not null""",
    "good_pages": """
        select *, json_extract(content, '$[*]') as elements
        from (
            select *, json_extract(if(json_valid(body), body, null), '$."' || endpoint || '"')
                as content
            from api_responses where status = 200)
        where json_type(content) = 'ARRAY'
            and list_has_all(['OBJECT'], json_type(content, '$[*]'))""",
    "first_pages": """
        from good_pages
        qualify row_number() over (
            partition by endpoint, pull_id, sent_key order by response_id) = 1""",
    "all_records": """
        select response_id, pull_id, endpoint, fetched_at, unnest(elements) as record,
            generate_subscripts(elements, 1) - 1 as row_pos
        from good_pages""",
    "first_records": "from all_records semi join first_pages using (response_id)",
    "landed_quotes": f"""
        from (
            select * replace ({day("quote_date")} as quote_date, {TYPED_NUMBERS})
            from ({records(schemas.QUOTES)}))
        where quote_date is not null""",
}


def build_statement(query: str, fetched_before: str | None = None) -> str:
    """Make ``query`` complete, by defining the views that it uses before it.

    With ``fetched_before``, they see only the archived rows from before that day.
    """
    known = {
        name: f"from main.{name} where fetched_at < date '{fetched_before}'"
        for name in (_ARCHIVE_TABLES if fetched_before else ())
    }
    definitions = []
    for name, view in reversed((known | _VIEWS).items()):
        if re.search(rf"\b{name}\b", " ".join([query, *definitions])):
            definitions.insert(0, f"{name} as ({dedent(view)})")
    query = dedent(query).strip()
    return f"with {',\n'.join(definitions)}\nfrom ({query})" if definitions else query
