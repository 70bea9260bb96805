"""DuckDB SQL equivalents of the individual pipeline steps."""

from quarterbell.plans import requests_sql
from quarterbell.plans.archive_sql import QUOTE_NUMBERS, SUMMARY, UID, build_statement

_EVENT_COLUMNS = (
    f"{UID} as uid, {SUMMARY} as summary, event_date, 'announcement' as kind"
)


def _build_parsed_cell_query(cell_index: int, parsed_expr: str) -> str:
    return build_statement(f"""
        select source_file, row_pos, cells[{cell_index}].kind as cell_kind,
            cells[{cell_index}].text as cell_text, {parsed_expr}
        from mapped_rows""")


FORMAT_ISO_DATE = _build_parsed_cell_query(
    1, "strftime(event_date, '%Y-%m-%d') as iso_date"
)
NORMALIZE_CODE = _build_parsed_cell_query(2, "code")
CLEAN_TEXT = _build_parsed_cell_query(3, "company_name")
FISCAL_YEAR_END = _build_parsed_cell_query(5, "fiscal_year_end")
FISCAL_YEAR = _build_parsed_cell_query(5, "fiscal_year")

FILTER_WORKBOOK_ROWS = build_statement("""
    select source_file, row_pos, cells[1].text as date_text, cells[2].text as code_text
    from parsed_rows""")

MAP_WORKBOOK_COLUMNS = build_statement("select * exclude (cells) from mapped_rows")

DEDUP_KEEP_FIRST = build_statement(
    """
    select * exclude (cells) from parsed_rows
    qualify row_number() over (partition by code, event_date order by source_file, row_pos) = 1"""
)

EFFECTIVE_DATE = build_statement("""
    select record_id, scheduled_date, announcement_date, date_text from service_rows""")

PARSE_DATE_STRICT = build_statement(
    "select record_id, date_text, event_date from service_rows"
)

SPLIT_INVALID_DATES = build_statement("""
    select record_id, code, date_text,
        case when date_text is null then 'no_date' when event_date is null then 'bad_date'
            else 'valid' end as outcome
    from service_rows""")

TAG_SOURCE = build_statement("""
    select source, source_file, row_pos, code, fetched_at
    from (from service_rows union all by name from mapped_rows)""")

UNION_SOURCES = build_statement("from candidates")

ANNOUNCEMENT_SUMMARY = build_statement(f"""
    select source, source_file, row_pos, {SUMMARY} as summary from candidates""")

EVENT_UID = build_statement(
    f"select source, source_file, row_pos, {UID} as uid from candidates"
)

ANNOUNCEMENT_EVENTS = build_statement(f"select {_EVENT_COLUMNS}, source from merged")

# Excludes ``created_at``, which is the run timestamp.
UNSTAMPED_ALL_DAY_EVENTS = build_statement(
    f"""
    select {_EVENT_COLUMNS}, cells[1].ts as planned_at, true as all_day from parsed_rows"""
)

DISTINCT_EVENTS = build_statement(f"""
    select {_EVENT_COLUMNS} from candidates
    qualify row_number() over (partition by code, event_date order by summary) = 1""")

FILTER_CLOSED_DAYS = build_statement(
    "from market_days where holiday_division = '0' or not is_trading_day"
)

DATE_HORIZON = build_statement("""
    select request_id, requested_at::date as horizon_start, horizon_start + 365 as horizon_end
    from api_requests""")

COERCE_QUOTE_TYPES = build_statement("from typed_quotes")

PROJECT_QUOTE_COLUMNS = build_statement(
    f"select code, {QUOTE_NUMBERS}, quote_date from typed_quotes"
)

FILTER_KEY_AND_DATES = build_statement(f"""
    select r.request_id, endpoint, count(a.request_id) as n_rows
    from api_requests r left join (
        select request_id from ({requests_sql.QUOTE_ANSWERS})
        union all select request_id from ({requests_sql.STATEMENT_ANSWERS})
        union all select request_id from ({requests_sql.LISTING_ANSWERS})
        union all select request_id from ({requests_sql.MARKET_DAY_ANSWERS})) a using (request_id)
    where status = 200 and endpoint in ('daily_quotes', 'statements', 'info', 'market_days')
    group by all""")
