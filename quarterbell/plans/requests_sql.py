"""DuckDB SQL equivalents of the API request jobs."""

from quarterbell.plans.archive_sql import day, period_end, build_statement
from quarterbell.sources.schemas import LISTING_ATTRIBUTES


def _in_range(date_col: str) -> str:
    return f"{date_col} between coalesce(from_date, '-infinity') and coalesce(to_date, 'infinity')"


QUOTE_ANSWERS = f"""
    select request_id, b.code, quote_date, open_price, high_price, low_price, close_price, volume
    from api_requests r join (select *, unnest([code, '']) as asked from bars) b
        on coalesce(r.code, '') = asked and {_in_range("quote_date")}
    where endpoint = 'daily_quotes' and status = 200"""

STATEMENT_ANSWERS = f"""
    select request_id, disclosure_number, d.code, disclosed_date, type_of_document,
        net_sales, profit
    from api_requests r join (select *, unnest([code, '']) as asked from disclosures) d
        on coalesce(r.code, '') = asked and {_in_range("disclosed_date")}
    where endpoint = 'statements' and status = 200 and coalesce(on_date = disclosed_date, true)"""

LISTING_ANSWERS = f"""
    select request_id, l.code, l.snapshot_date, {", ".join(LISTING_ATTRIBUTES)}
    from api_requests r
    asof join snapshots s on coalesce(on_date, requested_at::date) >= s.snapshot_date
    join listings l on l.snapshot_date = s.snapshot_date and coalesce(r.code, '') in ('', l.code)
    where endpoint = 'info' and status = 200"""

MARKET_DAY_ANSWERS = f"""
    select request_id, market_date, closed, false as used_fallback
    from api_requests join known_days on {_in_range("market_date")}
    where endpoint = 'market_days' and status = 200
        and (coalesce(holiday_division, '') = '' or list_contains(divisions, holiday_division))"""

ANSWER_QUOTE_REQUESTS = build_statement(QUOTE_ANSWERS)

ANSWER_STATEMENT_REQUESTS = build_statement(STATEMENT_ANSWERS)

LISTED_INFO_AS_OF = build_statement(LISTING_ANSWERS)

MARKET_DAYS_WITH_FALLBACK = build_statement(f"""
    {MARKET_DAY_ANSWERS}
    union all
    select request_id, market_date, closed, true
    from api_requests join known_days
        on market_date between {day(period_end("message", 1))} and {day(period_end("message", 2))}
    where endpoint = 'market_days' and status <> 200""")

EXTRACT_DATE_PERIOD = build_statement(f"""
    select request_id, {period_end("message", 1)} as period_from,
        {period_end("message", 2)} as period_to
    from api_requests where status <> 200""")
