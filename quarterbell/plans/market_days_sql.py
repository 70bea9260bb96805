"""DuckDB reference queries for the market-day jobs."""

from quarterbell.plans.archive_sql import day, build_statement
from quarterbell.plans.service_sql import LOAD_MARKET_DAYS

OPEN_DAY_INDEX = build_statement("""
    select d.market_date,
        case closed when true then 'closed' when false then 'open' else 'unknown' end as day_state,
        (count(*) filter (o.market_date <= d.market_date))::int as open_ordinal,
        max(o.market_date) filter (o.market_date < d.market_date) as previous_open,
        min(o.market_date) filter (o.market_date > d.market_date) as next_open
    from (
        select unnest(generate_series(min(market_date), max(market_date), interval 1 day))::date
        from known_days) d(market_date)
    left join known_days k on k.market_date = d.market_date
    left join open_dates o on true
    group by d.market_date, closed""")

CLOSURE_SPANS = build_statement("""
    select *, (select min(market_date) from open_dates where market_date > last_date) as reopens_on
    from (
        select min(market_date) as first_date, max(market_date) as last_date,
            count(*)::int as n_days, (count(*) filter (isodow(market_date) <= 5))::int as n_weekdays
        from (
            select market_date, market_date - (row_number() over (order by market_date))::int as run
            from known_days where closed)
        group by run)""")

MARKET_DAY_CONFLICTS = build_statement(f"""
    select market_date,
        count(*) filter (not landed and closed) as n_archived_closed,
        count(*) filter (not landed and not closed) as n_archived_open,
        count(*) filter (landed and closed) as n_landed_closed,
        count(*) filter (landed and not closed) as n_landed_open
    from (
        select *, coalesce(holiday_division = '0' or not is_trading_day, false) as closed
        from (
            select {day("market_date")} as market_date, holiday_division, is_trading_day,
                false as landed
            from market_days
            union all
            select market_date, holiday_division::text, is_trading_day, true
            from ({LOAD_MARKET_DAYS})))
    where market_date is not null group by all having count(distinct closed) = 2""")
