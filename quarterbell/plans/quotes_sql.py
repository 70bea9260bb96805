"""DuckDB SQL equivalents of the quote jobs."""

from quarterbell.plans.archive_sql import QUOTE_NUMBERS, build_statement

QUOTE_HISTORY = build_statement(
    f"""
    select code, quote_date, {QUOTE_NUMBERS}, fetched_at, n_fetches
    from bars
    natural join (select code, quote_date, count(*) as n_fetches from fetches group by all)"""
)

UPSERT_DAILY_QUOTES = build_statement(
    f"""
    select code, quote_date, {QUOTE_NUMBERS}, fetched_at,
        case when is_stored then 'kept' when bool_or(is_stored) over bar then 'updated'
            else 'inserted' end as action
    from (
        select *, true as is_stored from bars
        union all by name
        select *, false as is_stored from landed_quotes where code <> '')
    window bar as (partition by code, quote_date)
    qualify row_number() over (
        bar order by fetched_at desc, is_stored desc, response_id desc, row_pos desc) = 1"""
)

QUOTE_QUALITY_CHECKS = build_statement("""
    from (
        select code, quote_date, unnest([
            if(list_count([open_price, high_price, low_price, close_price]) in (1, 2, 3),
                'missing_price', null),
            if(least(open_price, high_price, low_price, close_price) <= 0,
                'non_positive_price', null),
            if(high_price < low_price, 'high_below_low', null),
            if(high_price >= low_price and (greatest(open_price, close_price) > high_price
                or least(open_price, close_price) < low_price), 'outside_range', null),
            if(volume < 0, 'negative_volume', null),
            if(quote_date not in (from open_dates), 'not_open_day', null)]) as rule, record_id
        from bars)
    where rule is not null""")

QUOTE_CORRECTIONS = build_statement(
    """
    select record_id, code, quote_date, fetched_at, lag(close_price) over bar as old_close,
        close_price as new_close, lag(volume) over bar as old_volume, volume as new_volume
    from fetches
    window bar as (partition by code, quote_date order by fetched_at, record_id)
    qualify row_number() over bar > 1
        and (old_close is distinct from new_close or old_volume is distinct from new_volume)"""
)

PLAN_QUOTE_BACKFILL = build_statement("""
    select code, min(market_date) as from_date, max(market_date) as to_date, count(*)::int as n_days
    from (
        select s.code, market_date, n - row_number() over (partition by s.code order by n) as run
        from (select code, min(quote_date), max(quote_date) from bars group by code) s(code, lo, hi)
        join (select *, row_number() over (order by market_date) as n from open_dates)
            on market_date between lo and hi
        anti join bars b on b.code = s.code and b.quote_date = market_date)
    group by code, run""")

SPLIT_ADJUSTED_PRICES = build_statement("""
    select code, quote_date, cumulative_factor, open_price * cumulative_factor as adjusted_open,
        high_price * cumulative_factor as adjusted_high,
        low_price * cumulative_factor as adjusted_low, adjusted_close, adjusted_volume
    from adjusted""")

MONTHLY_BARS = build_statement("""
    select code, date_trunc('month', quote_date)::date as month_start, count(*)::int as n_bars,
        arg_min(open_price, quote_date) as open_price, max(high_price) as high_price,
        min(low_price) as low_price, arg_max(close_price, quote_date) as close_price,
        sum(volume) as volume, sum(turnover_value) as turnover_value,
        sum(turnover_value) filter (traded) / sum(volume) filter (traded) as vwap
    from (select *, volume > 0 and turnover_value > 0 as traded from bars)
    group by code, month_start""")

ROLLING_QUOTE_STATS = build_statement("""
    select code, quote_date, adjusted_close,
        if(count(*) over w25 = 25, avg(adjusted_close) over w25, null) as mean_25,
        if(count(*) over w75 = 75, avg(adjusted_close) over w75, null) as mean_75,
        max(adjusted_close) over w250 as high_250, min(adjusted_close) over w250 as low_250
    from adjusted where close_price > 0
    window w25 as (partition by code order by quote_date rows 24 preceding),
        w75 as (partition by code order by quote_date rows 74 preceding),
        w250 as (partition by code order by quote_date rows 249 preceding)""")

EWMA_VOLATILITY = build_statement("""
    select code, quote_date,
        sqrt(245 * list_reduce(squares, lambda old, new: 0.94 * old + 0.06 * new)) as volatility,
        len(squares)::int as n_returns
    from (
        select *, list(ln(growth) ** 2) over (partition by code order by quote_date) as squares
        from growths)""")

MARKET_BETA = build_statement("""
    select code, count(*)::int as n_days,
        covar_pop(own, market) / nullif(var_pop(market), 0) as beta,
        if(var_pop(own) * var_pop(market) > 0, corr(own, market), null) as correlation
    from (
        select code, ln(growth) as own, avg(ln(growth)) over (partition by quote_date) as market
        from growths)
    group by code having n_days >= 30""")

SECTOR_DAILY_RETURNS = build_statement("""
    select *, 100 * product(mean_growth) over (partition by sector17_code order by quote_date)
        as index_level
    from (
        select sector17_code, quote_date, count(*) as n_codes, avg(growth) as mean_growth
        from growths g
        asof join snapshots s on g.quote_date >= s.snapshot_date
        join listings l on l.snapshot_date = s.snapshot_date and l.code = g.code
        where sector17_code <> '' group by all)""")

TOP_TURNOVER_BY_DAY = build_statement("""
    select quote_date,
        (row_number() over (session order by turnover_value desc, b.code))::int as turnover_rank,
        b.code, turnover_value, turnover_value / sum(turnover_value) over session as day_share,
        a.code is not null as announces
    from bars b left join issuer_dates a on a.code = b.code and event_date = quote_date
    where turnover_value > 0
    window session as (partition by quote_date)
    qualify turnover_rank <= 10""")
