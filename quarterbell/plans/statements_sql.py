"""DuckDB SQL equivalents of the disclosure jobs."""

from quarterbell.plans.archive_sql import (
    DISCLOSURE_ORDER,
    amount,
    day,
    number,
    records,
    build_statement,
)
from quarterbell.sources import schemas

UPSERT_STATEMENTS = build_statement(
    f"""
    select disclosure_number, local_code, disclosed_date, type_of_document, net_sales, profit,
        cash_and_equivalents, fetched_at,
        case when is_stored then 'kept' when bool_or(is_stored) over filing then 'updated'
            else 'inserted' end as action
    from (
        select *, true as is_stored from versions
        union all by name
        select *, false as is_stored from ({records(schemas.STATEMENTS)}))
    where disclosure_number <> ''
    window filing as (partition by disclosure_number)
    qualify row_number() over (
        filing order by fetched_at desc, is_stored desc, response_id desc, row_pos desc) = 1"""
)

_TYPED_FIELDS = [
    *schemas.STATEMENT_LABELS,
    *(f"{day(name)} as {name}" for name in schemas.STATEMENT_DATES),
    *(f"{amount(name)} as {name}" for name in schemas.STATEMENT_AMOUNTS),
    *(
        f"case {name} when 'true' then true when 'false' then false end as {name}"
        for name in schemas.STATEMENT_FLAGS
    ),
    *(
        f"if({amount(name)} % 1 = 0, try_cast({amount(name)} as bigint), null) as {name}"
        for name in schemas.STATEMENT_SHARE_COUNTS
    ),
]

TYPED_STATEMENTS = build_statement(
    f"select {', '.join(_TYPED_FIELDS)}, fetched_at from versions"
)

STATEMENT_FACTS = build_statement(f"""
    select disclosure_number, item, code, disclosed_date,
        case when item ^@ 'next_forecast' then 'next_year_forecast'
            when item ^@ 'forecast' then 'forecast' else 'result' end as basis,
        contains(item, 'solo') as non_consolidated, {amount("stated")} as amount
    from disclosures unpivot (stated for item in ({", ".join(schemas.STATEMENT_AMOUNTS)}))
    where amount is not null""")

_LATEST_REPORTS_QUERY = f"""
    select code, period_end, disclosure_number, disclosed_date,
        type_of_current_period as period_type,
        {day("current_fiscal_year_end_date")} as fiscal_year_end,
        {amount("net_sales")} as net_sales, {amount("operating_profit")} as operating_profit,
        {amount("profit")} as profit, (count(*) over term)::int as n_reports,
        min(disclosed_date) over term as first_disclosed_date
    from reports
    window term as (partition by code, period_end)
    qualify row_number() over (term order by {DISCLOSURE_ORDER} desc) = 1"""

LATEST_DISCLOSURE_PER_PERIOD = build_statement(_LATEST_REPORTS_QUERY)

STANDALONE_QUARTERS = build_statement(
    f"""
    with to_date as (
        select *, date_trunc('month', fiscal_year_end) as ends,
            list_position(['1Q', '2Q', '3Q', 'FY'], period_type) as quarter_no
        from ({_LATEST_REPORTS_QUERY}) where quarter_no > 0 and ends is not null
        qualify row_number() over (
            partition by code, ends, quarter_no order by period_end desc) = 1),
    parts as (
        select q.code, q.ends, q.quarter_no, q.period_end,
            (q.net_sales - if(q.quarter_no = 1, 0, p.net_sales))::decimal(24,4) as quarter_sales,
            (q.profit - if(q.quarter_no = 1, 0, p.profit))::decimal(24,4) as quarter_profit
        from to_date q left join to_date p
            on p.code = q.code and p.ends = q.ends and p.quarter_no = q.quarter_no - 1)
    select q.code, strftime(q.ends, '%Y-%m') as fiscal_month, q.* exclude (code, ends),
        if(p.quarter_sales > 0, q.quarter_sales / p.quarter_sales, null) as sales_ratio
    from parts q left join parts p
        on p.code = q.code and p.quarter_no = q.quarter_no and p.ends = q.ends - interval 1 year"""
)

FORECAST_REVISIONS = build_statement(f"""
    select disclosure_number, fiscal_year_end, code, disclosed_date,
        lag(forecast) over (partition by code, fiscal_year_end order by {DISCLOSURE_ORDER})
            as old_forecast,
        forecast as new_forecast, if(forecast > old_forecast, 'up', 'down') as direction
    from forecasts qualify forecast <> old_forecast""")

EARNINGS_SURPRISE = build_statement(f"""
    select *, (profit - last_forecast)::decimal(24,4) as surprise,
        case sign(surprise) when 1 then 'beat' when 0 then 'met' when -1 then 'missed'
            else 'no_forecast' end as outcome
    from (
        select code, period_end, disclosure_number, disclosed_date, {amount("profit")} as profit,
            (select arg_max(forecast, {DISCLOSURE_ORDER}) from forecasts f
                where f.code = r.code and f.fiscal_year_end = r.period_end
                    and f.disclosed_date < r.disclosed_date) as last_forecast
        from reports r where type_of_current_period = 'FY' and {amount("r.profit")} is not null
        qualify row_number() over (
            partition by code, period_end order by {DISCLOSURE_ORDER}) = 1)""")

EARNINGS_PRICE_REACTION = build_statement(f"""
    with firsts as (
        from reports
        qualify row_number() over (partition by code, period_end order by {DISCLOSURE_ORDER}) = 1),
    sessions as (
        select *, lag(adjusted_close) over past as base, lead(adjusted_close, 4) over past as fifth,
            avg(adjusted_volume) over (past rows between 20 preceding and 1 preceding) as usual
        from adjusted where adjusted_close > 0
        window past as (partition by code order by quote_date))
    select r.code, period_end, disclosure_number, quote_date as reaction_date,
        adjusted_close / base as growth_1, fifth / base as growth_5,
        if(usual > 0, adjusted_volume / usual, null) as volume_ratio
    from firsts r asof join sessions s on r.code = s.code and quote_date >=
        disclosed_date + if(disclosed_time <> '' and disclosed_time < '15:00:00', 0, 1)
    where quote_date - disclosed_date <= 7 and base is not null""")

POINT_IN_TIME_VALUATION = build_statement(f"""
    with informed as (
        select b.code, quote_date, close_price, disclosure_number, period_end,
            {number("earnings_per_share")} as earnings, {number("book_value_per_share")} as book,
            {number("result_dividend_per_share_annual")} as dividend
        from bars b left join reports r
            on r.code = b.code and type_of_current_period = 'FY' and disclosed_date < quote_date
        where close_price > 0
        qualify row_number() over (
            partition by b.code, quote_date order by period_end desc, {DISCLOSURE_ORDER} desc) = 1)
    select code, quote_date, disclosure_number,
        if(earnings > 0, price / earnings, null) as price_earnings,
        if(book > 0, price / book, null) as price_book, dividend / price as dividend_yield
    from (
        select *, close_price / coalesce((
            select product(factor) from factored f where f.code = i.code and factor <> 1
                and f.quote_date > i.period_end and f.quote_date <= i.quote_date), 1) as price
        from informed i)""")
