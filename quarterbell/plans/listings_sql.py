"""DuckDB reference queries for the listing jobs."""

from quarterbell.plans.archive_sql import build_statement

_VERSIONED_COLUMNS = "company_name, sector33_code, scale_category, market_code"

LISTING_HISTORY = build_statement(f"""
    select code, min(snapshot_date) as valid_from,
        arg_max_null(next_date, snapshot_date) as valid_to,
        {_VERSIONED_COLUMNS}, count(*)::int as n_snapshots
    from (
        select *, snapshot_no - row_number() over (
            partition by code, {_VERSIONED_COLUMNS} order by snapshot_date) as run
        from listings join snapshots using (snapshot_date))
    group by code, run, {_VERSIONED_COLUMNS}""")

LISTING_CHANGES = build_statement(
    """
    with pairs as (
        select code, s.next_date as snapshot_date,
            max(l) filter (l.snapshot_date = s.snapshot_date) as earlier,
            max(l) filter (l.snapshot_date = s.next_date) as later
        from snapshots s join listings l on l.snapshot_date in (s.snapshot_date, s.next_date)
        where s.next_date is not null group by code, s.next_date)
    select code, snapshot_date, if(earlier is null, 'listed', 'delisted') as change,
        earlier.company_name as old_value, later.company_name as new_value
    from pairs where earlier is null or later is null
    union all
    select code, snapshot_date, 'renamed', earlier.company_name, later.company_name
    from pairs where nullif(earlier.company_name, '') <> nullif(later.company_name, '')
    union all
    select code, snapshot_date, 'moved', earlier.market_code, later.market_code
    from pairs where nullif(earlier.market_code, '') <> nullif(later.market_code, '')"""
)
