"""Resolve tables of lookup requests in bulk with joins, instead of one call per request."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.conventions import HTTP_OK
from quarterbell.functions.dates import extract_covered_period, parse_date
from quarterbell.functions.text import empty_if_null, is_non_empty
from quarterbell.operators.listings import with_snapshot_date
from quarterbell.operators.market_days import known_days
from quarterbell.operators.skew import join_lookups, salted_join
from quarterbell.runtime import get_shuffle_partitions
from quarterbell.sources.schemas import (
    LISTINGS,
    MARKET_DAYS,
    QUOTES,
    STATEMENTS,
    Endpoint,
)

_RANGE_COLUMNS = ["from_date", "to_date"]


def filter_successful_requests(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    return requests.filter(
        (F.col("endpoint") == endpoint.name) & (F.col("status") == HTTP_OK)
    )


def join_requests_by_range(
    requests: DataFrame,
    facts: DataFrame,
    date_col: str,
    fact_id_col: str,
    raw_facts: DataFrame,
) -> DataFrame:
    """Join each request to the ``facts`` for its ``code`` from ``from_date`` through ``to_date``.

    A null or empty filter matches everything. The range join is binned by month: each request is
    exploded into the months of its range and joined only to facts in those months. The available
    months come from the date strings in ``raw_facts``, which is cheap to scan.
    """
    lookups = _explode_by_month(
        requests.select("request_id", "code", *_RANGE_COLUMNS), raw_facts, date_col
    )
    binned_facts = facts.withColumn("month", F.trunc(date_col, "month"))
    matched = _join_by_code(lookups, binned_facts, "month", fact_id_col).filter(
        _is_in_range(F.col(date_col), *_RANGE_COLUMNS)
    )
    return matched.select("request_id", *facts.columns)


def apply_on_date_filter(requests: DataFrame) -> DataFrame:
    """Intersect each request's date range with its ``on_date`` filter, if set."""
    return requests.withColumns(
        {
            "from_date": F.greatest("from_date", "on_date"),
            "to_date": F.least("to_date", "on_date"),
        }
    )


def join_requests_to_listings(
    requests: DataFrame, listings: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each request to its code's listing (all listings if no code) as of its date."""
    dated_requests = requests.select(
        "request_id",
        "code",
        F.coalesce("on_date", F.to_date("requested_at")).alias("day"),
    )
    lookups = with_snapshot_date(dated_requests, "day", snapshots).drop("day")
    return _join_by_code(lookups, listings, "snapshot_date", "code")


def resolve_market_day_ranges(requests: DataFrame, clamp: bool = False) -> DataFrame:
    """Resolve the effective date range and holiday division of each market-day request.

    A failed request falls back to the covered period in its error message or, with ``clamp``, to
    that period's overlap with the requested range. ``answerable`` is false for a failed request
    whose message has no valid period.
    """
    is_failed = F.col("status") != HTTP_OK
    period_start, period_end = map(parse_date, extract_covered_period("message"))
    is_answerable = ~is_failed | F.coalesce(period_start <= period_end, F.lit(False))
    if clamp:
        period_start = F.greatest(period_start, "from_date")
        period_end = F.least(period_end, "to_date")
    return requests.filter(F.col("endpoint") == MARKET_DAYS.name).withColumns(
        {
            "from_date": F.when(is_failed, period_start).otherwise(F.col("from_date")),
            "to_date": F.when(is_failed, period_end).otherwise(F.col("to_date")),
            "holiday_division": empty_if_null(
                F.when(~is_failed, F.col("holiday_division"))
            ),
            "used_fallback": is_failed,
            "answerable": is_answerable,
        }
    )


def join_ranges_to_market_days(ranges: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Join answerable requests from ``resolve_market_day_ranges`` to their matching days."""
    answerable_requests = ranges.filter("answerable").select(
        "request_id", "holiday_division", "used_fallback", *_RANGE_COLUMNS
    )
    # Key each day by each of its divisions, and by '' to match requests with no division filter.
    keyed_days = day_rows.select(
        parse_date("market_date").alias("market_date"),
        F.explode(F.array(F.lit(""), "holiday_division")).alias("holiday_division"),
    )
    days = keyed_days.distinct().join(F.broadcast(known_days(day_rows)), "market_date")
    days = days.withColumn("month", F.trunc("market_date", "month"))
    lookups = _explode_by_month(answerable_requests, day_rows, "market_date")
    joined = salted_join(lookups, days, ["month", "holiday_division"], "request_id")
    return joined.filter(_is_in_range(F.col("market_date"), *_RANGE_COLUMNS)).select(
        "request_id", "market_date", "closed", "used_fallback"
    )


def normalize_request_filters(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Normalise each request to a filter value (``asked``, or '' if none) and a date range."""
    endpoint = F.col("endpoint")
    filterable_endpoints = (QUOTES, STATEMENTS, LISTINGS, MARKET_DAYS)
    lookups = requests.filter(
        endpoint.isin([spec.name for spec in filterable_endpoints])
    )
    lookups = lookups.withColumn(
        "day", F.coalesce("on_date", F.to_date("requested_at"))
    )
    # A listing lookup dated before the first snapshot keeps its own date, so it matches no rows.
    snapshot_date = F.coalesce("snapshot_date", "day")

    def resolve_bound(name: str, statement_bound: Column) -> Column:
        listing_bound = F.when(endpoint == LISTINGS.name, snapshot_date)
        return (
            listing_bound.when(endpoint == STATEMENTS.name, statement_bound)
            .otherwise(F.col(name))
            .alias(name)
        )

    filter_value = F.when(
        endpoint == MARKET_DAYS.name, F.col("holiday_division")
    ).otherwise(F.col("code"))
    return with_snapshot_date(lookups, "day", snapshots).select(
        "request_id",
        "endpoint",
        empty_if_null(filter_value).alias("asked"),
        resolve_bound("from_date", F.greatest("from_date", "on_date")),
        resolve_bound("to_date", F.least("to_date", "on_date")),
    )


def count_matching_rows(ranges: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``n_rows``, the matching fact count, to ``ranges`` (endpoint, asked, from_date, to_date).

    ``facts`` is (endpoint, asked, day), with one row per filter value that a fact matches. Facts
    are pre-aggregated by day, so each value's array is bounded by the number of calendar days.
    """
    daily_counts = facts.groupBy("endpoint", "asked", "day").count()
    count_array = F.collect_list(F.struct("day", "count"))
    counts_by_key = daily_counts.groupBy("endpoint", "asked").agg(
        count_array.alias("days")
    )
    days_in_range = F.filter(
        "days", lambda entry: _is_in_range(entry["day"], *_RANGE_COLUMNS)
    )
    n_rows = F.aggregate(
        days_in_range["count"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    joined = ranges.join(counts_by_key, ["endpoint", "asked"], "left")
    return joined.select(*ranges.columns, F.zeroifnull(n_rows).alias("n_rows"))


def count_hourly_failures(requests: DataFrame) -> DataFrame:
    """Count requests and failures per endpoint and hourly window. ``requests`` may be a stream."""
    is_failed = F.col("status") != HTTP_OK
    period_start, _ = extract_covered_period("message")
    hourly_counts = requests.groupBy(
        "endpoint", F.window("requested_at", "1 hour")
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_if(is_failed).alias("n_failed"),
        F.count_if(is_failed & period_start.isNotNull()).alias("n_plan_limited"),
    )
    return hourly_counts.select(
        "endpoint",
        F.col("window.start").alias("window_start"),
        "n_requests",
        "n_failed",
        "n_plan_limited",
        (F.col("n_failed") / F.col("n_requests")).alias("failure_rate"),
    )


def find_frequent_codes(requests: DataFrame, min_share: float) -> DataFrame:
    """Find codes with at least ``min_share`` of an endpoint's lookups, using a top-k sketch.

    The count error is below a quarter of that share, so there are no false negatives, and no code
    with less than half that share is reported.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    sketches = (
        requests.filter(is_non_empty("code"))
        .groupBy("endpoint")
        .agg(
            F.expr(f"approx_top_k(code, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("endpoint_requests"),
        )
    )
    code_counts = sketches.select(
        "endpoint",
        F.inline("top").alias("code", "approx_requests"),
        "endpoint_requests",
    )
    return code_counts.filter(
        F.col("approx_requests") >= 0.75 * min_share * F.col("endpoint_requests")
    )


def _explode_by_month(
    requests: DataFrame, raw_facts: DataFrame, date_col: str
) -> DataFrame:
    """Explode requests by each ``month`` in range with data. The month set is small to collect."""
    months = raw_facts.agg(
        F.collect_set(F.trunc(parse_date(date_col), "month"))
    ).scalar()
    first_month = F.trunc("from_date", "month")
    months_in_range = F.filter(
        "months", lambda month: _is_in_range(month, first_month, "to_date")
    )
    requests_with_months = requests.withColumn("months", months)
    return requests_with_months.select(
        *requests.columns, F.explode(months_in_range).alias("month")
    )


def _join_by_code(
    lookups: DataFrame, facts: DataFrame, period_col: str, fact_id_col: str
) -> DataFrame:
    """Join on period and code, or on the period alone for lookups without a code.

    Each fact is keyed by both its code and the wildcard ``''``. There are few periods, so wildcard
    keys are sharded to avoid skew, and lookups without a code are replicated to every shard.
    """
    n_shards = get_shuffle_partitions(facts.sparkSession)
    is_wildcard = F.col("asked") == ""
    keyed_lookups = lookups.withColumn("asked", empty_if_null("code")).drop("code")
    lookup_shards = F.sequence(F.lit(0), F.when(is_wildcard, n_shards - 1).otherwise(0))
    keyed_facts = facts.withColumn("asked", F.explode(F.array("code", F.lit(""))))
    fact_shard = F.when(
        is_wildcard, F.pmod(F.hash(fact_id_col), F.lit(n_shards))
    ).otherwise(0)
    joined = join_lookups(
        keyed_lookups.withColumn("shard", F.explode(lookup_shards)),
        keyed_facts.withColumn("shard", fact_shard),
        [period_col, "asked", "shard"],
        "request_id",
    )
    return joined.drop("asked", "shard")


def _is_in_range(day: Column, start: Column | str, end: Column | str) -> Column:
    """Return true if ``day`` is between ``start`` and ``end`` inclusive. Null means unbounded."""
    return day.between(F.coalesce(start, day), F.coalesce(end, day))
