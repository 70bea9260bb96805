"""Jobs that resolve and analyse client API requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.conventions import HTTP_OK
from quarterbell.functions.dates import extract_covered_period
from quarterbell.operators import listings, requests
from quarterbell.plans.archive import Archive
from quarterbell.runtime import resolve_output_dir
from quarterbell.sinks.tables import Table
from quarterbell.sources import schemas


def answer_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful quote requests to daily bars on their optional code and date range."""
    archive = Archive(spark, data_dir)
    requests_df = requests.filter_successful_requests(
        archive.raw("api_requests"), schemas.QUOTES
    )
    bars_df = archive.bars(*schemas.PRICE_FIELDS, "volume").drop(
        "fetched_at", "record_id"
    )
    return requests.join_requests_by_range(
        requests_df, bars_df, "quote_date", "code", archive.raw("daily_quotes")
    )


def answer_statement_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful statement requests to disclosures by code, single date or date range."""
    archive = Archive(spark, data_dir)
    requests_df = requests.filter_successful_requests(
        archive.raw("api_requests"), schemas.STATEMENTS
    )
    disclosures_df = archive.disclosures().select(
        "disclosure_number",
        "code",
        "disclosed_date",
        "type_of_document",
        "net_sales",
        "profit",
    )
    return requests.join_requests_by_range(
        requests.apply_on_date_filter(requests_df),
        disclosures_df,
        "disclosed_date",
        "disclosure_number",
        archive.raw("fin_statements"),
    )


def listed_info_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful listing requests to the issuer snapshot as of the requested date."""
    archive = Archive(spark, data_dir)
    raw_df = archive.raw("listed_info")
    requests_df = requests.filter_successful_requests(
        archive.raw("api_requests"), schemas.LISTINGS
    )
    joined_df = requests.join_requests_to_listings(
        requests_df,
        listings.get_latest_listings(raw_df),
        listings.get_snapshot_dates(raw_df),
    )
    return joined_df.select(
        "request_id", "code", "snapshot_date", *schemas.LISTING_ATTRIBUTES
    )


def market_days_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clamp: bool = False,
) -> DataFrame:
    """Resolve market-day requests; failed ones fall back to the period in their error message.

    With ``clamp``, the fallback period is intersected with the requested range. Failed requests
    without a usable fallback period are written to ``unanswered_requests``.
    """
    archive = Archive(spark, data_dir)
    ranges_df = requests.resolve_market_day_ranges(archive.raw("api_requests"), clamp)
    unanswered_df = ranges_df.filter("not answerable").select(
        "request_id", "status", "message"
    )
    Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/unanswered_requests"
    ).overwrite(unanswered_df)
    return requests.join_ranges_to_market_days(ranges_df, archive.raw("market_days"))


def extract_date_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subscription's covered period from each error message, as unvalidated strings."""
    failed_df = (
        Archive(spark, data_dir).raw("api_requests").filter(F.col("status") != HTTP_OK)
    )
    period_from, period_to = extract_covered_period("message")
    return failed_df.select(
        "request_id", period_from.alias("period_from"), period_to.alias("period_to")
    )


def approx_most_requested_codes(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequently requested codes per endpoint, to decide what to prefetch."""
    return requests.find_frequent_codes(
        Archive(spark, data_dir).raw("api_requests"), min_share
    )
