"""Extract each endpoint's records from parsed pages. ``filters`` are the request's filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.dates import parse_date
from quarterbell.functions.filters import matches_request
from quarterbell.operators.market_days import read_day_flags
from quarterbell.operators.quotes import cast_numbers
from quarterbell.operators.rejects import (
    union_rejects,
    build_download_rejects,
    build_row_rejects,
)
from quarterbell.sources import schemas
from quarterbell.sources.schemas import Endpoint
from quarterbell.sources.service_pages import (
    deduplicate_pages,
    explode_records,
    filter_valid_pages,
)


def announcement_records(
    pages: DataFrame, endpoint: Endpoint = schemas.ANNOUNCEMENTS
) -> DataFrame:
    return explode_records(deduplicate_pages(pages), endpoint)


def listing_records(
    pages: DataFrame, endpoint: Endpoint = schemas.LISTINGS, **filters
) -> DataFrame:
    records = explode_records(deduplicate_pages(pages), endpoint)
    parsed = records.withColumn("snapshot_date", parse_date("snapshot_date"))
    return parsed.filter(matches_request("snapshot_date", **filters))


def statement_records(
    pages: DataFrame, endpoint: Endpoint = schemas.STATEMENTS, **filters
) -> DataFrame:
    records = explode_records(deduplicate_pages(pages), endpoint)
    return records.filter(matches_request(parse_date("disclosed_date"), **filters))


def parse_market_day_rows(
    pages: DataFrame, endpoint: Endpoint = schemas.MARKET_DAYS
) -> DataFrame:
    """Return market days with typed flags and string dates, matching the archive schema."""
    return read_day_flags(explode_records(deduplicate_pages(pages), endpoint))


def market_day_records(
    pages: DataFrame, endpoint: Endpoint = schemas.MARKET_DAYS, **filters
) -> DataFrame:
    parsed = parse_market_day_rows(pages, endpoint).withColumn(
        "market_date", parse_date("market_date")
    )
    return parsed.filter(matches_request("market_date", **filters))


def quote_records(
    pages: DataFrame, endpoint: Endpoint = schemas.QUOTES, **filters
) -> DataFrame:
    records = explode_records(deduplicate_pages(pages), endpoint)
    parsed = records.withColumn("quote_date", parse_date("quote_date"))
    filtered = parsed.filter(
        F.isnotnull("quote_date") & matches_request("quote_date", **filters)
    )
    lineage_cols = ["response_id", "pull_id", "fetched_at", "row_pos"]
    extra_cols = [
        f"`{name}`" for name in endpoint.json_names if name not in schemas.QUOTE_FIELDS
    ]
    return cast_numbers(filtered).select(
        *lineage_cols, *quote_columns(filtered), *extra_cols, "source"
    )


def quote_columns(quotes: DataFrame) -> list[Column]:
    """Return the standard quote columns, using typed nulls for any missing from ``quotes``."""
    column_types = {
        "code": "string",
        **dict.fromkeys(schemas.QUOTE_NUMERIC_FIELDS, "double"),
        "quote_date": "date",
    }
    existing_cols = set(quotes.columns)
    return [
        (
            F.col(name)
            if name in existing_cols
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in column_types.items()
    ]


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return reject rows for invalid pages."""
    return build_download_rejects(pages, "api_responses")


def undated_quotes(pages: DataFrame, endpoint: Endpoint = schemas.QUOTES) -> DataFrame:
    """Return reject rows for failed quote pages and for records without a valid date."""
    return get_quote_rejects(
        pages, F.when(parse_date("quote_date").isNull(), "bad_date"), endpoint
    )


def get_quote_rejects(
    pages: DataFrame, reason: Column, endpoint: Endpoint = schemas.QUOTES
) -> DataFrame:
    """Return reject rows for failed quote pages and landed records with a non-null ``reason``."""
    records = explode_records(filter_valid_pages(pages), endpoint)
    payload = F.to_json(F.struct(*schemas.QUOTE_FIELDS))
    record_rejects = build_row_rejects(records, "api_responses", reason, payload)
    return union_rejects(failed_pages(pages), record_rejects)
