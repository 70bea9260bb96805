"""Jobs that read, load and audit the data service's landed JSON pages.

A ``scan_*`` job returns the records of one endpoint. The matching ``load_*`` job also writes them,
overwriting the table so that reruns are idempotent, and sends failed pages to ``<table>_rejects``.
Redelivered pages are deduplicated, and empty filters match all records. Load jobs can read records
from a different ``array_name`` and keep ``extra_fields`` that only some subscription plans include.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbell.operators import records, responses
from quarterbell.runtime import resolve_output_dir, repartition_small_scan, staged
from quarterbell.sinks.tables import Table, partition_by_period, overwrite_all
from quarterbell.sources import schemas, service_pages
from quarterbell.sources.inputs import read_input

_RecordReader = Callable[[DataFrame, schemas.Endpoint], DataFrame]


def scan_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the pages of every endpoint into one JSON string per record, regardless of schema."""
    pages = service_pages.inspect_pages(
        service_pages.flag_redelivered_pages(_read_responses(spark, data_dir))
    )
    records_df = service_pages.explode_raw_records(
        service_pages.deduplicate_pages(pages)
    )
    return records_df.drop("fetched_at", "fields")


def scan_api_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduled earnings dates as raw strings."""
    return _scan_endpoint(
        spark, data_dir, schemas.ANNOUNCEMENTS, records.announcement_records
    )


def load_api_announcements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    array_name: str | None = None,
    extra_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Load the scheduled earnings dates into the ``announcements`` table as raw strings."""
    endpoint = schemas.ANNOUNCEMENTS.adapted(array_name, extra_fields)
    read = records.announcement_records
    return _load_endpoint(spark, data_dir, output_dir, endpoint, "announcements", read)


def scan_listed_info(
    spark: SparkSession,
    data_dir: str,
    *,
    code: str | None = None,
    on_date: date | None = None,
) -> DataFrame:
    """Read the snapshots of listed issuers; unparseable dates become null."""
    read = partial(records.listing_records, code=code, on_date=on_date)
    return _scan_endpoint(spark, data_dir, schemas.LISTINGS, read)


def load_listed_info(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    code: str | None = None,
    on_date: date | None = None,
    array_name: str | None = None,
    extra_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Load the snapshots of listed issuers into the ``listings`` table."""
    endpoint = schemas.LISTINGS.adapted(array_name, extra_fields)
    read = partial(records.listing_records, code=code, on_date=on_date)
    return _load_endpoint(spark, data_dir, output_dir, endpoint, "listings", read)


def scan_daily_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    code: str | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Read quotes with valid dates into a fixed, typed schema; malformed numbers become null."""
    read = partial(
        records.quote_records, code=code, from_date=from_date, to_date=to_date
    )
    return _scan_endpoint(spark, data_dir, schemas.QUOTES, read)


def load_daily_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    code: str | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
    array_name: str | None = None,
    extra_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Load typed quotes into ``quotes``, partitioned by month; reject rows with invalid dates."""
    endpoint = schemas.QUOTES.adapted(array_name, extra_fields)
    read = partial(
        records.quote_records, code=code, from_date=from_date, to_date=to_date
    )
    get_rejects = partial(records.undated_quotes, endpoint=endpoint)
    month_partition = partition_by_period("quote_date")
    return _load_endpoint(
        spark,
        data_dir,
        output_dir,
        endpoint,
        "quotes",
        read,
        get_rejects,
        month_partition,
    )


def scan_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    code: str | None = None,
    on_date: date | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Read the financial disclosures with all fields as raw strings."""
    date_filters = {"on_date": on_date, "from_date": from_date, "to_date": to_date}
    read = partial(records.statement_records, local_code=code, **date_filters)
    return _scan_endpoint(spark, data_dir, schemas.STATEMENTS, read)


def load_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    code: str | None = None,
    on_date: date | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
    array_name: str | None = None,
    extra_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Load the financial disclosures into the ``statements`` table as raw strings."""
    endpoint = schemas.STATEMENTS.adapted(array_name, extra_fields)
    date_filters = {"on_date": on_date, "from_date": from_date, "to_date": to_date}
    read = partial(records.statement_records, local_code=code, **date_filters)
    return _load_endpoint(spark, data_dir, output_dir, endpoint, "statements", read)


def scan_market_days(
    spark: SparkSession,
    data_dir: str,
    *,
    holiday_division: int | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Read the trading calendar with typed columns, without deduplicating days across pulls."""
    date_filters = {"from_date": from_date, "to_date": to_date}
    read = partial(
        records.market_day_records, holiday_division=holiday_division, **date_filters
    )
    return _scan_endpoint(spark, data_dir, schemas.MARKET_DAYS, read)


def load_market_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    holiday_division: int | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
    array_name: str | None = None,
    extra_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Load the trading calendar into the ``market_days`` table with typed columns."""
    endpoint = schemas.MARKET_DAYS.adapted(array_name, extra_fields)
    date_filters = {"from_date": from_date, "to_date": to_date}
    read = partial(
        records.market_day_records, holiday_division=holiday_division, **date_filters
    )
    return _load_endpoint(spark, data_dir, output_dir, endpoint, "market_days", read)


def load_extra_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    array_names: tuple[str, ...] = (),
) -> DataFrame:
    """Load the values of all fields outside the five endpoint schemas into ``extra_fields``.

    Rows join to the endpoint tables on ``response_id`` and ``row_pos``. Each ``array_names`` entry
    has the form ``endpoint=name`` and overrides the name of that endpoint's record array.
    """
    array_name_overrides = dict(entry.split("=", 1) for entry in array_names)
    if unknown_endpoints := set(array_name_overrides) - {
        endpoint.name for endpoint in schemas.ENDPOINTS
    }:
        raise ValueError(f"no such endpoint: {sorted(unknown_endpoints)}")
    endpoints = [
        endpoint.adapted(array_name_overrides.get(endpoint.name))
        for endpoint in schemas.ENDPOINTS
    ]
    responses_df = service_pages.filter_by_endpoints(
        _read_responses(spark, data_dir), endpoints
    )
    pages = service_pages.inspect_pages(
        service_pages.flag_redelivered_pages(responses_df), endpoints
    )
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/extra_fields")
    return _write_table(
        responses.keep_extra_fields(pages, endpoints), table, responses.extra_fields
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's fields and JSON types, which vary by subscription and API version."""
    return responses.summarize_field_usage(_read_responses(spark, data_dir))


def follow_page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each paginated pull by completion state and return its resume cursor, if any."""
    return responses.classify_pulls(read_input(spark, data_dir, "api_responses"))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_input(spark, data_dir, "api_responses"), "response_id"
    )


def _scan_endpoint(
    spark: SparkSession, data_dir: str, endpoint: schemas.Endpoint, read: _RecordReader
) -> DataFrame:
    return _extract_records(
        _read_endpoint_pages(spark, data_dir, endpoint), endpoint, read
    )


def _load_endpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    endpoint: schemas.Endpoint,
    name: str,
    read: _RecordReader,
    set_aside: Callable[[DataFrame], DataFrame] = records.failed_pages,
    partition_by: str | None = None,
) -> DataFrame:
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/{name}", partition_by
    )
    extract_rows = partial(_extract_records, endpoint=endpoint, read=read)
    pages = service_pages.rename_record_fields(
        _read_endpoint_pages(spark, data_dir, endpoint), endpoint
    )
    return _write_table(pages, table, extract_rows, set_aside)


def _read_endpoint_pages(
    spark: SparkSession, data_dir: str, endpoint: schemas.Endpoint
) -> DataFrame:
    return service_pages.read_pages(
        read_input(spark, data_dir, "api_responses"), endpoint
    )


def _extract_records(
    pages: DataFrame, endpoint: schemas.Endpoint, read: _RecordReader
) -> DataFrame:
    return read(pages, endpoint).drop("pull_id", "fetched_at")


def _write_table(
    pages: DataFrame,
    table: Table,
    extract_rows: Callable[[DataFrame], DataFrame],
    set_aside: Callable[[DataFrame], DataFrame] = records.failed_pages,
) -> DataFrame:
    rejects_table = Table(table.spark, f"{table.path}_rejects")
    with staged(pages) as staged_df:
        overwrite_all(
            {table: extract_rows(staged_df), rejects_table: set_aside(staged_df)}
        )
    return table.read()
