"""Individual steps of the calendar pipeline, each run in isolation over the full inputs.

Use these to debug a missing or incorrect event by inspecting a step's row-level output.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell import conventions
from quarterbell.functions import cells, dates, labels
from quarterbell.functions.links import to_absolute_url
from quarterbell.operators import (
    announcements,
    events,
    links,
    market_days,
    quotes,
    requests,
    workbooks,
)
from quarterbell.operators.listings import get_latest_listings, get_snapshot_dates
from quarterbell.operators.records import quote_columns
from quarterbell.plans.archive import Archive
from quarterbell.runtime import repartition_small_scan
from quarterbell.sources.inputs import read_input
from quarterbell.sources.workbooks import decode_workbooks, select_sheet_rows

_ANCHOR_COLUMNS = ["page_id", "link_pos", "href"]
_SHEET_ROW_KEY = ["source_file", "row_pos"]


def filter_workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the anchors whose href ends in exactly ``.xlsx``."""
    return links.extract_workbook_links(
        read_input(spark, data_dir, "schedule_pages")
    ).select(*_ANCHOR_COLUMNS)


def absolutize_url(
    spark: SparkSession, data_dir: str, *, site_url: str = conventions.SITE_URL
) -> DataFrame:
    """Resolve each anchor's href to an absolute URL against the site root."""
    anchors = links.page_links(read_input(spark, data_dir, "schedule_pages"))
    return anchors.select(
        *_ANCHOR_COLUMNS, to_absolute_url("href", site_url).alias("url")
    )


def distinct_links(
    spark: SparkSession, data_dir: str, *, site_url: str = conventions.SITE_URL
) -> DataFrame:
    """Return the distinct workbook URLs linked from the schedule pages."""
    pages = read_input(spark, data_dir, "schedule_pages")
    return links.extract_workbook_links(pages, site_url).select("url").distinct()


def union_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the announcements from all readable workbook downloads, keeping duplicates."""
    files = repartition_small_scan(
        read_input(spark, data_dir, "workbook_files"), "file_id"
    )
    return workbooks.parse_sheet_rows(
        select_sheet_rows(decode_workbooks(files, conventions.HEADER_ROW))
    )


def filter_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the archived sheet rows that have a date cell and a code, and select those two cells."""
    return workbooks.filter_accepted_rows(
        read_input(spark, data_dir, "workbook_rows")
    ).select(
        *_SHEET_ROW_KEY,
        cells.cell_at(conventions.DATE_COL_INDEX)["text"].alias("date_text"),
        cells.cell_at(conventions.CODE_COL_INDEX)["text"].alias("code_text"),
    )


def map_workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cells of every archived sheet row to announcement fields, including invalid rows."""
    return workbooks.map_cells(read_input(spark, data_dir, "workbook_rows"))


def normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized code parsed from each sheet row's code cell."""
    cell = cells.cell_at(conventions.CODE_COL_INDEX)
    return _select_parsed_cell(
        spark, data_dir, cell, cells.cell_code(cell).alias("code")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's company name before and after trimming."""
    cell = cells.cell_at(conventions.NAME_COL_INDEX)
    return _select_parsed_cell(
        spark, data_dir, cell, cells.cell_text(cell).alias("company_name")
    )


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sheet row's scheduled date as an ISO string, or null for non-date cells."""
    cell = cells.cell_at(conventions.DATE_COL_INDEX)
    iso_date = dates.iso_date(cells.cell_date(cell))
    return _select_parsed_cell(spark, data_dir, cell, iso_date.alias("iso_date"))


def fiscal_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal year end parsed from each sheet row."""
    cell = cells.cell_at(conventions.YEAR_END_COL_INDEX)
    return _select_parsed_cell(
        spark, data_dir, cell, cells.cell_year_end(cell).alias("fiscal_year_end")
    )


def fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal year used in each sheet row's event title."""
    cell = cells.cell_at(conventions.YEAR_END_COL_INDEX)
    year = cells.fiscal_year_of(cells.cell_year_end(cell))
    return _select_parsed_cell(spark, data_dir, cell, year.alias("fiscal_year"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived workbook announcements by code and date, keeping the first."""
    parsed = workbooks.parse_sheet_rows(read_input(spark, data_dir, "workbook_rows"))
    return workbooks.deduplicate_by_code_and_date(parsed)


def effective_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API announcement's two date fields and the effective date chosen from them."""
    df = _load_service_rows(spark, data_dir)
    return df.select("record_id", "scheduled_date", "announcement_date", "date_text")


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each API announcement's date string, returning null if it is missing or invalid."""
    return _load_service_rows(spark, data_dir).select(
        "record_id", "date_text", "event_date"
    )


def split_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API announcement's date as valid, invalid or missing."""
    outcome = F.coalesce("reason", F.lit("valid")).alias("outcome")
    return _load_service_rows(spark, data_dir).select(
        "record_id", "code", "date_text", outcome
    )


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each archived announcement row with its source and its position in that source."""
    archive = Archive(spark, data_dir)
    df = announcements.tag_reject_reasons(
        archive.raw("api_announcements"), archive.raw("workbook_rows")
    )
    return df.select("source", *_SHEET_ROW_KEY, "code", "fetched_at")


def union_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    use_service: bool = True,
    use_workbooks: bool = True
) -> DataFrame:
    """Union the rows with a valid date from both announcement sources, before deduplication."""
    return Archive(spark, data_dir).candidates(use_service, use_workbooks)


def announcement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event title for each candidate announcement."""
    title = labels.announcement_title().alias("summary")
    return (
        Archive(spark, data_dir).candidates().select("source", *_SHEET_ROW_KEY, title)
    )


def event_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event UID for each candidate announcement. Duplicates share a UID."""
    uid = labels.announcement_uid().alias("uid")
    return Archive(spark, data_dir).candidates().select("source", *_SHEET_ROW_KEY, uid)


def announcement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event per merged announcement, including its source."""
    merged = announcements.merge_candidates(Archive(spark, data_dir).candidates())
    return events.announcements_to_events(merged, "source")


def all_day_events(
    spark: SparkSession, data_dir: str, *, created_at: datetime | None = None
) -> DataFrame:
    """Build a timestamped all-day event per accepted sheet row, even if it has a time of day."""
    df = read_input(spark, data_dir, "workbook_rows")
    with_time_df = df.withColumn(
        "planned_at", cells.cell_at(conventions.DATE_COL_INDEX)["ts"]
    )
    events_df = events.announcements_to_events(
        workbooks.parse_sheet_rows(with_time_df), "planned_at"
    )
    return events.stamp_all_day_events(events_df, created_at)


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the events of all candidate announcements by UID, ignoring source priority."""
    return events.deduplicate_by_uid(
        events.announcements_to_events(Archive(spark, data_dir).candidates())
    )


def filter_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the market days marked as closed by their holiday division or trading-day flag."""
    return read_input(spark, data_dir, "market_days").filter(
        market_days.is_closed_day()
    )


def date_horizon(
    spark: SparkSession, data_dir: str, *, horizon_days: int = conventions.HORIZON_DAYS
) -> DataFrame:
    """Return the date range that a calendar built at the time of each request would cover."""
    run_date = F.to_date("requested_at")
    return read_input(spark, data_dir, "api_requests").select(
        "request_id",
        run_date.alias("horizon_start"),
        dates.horizon_end(run_date, horizon_days).alias("horizon_end"),
    )


def coerce_quote_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and numeric columns of archived quotes. Unparseable values become null."""
    raw = read_input(spark, data_dir, "daily_quotes")
    return quotes.cast_numbers(
        raw.withColumn("quote_date", dates.parse_date("quote_date"))
    )


def project_quote_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project archived quotes to the quote table's column order, dropping extra columns."""
    typed = coerce_quote_types(spark, data_dir)
    return typed.select(*quote_columns(typed))


def filter_key_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching the code, date and division filters of each successful request."""
    archive = Archive(spark, data_dir)
    successful_requests = archive.raw("api_requests").filter(
        F.col("status") == conventions.HTTP_OK
    )
    listing_archive = archive.raw("listed_info")

    def to_fact_rows(
        endpoint: str, df: DataFrame, key: str, date_col: Column
    ) -> DataFrame:
        lookup_key = F.explode(F.array(key, F.lit("")))
        return (
            df.select(F.lit(endpoint), lookup_key, date_col)
            .toDF("endpoint", "asked", "day")
            .dropna()
        )

    market_days_df = archive.raw("market_days")
    market_date = dates.parse_date("market_date")
    facts = [
        to_fact_rows(
            "daily_quotes", archive.quoted_days(), "code", F.col("quote_date")
        ),
        to_fact_rows(
            "statements", archive.disclosures(), "code", F.col("disclosed_date")
        ),
        to_fact_rows(
            "info", get_latest_listings(listing_archive), "code", F.col("snapshot_date")
        ),
        to_fact_rows(
            "market_days", market_days_df, "holiday_division", market_date
        ).distinct(),
    ]
    request_filters = requests.normalize_request_filters(
        successful_requests, get_snapshot_dates(listing_archive)
    )
    counts = requests.count_matching_rows(
        request_filters, reduce(DataFrame.union, facts)
    )
    return counts.select("request_id", "endpoint", "n_rows")


def _select_parsed_cell(
    spark: SparkSession, data_dir: str, cell: Column, parsed_col: Column
) -> DataFrame:
    return read_input(spark, data_dir, "workbook_rows").select(
        *_SHEET_ROW_KEY,
        cell["kind"].alias("cell_kind"),
        cell["text"].alias("cell_text"),
        parsed_col,
    )


def _load_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return announcements.read_service_rows(
        read_input(spark, data_dir, "api_announcements")
    )
