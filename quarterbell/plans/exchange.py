"""Jobs that process the exchange's web pages and workbooks."""

from pyspark.sql import DataFrame, SparkSession

from quarterbell.conventions import INDEX_PAGE_PATH, HEADER_ROW, SITE_URL
from quarterbell.operators import links, workbooks
from quarterbell.operators.rejects import union_rejects, build_download_rejects
from quarterbell.runtime import (
    cached,
    checkpoint,
    resolve_output_dir,
    repartition_small_scan,
)
from quarterbell.sinks.tables import Table, overwrite_all
from quarterbell.sources.inputs import read_input
from quarterbell.sources.service_pages import inspect_pages
from quarterbell.sources.workbooks import (
    decode_headers,
    decode_workbooks,
    explode_sheet_cells,
    select_sheet_rows,
    find_invalid_workbooks,
)


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``href`` of every anchor in the fetched web pages, in document order."""
    pages = read_input(spark, data_dir, "schedule_pages")
    return links.page_links(pages).select("page_id", "link_pos", "href")


def discover_workbook_urls(
    spark: SparkSession, data_dir: str, *, site_url: str = SITE_URL
) -> DataFrame:
    """Return the URLs of all linked workbooks, whether or not they have been downloaded."""
    pages = read_input(spark, data_dir, "schedule_pages", site_url)
    urls = links.aggregate_workbook_urls(links.extract_workbook_links(pages, site_url))
    return urls.select("url", "n_links", "n_pages")


def page_link_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    site_url: str = SITE_URL,
    entry_page: str = INDEX_PAGE_PATH,
) -> DataFrame:
    """Compute the link depth of each page and workbook from the entry page, where reachable."""
    pages = read_input(spark, data_dir, "schedule_pages", site_url)
    files = read_input(spark, data_dir, "workbook_files", site_url)
    return links.compute_link_depths(pages, files, site_url, entry_page)


def scan_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Decode the first sheet of every downloaded workbook into typed cells.

    Writes the cells to ``workbook_cells`` and one row per unreadable file to
    ``unreadable_workbooks``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    cells_table = Table(spark, f"{output_root}/workbook_cells")
    rejects_table = Table(spark, f"{output_root}/unreadable_workbooks")
    files = repartition_small_scan(
        read_input(spark, data_dir, "workbook_files"), "file_id"
    )
    with cached(decode_workbooks(files, header_row)) as decoded:
        rejects = build_download_rejects(decoded, "workbook_files")
        overwrite_all(
            {cells_table: explode_sheet_cells(decoded), rejects_table: rejects}
        )
    return cells_table.read()


def parse_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived sheet rows and map their cells, by position, to announcement fields."""
    parsed = workbooks.parse_sheet_rows(read_input(spark, data_dir, "workbook_rows"))
    return parsed.select(*parsed.drop("fetched_at").columns, "fetched_at").distinct()


def scan_workbook_announcements(
    spark: SparkSession,
    data_dir: str,
    *,
    site_url: str = SITE_URL,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Read announcements from the linked workbooks, deduplicated by code and date."""
    urls = _get_linked_urls(spark, data_dir, site_url)
    return _announcements(
        _decode_linked_workbooks(spark, data_dir, urls, site_url, header_row)
    )


def load_workbook_announcements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site_url: str = SITE_URL,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Load announcements from the linked workbooks, deduplicated by code and date.

    Overwrites ``workbook_announcements``, ``workbook_rejects`` (unreadable files and skipped rows)
    and ``ingest_counts``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = Table(spark, f"{output_root}/workbook_announcements")
    with (
        cached(_get_linked_urls(spark, data_dir, site_url)) as urls,
        cached(
            _decode_linked_workbooks(spark, data_dir, urls, site_url, header_row)
        ) as decoded,
    ):
        overwrite_all(
            {
                table: _announcements(decoded),
                Table(
                    spark, f"{output_root}/workbook_rejects"
                ): workbooks.workbook_rejects(decoded),
                Table(
                    spark, f"{output_root}/ingest_counts"
                ): workbooks.compute_audit_counts(urls, decoded),
            }
        )
    return table.read()


def ingest_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site_url: str = SITE_URL,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Write workbook audit counts (links found, rows parsed and retained) to ``ingest_counts``."""
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/ingest_counts")
    with (
        cached(_get_linked_urls(spark, data_dir, site_url)) as urls,
        cached(
            _decode_linked_workbooks(spark, data_dir, urls, site_url, header_row)
        ) as decoded,
    ):
        table.overwrite(workbooks.compute_audit_counts(urls, decoded))
    return table.read()


def quarantine_bad_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unusable API responses, pages and workbooks, and list them with reject reasons.

    The ``quarantine`` table also stores their raw payloads for inspection.
    """
    responses = inspect_pages(read_input(spark, data_dir, "api_responses"))
    files = repartition_small_scan(
        read_input(spark, data_dir, "workbook_files"), "file_id"
    )
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/quarantine")
    table.overwrite(
        union_rejects(
            build_download_rejects(responses, "api_responses"),
            links.get_page_rejects(read_input(spark, data_dir, "schedule_pages")),
            build_download_rejects(find_invalid_workbooks(files), "workbook_files"),
        )
    )
    return table.read().select("input_table", "input_id", "status", "reason")


def plan_workbook_downloads(
    spark: SparkSession, data_dir: str, *, site_url: str = SITE_URL
) -> DataFrame:
    """List the linked workbooks that need a first download or a retry before ingestion."""
    files = read_input(spark, data_dir, "workbook_files", site_url)
    return workbooks.find_failed_downloads(
        checkpoint(_get_linked_urls(spark, data_dir, site_url)), files
    )


def workbook_layout_drift(
    spark: SparkSession, data_dir: str, *, header_row: int = HEADER_ROW
) -> DataFrame:
    """Summarise the headers seen in each column to detect schema drift.

    Cells are read by position, so a shifted column would be mapped to the wrong field.
    """
    files = repartition_small_scan(
        read_input(spark, data_dir, "workbook_files"), "file_id"
    )
    return workbooks.summarize_header_usage(decode_headers(files, header_row))


def legacy_layout_drift(
    spark: SparkSession, data_dir: str, *, header_row: int = HEADER_ROW
) -> DataFrame:
    """Summarise legacy workbook headers to find layouts that cannot be parsed by position."""
    files = repartition_small_scan(
        read_input(spark, data_dir, "legacy_workbooks"), "file_id"
    )
    return workbooks.summarize_header_usage(decode_headers(files, header_row))


def _get_linked_urls(spark: SparkSession, data_dir: str, site_url: str) -> DataFrame:
    return discover_workbook_urls(spark, data_dir, site_url=site_url).select("url")


def _decode_linked_workbooks(
    spark: SparkSession, data_dir: str, urls: DataFrame, site_url: str, header_row: int
) -> DataFrame:
    files = read_input(spark, data_dir, "workbook_files", site_url)
    return decode_workbooks(
        workbooks.get_latest_linked_downloads(files, urls), header_row
    )


def _announcements(decoded: DataFrame) -> DataFrame:
    parsed = workbooks.parse_sheet_rows(select_sheet_rows(decoded))
    return workbooks.to_service_schema(workbooks.deduplicate_by_code_and_date(parsed))
