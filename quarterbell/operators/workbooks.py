"""Parse the exchange's workbooks into announcement rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell import conventions
from quarterbell.conventions import (
    CODE_COL_INDEX,
    DATE_COL_INDEX,
    HTTP_OK,
    SOURCE_EXCEL,
)
from quarterbell.functions.cells import (
    cell_at,
    cell_code,
    cell_date,
    cell_text,
    cell_year_end,
    fiscal_year_of,
)
from quarterbell.functions.dates import iso_date
from quarterbell.operators.dedup import keep_first, keep_latest_fetch
from quarterbell.operators.rejects import (
    union_rejects,
    build_download_rejects,
    build_row_rejects,
)
from quarterbell.operators.skew import broadcast_if_small
from quarterbell.sources.workbooks import select_sheet_rows, find_invalid_workbooks

_COUNT_COLUMNS = ["n_urls", "n_readable", "rows_parsed", "rows_kept"]


def get_latest_linked_downloads(files_df: DataFrame, urls_df: DataFrame) -> DataFrame:
    """Return the latest successful download per URL in ``urls_df``, repartitioned for decoding.

    Downloads are selected on metadata alone, so only the selected files' content is shuffled.
    """
    successful_df = files_df.filter(F.col("status") == HTTP_OK)
    latest_df = keep_latest_fetch(
        successful_df.select("file_id", "url", "fetched_at"), ["url"], ["file_id"]
    )
    file_ids_df = broadcast_if_small(
        latest_df.join(urls_df, "url", "left_semi").select("file_id")
    )
    num_partitions = max(
        files_df.rdd.getNumPartitions(),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    return successful_df.join(file_ids_df, "file_id", "left_semi").repartition(
        num_partitions, "file_id"
    )


def skip_reason() -> Column:
    """Return why a sheet row is skipped (``not_a_date`` or ``no_code``), or null if it is valid."""
    is_undated = cell_date(cell_at(DATE_COL_INDEX)).isNull()
    return F.when(is_undated, "not_a_date").when(
        cell_at(CODE_COL_INDEX).isNull(), "no_code"
    )


def filter_accepted_rows(rows_df: DataFrame) -> DataFrame:
    """Keep the sheet rows that are announcements, dropping footnotes and undecided dates."""
    return rows_df.filter(skip_reason().isNull())


def map_cells(rows_df: DataFrame) -> DataFrame:
    """Replace ``cells`` with announcement fields, read by position. Missing text becomes ``''``."""
    parsed_cols = {
        "code": cell_code(cell_at(CODE_COL_INDEX)),
        "event_date": cell_date(cell_at(DATE_COL_INDEX)),
        "company_name": cell_text(cell_at(conventions.NAME_COL_INDEX)),
        "fiscal_year_end": cell_year_end(cell_at(conventions.YEAR_END_COL_INDEX)),
        "fiscal_quarter": cell_text(cell_at(conventions.QUARTER_COL_INDEX)),
    }
    derived_cols = {
        "fiscal_year": fiscal_year_of("fiscal_year_end"),
        "source": F.lit(SOURCE_EXCEL),
    }
    return rows_df.withColumns(parsed_cols).withColumns(derived_cols).drop("cells")


def parse_sheet_rows(rows_df: DataFrame) -> DataFrame:
    """Parse valid sheet rows into announcements. Duplicates are not removed."""
    return map_cells(filter_accepted_rows(rows_df))


def deduplicate_by_code_and_date(parsed_df: DataFrame) -> DataFrame:
    """Keep the first parsed row per code and date, ordered by workbook URL, then row position."""
    return keep_first(parsed_df, ["code", "event_date"], ["source_file", "row_pos"])


def to_service_schema(parsed_df: DataFrame) -> DataFrame:
    """Map parsed rows to the service schema, with the date as a string in both date columns."""
    return parsed_df.select(
        "code",
        iso_date("event_date").alias("scheduled_date"),
        iso_date("event_date").alias("announcement_date"),
        "company_name",
        "fiscal_year_end",
        "fiscal_quarter",
        "fiscal_year",
        "source",
        F.col("source_file").alias("url"),
        "row_pos",
    )


def parse_edition_rows(decoded_df: DataFrame) -> DataFrame:
    """Parse the announcements in each readable download.

    Other rows are kept as blank placeholders with a null ``row_pos``, so that a download with no
    announcements is still recorded as the latest for its URL.
    """
    is_accepted = skip_reason().isNull()
    masked_cols = {
        column: F.when(is_accepted, F.col(column)) for column in ("row_pos", "cells")
    }
    readable_df = decoded_df.filter("reason is null").drop(
        "status", "reason", "content"
    )
    return map_cells(readable_df.withColumns(masked_cols))


def newest_editions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two ``parse_edition_rows`` outputs, keeping the rows of each URL's latest download.

    Older downloads are dropped before the shuffle, and the file format limits the rows per sheet.
    """
    recency_window = Window.partitionBy("url").orderBy(
        F.desc("fetched_at"), F.desc("file_id")
    )
    ranked_df = incoming.unionByName(stored).withColumn(
        "recency", F.rank().over(recency_window)
    )
    return ranked_df.filter("recency = 1").drop("recency").distinct()


def workbook_rejects(decoded_df: DataFrame) -> DataFrame:
    """Build reject records for unreadable workbooks and for skipped rows in readable ones."""
    return union_rejects(
        build_download_rejects(decoded_df, "workbook_files"),
        build_row_rejects(
            select_sheet_rows(decoded_df),
            "workbook_files",
            skip_reason(),
            F.to_json("cells"),
        ),
    )


def compute_audit_counts(urls_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Count readable workbooks, parsed rows and kept rows, per linked workbook and in total."""
    deduplicated_df = deduplicate_by_code_and_date(
        parse_sheet_rows(select_sheet_rows(decoded_df))
    )
    url_counts_df = urls_df.select("url", F.lit(1).alias("n_urls"))
    parse_counts_df = decoded_df.groupBy("url").agg(
        F.max(F.col("reason").isNull().cast("int")).alias("n_readable"),
        F.count_if(skip_reason().isNull()).alias("rows_parsed"),
    )
    kept_counts_df = deduplicated_df.select(
        F.col("source_file").alias("url"), F.lit(1).alias("rows_kept")
    )
    counts_df = url_counts_df.unionByName(parse_counts_df, True).unionByName(
        kept_counts_df, True
    )
    sum_exprs = [
        F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in _COUNT_COLUMNS
    ]
    per_url_df = counts_df.groupBy("url").agg(*sum_exprs)
    total_df = per_url_df.agg(*sum_exprs).select(
        F.lit("total"), F.lit(""), *_COUNT_COLUMNS
    )
    return per_url_df.select(
        F.lit("workbook").alias("scope"), "url", *_COUNT_COLUMNS
    ).union(total_df)


def find_failed_downloads(urls_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the linked URLs that have no usable workbook, with the failure ``reason``.

    The reason is ``never_tried`` if no download was attempted, ``status`` if every attempt failed,
    or ``empty`` or ``malformed`` if the latest successful download is invalid.
    """
    attempts_df = files_df.groupBy("url").agg(
        F.count("*").alias("n_tries"),
        F.max("fetched_at").alias("last_tried"),
        F.max(F.col("status") == HTTP_OK).alias("succeeded"),
    )
    invalid_df = find_invalid_workbooks(
        get_latest_linked_downloads(files_df, urls_df)
    ).select("url", "reason")
    reason = (
        F.when(F.isnull("n_tries"), "never_tried")
        .when(~F.col("succeeded"), "status")
        .otherwise(F.col("reason"))
    )
    joined_df = urls_df.join(attempts_df, "url", "left").join(invalid_df, "url", "left")
    return joined_df.select(
        "url",
        reason.alias("reason"),
        F.zeroifnull("n_tries").alias("n_tries"),
        "last_tried",
    ).filter("reason is not null")


def summarize_header_usage(headers_df: DataFrame) -> DataFrame:
    """Count workbooks per column position and header, with first and last seen timestamps."""
    cells_df = headers_df.select(
        "url", "fetched_at", F.posexplode("cells").alias("col_pos", "cell")
    )
    return cells_df.groupBy("col_pos", cell_text(F.col("cell")).alias("header")).agg(
        F.count("*").alias("n_workbooks"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("url").alias("example_url"),
    )
