"""Reconcile earnings dates from the data service and the exchange's workbooks.

Both sources are first normalized to a common *candidate* schema. Row order is stored explicitly in
``source_file`` and ``row_pos``, so results do not depend on partitioning or arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.conventions import DATE_COL_INDEX, SOURCE_API, SOURCE_EXCEL
from quarterbell.functions.cells import cell_at
from quarterbell.functions.dates import effective_date_text, parse_date
from quarterbell.functions.text import empty_if_null, full_code, name_key, null_if_empty
from quarterbell.operators.workbooks import map_cells, parse_sheet_rows, skip_reason

DEFAULT_SOURCE_PRIORITY = (SOURCE_API, SOURCE_EXCEL)

_KEY_COLUMNS = ["code", "event_date"]
_DETAIL_COLUMNS = ["company_name", "fiscal_quarter", "fiscal_year", "fiscal_year_end"]
_POSITION_COLUMNS = ["source", "source_file", "row_pos"]
_CANDIDATE_COLUMNS = [*_KEY_COLUMNS, *_DETAIL_COLUMNS, *_POSITION_COLUMNS, "fetched_at"]


def read_service_rows(records: DataFrame) -> DataFrame:
    """Map archived or newly parsed service records to the candidate schema, keeping undated rows.

    Adds ``date_text`` and, for rows without a valid date, a ``reason``: ``no_date`` or ``bad_date``.
    """
    if "record_id" in records.columns:
        position_cols = {"source_file": F.lit(""), "row_pos": F.col("record_id")}
    else:
        position_cols = {"source_file": _to_sortable_string("response_id")}
    date_text = effective_date_text("scheduled_date", "announcement_date")
    text_cols = ["code", "company_name", "fiscal_quarter", "fiscal_year"]
    normalized = records.withColumn("date_text", date_text).withColumns(
        {
            **position_cols,
            **{name: empty_if_null(name) for name in text_cols},
            "event_date": parse_date("date_text"),
            "fiscal_year_end": F.lit(None).cast("string"),
            "source": F.lit(SOURCE_API),
        }
    )
    reason = F.when(F.isnull("date_text"), "no_date").when(
        F.isnull("event_date"), "bad_date"
    )
    return normalized.withColumn("reason", reason)


def get_service_candidates(service_records: DataFrame) -> DataFrame:
    return (
        read_service_rows(service_records)
        .filter("event_date is not null")
        .select(*_CANDIDATE_COLUMNS)
    )


def union_candidates(service_records: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Union the rows with a valid date from both sources. Either source may be empty."""
    return get_service_candidates(service_records).union(
        parse_sheet_rows(sheet_rows).select(*_CANDIDATE_COLUMNS)
    )


def precedence(priority: Sequence[str] = DEFAULT_SOURCE_PRIORITY) -> Column:
    """Return the sort key for deduplicating candidates: source priority, then row position."""
    if sorted(priority) != sorted(DEFAULT_SOURCE_PRIORITY):
        raise ValueError(
            f"priority must list {SOURCE_API!r} and {SOURCE_EXCEL!r}, not {priority!r}"
        )
    source_rank = F.array_position(F.lit(list(priority)), F.col("source"))
    return F.struct(source_rank.alias("source_rank"), "source_file", "row_pos")


def merge_candidates(
    candidates: DataFrame, priority: Sequence[str] = DEFAULT_SOURCE_PRIORITY
) -> DataFrame:
    """Keep the top-priority row per exact code and date, with the earliest fetch as ``first_seen``."""
    return _deduplicate_by_priority(candidates, priority)


def merge_full_codes(
    candidates: DataFrame, priority: Sequence[str] = DEFAULT_SOURCE_PRIORITY
) -> DataFrame:
    """Deduplicate like ``merge_candidates``, treating a code's short and full forms as one issuer."""
    normalized = candidates.withColumns(
        {"code": full_code("code"), "is_short": F.length("code") == 4}
    )
    n_spellings = F.when(F.min("is_short") == F.max("is_short"), 1).otherwise(2)
    return _deduplicate_by_priority(
        normalized, priority, n_spellings.alias("n_spellings")
    )


def issuer_announcements(candidates: DataFrame) -> DataFrame:
    """Return one announcement per issuer and date, excluding rows with an empty code."""
    return merge_full_codes(candidates).filter(F.col("code") != "")


def tag_reject_reasons(service_records: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Union all rows from both sources, adding a reject ``reason`` that is null for valid rows."""
    validation_cols = {
        "reason": skip_reason(),
        "date_text": cell_at(DATE_COL_INDEX)["text"],
    }
    columns = [*_CANDIDATE_COLUMNS, "reason", "date_text"]
    workbook_rows = map_cells(sheet_rows.withColumns(validation_cols))
    return (
        read_service_rows(service_records)
        .select(*columns)
        .union(workbook_rows.select(*columns))
    )


def filter_reportable_rejects(tagged_rows: DataFrame) -> DataFrame:
    """Return the rejected rows to report. Service rows with no date are pending, so are excluded."""
    return tagged_rows.filter(F.col("reason") != "no_date").select(
        *_POSITION_COLUMNS, "reason", "date_text"
    )


def compare_sources(candidates: DataFrame) -> DataFrame:
    """Report which sources contain each issuer and date, and whether names and quarters match."""

    def first_from_source(source: str) -> Column:
        position = F.when(F.col("source") == source, F.struct("source_file", "row_pos"))
        compared_fields = F.struct(
            null_if_empty("company_name").alias("name"),
            null_if_empty("fiscal_quarter").alias("quarter"),
        )
        return F.min_by(compared_fields, position)

    issuers = candidates.filter(F.col("code") != "").withColumn(
        "code", full_code("code")
    )
    pivoted = issuers.groupBy(*_KEY_COLUMNS).agg(
        first_from_source(SOURCE_API).alias("service"),
        first_from_source(SOURCE_EXCEL).alias("workbook"),
    )
    service = F.col("service")
    workbook = F.col("workbook")
    found_in = F.when(workbook.isNull(), "service").when(service.isNull(), "workbook")
    names_differ = service["name"] != workbook["name"]
    # Only normalize names that are not already an exact match.
    name_keys_match = name_key(F.when(names_differ, service["name"])) == name_key(
        F.when(names_differ, workbook["name"])
    )
    return pivoted.select(
        *_KEY_COLUMNS,
        found_in.otherwise("both").alias("found_in"),
        F.when(~names_differ, "exact")
        .when(name_keys_match, "normalized")
        .when(names_differ, "different")
        .alias("name_match"),
        (service["quarter"] == workbook["quarter"]).alias("same_quarter"),
    )


def _deduplicate_by_priority(
    candidates: DataFrame, priority: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    top_candidate = F.min_by(
        F.struct(*_DETAIL_COLUMNS, *_POSITION_COLUMNS), precedence(priority)
    )
    aggregated = candidates.groupBy(*_KEY_COLUMNS).agg(
        top_candidate.alias("winner"),
        F.min("fetched_at").alias("first_seen"),
        *extra_aggs,
    )
    return aggregated.select("*", "winner.*").drop("winner")


def _to_sortable_string(col_name: str) -> Column:
    """Encode a signed 64-bit integer column as a hex string with the same sort order."""
    return F.lpad(F.hex(F.col(col_name).bitwiseXOR(-(2**63))), 16, "0")
