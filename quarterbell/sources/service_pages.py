"""Parse the data service's paginated JSON responses.

A valid page is ``{"<endpoint>": [records], "pagination_key": "..."}``: exactly one JSON object,
with an array of objects under the endpoint's name. Parsing never fails a job: an invalid page gets
a failure ``reason`` instead of ``records``.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from quarterbell.conventions import HTTP_OK, SOURCE_API
from quarterbell.functions import json
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.skew import broadcast_if_small
from quarterbell.runtime import with_column_computed_once
from quarterbell.sources.inputs import download_failure_reason
from quarterbell.sources.schemas import Endpoint

_CURSOR_FIELD = "pagination_key"
_PAGE_KEY_COLUMNS = ["endpoint", "pull_id", "sent_key"]


def read_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Run ``parse_pages`` on a full response table, with redeliveries flagged for deduplication."""
    return parse_pages(
        flag_redelivered_pages(filter_by_endpoints(responses, [endpoint])), endpoint
    )


def filter_by_endpoints(
    responses: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Keep responses from the given ``endpoints``, plus files with a null endpoint."""
    names = [endpoint.name for endpoint in endpoints]
    return responses.filter(F.col("endpoint").isin(names) | F.isnull("endpoint"))


def flag_redelivered_pages(responses: DataFrame) -> DataFrame:
    """Add ``relanded``: whether a retry delivered the same page again. Does not read ``body``."""
    delivery_counts = (
        responses.filter(F.col("status") == HTTP_OK).groupBy(*_PAGE_KEY_COLUMNS).count()
    )
    duplicate_keys = delivery_counts.filter("count > 1").toDF(
        *(f"_{name}" for name in _PAGE_KEY_COLUMNS), "_count"
    )
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in _PAGE_KEY_COLUMNS)
    )
    joined = responses.join(broadcast_if_small(duplicate_keys), join_condition, "left")
    return joined.select(*responses.columns, F.isnotnull("_count").alias("relanded"))


def parse_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse one endpoint's responses with its declared schema.

    Adds ``records`` and ``reason``. Only invalid pages keep their ``body``.
    """
    body = F.col("body")
    array_name = endpoint.array_name
    # Pages that fully match the schema parse in one pass; others fall back to inspect_pages' logic.
    strict_records = json.parse_json_strict(
        body, f"struct<`{array_name}`: array<{endpoint.record_type}>>"
    )[array_name]
    members = _parse_body_members()
    fallback_records = json.parse_object_array(
        json.member(members, array_name), endpoint.record_type
    )
    endpoint_responses = filter_by_endpoints(responses, [endpoint])
    pages = _with_failure_reason(
        with_column_computed_once(
            endpoint_responses, "records", F.coalesce(strict_records, fallback_records)
        ),
        members,
    )
    return pages.withColumn("body", F.when(F.col("reason").isNotNull(), body))


def inspect_pages(
    responses: DataFrame, endpoints: Sequence[Endpoint] = ()
) -> DataFrame:
    """Parse responses of any endpoint, known or not. Adds ``next_key`` and ``reason``.

    ``records`` holds empty structs, which is enough for counting; use ``explode_raw_records`` for
    their content. The array name defaults to the endpoint name unless ``endpoints`` overrides it.
    """
    array_name_overrides = (
        F.when(F.col("endpoint") == endpoint.name, endpoint.array_name)
        for endpoint in endpoints
    )
    members = F.col("members")
    pages = with_column_computed_once(responses, "members", _parse_body_members())
    pages = pages.withColumn(
        "array", json.member(members, F.coalesce(*array_name_overrides, "endpoint"))
    )
    pages = with_column_computed_once(
        pages, "records", json.parse_object_array(F.col("array"), "struct<>")
    )
    pages = _with_failure_reason(pages, members)
    return pages.withColumn(
        "next_key", json.member(members, _CURSOR_FIELD)["value"]
    ).drop("members")


def select_record_fields(
    pages: DataFrame, name_predicate: Callable[[Column], Column]
) -> DataFrame:
    """Project inspected pages' ``records`` to the (name, type, value) of each matching field.

    As in ``parse_pages``, only invalid pages keep their ``body``.
    """

    def extract_fields(record_json: Column) -> Column:
        fields = json.members(record_json["value"], record_json["spaced"])
        selected_fields = F.filter(fields, lambda field: name_predicate(field["name"]))
        return F.transform(selected_fields, lambda field: field.dropFields("spaced"))

    is_valid = F.isnull("reason")
    pages = pages.withColumn(
        "records",
        F.when(is_valid, F.transform(_record_json_variants(), extract_fields)),
    )
    return pages.withColumn("body", F.when(~is_valid, F.col("body"))).drop("array")


def rename_record_fields(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Rename ``records`` fields to column names. Unlike JSON keys, these never differ only by case."""
    fields = zip(endpoint.json_names, pages.schema["records"].dataType.elementType)
    record_schema = StructType(
        [StructField(name, field.dataType) for name, field in fields]
    )
    return pages.withColumn("records", F.col("records").cast(ArrayType(record_schema)))


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("reason").isNull())


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return deduplicated valid pages. Only those flagged by ``flag_redelivered_pages`` shuffle."""
    valid_pages = filter_valid_pages(pages)
    is_redelivered = F.col("relanded")
    return valid_pages.filter(~is_redelivered).union(
        keep_first(
            valid_pages.filter(is_redelivered), _PAGE_KEY_COLUMNS, ["response_id"]
        )
    )


def explode_records(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per record, with our column names; ``row_pos`` is its index in the page."""
    page_columns = ["response_id", "pull_id", "fetched_at"]
    records = pages.select(
        *page_columns, F.posexplode("records").alias("row_pos", "record")
    )
    return (
        records.select(*page_columns, F.col("row_pos").cast("bigint"), "record.*")
        .toDF(*page_columns, "row_pos", *endpoint.json_names)
        .withColumn("source", F.lit(SOURCE_API))
    )


def explode_raw_records(pages: DataFrame) -> DataFrame:
    """Explode inspected pages to one row per record: position, raw JSON ``record``, ``fields``."""
    page_columns = ["endpoint", "pull_id", "response_id", "fetched_at"]
    records = pages.select(
        *page_columns, F.posexplode(_record_json_variants()).alias("row_pos", "texts")
    )
    raw_json = F.col("texts.value")
    spaced_json = F.col("texts.spaced")
    fields = json.members(raw_json, spaced_json).alias("fields")
    return records.select(
        *page_columns, F.col("row_pos").cast("bigint"), raw_json.alias("record"), fields
    )


def extract_error_message(body_column: str = "body") -> Column:
    """Extract the ``message`` field from an error response."""
    return json.parse_json_strict(F.col(body_column), "struct<message: string>")[
        "message"
    ]


@cache
def _parse_body_members() -> Column:
    """Parse ``body`` into its top-level JSON members.

    Cached because building the expression takes hundreds of JVM calls, and streaming jobs need it
    in every micro-batch.
    """
    return json.members(F.col("body"))


def _record_json_variants() -> Column:
    """Return the ``value`` and ``spaced`` JSON text of each record in an inspected page."""
    json_arrays = (
        F.from_json(f"array.{variant}", "array<string>").alias(variant)
        for variant in ("value", "spaced")
    )
    return F.arrays_zip(*json_arrays)


def _with_failure_reason(pages: DataFrame, members: Column) -> DataFrame:
    all_objects = F.forall("records", F.isnotnull)
    reason = (
        download_failure_reason("body")
        .when(all_objects, None)
        .when(members.isNull(), "malformed")
    )
    return with_column_computed_once(pages, "reason", reason.otherwise("no_records"))
