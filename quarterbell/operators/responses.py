"""Audit API responses for pagination completeness, field usage and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.numbers import parse_number
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.graphs import find_chain_nodes
from quarterbell.operators.skew import salted_join
from quarterbell.runtime import checkpoint
from quarterbell.sources.schemas import Endpoint
from quarterbell.sources.service_pages import (
    deduplicate_pages,
    inspect_pages,
    select_record_fields,
    explode_raw_records,
    filter_valid_pages,
)

MAX_SHORT_PULL_PAGES = 256


def keep_extra_fields(pages: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Keep only the record fields of inspected ``pages`` that are not in the endpoint's schema."""
    declared_fields = (
        F.when(
            F.col("endpoint") == endpoint.name,
            F.lit(list(endpoint.json_names.values())),
        )
        for endpoint in endpoints
    )
    declared_fields = F.coalesce(*declared_fields)
    return select_record_fields(
        pages, lambda name: ~F.array_contains(declared_fields, name)
    )


def extra_fields(pages: DataFrame) -> DataFrame:
    """Explode the output of ``keep_extra_fields`` to one row per record and field."""
    page_cols = ["response_id", "endpoint"]
    records = deduplicate_pages(pages).select(
        *page_cols, F.posexplode("records").alias("pos", "fields")
    )
    json_type, value = F.col("type"), F.col("value")
    return records.select(*page_cols, "pos", F.inline("fields")).select(
        "response_id",
        F.col("pos").cast("bigint").alias("row_pos"),
        F.col("name").alias("field_name"),
        "endpoint",
        json_type.alias("json_type"),
        F.when(json_type.isin("string", "boolean"), value).alias("text_value"),
        F.when(json_type == "number", parse_number(value)).alias("number_value"),
        F.when(json_type.isin("array", "object"), value).alias("json_value"),
    )


def summarize_field_usage(responses: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen times per endpoint, field and JSON type."""
    fields = _explode_record_fields(filter_valid_pages(inspect_pages(responses)))
    # Count each record once, at its first field, so that the pages are parsed only once.
    usage = checkpoint(
        fields.groupBy("endpoint", "field_name", "json_type").agg(
            F.count("*").alias("n_records"),
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_opened"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    totals = usage.groupBy("endpoint").agg(F.sum("n_opened").alias("total"))
    return (
        usage.filter("field_name is not null")
        .join(totals, "endpoint")
        .select(
            "endpoint",
            "field_name",
            "json_type",
            "n_records",
            (F.col("n_records") / F.col("total")).alias("share"),
            "first_seen",
            "last_seen",
        )
    )


def classify_pulls(
    responses: DataFrame, max_short_pull_pages: int = MAX_SHORT_PULL_PAGES
) -> DataFrame:
    """Classify each pull by its pagination cursors: complete, interrupted, loop or not started.

    Pulls with at most ``max_short_pull_pages`` pages are collected into one row and traversed
    there. Longer pulls stay distributed and are traversed with joins.
    """
    pages = _build_page_edges(responses)
    is_short = F.col("n_landed") <= max_short_pull_pages
    chain_nodes = _traverse_short_pulls(pages.filter(is_short))
    long_pulls = pages.filter(~is_short)
    if not long_pulls.isEmpty():
        edges = long_pulls.filter("successor is not null")
        chain_nodes = chain_nodes.union(
            find_chain_nodes(edges, long_pulls.filter("sent_key is null"))
        )

    is_on_chain = F.isnotnull("on_chain")
    is_chain_end = is_on_chain & F.isnull("successor")
    flagged_pages = pages.join(
        chain_nodes.withColumn("on_chain", F.lit(True)), "node", "left"
    )
    pull_stats = flagged_pages.groupBy("pull_id").agg(
        F.count_if(is_on_chain).alias("n_pages"),
        F.sum(F.when(is_on_chain, F.col("records"))).alias("n_records"),
        F.count_if(~is_on_chain).alias("n_orphans"),
        F.max(is_chain_end).alias("has_end"),
        F.max(F.when(is_chain_end, F.col("next_key"))).alias("resume_key"),
    )
    state = (
        F.when(F.col("n_pages") == 0, "not_started")
        .when(~F.col("has_end"), "loop")
        .when(F.isnull("resume_key"), "complete")
        .otherwise("interrupted")
    )
    all_pulls = responses.select("pull_id").dropna().distinct()
    all_pulls = all_pulls.join(pull_stats, "pull_id", "left").fillna(0)
    return all_pulls.select(
        "pull_id",
        state.alias("pull_state"),
        F.col("n_pages").cast("int"),
        "n_records",
        F.col("n_orphans").cast("int"),
        "resume_key",
    )


def _build_page_edges(responses: DataFrame) -> DataFrame:
    """Return each page as a ``node`` with its ``successor`` and pull page count, ``n_landed``."""
    pages_with_counts = inspect_pages(responses).withColumn(
        "records", F.size("records")
    )
    columns = ["pull_id", "response_id as node", "sent_key", "next_key", "records"]
    deduplicated = keep_first(
        filter_valid_pages(pages_with_counts), ["pull_id", "sent_key"], ["response_id"]
    )
    pages = checkpoint(deduplicated.selectExpr(*columns))
    successors = pages.selectExpr(
        "pull_id", "sent_key as next_key", "node as successor"
    )
    pull_sizes = pages.groupBy("pull_id").agg(F.count("*").alias("n_landed"))
    pages_with_sizes = salted_join(pages, pull_sizes, ["pull_id"], "node")
    return checkpoint(
        pages_with_sizes.join(successors, ["pull_id", "next_key"], "left")
    )


def _traverse_short_pulls(pages: DataFrame) -> DataFrame:
    pulls = pages.groupBy("pull_id").agg(
        F.max(F.when(F.isnull("sent_key"), F.col("node"))).alias("start"),
        F.map_from_entries(F.collect_list(F.struct("node", "successor"))).alias(
            "successors"
        ),
    )
    # One step per page is enough to reach the end of any chain or complete its cycle.
    visited_nodes = F.aggregate(
        F.map_keys("successors"),
        F.array("start"),
        lambda path, _: F.array_append(
            path, F.col("successors")[F.element_at(path, -1)]
        ),
    )
    return pulls.select(
        F.explode(F.array_distinct(F.array_compact(visited_nodes))).alias("node")
    )


def _explode_record_fields(pages: DataFrame) -> DataFrame:
    """Return one row per record field, indexed by ``pos``. An empty record gets one null field."""
    fields = explode_raw_records(pages).select(
        "*", F.posexplode_outer("fields").alias("pos", "field")
    )
    field_exprs = ["field.name as field_name", "field.type as json_type", "field.value"]
    return fields.selectExpr("*", *field_exprs)
