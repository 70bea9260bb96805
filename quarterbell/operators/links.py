"""Extract and analyze links from the exchange's web pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.conventions import INDEX_PAGE_PATH, HTTP_OK, SITE_URL
from quarterbell.functions.links import (
    to_absolute_url,
    extract_href_attributes,
    extract_href_value,
    is_workbook_link,
)
from quarterbell.operators.graphs import compute_shortest_depths
from quarterbell.operators.rejects import build_download_rejects
from quarterbell.sources.inputs import download_failure_reason


def page_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor with an ``href`` in the successfully fetched pages."""
    anchors = pages.filter(F.col("status") == HTTP_OK).select(
        "page_id",
        F.col("url").alias("page_url"),
        "fetched_at",
        F.posexplode(extract_href_attributes("html")).alias("link_pos", "href"),
    )
    return anchors.withColumn("href", extract_href_value("href"))


def get_page_rejects(pages: DataFrame) -> DataFrame:
    """Return reject records for failed or empty page downloads. Malformed HTML is not rejected."""
    with_reason = pages.withColumn("reason", download_failure_reason("html"))
    return build_download_rejects(with_reason, "schedule_pages")


def extract_workbook_links(pages: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Return the ``page_links`` rows that point to a workbook, adding its absolute ``url``."""
    # Filter via explode: predicate pushdown would make a plain filter decode each link again.
    url_array = F.when(
        is_workbook_link("href"), F.array(to_absolute_url("href", site_url))
    )
    return page_links(pages).withColumn("url", F.explode(url_array))


def aggregate_workbook_urls(links: DataFrame) -> DataFrame:
    """Aggregate link counts, page counts, and first and last seen times per workbook URL."""
    return links.groupBy("url").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("page_id").alias("n_pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def add_sightings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two ``aggregate_workbook_urls`` results computed from disjoint sets of pages."""
    return (
        later.unionByName(earlier)
        .groupBy("url")
        .agg(
            F.sum("n_links").alias("n_links"),
            F.sum("n_pages").alias("n_pages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_link_depths(
    pages: DataFrame,
    workbooks: DataFrame,
    site_url: str = SITE_URL,
    entry_page: str = INDEX_PAGE_PATH,
) -> DataFrame:
    """Compute each fetched URL's click depth from the entry page, or null if it is unreachable."""
    fetched_urls = pages.selectExpr("url as node", "false as is_workbook").union(
        workbooks.selectExpr("url as node", "true as is_workbook")
    )
    nodes = fetched_urls.groupBy("node").agg(F.max("is_workbook").alias("is_workbook"))
    # A target that was never fetched has no outgoing links, so it cannot shorten any path.
    edges = (
        page_links(pages)
        .select("page_url", to_absolute_url("href", site_url))
        .toDF("src", "dst")
    )
    roots = nodes.filter(F.col("node") == site_url + entry_page)
    depths = nodes.join(
        compute_shortest_depths(edges.distinct(), roots), "node", "left"
    )
    return depths.select(F.col("node").alias("url"), "depth", "is_workbook")
