"""Jobs that process snapshots of listed issuers."""

from pyspark.sql import DataFrame, SparkSession

from quarterbell.operators import listings
from quarterbell.runtime import resolve_output_dir
from quarterbell.sinks.tables import Table
from quarterbell.sources.inputs import read_input


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from the snapshots and write it to ``listing_versions``."""
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/listing_versions")
    table.overwrite(
        listings.listing_versions(read_input(spark, data_dir, "listed_info"))
    )
    return table.read()


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings, delistings, renames and market transfers between consecutive snapshots."""
    return listings.diff_snapshots(read_input(spark, data_dir, "listed_info"))


def issuer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that belong to the same company across renames and relistings."""
    listed_names, announcement_names = (
        read_input(spark, data_dir, table_name).select("code", "company_name")
        for table_name in ("listed_info", "api_announcements")
    )
    return listings.group_issuers_by_shared_name(listed_names.union(announcement_names))
