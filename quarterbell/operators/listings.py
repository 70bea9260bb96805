"""Snapshots and change history of listed issuers.

Each code has one listing per snapshot date, so the number of dates bounds any per-code window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.functions.dates import parse_date
from quarterbell.functions.text import (
    empty_if_null,
    name_key,
    is_non_empty,
    null_if_empty,
)
from quarterbell.operators.asof import join_as_of_date
from quarterbell.operators.dedup import keep_latest_fetch
from quarterbell.operators.graphs import find_connected_components
from quarterbell.operators.skew import salted_join, with_group_min
from quarterbell.runtime import checkpoint
from quarterbell.sources.schemas import LISTING_FIELDS

_VERSIONED_COLUMNS = ["company_name", "sector33_code", "scale_category", "market_code"]


def get_latest_listings(archive: DataFrame) -> DataFrame:
    """Return the most recently fetched listing for each valid snapshot date and code."""
    parsed = archive.withColumn("snapshot_date", parse_date("snapshot_date"))
    valid_listings = parsed.filter(
        is_non_empty("code") & F.col("snapshot_date").isNotNull()
    )
    return keep_latest_fetch(valid_listings, ["snapshot_date", "code"]).select(
        *LISTING_FIELDS
    )


def get_snapshot_dates(archive: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates present in ``get_latest_listings``."""
    dates = archive.filter(is_non_empty("code")).select(parse_date("snapshot_date"))
    return dates.toDF("snapshot_date").distinct().dropna()


def with_snapshot_date(
    df: DataFrame, date_col: str, snapshot_dates: DataFrame
) -> DataFrame:
    """Add the date of the latest snapshot on or before ``date_col``.

    The snapshot is chosen across all codes, so a delisted issuer does not match an older snapshot.
    """
    return join_as_of_date(df, date_col, snapshot_dates, "snapshot_date")


def with_listing(df: DataFrame, date_col: str, archive: DataFrame) -> DataFrame:
    """Add each row's listing as of ``date_col``, plus a ``listed`` flag.

    As long as ``df`` has one row per code and date, the join has no hot keys.
    """
    listings = get_latest_listings(archive).withColumn("listed", F.lit(True))
    listings = listings.drop(*(set(df.columns) - {"code"}))
    with_snapshot = with_snapshot_date(df, date_col, get_snapshot_dates(archive))
    return with_snapshot.join(listings, ["snapshot_date", "code"], "left").fillna(
        {"listed": False}
    )


def listing_versions(archive: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged listings into SCD Type 2 versions with validity ranges."""
    listings = _with_adjacent_snapshots(archive)
    code_window = Window.partitionBy("code").orderBy("snapshot_date")
    is_unchanged = F.coalesce(
        F.col("before") == F.struct(*_VERSIONED_COLUMNS), F.lit(False)
    )
    versioned = listings.withColumn(
        "version", F.count_if(~is_unchanged).over(code_window)
    )
    versions = versioned.groupBy("code", "version", *_VERSIONED_COLUMNS).agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_snapshot", "snapshot_date").alias("valid_to"),
        F.count("*").cast("int").alias("n_snapshots"),
    )
    return versions.select(
        "code", "valid_from", "valid_to", *_VERSIONED_COLUMNS, "n_snapshots"
    )


def diff_snapshots(archive: DataFrame) -> DataFrame:
    """Detect listings, delistings, renames and market transfers between consecutive snapshots."""
    prev_values = F.col("before")
    name = F.col("company_name")
    null_string = F.lit(None).cast("string")

    def build_change(
        change_type: str,
        condition: Column,
        old: Column,
        new: Column,
        date_col="snapshot_date",
    ):
        fields = {"snapshot_date": F.col(date_col), "change": F.lit(change_type)}
        fields |= {"old_value": old, "new_value": new}
        return F.when(
            condition, F.struct(*(value.alias(key) for key, value in fields.items()))
        )

    def build_field_change(change_type: str, field: str) -> Column:
        is_changed = null_if_empty(prev_values[field]) != null_if_empty(field)
        return build_change(change_type, is_changed, prev_values[field], F.col(field))

    is_newly_listed = F.isnotnull("previous_snapshot") & prev_values.isNull()
    is_delisted = F.isnotnull("next_snapshot") & ~F.col("stays")
    changes = F.array(
        build_change("listed", is_newly_listed, null_string, name),
        build_change(
            "delisted", is_delisted, name, null_string, date_col="next_snapshot"
        ),
        build_field_change("renamed", "company_name"),
        build_field_change("moved", "market_code"),
    )
    return (
        _with_adjacent_snapshots(archive)
        .select("code", F.inline(changes))
        .filter("change is not null")
    )


def group_issuers_by_shared_name(names: DataFrame) -> DataFrame:
    """Group codes that are connected, directly or transitively, by a shared ``company_name``.

    Each code is linked only to the minimum code for each of its names, avoiding all-pairs edges.
    """
    code_names = (
        names.filter(is_non_empty("code")).select("code", "company_name").distinct()
    )
    normalized = checkpoint(
        code_names.select("code", name_key("company_name").alias("name"))
    )
    edges = with_group_min(
        normalized.filter(is_non_empty("name")), "name", "code", "dst"
    )
    roots = find_connected_components(
        edges.select(F.col("code").alias("src"), "dst")
    ).toDF("code", "root")
    codes = normalized.select("code").distinct().join(roots, "code", "left")
    issuers = checkpoint(
        codes.select("code", F.coalesce("root", "code").alias("issuer_code"))
    )
    group_sizes = issuers.groupBy("issuer_code").agg(
        F.count("*").cast("int").alias("n_codes")
    )
    return salted_join(issuers, group_sizes, ["issuer_code"], "code").select(
        *issuers.columns, "n_codes"
    )


def compute_peak_days(listed_announcements: DataFrame) -> DataFrame:
    """Count daily announcements per market and overall, with each day's quarterly share and rank."""
    daily_counts = (
        listed_announcements.withColumn("market_code", empty_if_null("market_code"))
        .groupingSets(
            [("event_date", "market_code"), ("event_date",)],
            "event_date",
            "market_code",
        )
        .agg(F.count("*").alias("n_announcements"))
    )
    count = F.col("n_announcements")
    quarter_window = Window.partitionBy("market_code", F.trunc("event_date", "quarter"))
    return daily_counts.select(
        F.when(F.isnull("market_code"), "all").otherwise("market").alias("scope"),
        empty_if_null("market_code").alias("market_code"),
        "event_date",
        count,
        (count / F.sum(count).over(quarter_window)).alias("quarter_share"),
        F.rank().over(quarter_window.orderBy(count.desc())).alias("day_rank"),
    )


def _with_adjacent_snapshots(archive: DataFrame) -> DataFrame:
    """Return listings with ``before`` (previous snapshot's values) and ``stays`` (not delisted next)."""
    date_window = Window.orderBy("snapshot_date")
    snapshots = get_snapshot_dates(archive).withColumns(
        {
            "previous_snapshot": F.lag("snapshot_date").over(date_window),
            "next_snapshot": F.lead("snapshot_date").over(date_window),
        }
    )
    code_window = Window.partitionBy("code").orderBy("snapshot_date")
    was_listed = F.lag("snapshot_date").over(code_window) == F.col("previous_snapshot")
    return (
        get_latest_listings(archive)
        .join(F.broadcast(snapshots), "snapshot_date")
        .withColumns(
            {
                "before": F.when(
                    was_listed, F.lag(F.struct(*_VERSIONED_COLUMNS)).over(code_window)
                ),
                "stays": F.lead("snapshot_date")
                .over(code_window)
                .eqNullSafe(F.col("next_snapshot")),
            }
        )
    )
