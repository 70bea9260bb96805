"""Upsert newly fetched rows into stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.operators.dedup import keep_first, keep_latest_fetch


def replace_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by ``keys``, always preferring the incoming row over the stored row."""
    return keep_first(
        _union_stored_and_incoming(stored, incoming), keys, ["_stored"]
    ).drop("_stored")


def apply_newer(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by ``keys``, replacing an entire stored row only with one fetched strictly later."""
    return keep_latest_fetch(
        _union_stored_and_incoming(stored, incoming), keys, ["_stored"]
    ).drop("_stored")


def with_merge_action(
    after_df: DataFrame, before_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column showing if ``apply_newer`` inserted, updated or kept each row."""
    previous_fetched_at = F.col("_earlier_fetch")
    action = F.when(previous_fetched_at.isNull(), "inserted").when(
        previous_fetched_at < F.col("fetched_at"), "updated"
    )
    previous_fetches_df = before_df.select(
        *keys, F.col("fetched_at").alias("_earlier_fetch")
    )
    return after_df.join(previous_fetches_df, list(keys), "left").select(
        *after_df.columns, action.otherwise("kept").alias("action")
    )


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    tagged_incoming = incoming.select(*stored.columns, F.lit(False))
    return stored.withColumn("_stored", F.lit(True)).union(tagged_incoming)
