"""Streaming jobs over daily quotes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbell.operators import quotes
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.records import get_quote_rejects
from quarterbell.operators.upserts import replace_keys
from quarterbell.runtime import cached, run_concurrently
from quarterbell.sinks.tables import partition_by_period
from quarterbell.sources.schemas import PRICE_FIELDS, QUOTES
from quarterbell.sources.service_pages import (
    explode_records,
    parse_pages,
    filter_valid_pages,
)
from quarterbell.streaming.runner import DEFAULT_BATCH_BYTES, DEFAULT_BATCHES, StreamJob


def stream_quote_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Parse incoming quote pages into the typed ``bars`` table, one row per pull, code and day.

    Redelivered records are deduplicated by keeping the earliest response, even if it arrives last.
    Failed pages and invalid records are written to the ``quarantine`` table.
    """
    job = StreamJob(
        spark, "quote_ingest", data_dir, output_dir, batches, batch_bytes, poll_seconds
    )
    table = job.table("bars", partition_by_period("quote_date"))
    quarantine = job.table("quarantine")
    key_cols = ["pull_id", *quotes.BAR_KEY]
    dedup = partial(keep_first, keys=key_cols, order=["response_id", "row_pos"])

    def write_batch(pages_df: DataFrame, batch_id: int | None) -> None:
        with cached(pages_df):
            records_df = explode_records(filter_valid_pages(pages_df), QUOTES)
            bars_df = quotes.cast_numbers(quotes.filter_valid_key_quotes(records_df))
            rejects_df = get_quote_rejects(pages_df, quotes.invalid_key_reason())
            run_concurrently(
                pages_df.sparkSession,
                lambda: table.merge(
                    bars_df, lambda old, new: dedup(old.unionByName(new)), batch_id
                ),
                lambda: quarantine.append(rejects_df, batch_id),
            )

    job.run(parse_pages(job.source("api_responses"), QUOTES), write_batch)
    return table.read().select(*key_cols, *PRICE_FIELDS, "volume")


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each code's latest close into ``board`` as bars, corrections and duplicates arrive."""
    job = StreamJob(
        spark, "latest_quotes", data_dir, output_dir, batches, batch_bytes, poll_seconds
    )
    table = job.table("board")

    def upsert_batch(updates_df: DataFrame, batch_id: int | None) -> None:
        table.merge(updates_df, partial(replace_keys, keys=["code"]))

    job.run(
        quotes.get_latest_closes(job.source("daily_quotes")), upsert_batch, "update"
    )
    return table.read()
