"""Streaming jobs over client API requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbell.operators.requests import count_hourly_failures
from quarterbell.operators.upserts import replace_keys
from quarterbell.sinks.tables import partition_by_period
from quarterbell.streaming.runner import DEFAULT_BATCH_BYTES, DEFAULT_BATCHES, StreamJob


def stream_request_error_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert API failure counts into ``hourly_counts`` to catch errors before a calendar is empty.

    There is no watermark, so late requests are still counted. State is one row per endpoint and
    hour.
    """
    job = StreamJob(
        spark,
        "request_error_rates",
        data_dir,
        output_dir,
        batches,
        batch_bytes,
        poll_seconds,
    )
    table = job.table("hourly_counts", partition_by_period("window_start", "year"))

    def upsert_batch(updates_df: DataFrame, batch_id: int | None) -> None:
        table.merge(
            updates_df, partial(replace_keys, keys=["endpoint", "window_start"])
        )

    job.run(count_hourly_failures(job.source("api_requests")), upsert_batch, "update")
    return table.read()
