"""Streaming jobs over the exchange's web pages and workbooks."""

from pyspark.sql import DataFrame, SparkSession

from quarterbell.conventions import HEADER_ROW, SITE_URL
from quarterbell.operators import links, workbooks
from quarterbell.operators.rejects import build_download_rejects
from quarterbell.runtime import cached, run_concurrently, repartition_small_scan
from quarterbell.sinks.tables import partition_by_hash
from quarterbell.sources.workbooks import decode_workbooks
from quarterbell.streaming.runner import DEFAULT_BATCH_BYTES, DEFAULT_BATCHES, StreamJob


def stream_new_workbook_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site_url: str = SITE_URL,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each workbook URL found in fetched pages to ``download_queue`` exactly once.

    Returns ``sightings``: when each URL was first and last seen, and how many pages linked to it.
    """
    job = StreamJob(
        spark,
        "new_workbook_links",
        data_dir,
        output_dir,
        batches,
        batch_bytes,
        poll_seconds,
    )
    sightings = job.table("sightings", partition_by_hash(spark, "url"))
    queue = job.table("download_queue")

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        with cached(links.aggregate_workbook_urls(batch)) as url_stats:
            # Write the queue first: once a URL is in `sightings`, it is no longer detected as new.
            new_urls = url_stats.join(
                sightings.read_touched(url_stats), "url", "left_anti"
            )
            queue.append(new_urls.select("url"), batch_id)
            sightings.merge(url_stats, links.add_sightings, batch_id)

    job.run(
        links.extract_workbook_links(job.source("schedule_pages"), site_url),
        process_batch,
    )
    return sightings.read().select("url", "first_seen", "last_seen", "n_pages")


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site_url: str = SITE_URL,
    header_row: int = HEADER_ROW,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Decode incoming workbooks into ``rows``; a newer download replaces the rows for its URL.

    Unreadable downloads are written to ``quarantine`` and leave existing rows unchanged.
    """
    job = StreamJob(
        spark,
        "workbook_ingest",
        data_dir,
        output_dir,
        batches,
        batch_bytes,
        poll_seconds,
    )
    table = job.table("rows", partition_by_hash(spark, "url"))
    quarantine = job.table("quarantine")

    def process_batch(files: DataFrame, batch_id: int | None) -> None:
        with cached(
            decode_workbooks(repartition_small_scan(files, "file_id"), header_row)
        ) as decoded:
            editions = workbooks.parse_edition_rows(decoded)
            run_concurrently(
                files.sparkSession,
                lambda: table.merge(editions, workbooks.newest_editions, batch_id),
                lambda: quarantine.append(
                    build_download_rejects(decoded, "workbook_files"), batch_id
                ),
            )

    job.run(job.source("workbook_files", site_url), process_batch)
    fields = ["code", "event_date", "company_name", "fiscal_quarter"]
    return (
        table.read()
        .filter("row_pos is not null")
        .select("url", "row_pos", "file_id", *fields)
    )
