"""Jobs that publish iCalendar feeds."""

import logging
from contextlib import ExitStack
from datetime import date, datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.conventions import HEADER_ROW, HORIZON_DAYS, SITE_URL
from quarterbell.functions.ical import vevent
from quarterbell.functions.text import is_non_empty, null_if_empty
from quarterbell.operators import events
from quarterbell.operators.announcements import (
    merge_candidates,
    merge_full_codes,
    read_service_rows,
    union_candidates,
)
from quarterbell.operators.links import get_page_rejects, extract_workbook_links
from quarterbell.operators.listings import with_listing
from quarterbell.operators.market_days import is_closure_with_invalid_date, known_days
from quarterbell.operators.records import (
    announcement_records,
    failed_pages,
    parse_market_day_rows,
)
from quarterbell.operators.rejects import union_rejects, build_row_rejects
from quarterbell.operators.workbooks import (
    get_latest_linked_downloads,
    workbook_rejects,
)
from quarterbell.plans.archive import Archive
from quarterbell.runtime import cached, resolve_output_dir, run_concurrently
from quarterbell.sinks.feeds import publish_feed, publish_feeds
from quarterbell.sinks.tables import Table
from quarterbell.sources.feeds import (
    read_feed_events,
    read_ordered_feeds,
    summarize_feeds,
)
from quarterbell.sources.inputs import empty_input, read_input, read_location
from quarterbell.sources.schemas import ANNOUNCEMENTS, MARKET_DAYS, Endpoint
from quarterbell.sources.service_pages import read_pages
from quarterbell.sources.workbooks import decode_workbooks, select_sheet_rows

log = logging.getLogger(__name__)


def publish_calendar_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    horizon_days: int = HORIZON_DAYS,
    feed_path: str | None = None,
    responses_path: str | None = None,
    pages_path: str | None = None,
    workbooks_path: str | None = None,
    use_service: bool = True,
    use_workbooks: bool = True,
    canonical_codes: bool = False,
    max_unusable_inputs: int | None = None,
    site_url: str = SITE_URL,
    market_days_array: str = MARKET_DAYS.array_name,
) -> DataFrame:
    """Publish a single calendar of earnings dates and market closures from the raw downloads.

    Writes the feed to ``feed_path`` (default ``calendar.ics``) and unusable inputs to the
    ``rejects`` table. Invalid inputs fail the run only if more than ``max_unusable_inputs``
    downloads are unusable, in which case the previous feed is left in place. The input ``*_path``
    options point to locations outside ``data_dir``. ``run_date`` defaults to today.
    ``market_days_array`` is the JSON key of the market-days array in the API response, such as
    ``trading_calendar``. Returns the events read back from the published file.
    """
    run_date = run_date or date.today()
    output_root = resolve_output_dir(spark, output_dir)
    feed_path = feed_path or f"{output_root}/calendar.ics"

    def read_raw_input(name: str, location: str | None, enabled: bool) -> DataFrame:
        if not enabled:
            return empty_input(spark, name)
        if location:
            return read_location(spark, location, name, site_url)
        return read_input(spark, data_dir, name, site_url)

    responses = read_raw_input("api_responses", responses_path, use_service)
    web_pages = read_raw_input("schedule_pages", pages_path, use_workbooks)
    files = read_raw_input("workbook_files", workbooks_path, use_workbooks)
    days_endpoint = MARKET_DAYS.adapted(market_days_array)

    with ExitStack() as caches:
        (
            (api_rows, api_rejects),
            (sheet_rows, sheet_rejects),
            (closures, closure_rejects),
        ) = run_concurrently(
            spark,
            partial(_read_service_source, caches, responses),
            partial(_read_workbook_source, caches, web_pages, files, site_url),
            partial(
                _read_closure_source,
                caches,
                responses,
                days_endpoint,
                run_date,
                horizon_days,
            ),
        )
        rejects = union_rejects(api_rejects, sheet_rejects, closure_rejects)
        write_rejects = partial(
            Table(spark, f"{output_root}/rejects").overwrite, rejects
        )
        if max_unusable_inputs is not None:
            n_unusable = rejects.filter("row_pos is null").count()
            if n_unusable > max_unusable_inputs:
                write_rejects()
                raise RuntimeError(
                    f"{n_unusable} downloads are unusable; see {output_root}/rejects"
                )

        def publish() -> None:
            merge_fn = merge_full_codes if canonical_codes else merge_candidates
            announcements = merge_fn(union_candidates(api_rows, sheet_rows))
            publish_feed(
                events.union_calendar_events(announcements, closures), feed_path
            )

        run_concurrently(spark, publish, write_rejects)
    log.info("published %s; rejects are in %s/rejects", feed_path, output_root)
    return read_feed_events(spark, feed_path)


def write_ics_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one calendar per issuer so that subscribers can follow individual companies.

    Writes ``issuer_feeds/current/<code>.ics`` and returns the events read back from the files.
    """
    announcements = Archive(spark, data_dir).issuer_announcements()
    feed_events = events.announcements_to_events(
        announcements, F.col("code").alias("feed")
    )
    published_path = publish_feeds(
        feed_events, f"{resolve_output_dir(spark, output_dir)}/issuer_feeds"
    )
    return read_ordered_feeds(spark, published_path)


def write_sector_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Publish one calendar per sector with its issuers' earnings dates and upcoming closures.

    Writes ``sector_feeds/current/<sector>.ics``; issuers without a sector go to ``unknown``.
    ``run_date`` defaults to today. Returns a summary of each published feed.
    """
    archive = Archive(spark, data_dir)
    run_date = run_date or date.today()
    listings = archive.raw("listed_info")
    enriched_announcements = with_listing(
        archive.issuer_announcements(), "event_date", listings
    )
    feed_col = F.coalesce(null_if_empty("sector17_code"), F.lit("unknown")).alias(
        "feed"
    )
    with cached(
        events.announcements_to_events(enriched_announcements, feed_col)
    ) as announcement_events:
        sectors = listings.filter(is_non_empty("sector17_code")).select("sector17_code")
        feeds = announcement_events.select("feed").union(sectors).distinct()
        closures = events.get_upcoming_closures(archive.days(), run_date, horizon_days)
        feed_events = announcement_events.unionByName(
            events.replicate_closures_per_feed(feeds, closures)
        )
        published_path = publish_feeds(
            feed_events, f"{resolve_output_dir(spark, output_dir)}/sector_feeds", feeds
        )
    return summarize_feeds(spark, published_path)


def render_ics(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    stamp: datetime | None = None,
) -> DataFrame:
    """Serialise each calendar event as a VEVENT block, with escaping and line folding.

    ``stamp`` sets each block's timestamp and defaults to the start of ``run_date``, which in turn
    defaults to today.
    """
    archive = Archive(spark, data_dir)
    run_date = run_date or date.today()
    calendar = events.union_calendar_events(
        merge_candidates(archive.candidates()),
        events.get_upcoming_closures(archive.days(), run_date),
    )
    vevent_col = vevent(
        "uid", "summary", "event_date", stamp or datetime.combine(run_date, time())
    )
    rendered = calendar.select("uid", vevent_col.alias("vevent"))
    return rendered.withColumn("n_octets", F.octet_length("vevent"))


class _SourceResult(NamedTuple):
    """The rows and rejects read from one calendar source."""

    rows: DataFrame
    rejects: DataFrame


def _read_service_source(caches: ExitStack, responses: DataFrame) -> _SourceResult:
    pages = caches.enter_context(cached(read_pages(responses, ANNOUNCEMENTS)))
    api_rows = announcement_records(pages)
    reason = F.nullif("reason", F.lit("no_date"))
    date_rejects = build_row_rejects(
        read_service_rows(api_rows), "api_responses", reason, "date_text"
    )
    return _SourceResult(api_rows, union_rejects(failed_pages(pages), date_rejects))


def _read_workbook_source(
    caches: ExitStack, pages: DataFrame, files: DataFrame, site_url: str
) -> _SourceResult:
    linked_files = get_latest_linked_downloads(
        files, extract_workbook_links(pages, site_url).select("url").distinct()
    )
    workbooks = caches.enter_context(cached(decode_workbooks(linked_files, HEADER_ROW)))
    rejects = union_rejects(get_page_rejects(pages), workbook_rejects(workbooks))
    return _SourceResult(select_sheet_rows(workbooks), rejects)


def _read_closure_source(
    caches: ExitStack,
    responses: DataFrame,
    endpoint: Endpoint,
    run_date: date,
    horizon_days: int,
) -> _SourceResult:
    """Read market closures and their rejects from the API responses.

    Files with a null endpoint are dropped here because ``_read_service_source`` already rejects
    them, and they should be reported only once.
    """
    pages = caches.enter_context(
        cached(read_pages(responses.dropna(subset="endpoint"), endpoint))
    )
    market_days = parse_market_day_rows(pages)
    reason = F.when(is_closure_with_invalid_date(), "bad_date")
    closures = events.get_closures_with_fallback(
        known_days(market_days), responses, run_date, horizon_days
    )
    date_rejects = build_row_rejects(
        market_days, "api_responses", reason, "market_date"
    )
    return _SourceResult(closures, union_rejects(failed_pages(pages), date_rejects))
