"""Jobs that reconcile, track and enrich the archived earnings dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbell.conventions import HORIZON_DAYS
from quarterbell.operators import (
    announcements,
    earnings,
    listings,
    previews,
    schedules,
    statements,
)
from quarterbell.operators.market_days import filter_on_closed_days
from quarterbell.plans.archive import Archive
from quarterbell.runtime import cached, resolve_output_dir
from quarterbell.sinks.tables import Table, overwrite_all

_MERGED_COLUMNS = [
    "code",
    "event_date",
    "company_name",
    "fiscal_quarter",
    "fiscal_year",
]


def merge_by_source_priority(
    spark: SparkSession,
    data_dir: str,
    *,
    priority: tuple[str, ...] = announcements.DEFAULT_SOURCE_PRIORITY,
    use_service: bool = True,
    use_workbooks: bool = True,
) -> DataFrame:
    """Merge both sources per code and date, keeping the entire row of the top-priority source."""
    candidates_df = Archive(spark, data_dir).candidates(use_service, use_workbooks)
    merged_df = announcements.merge_candidates(candidates_df, priority)
    return merged_df.select(*_MERGED_COLUMNS, "fiscal_year_end", "source")


def merge_canonical_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    priority: tuple[str, ...] = announcements.DEFAULT_SOURCE_PRIORITY,
) -> DataFrame:
    """Merge both sources on canonical (full) codes to deduplicate each issuer's events."""
    merged_df = announcements.merge_full_codes(
        Archive(spark, data_dir).candidates(), priority
    )
    return merged_df.select(*_MERGED_COLUMNS, "source", "n_spellings", "first_seen")


def reject_announcement_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the archived announcement rows excluded from the calendar, with reject reasons.

    Each distinct input row is written to ``accepted_announcements``, ``rejected_announcements``
    or, if it has no date yet, ``undated_announcements``. Returns the rejected rows.
    """
    archive = Archive(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    tagged_df = announcements.tag_reject_reasons(
        archive.raw("api_announcements"), archive.raw("workbook_rows")
    )
    accepted_table, rejected_table, undated_table = (
        Table(spark, f"{base_dir}/{outcome}_announcements")
        for outcome in ("accepted", "rejected", "undated")
    )
    with cached(tagged_df.distinct()) as distinct_df:
        overwrite_all(
            {
                accepted_table: distinct_df.filter("reason is null").drop(
                    "reason", "date_text"
                ),
                rejected_table: announcements.filter_reportable_rejects(distinct_df),
                undated_table: distinct_df.filter("reason = 'no_date'").drop(
                    "reason", "date_text", "event_date"
                ),
            }
        )
    return rejected_table.read()


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which announcements each source has, and whether their names and quarters match."""
    return announcements.compare_sources(Archive(spark, data_dir).candidates())


def announcement_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to a company's scheduled date between workbook editions."""
    return schedules.detect_reschedules(Archive(spark, data_dir).plan_rows())


def current_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scheduled date per company and quarter, with the dates it supersedes."""
    return schedules.get_latest_plans(Archive(spark, data_dir).plan_rows())


def announcements_on_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earnings dates on which the market is closed, with the adjacent trading days."""
    archive = Archive(spark, data_dir)
    flagged_df = filter_on_closed_days(
        archive.issuer_announcements(), "event_date", archive.days()
    )
    return flagged_df.select(
        "code", "event_date", "company_name", "source", "previous_open", "next_open"
    )


def announcements_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the issuer's English name, sector, size and market as of each earnings date."""
    archive = Archive(spark, data_dir)
    enriched_df = listings.with_listing(
        archive.issuer_announcements(), "event_date", archive.raw("listed_info")
    )
    listing_cols = [
        "company_name_english",
        "sector17_code",
        "scale_category",
        "market_code",
    ]
    return enriched_df.select(
        "code", "event_date", "snapshot_date", "listed", *listing_cols
    )


def announcement_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated earnings dates are on peak days, per market and exchange-wide."""
    return listings.compute_peak_days(announcements_with_listing(spark, data_dir))


def schedule_vs_disclosure(
    spark: SparkSession, data_dir: str, *, max_days: int = 30
) -> DataFrame:
    """Measure calendar accuracy by matching each scheduled date to the filed report."""
    archive = Archive(spark, data_dir)
    return earnings.match_filings(
        archive.issuer_announcements(), archive.reports(), max_days
    )


def unannounced_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose disclosure date no source had published in advance."""
    archive = Archive(spark, data_dir)
    return earnings.find_unannounced_reports(
        archive.reports(), archive.issuer_announcements()
    )


def days_to_next_announcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each daily bar with the next earnings date known at the time, without look-ahead bias."""
    archive = Archive(spark, data_dir)
    return earnings.compute_days_to_earnings(
        archive.quoted_days(), archive.issuer_announcements(), archive.days()
    )


def earnings_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    horizon_days: int = HORIZON_DAYS,
    use_service: bool = True,
    use_workbooks: bool = True,
) -> DataFrame:
    """Return each company's next earnings date with its listing, price, results and forecast.

    Only data fetched before ``run_date`` is used. ``run_date`` defaults to today.
    """
    run_date = run_date or date.today()
    archive = Archive(spark, data_dir, fetched_before=run_date)
    scheduled_df = announcements.issuer_announcements(
        archive.candidates(use_service, use_workbooks)
    )
    return previews.with_latest_financials(
        previews.get_next_announcements(
            scheduled_df, archive.raw("listed_info"), run_date, horizon_days
        ),
        archive.bars("close_price"),
        statements.get_latest_reports(archive.reports()),
        statements.extract_profit_forecasts(archive.disclosures()),
    )
