"""Jobs that process the exchange's trading calendar."""

from pyspark.sql import DataFrame, SparkSession

from quarterbell.operators.market_days import (
    find_closure_spans,
    build_day_index,
    find_conflicting_days,
)
from quarterbell.operators.records import parse_market_day_rows
from quarterbell.plans.archive import Archive
from quarterbell.sources.schemas import MARKET_DAYS
from quarterbell.sources.service_pages import read_pages


def open_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table for business-day arithmetic: ordinal, previous and next trading day."""
    return build_day_index(Archive(spark, data_dir).days())


def closure_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive closed days into spans, such as long weekends and the New Year closure."""
    return find_closure_spans(Archive(spark, data_dir).days())


def market_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that the sources report as both open and closed.

    A single incorrect row is enough to publish a false closure.
    """
    archive = Archive(spark, data_dir)
    pages = read_pages(archive.raw("api_responses"), MARKET_DAYS)
    return find_conflicting_days(
        archive.raw("market_days"), parse_market_day_rows(pages)
    )
