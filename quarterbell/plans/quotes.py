"""Jobs that store, validate and analyse daily price bars."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.functions.text import is_non_empty
from quarterbell.operators import earnings, prices, quotes, records, upserts
from quarterbell.operators.dedup import keep_latest_fetch
from quarterbell.operators.quotes import BAR_KEY
from quarterbell.plans.archive import Archive
from quarterbell.runtime import cached, resolve_output_dir, run_concurrently
from quarterbell.sinks.tables import (
    Table,
    partition_by_period,
    overwrite_all,
    read_date_range,
)
from quarterbell.sources.schemas import PRICE_FIELDS, QUOTE_NUMERIC_FIELDS, QUOTES
from quarterbell.sources.service_pages import read_pages


def quote_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Write one typed bar per code and date to ``quote_history``, partitioned by month.

    Archive rows without a code or a valid date go to ``quote_history_rejects``. Returns the stored
    bars, optionally filtered to a date range using partition pruning.
    """
    raw_df = Archive(spark, data_dir).raw("daily_quotes")
    output_root = resolve_output_dir(spark, output_dir)
    bars_df = quotes.get_bars_with_fetch_counts(raw_df)
    rejects_df = raw_df.withColumn("reason", quotes.invalid_key_reason()).filter(
        "reason is not null"
    )
    table = Table(
        spark, f"{output_root}/quote_history", partition_by_period("quote_date")
    )
    overwrite_all(
        {
            table: bars_df,
            Table(spark, f"{output_root}/quote_history_rejects"): rejects_df,
        }
    )
    return read_date_range(table, "quote_date", from_date, to_date)


def upsert_daily_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert quotes from landed pages into ``stored_bars``, skipping stale records.

    The table is initialised from the archive if it does not exist. Failed pages and invalid records
    go to ``stored_bars_rejects``. Returns the table with the merge action for each bar.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    table = Table(
        spark, f"{output_root}/stored_bars", partition_by_period("quote_date")
    )
    if not table.exists():
        table.overwrite(archive.bars(*QUOTE_NUMERIC_FIELDS).drop("record_id"))
    pre_merge_df = table.read()
    with cached(read_pages(archive.raw("api_responses"), QUOTES)) as pages_df:
        landed_df = records.quote_records(pages_df).filter(is_non_empty("code"))
        incoming_df = keep_latest_fetch(landed_df, BAR_KEY, ["response_id", "row_pos"])
        rejects_df = records.get_quote_rejects(pages_df, quotes.invalid_key_reason())
        run_concurrently(
            spark,
            lambda: table.merge(
                incoming_df, partial(upserts.apply_newer, keys=BAR_KEY)
            ),
            lambda: Table(spark, f"{table.path}_rejects").overwrite(rejects_df),
        )
    return upserts.with_merge_action(table.read(), pre_merge_df, BAR_KEY)


def quote_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate bars against price, volume and trading calendar rules, and return each violation.

    Valid bars go to ``clean_bars``. Invalid bars go to ``quarantined_bars`` with the failed rules.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    quarantine_table = Table(spark, f"{output_root}/quarantined_bars")
    with cached(
        quotes.with_rule_violations(archive.bars(*QUOTE_NUMERIC_FIELDS), archive.days())
    ) as checked_df:
        is_clean = F.size("rules") == 0
        overwrite_all(
            {
                Table(spark, f"{output_root}/clean_bars"): checked_df.filter(
                    is_clean
                ).drop("rules"),
                quarantine_table: checked_df.filter(~is_clean),
            }
        )
    return quarantine_table.read().select(
        *BAR_KEY, F.explode("rules").alias("rule"), "record_id"
    )


def quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to a bar's close price or volume between consecutive fetches."""
    return quotes.find_corrections(Archive(spark, data_dir).raw("daily_quotes"))


def plan_quote_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each code's price history as date ranges to backfill."""
    archive = Archive(spark, data_dir)
    return quotes.find_missing_ranges(archive.quoted_days(), archive.days())


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute split-adjusted prices and volumes, since values from older fetches become stale."""
    bars_df = Archive(spark, data_dir).bars(
        *PRICE_FIELDS, "volume", "adjustment_factor"
    )
    return prices.adjust_for_splits(bars_df).drop(*bars_df.drop(*BAR_KEY).columns)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly bars with a volume-weighted average price (VWAP)."""
    return quotes.aggregate_monthly_bars(
        Archive(spark, data_dir).bars(*PRICE_FIELDS, "volume", "turnover_value")
    )


def rolling_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the rolling one-year high and low of split-adjusted closes."""
    return prices.compute_rolling_statistics(
        Archive(spark, data_dir).bars(*prices.RETURN_INPUT_COLUMNS)
    )


def ewma_volatility(
    spark: SparkSession, data_dir: str, *, decay: float = 0.94
) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility over each code's full history."""
    return prices.compute_ewma_volatility(Archive(spark, data_dir).returns(), decay)


def market_beta(spark: SparkSession, data_dir: str, *, min_days: int = 30) -> DataFrame:
    """Estimate each code's market beta, as a baseline for its price reactions."""
    return prices.compute_market_betas(Archive(spark, data_dir).returns(), min_days)


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted daily index per sector, using point-in-time sector membership."""
    archive = Archive(spark, data_dir)
    return prices.compute_sector_indices(archive.returns(), archive.raw("listed_info"))


def top_turnover_by_day(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank each day's top codes by turnover, and flag those announcing earnings that day."""
    archive = Archive(spark, data_dir)
    top_turnover_df = quotes.rank_by_turnover(archive.bars("turnover_value"), top)
    return earnings.flag_announcement_days(
        top_turnover_df, archive.issuer_announcements()
    )


def approx_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate code and bar counts per month, per year and overall in a single scan."""
    return quotes.estimate_coverage(Archive(spark, data_dir).raw("daily_quotes"))


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily turnover quantiles for each month, for use as liquidity thresholds."""
    return quotes.estimate_turnover_quantiles(
        Archive(spark, data_dir).bars("turnover_value")
    )
