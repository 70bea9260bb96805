"""Earnings previews: upcoming announcements enriched with each issuer's latest financials."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.dates import is_within_horizon
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.listings import with_listing
from quarterbell.operators.statements import DISCLOSURE_ORDER


def get_next_announcements(
    announcements: DataFrame,
    listing_archive: DataFrame,
    run_date: date,
    horizon_days: int,
) -> DataFrame:
    """Return each issuer's first event in the horizon, with sector and market as of that date."""
    upcoming = announcements.filter(
        is_within_horizon("event_date", run_date, horizon_days)
    )
    earliest = keep_first(upcoming, ["code"], ["event_date"])
    enriched = with_listing(earliest, "event_date", listing_archive)
    return enriched.select(
        "code", "event_date", "company_name", "sector17_code", "market_code"
    )


def with_latest_financials(
    issuers: DataFrame, bars: DataFrame, periods: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Add each issuer's latest close, results and forecast (null if missing), plus ``progress``.

    ``progress`` is year-to-date profit divided by a positive forecast for the same fiscal year.
    Bars, periods and forecasts are each deduplicated to one row per code before the join.
    """

    def select_latest(df: DataFrame, order_by: list[str], *columns: str) -> DataFrame:
        return keep_first(df, ["code"], list(map(F.desc, order_by))).selectExpr(
            "code", *columns
        )

    forecast_columns = [
        "fiscal_year_end as forecast_year_end",
        "forecast as forecast_profit",
    ]
    for latest_df in (
        select_latest(
            bars.filter("close_price > 0"), ["quote_date"], "quote_date", "close_price"
        ),
        select_latest(
            periods,
            ["period_end"],
            "period_end",
            "period_type",
            "profit",
            "fiscal_year_end",
        ),
        select_latest(
            forecasts, ["fiscal_year_end", *DISCLOSURE_ORDER], *forecast_columns
        ),
    ):
        issuers = issuers.join(latest_df, "code", "left")
    is_comparable = F.expr(
        "forecast_profit > 0 and forecast_year_end = fiscal_year_end"
    )
    progress = F.when(
        is_comparable, F.col("profit").cast("double") / F.col("forecast_profit")
    )
    return issuers.withColumn("progress", progress).drop("fiscal_year_end")
