"""Join the earnings calendar with filed reports and prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.functions.dates import parse_date
from quarterbell.functions.numbers import parse_number, positive_or_null
from quarterbell.functions.text import is_non_empty
from quarterbell.operators.asof import join_as_of
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.market_days import with_open_ordinal
from quarterbell.operators.prices import (
    adjust_for_splits,
    code_history_window,
    split_factor,
)
from quarterbell.operators.quotes import BAR_KEY
from quarterbell.operators.statements import DISCLOSURE_ORDER, PERIOD_KEY, is_report

MARKET_CLOSE = "15:00:00"


def match_filings(
    announcements: DataFrame, reports: DataFrame, max_days: int = 30
) -> DataFrame:
    """Match each planned date to the issuer's nearest report, preferring the earlier one on a tie."""
    daily_filings = reports.groupBy(
        "code", F.col("disclosed_date").alias("event_date")
    ).agg(F.min(F.struct(*DISCLOSURE_ORDER)).alias("report"))
    with_adjacent_reports = join_as_of(
        announcements.select("code", "event_date"),
        daily_filings,
        ["code"],
        "event_date",
        before={"earlier": F.max("report")},
        onward={"later": F.min("report")},
    )
    days_since_prev = F.datediff("event_date", "earlier.disclosed_date")
    days_until_next = F.datediff("later.disclosed_date", "event_date")
    min_gap = F.least(days_since_prev, days_until_next, F.lit(max_days))
    match = F.when(days_since_prev == min_gap, F.col("earlier")).when(
        days_until_next == min_gap, F.col("later")
    )
    days_late = F.datediff("match.disclosed_date", "event_date")
    outcome = (
        F.when(days_late < 0, "early")
        .when(days_late == 0, "on_time")
        .when(days_late > 0, "late")
        .otherwise("unmatched")
    )
    return with_adjacent_reports.withColumn("match", match).select(
        "code",
        "event_date",
        "match.disclosure_number",
        "match.disclosed_date",
        days_late.alias("days_late"),
        outcome.alias("outcome"),
    )


def find_unannounced_reports(reports: DataFrame, announcements: DataFrame) -> DataFrame:
    """Return each period's first report if its disclosure date was not announced in advance.

    ``first_seen`` is when the date was eventually announced, or null if it never was.
    """
    first_reports = keep_first(reports, PERIOD_KEY, DISCLOSURE_ORDER)
    planned_dates = announcements.selectExpr(
        "code", "event_date as disclosed_date", "first_seen"
    )
    return (
        first_reports.join(planned_dates, ["code", "disclosed_date"], "left")
        .filter("first_seen is null or to_date(first_seen) >= disclosed_date")
        .select(*PERIOD_KEY, "disclosure_number", "disclosed_date", "first_seen")
    )


def union_plans_and_filings(
    candidates: DataFrame, raw_statements: DataFrame
) -> DataFrame:
    """Planned dates and filed reports as (code, day, disclosure_number). Both may be streams.

    A plan has no disclosure number.
    """
    plans = candidates.select("code", F.col("event_date").alias("day"))
    filings = raw_statements.filter(
        is_report() & is_non_empty("disclosure_number")
    ).select(
        F.col("local_code").alias("code"),
        parse_date("disclosed_date").alias("day"),
        "disclosure_number",
    )
    combined = plans.unionByName(filings, allowMissingColumns=True)
    return combined.filter(is_non_empty("code") & F.isnotnull("day"))


def find_new_confirmations(entries: DataFrame, max_days: int) -> DataFrame:
    """Pair planned dates with reports filed 0 to ``max_days`` days later, where either side is new.

    ``entries`` holds distinct ``union_plans_and_filings`` rows with an ``is_new`` flag. The range
    join is keyed on code and date bucket; each planned date spans at most two buckets.
    """

    def date_bucket(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / (max_days + 1))

    planned_date = F.col("event_date")
    disclosed_date = F.col("disclosed_date")
    deadline = F.date_add(planned_date, max_days)
    is_plan = F.isnull("disclosure_number")
    plans = entries.filter(is_plan).selectExpr(
        "code", "day as event_date", "is_new as is_new_plan"
    )
    plans = plans.withColumn(
        "stretch",
        F.explode(F.sequence(date_bucket(planned_date), date_bucket(deadline))),
    )
    filings = entries.filter(~is_plan).withColumnRenamed("day", "disclosed_date")
    joined = plans.join(
        filings.withColumn("stretch", date_bucket(disclosed_date)), ["code", "stretch"]
    )
    matches = joined.filter(disclosed_date.between(planned_date, deadline)).filter(
        "is_new or is_new_plan"
    )
    return matches.select(
        "code",
        "event_date",
        "disclosure_number",
        "disclosed_date",
        F.datediff("disclosed_date", "event_date").alias("days_late"),
    )


def with_known_dates(bars: DataFrame, announcements: DataFrame) -> DataFrame:
    """Add ``known_dates``: the code's earnings dates that were published before the bar's date.

    Each code has at most one announcement per date, so the number of dates bounds the array size.
    """
    schedule_entry = F.struct("event_date", F.to_date("first_seen").alias("seen"))
    schedules = announcements.groupBy("code").agg(
        F.collect_list(schedule_entry).alias("schedule")
    )
    known_entries = F.filter(
        "schedule", lambda entry: entry["seen"] < F.col("quote_date")
    )
    return bars.join(schedules, "code", "left").select(
        *bars.columns, known_entries["event_date"].alias("known_dates")
    )


def compute_days_to_earnings(
    bars: DataFrame, announcements: DataFrame, market_days: DataFrame
) -> DataFrame:
    """Compute the calendar and trading days to the next known earnings date, per code and date."""
    next_date = F.array_min(
        F.filter("known_dates", lambda event_date: event_date >= F.col("quote_date"))
    )
    with_next_date = with_known_dates(bars, announcements).select(
        *BAR_KEY, next_date.alias("next_date")
    )
    with_ordinals = with_open_ordinal(
        with_open_ordinal(with_next_date, "quote_date", market_days),
        "next_date",
        market_days,
    )
    has_next_date = F.isnotnull("next_date")
    return with_ordinals.select(
        *with_next_date.columns,
        F.datediff("next_date", "quote_date").alias("calendar_days"),
        F.when(has_next_date, F.expr("next_date_ordinal - quote_date_ordinal")).alias(
            "open_days"
        ),
    )


def flag_announcement_days(bars: DataFrame, announcements: DataFrame) -> DataFrame:
    """Add ``announces``: whether the bar falls on one of the code's earnings dates."""
    planned_dates = announcements.select(
        "code", F.col("event_date").alias("quote_date"), F.lit(True).alias("announces")
    )
    flagged = bars.join(planned_dates, BAR_KEY, "left").fillna({"announces": False})
    return flagged.select(*bars.columns, "announces")


def compute_price_reactions(
    reports: DataFrame, bars: DataFrame, max_days: int = 7
) -> DataFrame:
    """Compute price and volume moves from the first session to close after each period's first report."""
    code_window = code_history_window()
    close = F.col("adjusted_close")
    prev_close = F.lag(close).over(code_window)
    trailing_avg_volume = F.avg("adjusted_volume").over(
        code_window.rowsBetween(-20, -1)
    )
    reaction = F.struct(
        F.col("quote_date").alias("reaction_date"),
        (close / prev_close).alias("growth_1"),
        (F.lead(close, 4).over(code_window) / prev_close).alias("growth_5"),
        (F.col("adjusted_volume") / positive_or_null(trailing_avg_volume)).alias(
            "volume_ratio"
        ),
    )
    sessions = (
        adjust_for_splits(bars)
        .filter(close > 0)
        .select(*BAR_KEY, reaction.alias("session"))
    )

    is_before_close = is_non_empty("disclosed_time") & (
        F.col("disclosed_time") < MARKET_CLOSE
    )
    earliest_reaction_date = F.date_add(
        "disclosed_date", (~is_before_close).cast("int")
    )
    first_reports = keep_first(reports, PERIOD_KEY, DISCLOSURE_ORDER).select(
        *PERIOD_KEY,
        "disclosure_number",
        "disclosed_date",
        earliest_reaction_date.alias("quote_date"),
    )
    next_session = {"reaction": F.min("session")}
    matched = join_as_of(
        first_reports, sessions, ["code"], "quote_date", onward=next_session
    )
    is_within_max_days = (
        F.datediff("reaction.reaction_date", "disclosed_date") <= max_days
    )
    return matched.filter(is_within_max_days & F.isnotnull("reaction.growth_1")).select(
        *PERIOD_KEY, "disclosure_number", "reaction.*"
    )


def compute_valuations(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute valuation ratios for each positive close from the latest annual report before its date.

    Per-share figures are as of the period end, so the price is adjusted for any later splits.
    """
    per_share_cols = [
        "earnings_per_share",
        "book_value_per_share",
        "result_dividend_per_share_annual",
    ]
    per_share_values = (parse_number(name).alias(name) for name in per_share_cols)
    annual_reports = (
        reports.filter("period_type = 'FY'")
        .groupBy("code", F.col("disclosed_date").alias("quote_date"))
        .agg(
            F.max(F.struct("period_end", *DISCLOSURE_ORDER, *per_share_values)).alias(
                "published"
            )
        )
    )
    bars_with_report = join_as_of(
        bars,
        annual_reports,
        ["code"],
        "quote_date",
        before={"report": F.max("published")},
    )
    split_event = F.when(
        split_factor() != 1, F.struct("quote_date", split_factor().alias("factor"))
    )
    cumulative_window = code_history_window().rowsBetween(Window.unboundedPreceding, 0)
    later_splits = F.filter(
        "splits", lambda split: split["quote_date"] > F.col("report.period_end")
    )
    cumulative_factor = F.aggregate(
        later_splits, F.lit(1.0), lambda acc, split: acc * split["factor"]
    )
    adjusted = (
        bars_with_report.withColumn(
            "splits", F.collect_list(split_event).over(cumulative_window)
        )
        .filter("close_price > 0")
        .withColumn("price", F.try_divide("close_price", cumulative_factor))
    )
    return adjusted.select(
        *BAR_KEY,
        "report.disclosure_number",
        (F.col("price") / positive_or_null("report.earnings_per_share")).alias(
            "price_earnings"
        ),
        (F.col("price") / positive_or_null("report.book_value_per_share")).alias(
            "price_book"
        ),
        F.try_divide("report.result_dividend_per_share_annual", "price").alias(
            "dividend_yield"
        ),
    )
