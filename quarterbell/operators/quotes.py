"""Convert raw quotes to daily *bars*: one typed row per code and day.

Frequently fetched codes are reduced to bars before any shuffle, which avoids skew. After that,
per-code window partitions are bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.functions.dates import parse_date
from quarterbell.functions.numbers import parse_number
from quarterbell.functions.text import is_non_empty
from quarterbell.operators.changes import detect_value_changes
from quarterbell.operators.dedup import keep_first, keep_latest_fetch, top_n_per_key
from quarterbell.operators.market_days import open_days, with_open_ordinal
from quarterbell.sources.schemas import PRICE_FIELDS, QUOTE_NUMERIC_FIELDS

BAR_KEY = ["code", "quote_date"]

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def invalid_key_reason() -> Column:
    """Return the reject reason for a quote's key: ``bad_date``, ``no_code``, or null if valid."""
    has_invalid_date = parse_date("quote_date").isNull()
    return F.when(has_invalid_date, "bad_date").when(~is_non_empty("code"), "no_code")


def filter_valid_key_quotes(raw: DataFrame) -> DataFrame:
    """Parse ``quote_date`` and keep the quotes that have a code and a valid date."""
    parsed = raw.withColumn("quote_date", parse_date("quote_date"))
    return parsed.filter(is_non_empty("code") & F.col("quote_date").isNotNull())


def cast_numbers(
    quotes: DataFrame, numbers: Sequence[str] = QUOTE_NUMERIC_FIELDS
) -> DataFrame:
    return quotes.withColumns({name: parse_number(name) for name in numbers})


def latest_bars(
    raw: DataFrame, numbers: Sequence[str] = QUOTE_NUMERIC_FIELDS
) -> DataFrame:
    """Keep the latest fetched row per code and day, casting the ``numbers`` columns to double."""
    latest_fetches = keep_latest_fetch(filter_valid_key_quotes(raw), BAR_KEY)
    return cast_numbers(
        latest_fetches.select(*BAR_KEY, *numbers, "fetched_at", "record_id"), numbers
    )


def first_bars(raw: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Like ``latest_bars``, but keep the earliest fetch of each bar, before any correction."""
    first_fetches = keep_first(
        filter_valid_key_quotes(raw), BAR_KEY, ["fetched_at", "record_id"]
    )
    return cast_numbers(first_fetches.select(*BAR_KEY, *numbers), numbers)


def get_bars_with_fetch_counts(raw: DataFrame) -> DataFrame:
    """Return the latest bars with their distinct fetch counts, using a single scan."""
    latest_fetch = F.max(
        F.struct("fetched_at", "record_id", *QUOTE_NUMERIC_FIELDS)
    ).alias("last")
    n_fetches = F.count_distinct("record_id").alias("n_fetches")
    bars = filter_valid_key_quotes(raw).groupBy(*BAR_KEY).agg(latest_fetch, n_fetches)
    return cast_numbers(bars.select(*BAR_KEY, "last.*", "n_fetches")).select(
        *BAR_KEY, *QUOTE_NUMERIC_FIELDS, "fetched_at", "n_fetches"
    )


def find_corrections(raw: DataFrame) -> DataFrame:
    """Return fetches whose close or volume differs numerically from the bar's previous fetch."""
    value_cols = ["close_price", "volume"]
    order_by = ["fetched_at", "record_id"]
    fetches = (
        cast_numbers(filter_valid_key_quotes(raw), value_cols)
        .select(*BAR_KEY, *order_by, *value_cols)
        .distinct()
    )
    return detect_value_changes(fetches, BAR_KEY, order_by, value_cols).select(
        "record_id",
        *BAR_KEY,
        "fetched_at",
        F.col("previous.close_price").alias("old_close"),
        F.col("close_price").alias("new_close"),
        F.col("previous.volume").alias("old_volume"),
        F.col("volume").alias("new_volume"),
    )


def with_rule_violations(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``rules``, the data quality rules each bar violates. Comparisons with null pass."""
    open_price, high, low, close_price = map(F.col, PRICE_FIELDS)
    n_missing = sum(F.isnull(price_col).cast("int") for price_col in PRICE_FIELDS)
    is_out_of_range = ~open_price.between(low, high) | ~close_price.between(low, high)
    rules = {
        "missing_price": n_missing.between(1, len(PRICE_FIELDS) - 1),
        "non_positive_price": F.least(*PRICE_FIELDS) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low) & is_out_of_range,
        "negative_volume": F.col("volume") < 0,
        "not_open_day": F.coalesce("closed", F.lit(True)),
    }
    violations = F.array_except(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items())),
        F.array(F.lit(None).cast("string")),
    )
    calendar = F.broadcast(days.withColumnRenamed("market_date", "quote_date"))
    return bars.join(calendar, "quote_date", "left").select(
        *bars.columns, violations.alias("rules")
    )


def find_missing_ranges(bar_keys: DataFrame, days: DataFrame) -> DataFrame:
    """Return the ranges of open days missing between each code's first and last bar.

    Gaps are detected as jumps in the open-day ordinal, which avoids a row for every missing day.
    """
    code_window = Window.partitionBy("code").orderBy("quote_date")
    ordinal = F.col("quote_date_ordinal")
    is_open = F.col("quote_date_is_open")
    is_first_or_last = F.isnull(F.lag(ordinal).over(code_window)) | F.isnull(
        F.lead(ordinal).over(code_window)
    )
    # A bar on a closed day can start or end a code's history, but does not split a gap.
    flagged = with_open_ordinal(bar_keys, "quote_date", days).withColumn(
        "bounds", is_open | is_first_or_last
    )
    gaps = flagged.filter("bounds").select(
        "code",
        (F.lag(ordinal).over(code_window) + 1).alias("first"),
        (ordinal - is_open.cast("int")).alias("last"),
    )
    open_dates = F.broadcast(open_days(days))
    return (
        gaps.filter("first <= last")
        .join(open_dates.toDF("from_date", "first"), "first")
        .join(open_dates.toDF("to_date", "last"), "last")
        .selectExpr("code", "from_date", "to_date", "last - first + 1 as n_days")
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per code and month, including the VWAP over days with trades."""

    def date_if_not_null(price_col: str) -> Column:
        return F.when(F.isnotnull(price_col), F.col("quote_date"))

    def sum_traded_days(column: str) -> Column:
        return F.sum(
            F.when((F.col("volume") > 0) & (F.col("turnover_value") > 0), F.col(column))
        )

    return bars.groupBy(
        "code", F.trunc("quote_date", "month").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("n_bars"),
        F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("turnover_value").alias("turnover_value"),
        (sum_traded_days("turnover_value") / sum_traded_days("volume")).alias("vwap"),
    )


def rank_by_turnover(bars: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` codes by turnover per day, with their share of the daily total."""
    traded_bars = bars.filter("turnover_value > 0").select(*BAR_KEY, "turnover_value")
    daily_totals = traded_bars.groupBy("quote_date").agg(
        F.sum("turnover_value").alias("day_total")
    )
    top_codes = top_n_per_key(
        traded_bars,
        ["quote_date"],
        [F.desc("turnover_value"), "code"],
        n,
        "turnover_rank",
    )
    return top_codes.join(F.broadcast(daily_totals), "quote_date").selectExpr(
        "quote_date",
        "turnover_rank",
        "code",
        "turnover_value",
        "turnover_value / day_total as day_share",
    )


def estimate_coverage(raw: DataFrame) -> DataFrame:
    """Estimate distinct codes and bars per month, year and overall from monthly HLL sketches."""
    sketch_inputs = {"approx_codes": F.col("code"), "approx_bars": F.xxhash64(*BAR_KEY)}
    monthly = (
        filter_valid_key_quotes(raw)
        .groupBy(F.trunc("quote_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    month = F.col("month").cast("string")
    periods = F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def estimate_turnover_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each month's daily turnover."""
    traded_bars = bars.filter("turnover_value > 0")
    monthly = traded_bars.groupBy(
        F.trunc("quote_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_bars"),
        F.percentile_approx(
            "turnover_value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
        ).alias("p"),
    )
    return monthly.selectExpr(
        "month_start", "n_bars", "p[0] as p50", "p[1] as p90", "p[2] as p99"
    )


def get_latest_closes(raw: DataFrame) -> DataFrame:
    """Return each code's latest positive close, including corrections. ``raw`` may be a stream."""
    closes = cast_numbers(
        filter_valid_key_quotes(raw), ["close_price", "volume"]
    ).filter("close_price > 0")
    latest_bar = F.max(
        F.struct("quote_date", "fetched_at", "record_id", "close_price", "volume")
    )
    return (
        closes.groupBy("code")
        .agg(latest_bar.alias("bar"))
        .select(
            "code", "bar.quote_date", "bar.close_price", "bar.volume", "bar.fetched_at"
        )
    )
