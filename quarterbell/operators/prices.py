"""Price series: split adjustment, returns and their statistics.

Inputs have one row per code and day, so per-code window partitions are bounded by the number of
calendar days and share one shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbell.functions.numbers import positive_or_null
from quarterbell.functions.text import is_non_empty
from quarterbell.operators.listings import with_listing
from quarterbell.operators.quotes import BAR_KEY
from quarterbell.sources.schemas import PRICE_FIELDS

RETURN_INPUT_COLUMNS = ("close_price", "adjustment_factor")

SESSIONS_PER_YEAR = 245


def code_history_window() -> WindowSpec:
    return Window.partitionBy("code").orderBy("quote_date")


def split_factor() -> Column:
    """Return ``adjustment_factor``, defaulting to 1.0 when it is null or not positive."""
    return F.coalesce(positive_or_null("adjustment_factor"), F.lit(1.0))


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust any price and volume columns to the share basis of each code's latest bar."""
    desc_window = Window.partitionBy("code").orderBy(F.desc("quote_date"))
    product = F.product(split_factor()).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.col("cumulative_factor")
    adjusted_columns = {
        f"adjusted_{price_col.removesuffix('_price')}": F.col(price_col) * factor
        for price_col in PRICE_FIELDS
        if price_col in bars.columns
    }
    if "volume" in bars.columns:
        adjusted_columns["adjusted_volume"] = F.try_divide("volume", factor)
    bars_with_factor = bars.withColumn(
        "cumulative_factor", F.coalesce(product, F.lit(1.0))
    )
    return bars_with_factor.withColumns(adjusted_columns)


def with_growth(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and add ``growth``, the split-adjusted gross return."""
    previous_close = F.lag("close_price").over(code_history_window()) * split_factor()
    return bars.filter("close_price > 0").withColumn(
        "growth", F.try_divide("close_price", previous_close)
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``growth`` and ``log_return`` for each bar that has an earlier positive close."""
    returns = with_growth(bars).filter("growth is not null")
    return returns.select(*BAR_KEY, "growth", F.log("growth").alias("log_return"))


def compute_rolling_statistics(bars: DataFrame) -> DataFrame:
    """Compute 25- and 75-bar moving averages and the 250-bar high and low of the adjusted close.

    Spark re-evaluates a sliding window frame for every row. To limit that cost, only the 25-bar
    frame slides, and longer windows combine its partial aggregates at lags of 25, 50, ... bars.
    """
    code_window = code_history_window()
    close = F.col("adjusted_close")
    stride = 25
    sliding_window = code_window.rowsBetween(1 - stride, 0)
    aggs = {"total": F.sum(close), "high": F.max(close), "low": F.min(close)}
    closes = adjust_for_splits(bars).filter("close_price > 0").select(*BAR_KEY, close)
    partials = closes.withColumns(
        {name: agg.over(sliding_window) for name, agg in aggs.items()}
    )

    def lagged_partials(window_size: int, column: str) -> list[Column]:
        return [
            F.lag(column, offset).over(code_window)
            for offset in range(0, window_size, stride)
        ]

    def moving_average(window_size: int) -> Column:
        return F.when(
            F.row_number().over(code_window) >= window_size,
            sum(lagged_partials(window_size, "total")) / window_size,
        )

    return partials.select(
        *BAR_KEY,
        close,
        moving_average(25).alias("mean_25"),
        moving_average(75).alias("mean_75"),
        F.greatest(*lagged_partials(250, "high")).alias("high_250"),
        F.least(*lagged_partials(250, "low")).alias("low_250"),
    )


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised volatility from the exponentially weighted variance of returns per code.

    The recurrence unrolls to a running sum of terms scaled by ``decay ** -position``. That scale
    would overflow on a long history, so the sum restarts in fixed-size blocks and the totals of
    completed blocks are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = max(1, int(-200 / math.log10(decay)))
    n_returns = F.col("n_returns")
    code_window = code_history_window()
    earlier_window = code_window.rowsBetween(Window.unboundedPreceding, -1)
    position = (n_returns - 1) % block_size + 1
    block_window = Window.partitionBy("code", n_returns - position).orderBy(
        "quote_date"
    )
    scale = F.pow(F.lit(decay), position)
    term = (
        F.when(n_returns == 1, 1.0).otherwise(1 - decay)
        * F.pow("log_return", 2)
        / scale
    )

    numbered = returns.withColumn("n_returns", F.row_number().over(code_window))
    block_sums = numbered.withColumn("own", F.sum(term).over(block_window) * scale)
    completed_totals = F.collect_list(F.when(position == block_size, F.col("own")))
    blocks = block_sums.withColumn("totals", completed_totals.over(earlier_window))
    carryover = F.aggregate(
        "totals", F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    volatility = F.sqrt(SESSIONS_PER_YEAR * (F.col("own") + carryover * scale))
    return blocks.select(*BAR_KEY, volatility.alias("volatility"), n_returns)


def compute_market_betas(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each code's returns on the market mean (one row per day, so safe to broadcast)."""
    market_returns = returns.groupBy("quote_date").agg(
        F.avg("log_return").alias("market")
    )
    moments = (
        returns.join(F.broadcast(market_returns), "quote_date")
        .groupBy("code")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.covar_pop("log_return", "market").alias("covariance"),
            F.var_pop("log_return").alias("own_variance"),
            F.var_pop("market").alias("market_variance"),
        )
    )
    return moments.filter(F.col("n_days") >= min_days).selectExpr(
        "code",
        "n_days",
        "try_divide(covariance, market_variance) as beta",
        "try_divide(covariance, sqrt(own_variance * market_variance)) as correlation",
    )


def compute_sector_indices(returns: DataFrame, listing_archive: DataFrame) -> DataFrame:
    """Compute an equal-weighted, base-100 index per sector from point-in-time constituents."""
    constituents = with_listing(returns, "quote_date", listing_archive).filter(
        is_non_empty("sector17_code")
    )
    daily_returns = constituents.groupBy("sector17_code", "quote_date").agg(
        F.count("*").alias("n_codes"), F.avg("growth").alias("mean_growth")
    )
    sector_window = Window.partitionBy("sector17_code").orderBy("quote_date")
    return daily_returns.withColumn(
        "index_level", 100 * F.product("mean_growth").over(sector_window)
    )
