"""Detect bars that are likely feed errors rather than real price moves."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbell.functions.numbers import positive_or_null
from quarterbell.operators.asof import join_as_of
from quarterbell.operators.prices import code_history_window, split_factor
from quarterbell.operators.quotes import BAR_KEY
from quarterbell.sources.schemas import PRICE_FIELDS

ANOMALY_INPUT_COLUMNS = (*PRICE_FIELDS, "adjustment_factor")

_SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 10)
_MIN_SCALE = 0.005
_MAD_TO_STDDEV = 1.4826
# The robust z-score that maps to an anomaly score of 0.5.
_OUTLIER_Z_SCORE = 10
_DISCLOSURE_DISCOUNT = 0.1
# Allowed distance from a split ratio, in robust standard deviations, for the day's real return.
_SPLIT_TOLERANCE = 2.5
# The longest run of bad bars that the rolling median can still filter out.
_MAX_SPIKE_BARS = 3


def score_bars(bars: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Assign each bar an anomaly ``score`` from 0 to 1, and a likely ``cause`` if it is >= 0.5.

    Moves are measured in robust standard deviations of the code's own returns. The causes are:

    * ``impossible_prices``: a price is not positive, or the high is below the low;
    * ``mistyped_price``: the close spikes for up to three bars and reverts, or one price is far
      from the others;
    * ``missed_split``: the close shifts persistently by a split ratio;
    * ``unexplained_jump``: any other large persistent move.

    For the last two, the move is scaled by 0.1 when ``near_disclosure`` is true, meaning the issuer
    made a disclosure since its previous close. Days without trades are skipped in comparisons.
    """
    log_open, log_high, log_low, log_close = (
        F.log(positive_or_null(price)) for price in PRICE_FIELDS
    )
    wicks = (
        log_high - F.greatest(log_open, log_close),
        F.least(log_open, log_close) - log_low,
    )
    spike_size = F.greatest(F.col("excursion"), *map(F.abs, wicks))
    jump_size = F.abs("lasting_move")
    split_distance = F.least(
        *(F.abs(jump_size - math.log(ratio)) for ratio in _SPLIT_RATIOS)
    )
    matches_split = _robust_z_score(split_distance) < _SPLIT_TOLERANCE
    discounted_jump = jump_size * F.when(
        F.col("near_disclosure"), _DISCLOSURE_DISCOUNT
    ).otherwise(1.0)
    scores = {
        "impossible_prices": F.when(
            (F.least(*PRICE_FIELDS) <= 0) | (log_high < log_low), 1.0
        ),
        "mistyped_price": _to_anomaly_score(spike_size),
        "missed_split": _to_anomaly_score(F.when(matches_split, discounted_jump)),
        "unexplained_jump": _to_anomaly_score(F.when(~matches_split, discounted_jump)),
    }
    scored_causes = (
        F.struct(F.zeroifnull(score).alias("score"), F.lit(cause).alias("cause"))
        for cause, score in scores.items()
    )
    moves = _with_persistent_moves(_with_returns(bars, disclosures))
    return moves.withColumn("worst", F.greatest(*scored_causes)).select(
        *BAR_KEY,
        "worst.score",
        F.when(F.col("worst.score") >= 0.5, F.col("worst.cause")).alias("cause"),
        "log_return",
        "near_disclosure",
    )


def _with_returns(bars: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Add the split-adjusted log price ``level``, its ``log_return`` and ``near_disclosure``."""
    events = disclosures.select(
        "code", F.col("disclosed_date").alias("disclosed")
    ).distinct()
    # Shift back one day so that the as-of join includes same-day disclosures.
    events = events.withColumn("quote_date", F.date_sub("disclosed", 1))
    joined = join_as_of(
        bars, events, ["code"], "quote_date", before={"last_news": F.max("disclosed")}
    )
    level = F.log(positive_or_null("close_price")) - F.sum(F.log(split_factor())).over(
        code_history_window()
    )
    has_new_disclosure = F.col("last_news") >= F.lag("quote_date").over(
        _price_history_window()
    )
    return joined.withColumn("level", level).withColumns(
        {
            "log_return": F.col("level") - F.lag("level").over(_price_history_window()),
            "near_disclosure": F.coalesce(
                has_new_disclosure & F.isnotnull("level"), F.lit(False)
            ),
        }
    )


def _with_persistent_moves(bars: DataFrame) -> DataFrame:
    """Add the code's robust ``scale``, transient ``excursion`` and persistent ``lasting_move``.

    A centred rolling median separates the two: it tracks level shifts but ignores short spikes.
    """
    half_window = _MAX_SPIKE_BARS
    level = F.col("level")
    before = F.collect_list(level).over(
        _price_history_window().rowsBetween(-half_window, -1)
    )
    after = F.collect_list(level).over(
        _price_history_window().rowsBetween(1, half_window)
    )
    median_abs_return = F.median(F.abs("log_return")).over(Window.partitionBy("code"))
    scale = F.greatest(median_abs_return * _MAD_TO_STDDEV, F.lit(_MIN_SCALE))
    bars = bars.withColumns({"before": before, "after": after, "scale": scale})

    n_per_side = F.least(F.size("before"), F.size("after"))
    sides = (F.slice(side, 1, n_per_side) for side in (F.reverse("before"), "after"))
    median = F.get(F.sort_array(F.concat(F.array(level), *sides)), n_per_side)
    excursion = F.abs(level - median)
    cleaned_level = F.when(
        _robust_z_score(excursion) > _OUTLIER_Z_SCORE / 2, median
    ).otherwise(level)
    persistent_move = F.col("sound") - F.lag("sound").over(_price_history_window())
    bars = bars.withColumns({"excursion": excursion, "sound": cleaned_level})
    return bars.withColumn("lasting_move", persistent_move)


def _price_history_window() -> WindowSpec:
    return Window.partitionBy("code", F.isnull("level")).orderBy("quote_date")


def _robust_z_score(deviation: Column) -> Column:
    return deviation / F.col("scale")


def _to_anomaly_score(deviation: Column) -> Column:
    return 1 - 1 / (1 + F.pow(_robust_z_score(deviation) / _OUTLIER_Z_SCORE, 2))
