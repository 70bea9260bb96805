"""Predict each code's trading volume for its next session."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.numbers import clip
from quarterbell.models.linear import fit_regression
from quarterbell.operators.earnings import with_known_dates
from quarterbell.operators.prices import code_history_window
from quarterbell.operators.quotes import BAR_KEY
from quarterbell.runtime import checkpoint

_MIN_HISTORY = 20


def predict_volumes(
    bars: DataFrame, announcements: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the log volume of each bar on or after ``cutoff`` that has at least 20 prior bars.

    A single regression for all codes is trained on bars before ``cutoff``. It predicts deviations
    from each code's trailing mean, using recent volumes and the earnings dates known at the time.
    """
    window = code_history_window()
    quote_date = F.col("quote_date")

    def trailing_mean(n_bars: int) -> Column:
        # Differencing cumulative sums keeps the cost independent of the window size.
        total = F.lag("total").over(window) - F.lag("total", n_bars + 1, 0.0).over(
            window
        )
        return F.try_divide(total, F.least("n_earlier", F.lit(n_bars)))

    def has_earnings_between(after: Column, through: Column) -> Column:
        return F.exists("known_dates", lambda day: (day > after) & (day <= through))

    traded = bars.filter("volume > 0").select(
        *BAR_KEY, F.log("volume").alias("log_volume")
    )
    cumulative = traded.withColumns(
        {
            "n_earlier": F.row_number().over(window) - 1,
            "total": F.sum("log_volume").over(window),
        }
    )
    lagged = cumulative.withColumns(
        {
            **{
                f"mean_{n_bars}": trailing_mean(n_bars)
                for n_bars in (1, 2, 5, _MIN_HISTORY, 60)
            },
            **{f"day_{lag}": F.lag(quote_date, lag).over(window) for lag in (1, 2, 3)},
        }
    ).filter(F.col("n_earlier") >= _MIN_HISTORY)

    baseline = F.col(f"mean_{_MIN_HISTORY}")
    days = [quote_date, *(F.col(f"day_{n}") for n in (1, 2, 3))]
    feature_exprs = [
        clip(F.col(f"mean_{n_bars}") - baseline, 3) for n_bars in (1, 2, 5, 60)
    ]
    feature_exprs += [
        has_earnings_between(prev_day, day).cast("double")
        for day, prev_day in zip(days, days[1:])
    ]
    examples = with_known_dates(lagged, announcements).select(
        *BAR_KEY,
        "log_volume",
        baseline.alias("level"),
        F.array(*feature_exprs).alias("signals"),
    )
    examples = checkpoint(examples)

    features = [F.col("signals")[i] for i in range(len(feature_exprs))]
    deviation = fit_regression(
        examples.filter(quote_date < cutoff), features, F.expr("log_volume - level")
    )
    return examples.filter(quote_date >= cutoff).select(
        *BAR_KEY,
        "log_volume",
        (F.col("level") + deviation).alias("predicted_log_volume"),
    )
