"""Predict whether a company will beat its own full-year profit forecast."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.numbers import clip, parse_amount, parse_number
from quarterbell.models.linear import fit_probability
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.statements import DISCLOSURE_ORDER, get_annual_profits
from quarterbell.runtime import checkpoint

_FISCAL_YEAR_KEYS = ["code", "fiscal_year_end"]


def predict_beats(reports: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a forecast beat for each half-year report on or after ``cutoff``.

    All features come from that report and measure how far profit and sales are ahead of forecast.
    The model is trained on fiscal years whose results were disclosed before ``cutoff``.
    """
    features = {
        "profit_lead": _lead("profit", "forecast_profit", usual=0.3),
        "margin_lead": _lead("profit", "forecast_net_sales", usual=0.01),
        "sales_lead": _lead("net_sales", "forecast_net_sales", usual=0.05),
    }
    half_year_reports = reports.withColumn(
        "forecast", parse_amount("forecast_profit")
    ).filter(
        "period_type = '2Q' and fiscal_year_end is not null and forecast is not null"
    )
    first_reports = keep_first(
        half_year_reports, _FISCAL_YEAR_KEYS, DISCLOSURE_ORDER
    ).withColumns(features)
    actuals = (
        get_annual_profits(reports)
        .drop("disclosure_number")
        .toDF(*_FISCAL_YEAR_KEYS, "settled_on", "result")
    )
    examples = first_reports.join(actuals, _FISCAL_YEAR_KEYS, "left").selectExpr(
        *_FISCAL_YEAR_KEYS,
        *features,
        "disclosed_date",
        "settled_on",
        "result > forecast as beat",
    )
    examples = checkpoint(examples)

    training = examples.filter(
        (F.col("disclosed_date") < cutoff) & (F.col("settled_on") < cutoff)
    )
    probability = fit_probability(
        training, [F.col(name) for name in features], F.col("beat")
    )
    targets = examples.filter(F.col("disclosed_date") >= cutoff)
    return targets.select(*_FISCAL_YEAR_KEYS, probability.alias("probability"), "beat")


def _lead(metric: str, denominator: str, usual: float) -> Column:
    """Return the excess of the annualised half-year ``metric`` over its forecast.

    The excess is taken relative to ``denominator``, divided by its typical size ``usual`` and
    clipped.
    """
    excess = 2 * parse_number(metric) - parse_number(f"forecast_{metric}")
    return clip(F.try_divide(excess, F.abs(parse_number(denominator))) / usual, 4)
