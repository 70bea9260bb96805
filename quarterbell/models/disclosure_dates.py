"""Predict when a company will report its results for a period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.operators.statements import DISCLOSURE_ORDER, PERIOD_KEY, QUARTERS
from quarterbell.runtime import checkpoint

# The exchange's reporting deadline, used as the default lag when there is no history.
_DEADLINE_DAYS = 45.0


def predict_lags(reports: DataFrame, cutoff: date) -> DataFrame:
    """Predict the days from period end to first report for periods ending on or after ``cutoff``.

    An issuer's reporting lag tends to be stable. The estimate is the market's median lag for the
    period type plus the issuer's median offset from it. Medians keep it robust to a single delayed
    report. Only reports disclosed before ``cutoff`` are used for training.
    """
    period_type = F.min_by("period_type", F.struct(*DISCLOSURE_ORDER))
    periods = reports.groupBy(*PERIOD_KEY).agg(
        F.when(period_type.isin(QUARTERS), period_type)
        .otherwise("other")
        .alias("kind"),
        F.min("disclosed_date").alias("disclosed_date"),
    )
    periods = checkpoint(
        periods.withColumn("lag", F.datediff("disclosed_date", "period_end"))
    )
    training = periods.filter(F.col("disclosed_date") < cutoff)

    medians = dict(training.rollup("kind").agg(F.median("lag")).collect())
    overall_median = medians.get(None, _DEADLINE_DAYS)
    quarter_lags = (
        F.when(F.col("kind") == kind, medians.get(kind, overall_median))
        for kind in QUARTERS
    )
    market_lag = F.coalesce(*quarter_lags, F.lit(overall_median))
    issuer_offsets = training.groupBy("code").agg(
        F.median(F.col("lag") - market_lag).alias("habit")
    )
    targets = periods.filter(F.col("period_end") >= cutoff).join(
        issuer_offsets, "code", "left"
    )
    return targets.select(
        *PERIOD_KEY, (market_lag + F.zeroifnull("habit")).alias("predicted_lag")
    )
