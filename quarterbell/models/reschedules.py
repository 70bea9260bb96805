"""Predict whether a newly planned earnings date will be rescheduled."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.functions.numbers import clip
from quarterbell.models.linear import fit_probability
from quarterbell.operators.schedules import EDITION_ORDER, PLAN_KEY
from quarterbell.operators.skew import salted_join
from quarterbell.runtime import checkpoint


def predict_reschedule_probability(schedule_rows: DataFrame, cutoff: date) -> DataFrame:
    """Predict the reschedule probability of each plan first listed on or after ``cutoff``.

    Some issuers reschedule often, so the main feature is the issuer's history before the day the
    plan was first listed. The model is trained on the editions fetched before ``cutoff``.
    """
    plans = checkpoint(_summarize_plans(schedule_rows))
    examples = checkpoint(
        salted_join(
            plans, _compute_issuer_history(plans), ["code", "day"], F.struct(*PLAN_KEY)
        )
    )
    features = [
        F.log(
            (F.col("n_moved") + 0.25) / (F.col("n_planned") - F.col("n_moved") + 1.75)
        ),
        clip(F.datediff("first_date", "day"), 120) / 30,
    ]
    # Exclude plans not yet due at the cutoff: they could still move, so their label is unknown.
    training = examples.filter((F.col("day") < cutoff) & (F.col("first_date") < cutoff))
    was_rescheduled = F.coalesce(F.col("moved_on") < cutoff, F.lit(False))
    probability = fit_probability(training, features, was_rescheduled)
    return examples.filter(F.col("day") >= cutoff).select(
        *PLAN_KEY,
        probability.alias("probability"),
        F.isnotnull("moved_on").alias("moved"),
    )


def _summarize_plans(schedule_rows: DataFrame) -> DataFrame:
    """Return each plan's original date, the ``day`` it was listed and when it first changed."""
    dates = schedule_rows.groupBy(*PLAN_KEY, "event_date").agg(
        F.min(F.struct(*EDITION_ORDER)).alias("listed")
    )
    listings = F.sort_array(F.collect_list(F.struct("listed", "event_date")))
    first = F.get("listings", 0)
    second = F.get("listings", 1)
    return (
        dates.groupBy(*PLAN_KEY)
        .agg(listings.alias("listings"))
        .select(
            *PLAN_KEY,
            first["event_date"].alias("first_date"),
            F.to_date(first["listed"]["fetched_at"]).alias("day"),
            F.to_date(second["listed"]["fetched_at"]).alias("moved_on"),
        )
    )


def _compute_issuer_history(plans: DataFrame) -> DataFrame:
    """For each issuer and day, count the plans listed and rescheduled on earlier days."""
    events = plans.selectExpr(
        "code", "stack(2, day, 1, 0, moved_on, 0, 1) as (day, planned, moved)"
    )
    daily_counts = events.dropna().groupBy("code", "day").sum("planned", "moved")
    prior_days = (
        Window.partitionBy("code")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.select(
        "code",
        "day",
        F.zeroifnull(F.sum("sum(planned)").over(prior_days)).alias("n_planned"),
        F.zeroifnull(F.sum("sum(moved)").over(prior_days)).alias("n_moved"),
    )
