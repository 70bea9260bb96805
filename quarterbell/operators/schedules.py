"""Track changes to planned earnings dates across editions of the exchange's workbooks.

A *plan* is one issuer's scheduled announcement for one fiscal quarter. Every edition that lists it
adds a row to its history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.labels import announcement_uid
from quarterbell.functions.text import full_code
from quarterbell.operators.changes import detect_value_changes
from quarterbell.operators.workbooks import parse_sheet_rows

PLAN_KEY = ["code", "fiscal_year_end", "fiscal_quarter"]
EDITION_ORDER = ["fetched_at", "source_file", "row_pos"]


def plan_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse sheet rows, keep those with a complete plan key and expand codes to their full form."""
    plans = parse_sheet_rows(sheet_rows).filter(
        " and ".join(f"{key_col} != ''" for key_col in PLAN_KEY)
    )
    plans = plans.withColumn("code", full_code("code"))
    return plans.select(*PLAN_KEY, *EDITION_ORDER, "event_date", "company_name")


def detect_reschedules(plan_history: DataFrame) -> DataFrame:
    """Return one row for each change in a plan's date from its previous entry."""
    date_history = plan_history.select(
        *PLAN_KEY, *EDITION_ORDER, "event_date"
    ).distinct()
    old_date = F.col("previous.event_date")
    return detect_value_changes(
        date_history, PLAN_KEY, EDITION_ORDER, ["event_date"]
    ).select(
        "source_file",
        "row_pos",
        *PLAN_KEY,
        "fetched_at",
        old_date.alias("old_date"),
        F.col("event_date").alias("new_date"),
        F.datediff("event_date", old_date).alias("days_moved"),
        F.datediff(old_date, F.to_date("fetched_at")).alias("notice_days"),
    )


def summarize_reschedules(reschedules: DataFrame) -> DataFrame:
    """Aggregate ``detect_reschedules`` output to each plan's first and latest date and count."""
    sort_key = F.struct(*EDITION_ORDER)
    return reschedules.groupBy(*PLAN_KEY).agg(
        F.min_by("old_date", sort_key).alias("first_date"),
        F.max_by("new_date", sort_key).alias("latest_date"),
        F.count("*").cast("int").alias("n_moves"),
        F.max("fetched_at").alias("last_moved_at"),
    )


def get_latest_plans(plan_history: DataFrame) -> DataFrame:
    """Return each plan's latest version and superseded dates (a set bounded by calendar days)."""
    plans = plan_history.groupBy(*PLAN_KEY).agg(
        F.max_by(
            F.struct("event_date", "company_name"), F.struct(*EDITION_ORDER)
        ).alias("last"),
        F.collect_set("event_date").alias("dates"),
    )
    superseded_dates = F.sort_array(F.array_remove("dates", F.col("last.event_date")))
    return plans.select(
        *PLAN_KEY,
        "last.*",
        announcement_uid("code", "last.event_date").alias("uid"),
        F.array_join(superseded_dates.cast("array<string>"), ",").alias(
            "superseded_dates"
        ),
    )
