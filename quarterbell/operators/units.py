"""Infer whether a disclosure reports its totals in yen, thousands of yen or millions of yen.

Disclosures do not specify their unit. Per-share figures are always in yen, so the unit can be
estimated as a per-share figure times the share count, divided by the corresponding total.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.numbers import parse_number, positive_or_null
from quarterbell.operators.skew import salted_join
from quarterbell.operators.statements import unpivot_amounts
from quarterbell.sources.schemas import STATEMENT_AMOUNTS

TOTAL_COLUMNS = tuple(
    name for name in STATEMENT_AMOUNTS if "_per_" not in name and "_ratio" not in name
)

_TYPICAL_SHARE_COUNT = 10_000_000
_PER_SHARE_FIGURES = {
    "profit": "earnings_per_share",
    "equity": "book_value_per_share",
    "solo_profit": "solo_earnings_per_share",
    "forecast_profit": "forecast_earnings_per_share",
    "next_forecast_profit": "next_forecast_earnings_per_share",
    "result_total_dividend_paid_annual": "result_dividend_per_share_annual",
    "forecast_total_dividend_paid_annual": "forecast_dividend_per_share_annual",
}


def infer_units(disclosures_df: DataFrame) -> DataFrame:
    """Add each disclosure's ``unit`` in yen and the ``evidence`` used to infer it.

    The evidence values, in order of precedence, are:

    - ``own_shares``: the disclosure's own share count.
    - ``issuer_shares``: the share counts in the issuer's other disclosures, needed because forecast
      revisions have no share count.
    - ``issuer_habit``: the issuer's most frequent unit.
    - ``usual_shares``: the typical share count of a listed company.
    - ``assumed``: no evidence, so the unit defaults to yen.
    """
    log_ratios = (
        F.log10(F.try_divide(parse_number(per_share), parse_number(total)))
        for total, per_share in _PER_SHARE_FIGURES.items()
    )
    share_counts = (
        positive_or_null(parse_number(name))
        for name in ("average_number_of_shares", "issued_shares")
    )
    # Use the median ratio so that one mistyped figure cannot rescale a whole disclosure. For an
    # even count, take the lower median, because a missing decimal point inflates a figure.
    ratios_df = disclosures_df.withColumn(
        "ratios", F.sort_array(F.array_compact(F.array(*log_ratios)))
    )
    ratios_df = ratios_df.withColumns(
        {
            "ratio": F.expr("get(ratios, int((size(ratios) - 1) / 2))"),
            "shares": F.log10(F.coalesce(*share_counts)),
        }
    )
    own_shares_unit = _nearest_unit(F.col("ratio") + F.col("shares"), factor=3)
    issuer_stats_df = ratios_df.groupBy("code").agg(
        F.avg("shares").alias("issuer_shares"),
        F.mode(own_shares_unit, deterministic=True).alias("usual_unit"),
    )
    unit_by_evidence = {
        "own_shares": own_shares_unit,
        "issuer_shares": _nearest_unit(
            F.col("ratio") + F.col("issuer_shares"), factor=6
        ),
        "issuer_habit": F.col("usual_unit"),
        "usual_shares": _nearest_unit(
            F.col("ratio") + math.log10(_TYPICAL_SHARE_COUNT), factor=20
        ),
        "assumed": F.lit(1),
    }
    evidence_labels = (
        F.when(unit.isNotNull(), name) for name, unit in unit_by_evidence.items()
    )
    return salted_join(
        ratios_df, issuer_stats_df, ["code"], "disclosure_number"
    ).select(
        *disclosures_df.columns,
        F.coalesce(*unit_by_evidence.values()).alias("unit"),
        F.coalesce(*evidence_labels).alias("evidence"),
    )


def convert_totals_to_yen(disclosures_df: DataFrame) -> DataFrame:
    """Return one row per disclosure and total, as stated and in yen. Ratios need no conversion."""
    return unpivot_amounts(
        infer_units(disclosures_df), TOTAL_COLUMNS, keep=["unit", "evidence"]
    ).selectExpr(
        "disclosure_number",
        "item",
        "code",
        "disclosed_date",
        "amount as stated_amount",
        "unit",
        "evidence",
        "cast(amount * unit as decimal(30,4)) as amount_yen",
    )


def _nearest_unit(log_unit: Column, factor: float) -> Column:
    """Return the unit within a multiplicative ``factor`` of the estimate, or null if none is."""
    is_near_by_power = {
        power: F.abs(log_unit - power) <= math.log10(factor) for power in (0, 3, 6)
    }
    return F.coalesce(
        *(F.when(is_near, 10**power) for power, is_near in is_near_by_power.items())
    )
