"""Deduplicate financial disclosures and extract their earnings reports and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.functions.dates import iso_date, parse_date
from quarterbell.functions.numbers import AMOUNT_TYPE, parse_amount, positive_or_null
from quarterbell.functions.text import empty_if_null, is_non_empty
from quarterbell.operators.asof import join_as_of
from quarterbell.operators.changes import detect_value_changes
from quarterbell.operators.dedup import keep_first, keep_latest_fetch
from quarterbell.runtime import with_column_computed_once
from quarterbell.sources import schemas

DISCLOSURE_ORDER = ["disclosed_date", "disclosed_time", "disclosure_number"]
PERIOD_KEY = ["code", "period_end"]
QUARTERS = ["1Q", "2Q", "3Q", "FY"]


def get_latest_versions(
    raw_df: DataFrame, tiebreakers: tuple[str, ...] = ("record_id",)
) -> DataFrame:
    """Keep the latest fetch per disclosure number, so final versions replace preliminary ones."""
    return keep_latest_fetch(
        raw_df.filter(is_non_empty("disclosure_number")),
        ["disclosure_number"],
        tiebreakers,
    )


def disclosures(raw_df: DataFrame) -> DataFrame:
    """Return the latest disclosure versions that have a ``code`` and a valid ``disclosed_date``."""
    normalized_df = get_latest_versions(raw_df).withColumns(
        {
            "code": F.col("local_code"),
            "disclosed_date": parse_date("disclosed_date"),
            "disclosed_time": empty_if_null("disclosed_time"),
        }
    )
    return normalized_df.filter(is_non_empty("code") & F.isnotnull("disclosed_date"))


def is_report() -> Column:
    """Return true for a period's financial results, as opposed to a forecast revision."""
    return F.col("type_of_document").contains("FinancialStatements")


def reports(disclosures_df: DataFrame) -> DataFrame:
    """Filter disclosures to earnings reports that have a valid ``period_end``."""
    reports_df = disclosures_df.filter(is_report()).withColumns(
        {
            "period_end": parse_date("current_period_end_date"),
            "period_type": F.col("type_of_current_period"),
            "fiscal_year_end": parse_date("current_fiscal_year_end_date"),
        }
    )
    return reports_df.filter("period_end is not null")


def cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the date, amount, flag and share count columns; invalid values become null."""
    field_groups = [
        (schemas.STATEMENT_DATES, parse_date),
        (schemas.STATEMENT_AMOUNTS, parse_amount),
        (schemas.STATEMENT_FLAGS, _parse_flag),
        (schemas.STATEMENT_SHARE_COUNTS, _parse_count),
    ]
    # Cast each group as one array to avoid a hundred copies of each parser in the query plan.
    array_cols, select_exprs = {}, {}
    for group_index, (fields, parser) in enumerate(field_groups):
        array_cols[f"_family{group_index}"] = F.transform(_array_of(fields), parser)
        select_exprs |= {
            name: f"_family{group_index}[{pos}] as {name}"
            for pos, name in enumerate(fields)
        }
    return raw_df.withColumns(array_cols).selectExpr(
        *(select_exprs.get(name, name) for name in raw_df.columns)
    )


def unpivot_amounts(
    disclosures_df: DataFrame,
    amount_cols: Sequence[str] = schemas.STATEMENT_AMOUNTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per disclosure and valid amount, retaining the columns in ``keep``."""
    exploded_amounts = F.posexplode(_array_of(amount_cols)).alias("place", "text")
    unpivoted_df = disclosures_df.select(
        "disclosure_number", "code", "disclosed_date", *keep, exploded_amounts
    )
    parsed_df = with_column_computed_once(
        unpivoted_df.filter(is_non_empty("text")), "amount", parse_amount("text")
    )
    item = F.get(F.lit(list(amount_cols)), "place")
    basis = (
        F.when(item.startswith("next_forecast"), "next_year_forecast")
        .when(item.startswith("forecast"), "forecast")
        .otherwise("result")
    )
    return parsed_df.filter("amount is not null").select(
        "disclosure_number",
        item.alias("item"),
        "code",
        "disclosed_date",
        basis.alias("basis"),
        item.contains("solo").alias("non_consolidated"),
        "amount",
        *keep,
    )


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report per period, with the report count and first disclosure date.

    All report fields come from the same row; values are never combined across reports.
    """
    amount_cols = ["net_sales", "operating_profit", "profit"]
    latest_report = F.max(
        F.struct(*DISCLOSURE_ORDER, "period_type", "fiscal_year_end", *amount_cols)
    )
    periods_df = reports_df.groupBy(*PERIOD_KEY).agg(
        latest_report.alias("last"),
        F.count("*").cast("int").alias("n_reports"),
        F.min("disclosed_date").alias("first_disclosed_date"),
    )
    return periods_df.select(
        *PERIOD_KEY,
        "last.disclosure_number",
        "last.disclosed_date",
        "last.period_type",
        "last.fiscal_year_end",
        *(parse_amount(f"last.{name}").alias(name) for name in amount_cols),
        "n_reports",
        "first_disclosed_date",
    )


def derive_standalone_quarters(periods_df: DataFrame) -> DataFrame:
    """Convert the year-to-date results from ``get_latest_reports`` into standalone quarters."""
    quarter_no = F.array_position(F.lit(QUARTERS), F.col("period_type")).cast("int")
    fiscal_month = F.year("fiscal_year_end") * 12 + F.month("fiscal_year_end")
    # In this index, the previous quarter is at offset -1 and the same quarter last year at -120.
    indexed_df = periods_df.withColumns(
        {"quarter_no": quarter_no, "place": fiscal_month * 10 + quarter_no}
    )
    # The calendar bounds the number of periods per code, so all windows can share one shuffle.
    valid_df = indexed_df.filter("quarter_no > 0 and place is not null").repartition(
        "code"
    )
    quarters_df = keep_first(valid_df, ["code", "place"], [F.desc("period_end")])

    def lag_by_index(column: str, offset: int) -> Column:
        window = Window.partitionBy("code").orderBy("place")
        return F.max(column).over(window.rangeBetween(-offset, -offset))

    def standalone_amount(column: str) -> Column:
        previous_ytd = F.when(F.col("quarter_no") == 1, 0).otherwise(
            lag_by_index(column, 1)
        )
        return (F.col(column) - previous_ytd).try_cast(AMOUNT_TYPE)

    quarter_cols = {
        "quarter_sales": standalone_amount("net_sales"),
        "quarter_profit": standalone_amount("profit"),
    }
    yoy_ratio = F.col("quarter_sales").cast("double") / positive_or_null(
        lag_by_index("quarter_sales", 120)
    )
    return quarters_df.withColumns(quarter_cols).select(
        "code",
        iso_date("fiscal_year_end").substr(1, 7).alias("fiscal_month"),
        "quarter_no",
        "period_end",
        *quarter_cols,
        yoy_ratio.alias("sales_ratio"),
    )


def extract_profit_forecasts(disclosures_df: DataFrame) -> DataFrame:
    """Return one row per disclosure and fiscal year that has a full-year profit ``forecast``."""
    current_year_end = parse_date("current_fiscal_year_end_date")
    next_year_end = F.nullif(parse_date("next_fiscal_year_end_date"), current_year_end)
    year_end_by_col = {
        "forecast_profit": current_year_end,
        "next_forecast_profit": next_year_end,
    }
    forecast_structs = (
        F.struct(
            year_end.alias("fiscal_year_end"),
            parse_amount(forecast_col).alias("forecast"),
        )
        for forecast_col, year_end in year_end_by_col.items()
    )
    return disclosures_df.select(
        "code", *DISCLOSURE_ORDER, F.inline(F.array(*forecast_structs))
    ).dropna()


def find_forecast_revisions(forecasts_df: DataFrame) -> DataFrame:
    """Return forecasts that differ from the issuer's previous forecast for the same fiscal year."""
    old_forecast = F.col("previous.forecast")
    new_forecast = F.col("forecast")
    changes_df = detect_value_changes(
        forecasts_df, ["code", "fiscal_year_end"], DISCLOSURE_ORDER, ["forecast"]
    )
    return changes_df.select(
        "disclosure_number",
        "fiscal_year_end",
        "code",
        "disclosed_date",
        old_forecast.alias("old_forecast"),
        new_forecast.alias("new_forecast"),
        F.when(new_forecast > old_forecast, "up").otherwise("down").alias("direction"),
    )


def get_annual_profits(reports_df: DataFrame) -> DataFrame:
    """Return each fiscal year's profit as originally reported."""
    annual_df = reports_df.filter("period_type = 'FY'").withColumn(
        "profit", parse_amount("profit")
    )
    first_reports_df = keep_first(
        annual_df.filter("profit is not null"), PERIOD_KEY, DISCLOSURE_ORDER
    )
    return first_reports_df.select(
        *PERIOD_KEY, "disclosure_number", "disclosed_date", "profit"
    )


def compute_earnings_surprises(
    profits_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Compare each profit from ``get_annual_profits`` with the latest forecast of a prior day."""
    forecasts_by_day = forecasts_df.groupBy(
        "code", F.col("fiscal_year_end").alias("period_end"), "disclosed_date"
    )
    daily_latest_df = forecasts_by_day.agg(
        F.max(F.struct(*DISCLOSURE_ORDER, "forecast")).alias("said")
    )
    joined_df = join_as_of(
        profits_df,
        daily_latest_df,
        PERIOD_KEY,
        "disclosed_date",
        before={"last": F.max("said")},
    )
    surprise = F.col("profit") - F.col("last.forecast")
    outcome = (
        F.when(surprise > 0, "beat")
        .when(surprise == 0, "met")
        .when(surprise < 0, "missed")
    )
    return joined_df.select(
        *profits_df.columns,
        F.col("last.forecast").alias("last_forecast"),
        surprise.try_cast(AMOUNT_TYPE).alias("surprise"),
        outcome.otherwise("no_forecast").alias("outcome"),
    )


def _array_of(fields: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(fields)})")


def _parse_flag(text: Column) -> Column:
    return F.when(text.isin("true", "false"), text == "true")


def _parse_count(text: Column) -> Column:
    amount = parse_amount(text)
    return F.when(amount % 1 == 0, amount.try_cast("bigint"))
