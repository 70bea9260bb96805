"""Jobs that store and analyse financial disclosures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbell.operators import earnings, records, statements, units, upserts
from quarterbell.operators.prices import RETURN_INPUT_COLUMNS
from quarterbell.operators.rejects import build_download_rejects
from quarterbell.plans.archive import Archive
from quarterbell.runtime import cached, resolve_output_dir, run_concurrently
from quarterbell.sinks.tables import Table, partition_by_hash
from quarterbell.sources.schemas import STATEMENTS
from quarterbell.sources.service_pages import read_pages

_OVERVIEW_COLUMNS = [
    "disclosure_number",
    "local_code",
    "disclosed_date",
    "type_of_document",
    "net_sales",
    "profit",
    "cash_and_equivalents",
    "fetched_at",
]


def upsert_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert disclosures from landed pages into ``stored_statements``, keeping the latest version.

    The table keeps all fields and is initialised from the archive if it does not exist. Failed
    pages go to ``stored_statements_rejects``. Returns the overview columns and the merge action
    for each disclosure.
    """
    archive = Archive(spark, data_dir)
    merge_keys = ["disclosure_number"]
    path = f"{resolve_output_dir(spark, output_dir)}/stored_statements"
    # Disclosure numbers usually start with the filing month, so new pages touch few partitions.
    table = Table(spark, path, partition_by_hash(spark, "left(disclosure_number, 6)"))
    if not table.exists():
        table.overwrite(
            statements.get_latest_versions(archive.raw("fin_statements")).drop(
                "record_id"
            )
        )
    pre_merge_df = table.read()
    with cached(read_pages(archive.raw("api_responses"), STATEMENTS)) as pages_df:
        landed_df = records.statement_records(pages_df)
        incoming_df = statements.get_latest_versions(
            landed_df, ("response_id", "row_pos")
        )
        rejects_df = build_download_rejects(pages_df, "api_responses")
        run_concurrently(
            spark,
            lambda: table.merge(
                incoming_df, partial(upserts.apply_newer, keys=merge_keys)
            ),
            lambda: Table(spark, f"{path}_rejects").overwrite(rejects_df),
        )
    return upserts.with_merge_action(
        table.read().select(*_OVERVIEW_COLUMNS), pre_merge_df, merge_keys
    )


def typed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each disclosure with typed dates, amounts, flags and counts."""
    latest_df = statements.get_latest_versions(
        Archive(spark, data_dir).raw("fin_statements")
    )
    return statements.cast_fields(latest_df.drop("record_id"))


def statement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide, sparse disclosures into a long table of non-null amounts."""
    return statements.unpivot_amounts(Archive(spark, data_dir).disclosures())


def normalize_statement_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert disclosure totals reported in thousands or millions to yen.

    Returns one row per disclosure and total, with the inferred ``unit`` and its ``evidence``.
    """
    return units.convert_totals_to_yen(Archive(spark, data_dir).disclosures())


def normalize_regional_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the regional exchange's totals to yen; its issuers choose their reporting unit."""
    raw_df = Archive(spark, data_dir).raw("regional_statements")
    return units.convert_totals_to_yen(statements.disclosures(raw_df))


def latest_disclosure_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report per code and period, so that corrections supersede the originals."""
    return statements.get_latest_reports(Archive(spark, data_dir).reports())


def standalone_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive standalone quarters from year-to-date results, and compare sales year over year."""
    return statements.derive_standalone_quarters(
        latest_disclosure_per_period(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upward or downward revision of a company's full-year profit forecast."""
    return statements.find_forecast_revisions(
        statements.extract_profit_forecasts(Archive(spark, data_dir).disclosures())
    )


def earnings_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each full-year profit, as first reported, with the company's own last forecast."""
    disclosures_df = Archive(spark, data_dir).disclosures()
    profits_df = statements.get_annual_profits(statements.reports(disclosures_df))
    return statements.compute_earnings_surprises(
        profits_df, statements.extract_profit_forecasts(disclosures_df)
    )


def earnings_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price and volume reaction to the first disclosure of each quarterly report."""
    archive = Archive(spark, data_dir)
    return earnings.compute_price_reactions(
        archive.reports(), archive.bars(*RETURN_INPUT_COLUMNS, "volume")
    )


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily P/E, P/B and dividend yield from the latest annual report public that day."""
    archive = Archive(spark, data_dir)
    return earnings.compute_valuations(
        archive.bars(*RETURN_INPUT_COLUMNS), archive.reports()
    )
