"""Cleaned views over the input tables, shared by the batch jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.operators import (
    announcements,
    market_days,
    prices,
    quotes,
    schedules,
    statements,
)
from quarterbell.sources.inputs import empty_input, read_input


@dataclass(frozen=True)
class Archive:
    """Lazy views of the input tables in ``data_dir``, with an optional ``fetched_before`` cutoff."""

    spark: SparkSession
    data_dir: str
    fetched_before: date | None = None

    def raw(self, name: str, enabled: bool = True) -> DataFrame:
        """Read a raw input table. A disabled input is returned empty and need not exist."""
        if not enabled:
            return empty_input(self.spark, name)
        df = read_input(self.spark, self.data_dir, name)
        if self.fetched_before and "fetched_at" in df.columns:
            cutoff = F.lit(self.fetched_before).cast("timestamp_ntz")
            return df.filter(F.col("fetched_at") < cutoff)
        return df

    def candidates(
        self, use_service: bool = True, use_workbooks: bool = True
    ) -> DataFrame:
        return announcements.union_candidates(
            self.raw("api_announcements", use_service),
            self.raw("workbook_rows", use_workbooks),
        )

    def issuer_announcements(self) -> DataFrame:
        return announcements.issuer_announcements(self.candidates())

    def plan_rows(self) -> DataFrame:
        return schedules.plan_rows(self.raw("workbook_rows"))

    def days(self) -> DataFrame:
        return market_days.known_days(self.raw("market_days"))

    def bars(self, *numeric_cols: str) -> DataFrame:
        return quotes.latest_bars(self.raw("daily_quotes"), numeric_cols)

    def quoted_days(self) -> DataFrame:
        return (
            quotes.filter_valid_key_quotes(self.raw("daily_quotes"))
            .select(*quotes.BAR_KEY)
            .distinct()
        )

    def returns(self) -> DataFrame:
        return prices.compute_daily_returns(self.bars(*prices.RETURN_INPUT_COLUMNS))

    def disclosures(self) -> DataFrame:
        return statements.disclosures(self.raw("fin_statements"))

    def reports(self) -> DataFrame:
        return statements.reports(self.disclosures())
