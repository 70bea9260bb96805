"""Declared schemas of the input tables and of the data service's JSON records."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import product


def _combine_name_parts(*parts: Iterable[str]) -> tuple[str, ...]:
    return tuple("".join(combination) for combination in product(*parts))


def _string_fields_ddl(fields: Iterable[str]) -> str:
    return ", ".join(f"{field} string" for field in fields)


ANNOUNCEMENT_FIELDS = (
    "scheduled_date",
    "code",
    "company_name",
    "fiscal_year",
    "sector_name",
    "fiscal_quarter",
    "market_section",
    "announcement_date",
    "announcement_type",
)

LISTING_ATTRIBUTES = (
    "company_name",
    "company_name_english",
    "sector17_code",
    "sector17_code_name",
    "sector33_code",
    "sector33_code_name",
    "scale_category",
    "market_code",
    "market_code_name",
)
LISTING_FIELDS = ("snapshot_date", "code", *LISTING_ATTRIBUTES)

MARKET_DAY_FIELDS = ("market_date", "holiday_division", "is_trading_day", "market_code")

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
QUOTE_NUMERIC_FIELDS = (
    *PRICE_FIELDS,
    "upper_limit",
    "lower_limit",
    "volume",
    "turnover_value",
    *_combine_name_parts(
        ["adjustment_"], ["factor", "open", "high", "low", "close", "volume"]
    ),
)
QUOTE_FIELDS = ("quote_date", "code", *QUOTE_NUMERIC_FIELDS)

_INCOME_FIELDS = [
    "net_sales",
    "operating_profit",
    "ordinary_profit",
    "profit",
    "earnings_per_share",
]
_BALANCE_SHEET_FIELDS = [
    "total_assets",
    "equity",
    "equity_to_asset_ratio",
    "book_value_per_share",
]
_SCOPE_PREFIXES = ["", "solo_"]
_FORECAST_PREFIXES = ["forecast_", "next_forecast_"]
_DIVIDEND_PERIODS = ["q1", "q2", "q3", "fy_end", "annual"]

STATEMENT_LABELS = (
    "disclosure_number",
    "local_code",
    "disclosed_time",
    "type_of_document",
    "type_of_current_period",
)
STATEMENT_DATES = (
    "disclosed_date",
    *_combine_name_parts(
        ["current_period_", "current_fiscal_year_", "next_fiscal_year_"],
        ["start_date", "end_date"],
    ),
)
STATEMENT_AMOUNTS = (
    *_combine_name_parts(_SCOPE_PREFIXES, _INCOME_FIELDS + _BALANCE_SHEET_FIELDS),
    "diluted_earnings_per_share",
    *_combine_name_parts(
        ["cash_flows_from_"], ["operating", "investing", "financing"], ["_activities"]
    ),
    "cash_and_equivalents",
    *_combine_name_parts(
        _FORECAST_PREFIXES, _SCOPE_PREFIXES, _INCOME_FIELDS, ["", "_q2"]
    ),
    *_combine_name_parts(
        ["result_", *_FORECAST_PREFIXES], ["dividend_per_share_"], _DIVIDEND_PERIODS
    ),
    *_combine_name_parts(["", *_FORECAST_PREFIXES], ["distributions_per_unit"]),
    *_combine_name_parts(["result_", "forecast_"], ["total_dividend_paid_annual"]),
    *_combine_name_parts(["result_", *_FORECAST_PREFIXES], ["payout_ratio_annual"]),
)
STATEMENT_FLAGS = (
    "material_changes_in_subsidiaries",
    "consolidation_scope_changes",
    "accounting_standard_changes",
    "other_accounting_changes",
    "changes_in_accounting_estimates",
    "retrospective_restatement",
)
STATEMENT_SHARE_COUNTS = (
    "issued_shares",
    "treasury_shares",
    "average_number_of_shares",
)
STATEMENT_FIELDS = (
    *STATEMENT_LABELS,
    *STATEMENT_DATES,
    *STATEMENT_AMOUNTS,
    *STATEMENT_FLAGS,
    *STATEMENT_SHARE_COUNTS,
)

CELLS_TYPE = "array<struct<kind: string, text: string, num: double, ts: timestamp_ntz>>"


def _archive(fields: Iterable[str]) -> str:
    return f"record_id bigint, {_string_fields_ddl(fields)}, fetched_at timestamp_ntz"


INPUT_SCHEMAS = {
    "api_responses": (
        "response_id bigint, pull_id bigint, endpoint string, sent_key string, status int, "
        "body string, fetched_at timestamp_ntz"
    ),
    "schedule_pages": (
        "page_id bigint, url string, status int, html string, fetched_at timestamp_ntz"
    ),
    "workbook_files": (
        "file_id bigint, url string, status int, content binary, fetched_at timestamp_ntz"
    ),
    "workbook_rows": f"source_file string, row_pos bigint, cells {CELLS_TYPE}, fetched_at timestamp_ntz",
    "api_announcements": _archive(ANNOUNCEMENT_FIELDS),
    "listed_info": _archive(LISTING_FIELDS),
    "daily_quotes": _archive(QUOTE_FIELDS),
    "fin_statements": _archive(STATEMENT_FIELDS),
    "market_days": (
        "market_date string, holiday_division string, is_trading_day boolean, market_code string"
    ),
    "api_requests": (
        "request_id bigint, endpoint string, code string, on_date date, from_date date, "
        "to_date date, holiday_division string, status int, message string, "
        "requested_at timestamp_ntz"
    ),
}
# Other vendors' data and legacy data use the same layouts.
INPUT_SCHEMAS |= {
    "regional_statements": INPUT_SCHEMAS["fin_statements"],
    "legacy_workbooks": INPUT_SCHEMAS["workbook_files"],
    "vendor_quotes": _archive(
        ("quote_date", "code", *PRICE_FIELDS, "volume", "adjustment_factor")
    ),
}

# API field names are our column names in CamelCase, with these abbreviations expanded ...
_JSON_NAME_EXPANSIONS = {
    "next_forecast": "NextYearForecast",
    "solo": "NonConsolidated",
    "q1": "1stQuarter",
    "q2": "2ndQuarter",
    "q3": "3rdQuarter",
    "fy_end": "FiscalYearEnd",
    "per_unit": "PerUnit(REIT)",
}
# ... except for these fields.
_JSON_NAME_OVERRIDES = {
    "scheduled_date": "Date",
    "snapshot_date": "Date",
    "quote_date": "Date",
    "market_date": "Date",
    "market_section": "Section",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "consolidation_scope_changes": "SignificantChangesInTheScopeOfConsolidation",
    "accounting_standard_changes": "ChangesBasedOnRevisionsOfAccountingStandard",
    "other_accounting_changes": "ChangesOtherThanOnesBasedOnRevisionsOfAccountingStandard",
    "issued_shares": "NumberOfIssuedAndOutstandingSharesAtTheEndOfFiscalYearIncludingTreasuryStock",
    "treasury_shares": "NumberOfTreasuryStockAtTheEndOfFiscalYear",
}

_PAGE_COLUMNS = ("response_id", "pull_id", "fetched_at", "row_pos", "source")


def json_name(column: str) -> str:
    """Return the API's JSON field name for a column."""
    if column in _JSON_NAME_OVERRIDES:
        return _JSON_NAME_OVERRIDES[column]
    for abbreviation, expansion in _JSON_NAME_EXPANSIONS.items():
        column = column.replace(abbreviation, expansion)
    return "".join(word[0].upper() + word[1:] for word in column.split("_"))


@dataclass(frozen=True)
class Endpoint:
    """An API dataset: the name of its record array and the fields to extract.

    Fields are read as strings and cast later, so one malformed value cannot invalidate its page.
    Columns whose JSON type is significant are listed in ``variants`` and read as VARIANT.
    """

    name: str
    array_name: str
    json_names: Mapping[str, str]
    variants: tuple[str, ...] = ()

    @property
    def record_type(self) -> str:
        fields = (
            f"`{name}`: {'variant' if column in self.variants else 'string'}"
            for column, name in self.json_names.items()
        )
        return f"struct<{', '.join(fields)}>"

    def adapted(
        self, array_name: str | None = None, fields: Iterable[str] = ()
    ) -> "Endpoint":
        """Return a copy with a different array name or extra fields, for other API plans/versions.

        Extra fields become string columns under their JSON names. Existing fields are unchanged.
        """
        extra_fields = {
            name: name for name in fields if name not in self.json_names.values()
        }
        if collisions := {name.lower() for name in extra_fields} & {
            *self.json_names,
            *_PAGE_COLUMNS,
        }:
            raise ValueError(f"extra fields clash with columns: {sorted(collisions)}")
        json_names = {**self.json_names, **extra_fields}
        return replace(
            self, array_name=array_name or self.array_name, json_names=json_names
        )


def _build_endpoint(name: str, columns: Iterable[str], *variants: str) -> Endpoint:
    return Endpoint(
        name, name, {column: json_name(column) for column in columns}, variants
    )


ANNOUNCEMENTS = _build_endpoint("announcement", ANNOUNCEMENT_FIELDS)
LISTINGS = _build_endpoint("info", LISTING_FIELDS)
QUOTES = _build_endpoint("daily_quotes", QUOTE_FIELDS)
STATEMENTS = _build_endpoint("statements", STATEMENT_FIELDS)
MARKET_DAYS = _build_endpoint(
    "market_days", MARKET_DAY_FIELDS, "holiday_division", "is_trading_day"
)
ENDPOINTS = (ANNOUNCEMENTS, LISTINGS, QUOTES, STATEMENTS, MARKET_DAYS)
