"""Test jobs on small synthetic edge cases against hand-calculated results.

Each example is named after the job it tests. It populates an input folder and returns the columns
to compare, followed by the expected rows. Dates in 2024 are abbreviated to ``MM-DD`` in both the
input and the expected rows.
"""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    Folder,
    assert_same_rows,
    get_jobs_with_fixed_date,
    make_sheet_row,
)

EXAMPLES = {}


def example(fill):
    EXAMPLES[fill.__name__] = fill
    return fill


def to_iso_date(day):
    return f"2024-{day}" if len(day) == 5 else day


def at(day, hour=0):
    return datetime.fromisoformat(to_iso_date(day)).replace(hour=hour)


def to_date(day):
    return at(day).date()


def stringify_values(fields):
    return {
        name: None if value is None else str(value) for name, value in fields.items()
    }


def bar(code, day, close=None, fetched="01-01", **fields):
    row = stringify_values(
        {"code": code, "quote_date": to_iso_date(day), "close_price": close, **fields}
    )
    return row | {"fetched_at": at(fetched)}


def make_listing(code, day, **fields):
    return {"code": code, "snapshot_date": to_iso_date(day), **fields}


def plan(code, day, fetched="01-01", **fields):
    return {
        "code": code,
        "scheduled_date": to_iso_date(day),
        "fetched_at": at(fetched),
        **fields,
    }


def make_edition_row(code, day, fetched, name="Alpha"):
    return make_sheet_row(at(day), code, name, fetched_at=at(fetched, 18))


def make_filing(number, code, day, **fields):
    base_fields = {
        "disclosure_number": number,
        "local_code": code,
        "disclosed_date": to_iso_date(day),
    }
    return stringify_values(base_fields | fields)


def report(number, code, day, period_end="03-31", period="FY", **fields):
    type_fields = {
        "type_of_document": f"{period}FinancialStatements",
        "type_of_current_period": period,
    }
    return make_filing(
        number,
        code,
        day,
        current_period_end_date=to_iso_date(period_end),
        **type_fields,
        **fields,
    )


def forecast(number, code, day, amount, year_end="03-31", **fields):
    year_fields = {"current_fiscal_year_end_date": to_iso_date(year_end)}
    return make_filing(
        number, code, day, forecast_profit=amount, **year_fields, **fields
    )


def make_lookup_requests(endpoint, *filters):
    return [
        {"request_id": n, "endpoint": endpoint, **params}
        for n, params in enumerate(filters, 1)
    ]


def add_new_year_market_days(folder):
    """Add market days for January 2024, including duplicate, conflicting and invalid rows.

    Days 1 (a Monday) and 2 are closed, 3 is unknown, 4 is closed, 5 is a half day, 6 to 8 are
    closed, 9 is open and 10 is closed.
    """
    divisions = {
        1: "0",
        2: "0",
        4: "1",
        5: "2",
        6: "0",
        7: "0",
        8: "0",
        9: None,
        10: "0",
    }
    rows = [
        {"market_date": f"2024-1-{n}", "holiday_division": d}
        for n, d in divisions.items()
    ]
    conflicting_row = {"market_date": "2024-01-04", "is_trading_day": False}
    folder.add(
        "market_days", *rows, rows[0], conflicting_row, {"market_date": "2024-01-32"}
    )


@example
def listed_info_as_of(folder):
    versions = [
        make_listing("A", "01-31", company_name=name) for name in ("draft", "final")
    ]
    folder.add(
        "listed_info", *versions, make_listing("B", "01-31"), make_listing("A", "02-29")
    )
    lookups = [
        ("A", "01-30"),
        ("A", "01-31"),
        ("B", "02-28"),
        ("B", "02-29"),
        ("", "02-01"),
    ]
    filters = [{"code": code, "on_date": to_date(day)} for code, day in lookups]
    filters += [
        {"requested_at": at("03-01")},
        {"on_date": to_date("03-01"), "status": 400},
    ]
    folder.add("api_requests", *make_lookup_requests("info", *filters))
    return (
        "request_id code snapshot_date company_name",
        (2, "A", "01-31", "final"),
        (3, "B", "01-31", None),
        (5, "A", "01-31", "final"),
        (5, "B", "01-31", None),
        (6, "A", "02-29", None),
    )


@example
def answer_quote_requests(folder):
    versions = [bar("A", "01-31", 11, fetched="02-02"), bar("A", "01-31", 10)]
    folder.add("daily_quotes", *versions, bar("A", "02-01", "-"), bar("B", "02-02", 5))
    filters = [
        {"code": "A", "from_date": to_date("01-31"), "to_date": to_date("01-31")},
        {"code": "", "from_date": to_date("02-01")},
        {"code": "B", "on_date": to_date("01-01")},
        {"code": "a"},
        {"from_date": to_date("02-02"), "to_date": to_date("02-01")},
    ]
    folder.add("api_requests", *make_lookup_requests("daily_quotes", *filters))
    return (
        "request_id code quote_date close_price",
        (1, "A", "01-31", 11.0),
        (2, "A", "02-01", None),
        (2, "B", "02-02", 5.0),
        (3, "B", "02-02", 5.0),
    )


@example
def answer_statement_requests(folder):
    versions = [
        make_filing("1", "A", "05-10", profit=profit) for profit in ("flash", "1,2")
    ]
    folder.add(
        "fin_statements",
        *versions,
        make_filing("2", "B", "05-11"),
        make_filing("3", "", "05-10"),
    )
    filters = [
        {"on_date": to_date("05-10")},
        {"on_date": to_date("05-10"), "from_date": to_date("05-11")},
        {"code": "B", "to_date": to_date("05-11")},
        {"code": "B", "to_date": to_date("05-10")},
    ]
    folder.add("api_requests", *make_lookup_requests("statements", *filters))
    return "request_id disclosure_number profit", (1, "1", "1,2"), (3, "2", None)


@example
def filter_key_and_dates(folder):
    add_new_year_market_days(folder)
    folder.add("daily_quotes", bar("A", "01-04"), bar("A", "01-04"), bar("B", "01-05"))
    folder.add(
        "listed_info",
        make_listing("A", "01-31"),
        make_listing("B", "01-31"),
        make_listing("A", "02-29"),
    )
    folder.add(
        "fin_statements", make_filing("1", "A", "05-10"), make_filing("2", "A", "05-10")
    )
    filters = [
        {
            "holiday_division": "0",
            "from_date": to_date("01-02"),
            "to_date": to_date("01-07"),
        },
        {"holiday_division": ""},
        {"endpoint": "daily_quotes", "code": ""},
        {"endpoint": "daily_quotes", "code": "B", "to_date": to_date("01-04")},
        {"endpoint": "info", "on_date": to_date("02-28")},
        {"endpoint": "info", "on_date": to_date("01-30")},
        {"endpoint": "statements", "code": "A", "on_date": to_date("05-10")},
        {"endpoint": "announcement"},
    ]
    folder.add("api_requests", *make_lookup_requests("market_days", *filters))
    return "request_id n_rows", *enumerate([3, 9, 2, 0, 2, 0, 2], 1)


@example
def distinct_events(folder):
    folder.add(
        "api_announcements",
        plan("1", "2024-5-9", company_name="Zeta"),
        plan("1", "05-10"),
    )
    folder.add("workbook_rows", make_edition_row("1", "05-09", "01-01"))
    return (
        "uid summary",
        ("1-announcement-2024-05-09", "[決算] Alpha (1) Q1 2025"),
        ("1-announcement-2024-05-10", "[決算]  (1)"),
    )


@example
def backfill_calendar_runs(folder):
    add_new_year_market_days(folder)
    dates = [("01-02", "01-02"), ("2025-01-01", "01-02"), ("2025-01-02", "01-01")]
    dates += [("06-01", "01-03")]
    folder.add(
        "api_announcements", *(plan("A", day, fetched) for day, fetched in dates)
    )
    runs = [
        {"requested_at": at(day, 23), "status": 500}
        for day in ("01-02", "01-02", "01-03")
    ]
    folder.add("api_requests", *make_lookup_requests("market_days", *runs))
    return (
        "run_date horizon_end n_closures n_announcements n_upcoming",
        ("01-02", "2025-01-01", 6, 3, 2),
        ("01-03", "2025-01-02", 5, 4, 3),
    )


def add_editions(folder):
    """Add an announcement that is rescheduled and then reverted, using both code formats."""
    editions = [
        (1301, "05-10", "04-01"),
        ("13010", "05-14", "04-02"),
        (1301, "05-14", "04-03"),
    ]
    latest_row = make_edition_row(1301, "05-10", "05-15", "Renamed")
    folder.add(
        "workbook_rows", latest_row, *(make_edition_row(*args) for args in editions)
    )
    folder.add("workbook_rows", make_edition_row(2, "05-01", "04-01"))


@example
def current_schedule(folder):
    add_editions(folder)
    return (
        "code event_date company_name superseded_dates",
        ("13010", "05-10", "Renamed", "2024-05-14"),
        ("00020", "05-01", "Alpha", ""),
    )


@example
def announcement_reschedules(folder):
    add_editions(folder)
    return (
        "code old_date new_date days_moved notice_days",
        ("13010", "05-10", "05-14", 4, 38),
        ("13010", "05-14", "05-10", -4, -1),
    )


@example
def announcements_with_listing(folder):
    folder.add(
        "listed_info",
        make_listing("13010", "01-31", market_code="M"),
        make_listing("B", "02-29"),
    )
    folder.add(
        "api_announcements", *(plan("1301", day) for day in ("01-30", "01-31", "02-29"))
    )
    return (
        "event_date snapshot_date listed market_code",
        ("01-30", None, False, None),
        ("01-31", "01-31", True, "M"),
        ("02-29", "02-29", False, None),
    )


@example
def announcements_on_closed_days(folder):
    add_new_year_market_days(folder)
    days = ("01-01", "01-03", "01-05", "01-07", "01-10")
    folder.add(
        "api_announcements", *(plan("A", day) for day in days), plan("", "01-06")
    )
    return (
        "event_date previous_open next_open",
        ("01-01", None, "01-05"),
        ("01-07", "01-05", "01-09"),
        ("01-10", "01-09", None),
    )


@example
def announcement_peak_days(folder):
    folder.add("listed_info", make_listing("A", "01-01", market_code="M"))
    codes_by_day = {"03-01": "AB", "03-02": "BC", "03-31": "B", "04-01": "B"}
    folder.add(
        "api_announcements",
        *(plan(code, day) for day in codes_by_day for code in codes_by_day[day]),
    )
    return (
        "scope market_code event_date n_announcements quarter_share day_rank",
        ("all", "", "03-01", 2, 0.4, 1),
        ("all", "", "03-02", 2, 0.4, 1),
        ("all", "", "03-31", 1, 0.2, 3),
        ("all", "", "04-01", 1, 1.0, 1),
        ("market", "M", "03-01", 1, 1.0, 1),
        ("market", "", "03-01", 1, 0.25, 2),
        ("market", "", "03-02", 2, 0.5, 1),
        ("market", "", "03-31", 1, 0.25, 2),
        ("market", "", "04-01", 1, 1.0, 1),
    )


@example
def schedule_vs_disclosure(folder):
    filings = [
        ("A", "05-31"),
        ("B", "06-01"),
        ("C", "04-29"),
        ("C", "05-03"),
        ("D", "04-01"),
    ]
    filings += [("E", "05-01"), ("E", "05-01"), ("F", "03-31")]
    reports = (report(number, *args) for number, args in enumerate(filings))
    folder.add("fin_statements", *reports, make_filing(9, "F", "05-01"))
    folder.add("api_announcements", *(plan(code, "05-01") for code in "ABCDEF"))
    return (
        "code disclosure_number days_late outcome",
        ("A", "0", 30, "late"),
        ("B", None, None, "unmatched"),
        ("C", "2", -2, "early"),
        ("D", "4", -30, "early"),
        ("E", "5", 0, "on_time"),
        ("F", None, None, "unmatched"),
    )


@example
def days_to_next_announcement(folder):
    add_new_year_market_days(folder)
    folder.add(
        "daily_quotes", *(bar("A", day) for day in ("01-03", "01-04", "01-09", "01-10"))
    )
    folder.add("api_announcements", plan("A", "01-09", fetched="01-03"))
    return (
        "quote_date next_date calendar_days open_days",
        ("01-03", None, None, None),
        ("01-04", "01-09", 5, 2),
        ("01-09", "01-09", 0, 0),
        ("01-10", None, None, None),
    )


@example
def unannounced_reports(folder):
    reports = (report(code, code, "05-10") for code in "ABC")
    folder.add("fin_statements", *reports, report("corrected", "A", "05-20"))
    folder.add(
        "api_announcements", plan("A", "05-10", "05-09"), plan("B", "05-10", "05-10")
    )
    return "code first_seen", ("B", at("05-10")), ("C", None)


@example
def earnings_preview(folder):
    schedule = [
        ("A", "12-31"),
        ("A", "2025-01-01"),
        ("A", "2025-02-01"),
        ("B", "2026-01-01"),
    ]
    schedule += [
        ("C", "2026-01-02"),
        ("D", "2025-02-01", "2025-01-01"),
        ("E", "2025-03-01"),
    ]
    folder.add("api_announcements", *(plan(*args) for args in schedule))
    folder.add("listed_info", make_listing("A", "12-30", market_code="M"))
    late_correction = bar("A", "12-27", 99, fetched="2025-01-01")
    folder.add(
        "daily_quotes", bar("A", "12-27", 10), late_correction, bar("A", "12-30", 0)
    )
    half_year = {
        "current_fiscal_year_end_date": "2025-03-31",
        "profit": 30,
        "forecast_profit": 100,
    }
    folder.add(
        "fin_statements",
        *(report(code, code, "11-01", "09-30", "2Q", **half_year) for code in "AE"),
        forecast(1, "A", "12-01", 120, "2025-03-31"),
        forecast(2, "A", "12-02", 5),
        forecast(3, "E", "10-01", 60, "2026-03-31"),
    )
    return (
        "code event_date market_code close_price profit forecast_profit progress",
        ("A", "2025-01-01", "M", 10.0, 30, 120, 0.25),
        ("B", "2026-01-01", None, None, None, None, None),
        ("E", "2025-03-01", None, None, 30, 60, None),
    )


@example
def open_day_index(folder):
    add_new_year_market_days(folder)
    return (
        "market_date day_state open_ordinal previous_open next_open",
        *(
            (f"01-0{n}", "unknown" if n == 3 else "closed", 0, None, "01-05")
            for n in (1, 2, 3, 4)
        ),
        ("01-05", "open", 1, None, "01-09"),
        *((f"01-0{n}", "closed", 1, "01-05", "01-09") for n in (6, 7, 8)),
        ("01-09", "open", 2, "01-05", None),
        ("01-10", "closed", 2, "01-09", None),
    )


@example
def closure_spans(folder):
    add_new_year_market_days(folder)
    return (
        "first_date last_date n_days n_weekdays reopens_on",
        ("01-01", "01-02", 2, 2, "01-05"),
        ("01-04", "01-04", 1, 1, "01-05"),
        ("01-06", "01-08", 3, 1, "01-09"),
        ("01-10", "01-10", 1, 1, None),
    )


@example
def market_day_conflicts(folder):
    add_new_year_market_days(folder)
    return "market_date", ("01-04",)


def add_listings(folder):
    """Add snapshots in which A changes twice, and B is absent in March but returns unchanged."""
    snapshots = zip(
        ("01-31", "02-29", "03-31", "04-30"), ("Old", "Old", "New", ""), "1122"
    )
    listings_a = (
        make_listing("A", day, company_name=name, market_code=code)
        for day, name, code in snapshots
    )
    listings_b = (
        make_listing("B", day, company_name="Beta")
        for day in ("01-31", "02-29", "04-30")
    )
    folder.add("listed_info", *listings_a, *listings_b)


@example
def listing_history(folder):
    add_listings(folder)
    return (
        "code valid_from valid_to company_name n_snapshots",
        ("A", "01-31", "03-31", "Old", 2),
        ("A", "03-31", "04-30", "New", 1),
        ("A", "04-30", None, "", 1),
        ("B", "01-31", "03-31", "Beta", 2),
        ("B", "04-30", None, "Beta", 1),
    )


@example
def listing_changes(folder):
    add_listings(folder)
    return (
        "code snapshot_date change old_value new_value",
        ("A", "03-31", "renamed", "Old", "New"),
        ("A", "03-31", "moved", "1", "2"),
        ("B", "03-31", "delisted", "Beta", None),
        ("B", "04-30", "listed", None, "Beta"),
    )


@example
def quote_corrections(folder):
    versions = [("120", 5), ("1.2E2", 5), ("-", 5), (None, 5), ("120", 5), ("120", 6)]
    folder.add(
        "daily_quotes", *(bar("A", "01-04", close, volume=n) for close, n in versions)
    )
    folder.add("daily_quotes", bar("A", "01-05", 7))
    return (
        "record_id old_close new_close old_volume new_volume",
        (3, 120.0, None, 5.0, 5.0),
        (5, None, 120.0, 5.0, 5.0),
        (6, 120.0, 120.0, 5.0, 6.0),
    )


@example
def monthly_bars(folder):
    folder.add(
        "daily_quotes",
        bar(
            "A", "01-04", 10, high_price=15, low_price=9, volume=10, turnover_value=100
        ),
        bar(
            "A", "01-05", 12, open_price=11, low_price=8, volume=30, turnover_value=380
        ),
        bar(
            "A",
            "01-31",
            None,
            open_price=13,
            high_price=14,
            volume=60,
            turnover_value=0,
        ),
        bar("A", "02-01"),
    )
    return (
        "month_start n_bars open_price high_price low_price close_price volume vwap",
        ("01-01", 3, 11.0, 15.0, 8.0, 12.0, 100.0, 12.0),
        ("02-01", 1, None, None, None, None, None, None),
    )


@example
def market_beta(folder):
    """Log returns are 3, -1 and 1 times a base series, so the market return equals that series."""
    for code, factor, n_days in (("A", 3, 31), ("B", -1, 31), ("C", 1, 30)):
        closes = (math.exp(factor * (n % 3) / 100) for n in range(n_days))
        folder.add(
            "daily_quotes",
            *(bar(code, f"01-{n:02d}", c) for n, c in enumerate(closes, 1)),
        )
    return "code n_days beta correlation", ("A", 30, 3.0, 1.0), ("B", 30, -1.0, -1.0)


@example
def sector_daily_returns(folder):
    members = [("A", "01-01"), ("B", "01-01"), ("A", "01-04")]
    folder.add(
        "listed_info", *(make_listing(*args, sector17_code="1") for args in members)
    )
    split_bar = bar("A", "01-04", 90, adjustment_factor=0.5)
    other_bars = (
        bar(code, day, 10) for code in "BC" for day in ("01-02", "01-03", "01-04")
    )
    folder.add(
        "daily_quotes",
        bar("A", "01-02", 100),
        bar("A", "01-03", 120),
        split_bar,
        *other_bars,
    )
    return (
        "quote_date n_codes mean_growth index_level",
        ("01-03", 2, 1.1, 110.0),
        ("01-04", 1, 1.5, 165.0),
    )


@example
def top_turnover_by_day(folder):
    turnovers = dict.fromkeys("ABCDEFGHIJ", 5) | {"K": 50, "L": 0, "M": -9}
    folder.add(
        "daily_quotes",
        *(bar(c, "01-04", turnover_value=n) for c, n in turnovers.items()),
    )
    folder.add("api_announcements", plan("K", "01-04"), plan("A", "01-05"))
    tied_rows = ((rank, code, 0.05, False) for rank, code in enumerate("ABCDEFGHI", 2))
    return "turnover_rank code day_share announces", (1, "K", 0.5, True), *tied_rows


@example
def typed_statements(folder):
    fields = {
        "profit": "1e3",
        "equity": "n/a",
        "issued_shares": "90.0",
        "treasury_shares": "1.5",
    }
    flags = {"retrospective_restatement": "true", "other_accounting_changes": "TRUE"}
    latest_filing = make_filing(1, "A", "2024-5-10", **fields, **flags)
    folder.add("fin_statements", make_filing(1, "A", "05-09"), latest_filing)
    columns = " ".join(["disclosed_date", *fields, *flags])
    return columns, ("05-10", 1000, None, 90, None, True, None)


@example
def statement_facts(folder):
    amounts = {
        "profit": 0,
        "forecast_solo_profit": "-1.00005",
        "next_forecast_profit": "2E1",
    }
    excluded_fields = {
        "equity": "1e20",
        "net_sales": "1,000",
        "total_assets": "",
        "issued_shares": 5,
    }
    folder.add(
        "fin_statements", make_filing(1, "A", "05-10", **amounts, **excluded_fields)
    )
    return (
        "item basis non_consolidated amount",
        ("profit", "result", False, 0),
        ("forecast_solo_profit", "forecast", True, Decimal("-1.0001")),
        ("next_forecast_profit", "next_year_forecast", False, 20),
    )


@example
def standalone_quarters(folder):
    periods = [("2023-03-31", "1Q", 40), ("2023-06-30", "2Q", 30), ("03-31", "1Q", 50)]
    periods += [("06-30", "2Q", 120), ("12-31", "FY", 300)]
    for end, period, sales in periods:
        fields = {
            "current_fiscal_year_end_date": f"{to_iso_date(end)[:4]}-12-31",
            "net_sales": sales,
        }
        folder.add("fin_statements", report(end, "A", end, end, period, **fields))
    return (
        "fiscal_month quarter_no quarter_sales sales_ratio",
        ("2023-12", 1, 40, None),
        ("2023-12", 2, -10, None),
        ("2024-12", 1, 50, 1.25),
        ("2024-12", 2, 70, None),
        ("2024-12", 4, None, None),
    )


@example
def forecast_revisions(folder):
    next_year = {"next_fiscal_year_end_date": "2024-03-31", "next_forecast_profit": 100}
    folder.add(
        "fin_statements",
        forecast(1, "A", "2023-05-10", 7, "2023-03-31", **next_year),
        forecast(2, "A", "01-10", "1E2", **next_year | {"next_forecast_profit": 1}),
        forecast(3, "A", "01-20", ""),
        forecast(4, "A", "02-01", 90, disclosed_time="15:00:00"),
        forecast(5, "A", "02-01", 120),
    )
    return (
        "disclosure_number old_forecast new_forecast direction",
        ("5", 100, 120, "up"),
        ("4", 120, 90, "down"),
    )


@example
def earnings_surprise(folder):
    forecasts = [
        ("A", "01-10", 200),
        ("A", "05-09", 90),
        ("B", "05-09", 100),
        ("C", "05-09", 101),
    ]
    forecasts += [("D", "05-10", 50)]
    folder.add(
        "fin_statements",
        *(forecast(number, *args) for number, args in enumerate(forecasts)),
        *(report(code, code, "05-10", profit=100) for code in "ABCD"),
        report("without profit", "A", "05-01"),
        report("corrected", "A", "06-01", profit=1),
    )
    return (
        "disclosure_number last_forecast surprise outcome",
        ("A", 90, 10, "beat"),
        ("B", 100, 0, "met"),
        ("C", 101, -1, "missed"),
        ("D", None, None, "no_forecast"),
    )


@example
def earnings_price_reaction(folder):
    sessions = {
        "05-01": 100,
        "05-02": 110,
        "05-03": 220,
        "05-11": 55,
        "05-12": 50,
        "05-13": 300,
    }
    folder.add(
        "daily_quotes", *(bar("A", day, n, volume=n) for day, n in sessions.items())
    )
    disclosure_times = [
        ("05-02", "14:59:59"),
        ("05-02", "15:00:00"),
        ("05-02", None),
        ("05-04", "09:00:00"),
    ]
    disclosure_times += [("05-03", "16:00:00"), ("05-01", "09:00:00")]
    for number, (day, time) in enumerate(disclosure_times, 1):
        folder.add(
            "fin_statements",
            report(number, "A", day, f"03-0{number}", disclosed_time=time),
        )
    return (
        "disclosure_number reaction_date growth_1 growth_5 volume_ratio",
        ("1", "05-02", 1.1, 3.0, 1.1),
        ("2", "05-03", 2.0, None, 220 / 105),
        ("3", "05-03", 2.0, None, 220 / 105),
        ("4", "05-11", 0.25, None, 55 / (430 / 3)),
    )


@example
def point_in_time_valuation(folder):
    split_bars = (
        bar("A", day, 100, adjustment_factor=0.5) for day in ("03-31", "05-10")
    )
    folder.add(
        "daily_quotes", *split_bars, bar("A", "05-11", 100), bar("A", "05-12", 0)
    )
    per_share_fields = {"earnings_per_share": 20, "book_value_per_share": -1}
    folder.add(
        "fin_statements",
        report(1, "A", "05-10", result_dividend_per_share_annual=4, **per_share_fields),
        report(2, "A", "05-10", "2023-03-31", earnings_per_share=1),
        report(3, "A", "05-01", "04-30", "1Q", earnings_per_share=1),
    )
    return (
        "quote_date disclosure_number price_earnings price_book dividend_yield",
        ("03-31", None, None, None, None),
        ("05-10", None, None, None, None),
        ("05-11", "1", 10.0, None, 0.02),
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_rows(spark, tmp_path, side_by_side, name):
    def abbreviate_date(value):
        return str(value).removeprefix("2024-") if type(value) is date else value

    def run_example(job_name):
        folder = Folder(tmp_path / job_name)
        columns, *expected = EXAMPLES[job_name](folder)
        rows = (
            get_jobs_with_fixed_date()[job_name](spark, str(folder))
            .select(*columns.split())
            .collect()
        )
        return [tuple(map(abbreviate_date, row)) for row in rows], expected

    assert_same_rows(*side_by_side(run_example))
