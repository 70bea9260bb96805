"""Tests for the business rules of individual jobs, using small synthetic datasets."""

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quarterbell.conventions import SOURCE_API, SOURCE_EXCEL
from quarterbell.operators.events import stamp_all_day_events
from quarterbell.operators.prices import compute_ewma_volatility
from quarterbell.operators.records import quote_columns
from quarterbell.operators.units import TOTAL_COLUMNS, convert_totals_to_yen
from quarterbell.plans import (
    announcements,
    events,
    listings,
    quotes,
    requests,
    statements,
)
from quarterbell.plans.archive import Archive
from quarterbell.plans.archive_sql import FULL_CODE, build_statement
from quarterbell.sinks.tables import Table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_tuples,
    run_sql,
    make_sheet_row,
)


def make_market_day_rows(**divisions):
    return [
        {"market_date": f"2024-1-{day[1:]}", "holiday_division": division}
        for day, division in divisions.items()
    ]


def test_holiday_division_or_trading_flag_marks_day_as_closed(
    spark, folder, output_dir
):
    rows = [
        ("2024-01-01", "0", False),
        ("2024-01-02", "1", True),
        ("2024-01-03", "0", True),
        ("2024-01-04", "1", False),
        ("2024-1-4", "1", True),
        ("2024-01-05", None, None),
        ("someday", "0", False),
        ("never", "1", True),
        ("", "0", False),
    ]
    columns = ("market_date", "holiday_division", "is_trading_day")
    folder.add("market_days", *(dict(zip(columns, row)) for row in rows))
    holidays = events.holiday_events(spark, str(folder), output_dir).collect()
    assert sorted(event.uid for event in holidays) == [
        f"holiday-2024-01-0{day}" for day in (1, 3, 4)
    ]
    assert len({event.created_at for event in holidays}) == 1 and holidays[0].created_at
    rejects_df = Table(spark, f"{output_dir}/holiday_rejects").read()
    assert collect_tuples(rejects_df) == [("someday", "0", False, None)]


def test_event_timestamp_is_truncated_to_date(spark):
    events_df = spark.createDataFrame(
        [("u", datetime(2024, 1, 15, 10))], "uid string, event_date timestamp_ntz"
    )
    created_at = datetime(2024, 1, 1, 12)
    assert collect_tuples(stamp_all_day_events(events_df, created_at)) == [
        ("u", date(2024, 1, 15), True, created_at)
    ]


def test_sources_can_be_reprioritized_or_disabled(spark, folder):
    folder.add("api_announcements", {"announcement_date": "2024-5-10", "code": "1301"})
    folder.add("workbook_rows", make_sheet_row(datetime(2024, 5, 10, 15), 1301))

    def get_merged_rows(**options):
        merged_df = announcements.merge_by_source_priority(
            spark, str(folder), **options
        )
        return collect_tuples(merged_df, "source", "company_name")

    assert (
        get_merged_rows() == get_merged_rows(use_workbooks=False) == [(SOURCE_API, "")]
    )
    excel_first_rows = get_merged_rows(priority=(SOURCE_EXCEL, SOURCE_API))
    assert (
        excel_first_rows
        == get_merged_rows(use_service=False)
        == [(SOURCE_EXCEL, "Alpha")]
    )
    assert get_merged_rows(use_service=False, use_workbooks=False) == []
    with pytest.raises(ValueError, match="priority"):
        get_merged_rows(priority=("fax",))


def test_horizon_filters_only_holidays_and_invalid_dates_are_rejected(
    spark, folder, output_dir
):
    dates = [("2020-01-01", None), ("soon", "2024-01-02"), ("", "")]
    folder.add(
        "api_announcements",
        *(
            {"scheduled_date": scheduled, "announcement_date": announced}
            for scheduled, announced in dates
        ),
    )
    folder.add("market_days", *make_market_day_rows(d1="0", d2="0", d4="0", d5="0"))
    calendar_df = events.event_calendar(
        spark, str(folder), output_dir, run_date=date(2024, 1, 2), horizon_days=2
    )
    uids = ["-announcement-2020-01-01", "holiday-2024-01-02", "holiday-2024-01-04"]
    assert collect_tuples(calendar_df, "uid") == list(zip(uids))
    assert collect_tuples(
        Table(spark, f"{output_dir}/event_rejects").read(), "date_text"
    ) == [("soon",)]


def test_fallback_applies_only_to_rejected_requests(spark, folder, output_dir):
    folder.add("market_days", *make_market_day_rows(d1="0", d2="1", d3="1"))
    base_request = {
        "endpoint": "market_days",
        "from_date": date(2024, 1, 2),
        "holiday_division": "0",
    }
    folder.add(
        "api_requests",
        {**base_request, "request_id": 1, "message": "2024-01-01 ~ 2024-01-02"},
        {
            **base_request,
            "request_id": 2,
            "status": 400,
            "message": "2024-01-01 ~ 2024-01-02",
        },
        {
            **base_request,
            "request_id": 3,
            "status": 400,
            "message": "2024-01-02~2024-01-01, 2024-01-01~2024-01-03",
        },
        {**base_request, "request_id": 4, "status": 500},
    )

    def get_request_days(**options):
        result_df = requests.market_days_with_fallback(
            spark, str(folder), output_dir, **options
        )
        return [
            (request_id, day.day) for request_id, day, *_ in collect_tuples(result_df)
        ]

    assert get_request_days() == [(2, 1), (2, 2)]
    assert get_request_days(clamp=True) == [(2, 2)]
    unanswered_df = Table(spark, f"{output_dir}/unanswered_requests").read()
    assert collect_tuples(unanswered_df, "request_id") == [(3,), (4,)]


def test_quote_on_non_trading_day_bounds_backfill_range_without_splitting_gap(
    spark, folder
):
    folder.add(
        "market_days",
        *make_market_day_rows(d1="0", d2="1", d3="0", d4="1", d5="1", d6="1"),
    )
    folder.add(
        "daily_quotes",
        *({"code": "1", "quote_date": f"2024-1-{day}"} for day in (1, 3, 5, 20)),
    )
    assert collect_tuples(quotes.plan_quote_backfill(spark, str(folder))) == [
        ("1", date(2024, 1, 2), date(2024, 1, 4), 2),
        ("1", date(2024, 1, 6), date(2024, 1, 6), 1),
    ]


def test_missing_quote_columns_become_typed_nulls(spark):
    partial_df = spark.createDataFrame(
        [("1", 2.0, "extra")], ["code", "volume", "remark"]
    )
    projected_df = partial_df.select(*quote_columns(partial_df))
    assert Counter(dtype for _, dtype in projected_df.dtypes) == {
        "string": 1,
        "double": 14,
        "date": 1,
    }


@pytest.mark.parametrize(("decay", "n_days"), [(0.94, 16_000), (0.1, 900)])
def test_ewma_volatility_matches_recurrence_on_long_series(spark, decay, n_days):
    rng = random.Random(1)
    log_returns = [rng.gauss(0, 0.02) for _ in range(n_days)]
    variances = accumulate(
        (log_return**2 for log_return in log_returns),
        lambda acc, x: decay * acc + (1 - decay) * x,
    )
    rows = [
        ("1", date.fromordinal(720_000 + n), log_return)
        for n, log_return in enumerate(log_returns)
    ]
    result_df = compute_ewma_volatility(
        spark.createDataFrame(rows, ["code", "quote_date", "log_return"]), decay
    )
    expected = [
        (n, math.sqrt(245 * variance)) for n, variance in enumerate(variances, 1)
    ]
    assert_same_rows(collect_tuples(result_df, "n_returns", "volatility"), expected)


def test_source_agreement_matches_python_reference(spark, data_dir):
    candidates_sql = f"""select {FULL_CODE}, event_date, source, company_name, fiscal_quarter
        from candidates where code <> '' order by source_file, row_pos"""
    sources_by_key = {}
    for code, day, source, *details in run_sql(
        data_dir, build_statement(candidates_sql)
    )[1]:
        sources_by_key.setdefault((code, day), {}).setdefault(source, details)
    expected = []
    for key, by_source in sources_by_key.items():
        names, quarters = zip(
            *(by_source.get(source, ("", "")) for source in (SOURCE_API, SOURCE_EXCEL))
        )
        normalized_match = (
            "normalized"
            if len(set(map(brute_force.name_key, names))) == 1
            else "different"
        )
        name_match = (
            ("exact" if len(set(names)) == 1 else normalized_match)
            if all(names)
            else None
        )
        found_in = (
            "both"
            if len(by_source) == 2
            else "service" if SOURCE_API in by_source else "workbook"
        )
        expected.append(
            (
                *key,
                found_in,
                name_match,
                len(set(quarters)) == 1 if all(quarters) else None,
            )
        )
    assert_same_rows(
        announcements.source_agreement(spark, data_dir).collect(), expected
    )


def test_issuer_clusters_match_connected_components_of_codes_and_names(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    rows = read_input_rows(data_dir, "listed_info") + read_input_rows(
        data_dir, "api_announcements"
    )
    pairs = {
        (row["code"], brute_force.name_key(row["company_name"]))
        for row in rows
        if row["code"]
    }
    component_by_node = brute_force.components(
        [
            (("code", code), ("name", name) if name else ("code", code))
            for code, name in pairs
        ]
    )
    issuer_by_code = {code: component_by_node["code", code][1] for code, _ in pairs}
    cluster_sizes = Counter(issuer_by_code.values())
    expected = [
        (code, issuer, cluster_sizes[issuer]) for code, issuer in issuer_by_code.items()
    ]
    assert max(cluster_sizes.values()) > 2
    assert_same_rows(
        listings.issuer_identity_clusters(spark, data_dir).collect(), expected
    )


def test_units_are_inferred_from_highest_priority_evidence(spark, folder):
    def make_disclosure(number, code="1", **fields):
        return {
            "disclosure_number": number,
            "local_code": code,
            "disclosed_date": "2024-05-10",
            **fields,
        }

    folder.add(
        "fin_statements",
        make_disclosure(
            "a",
            profit="50",
            earnings_per_share="25",
            average_number_of_shares="2000000.0",
        ),
        make_disclosure(
            "b", forecast_profit="-60000", forecast_earnings_per_share="-30"
        ),
        make_disclosure("c", net_sales="7"),
        make_disclosure(
            "d", code="2", profit="0", earnings_per_share="0", issued_shares="5"
        ),
    )
    normalized_df = statements.normalize_statement_units(spark, str(folder))
    assert collect_tuples(
        normalized_df, "disclosure_number", "unit", "evidence", "amount_yen"
    ) == [
        ("a", 10**6, "own_shares", Decimal(50 * 10**6)),
        ("b", 10**3, "issuer_shares", Decimal(-60 * 10**6)),
        ("c", 10**6, "issuer_habit", Decimal(7 * 10**6)),
        ("d", 1, "assumed", Decimal(0)),
    ]


def test_scaled_totals_are_converted_back_to_yen(spark, data_dir):
    yen_df = Archive(spark, data_dir).disclosures()
    exponent = "pmod(hash(code), 3) * 3"
    scaled_df = yen_df.withColumns(
        {name: F.expr(f"concat({name}, 'E-', {exponent})") for name in TOTAL_COLUMNS}
    )
    key_columns = ["disclosure_number", "item"]
    normalized_df = convert_totals_to_yen(scaled_df)
    assert set(collect_tuples(normalized_df, "unit")) == {(1,), (10**3,), (10**6,)}
    assert collect_tuples(normalized_df, *key_columns, "amount_yen") == collect_tuples(
        convert_totals_to_yen(yen_df), *key_columns, "stated_amount"
    )


def test_unit_normalization_removes_scale_jumps_in_regional_totals(spark, data_root):
    totals_df = statements.normalize_regional_units(spark, str(data_root / "sf0.1"))
    assets_by_code = totals_df.filter(
        "item = 'total_assets' and stated_amount > 0"
    ).groupBy("code")
    has_jump_exprs = (
        F.max(name) / F.min(name) > 100 for name in ("stated_amount", "amount_yen")
    )
    _, stated_jumps, normalized_jumps = zip(
        *assets_by_code.agg(*has_jump_exprs).collect()
    )
    assert sum(stated_jumps) > 100 and sum(normalized_jumps) <= 0.02 * sum(stated_jumps)
