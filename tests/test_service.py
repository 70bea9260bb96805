"""Test ingestion of the data service's paginated JSON. The malformed bodies here are synthetic."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quarterbell.operators.responses import classify_pulls
from quarterbell.plans import exchange, service
from quarterbell.sinks.tables import Table, overwrite_all
from quarterbell.sources import schemas
from quarterbell.sources.inputs import read_input
from quarterbell.sources.service_pages import inspect_pages, parse_pages
from tests import brute_force
from tests.support import page, collect_tuples

FAILURE_REASON_BY_BODY = {
    '{"info": []}': None,
    ' {"other": 1, "info": [{}, {"Code": 1, "Code": {"x": [2]}}]}\n': None,
    "": "empty",
    None: "empty",
    " ": "malformed",
    "null": "malformed",
    "<html>": "malformed",
    '[{"info": []}]': "malformed",
    '{"info": [{"Code": "1"}': "malformed",
    '{"info": [{}]} and more': "malformed",
    '{"info": [{}]},{"info": [{}]}': "malformed",
    '{"info": [{}]}]}': "malformed",
    '{"info": [{},]}': "malformed",
    "{'info': [{}]}": "malformed",
    '{"info": [{"Extra": "\\u12"}]}': "malformed",
    '{"message": "later"}': "no_records",
    '{"INFO": [{}]}': "no_records",
    '{"info": null}': "no_records",
    '{"info": {"Code": "1"}}': "no_records",
    '{"info": "[{}]"}': "no_records",
    '{"info": [{}, 1]}': "no_records",
    '{"info": [{}, null]}': "no_records",
    '{"info": [[]]}': "no_records",
    '{"\\u0069nfo": [{"Code": "1"}]}': None,
    '{"info": "[{\\"Code\\": \\"3\\"}]", "m": {"info": []}}': "no_records",
    '{"info": [{"Code": "2"}]}], "x": [1': "malformed",
    '{"info": [{}]}, {"_seal": "0"}], "x": [1': "malformed",
    '{"info": [{"Code": "6", "X": {"a": 1, "a": 2}}]}': None,
    '{"info": [{"Code": "4", "Code": "5"}]}': None,
    '{"info": 1, "info": [{"Code": "7"}]}': None,
    '{"info": [{}], "info": 1}': "no_records",
}


@pytest.mark.parametrize(
    "parse", [inspect_pages, lambda df: parse_pages(df, schemas.LISTINGS)]
)
def test_valid_body_is_single_object_with_array_of_objects(spark, folder, parse):
    folder.add(
        "api_responses",
        *({"endpoint": "info", "body": body} for body in FAILURE_REASON_BY_BODY),
    )
    pages_df = parse(read_input(spark, str(folder), "api_responses"))
    reasons = [
        reason for _, reason in collect_tuples(pages_df, "response_id", "reason")
    ]
    assert dict(zip(FAILURE_REASON_BY_BODY, reasons)) == FAILURE_REASON_BY_BODY


def test_loads_and_audits_validate_pages_consistently(spark, folder):
    folder.add(
        "api_responses",
        *({"endpoint": "info", "body": body} for body in FAILURE_REASON_BY_BODY),
    )
    data_dir = str(folder)
    reasons = dict(enumerate(FAILURE_REASON_BY_BODY.values(), 1))
    quarantined = collect_tuples(
        exchange.quarantine_bad_inputs(spark, data_dir), "input_id", "reason"
    )
    assert dict(quarantined) == {
        input_id: reason for input_id, reason in reasons.items() if reason
    }
    states = collect_tuples(
        service.follow_page_cursors(spark, data_dir), "pull_id", "pull_state"
    )
    assert states == [
        (pull_id, "not_started" if reason else "complete")
        for pull_id, reason in reasons.items()
    ]
    loaded_df = service.load_listed_info(spark, data_dir)
    key_columns = ["response_id", "row_pos"]
    codes = [code for *_, code in collect_tuples(loaded_df, *key_columns, "code")]
    assert codes == [None, '{"x":[2]}', "1", "6", "5", "7"]
    assert collect_tuples(
        service.scan_paged_json(spark, data_dir), *key_columns
    ) == collect_tuples(loaded_df, *key_columns)
    drift_df = service.response_schema_drift(spark, data_dir)
    assert collect_tuples(
        drift_df, "field_name", "json_type", "n_records", "share"
    ) == [
        ("Code", "object", 1, 1 / 6),
        ("Code", "string", 4, 4 / 6),
        ("X", "object", 1, 1 / 6),
    ]


def test_keeps_first_valid_response_when_many_pages_are_duplicated(
    spark, folder, as_on_a_cluster
):
    for pull_id in range(20):
        malformed_page = {"endpoint": "info", "body": "{", "pull_id": pull_id}
        valid_pages = [
            page("info", {"Code": code}, pull_id=pull_id)
            for code in ("first", "second")
        ]
        folder.add("api_responses", malformed_page, *valid_pages)
    assert (
        collect_tuples(service.load_listed_info(spark, str(folder)), "code")
        == [("first",)] * 20
    )


def test_statement_fields_map_to_service_json_names():
    assert (len(set(schemas.STATEMENT_FIELDS)), len(schemas.STATEMENT_AMOUNTS)) == (
        107,
        86,
    )
    json_name = schemas.json_name
    assert (
        json_name("next_forecast_solo_profit_q2")
        == "NextYearForecastNonConsolidatedProfit2ndQuarter"
    )
    assert (
        json_name("forecast_distributions_per_unit")
        == "ForecastDistributionsPerUnit(REIT)"
    )


def test_all_declared_statement_fields_appear_in_raw_pages(data_dir):
    observed_fields = {
        name
        for *_, record in brute_force.read_deduplicated_records(data_dir, "statements")
        for name in record
    }
    assert set(schemas.STATEMENTS.json_names.values()) <= observed_fields


def test_exploded_records_match_raw_json(spark, data_dir):
    rows = collect_tuples(
        service.scan_paged_json(spark, data_dir), "response_id", "row_pos", "record"
    )
    parsed = [
        (response_id, row_pos, json.loads(text)) for response_id, row_pos, text in rows
    ]
    assert parsed == brute_force.read_deduplicated_records(data_dir)


def test_quote_load_casts_types_and_quarantines_invalid_input(
    spark, folder, output_dir
):
    bars = [
        {"Date": "2024-02-30", "Code": "1"},
        {
            "Date": "2024-1-5",
            "Code": 13010,
            "Open": 1.5,
            "High": "12E2",
            "Close": "482D",
            "New": 1,
        },
    ]
    folder.add(
        "api_responses",
        page("daily_quotes", *bars, pull_id=1, status=500),
        page("daily_quotes", *bars, pull_id=1),
        page("daily_quotes", {"Date": "2024-01-06", "Code": "landed twice"}, pull_id=1),
    )
    for _ in range(2):
        loaded_df = service.load_daily_quotes(spark, str(folder), output_dir)
    columns = ["response_id", "row_pos", "code", "quote_date", *schemas.PRICE_FIELDS]
    assert collect_tuples(loaded_df, *columns) == [
        (2, 1, "13010", date(2024, 1, 5), 1.5, 1200.0, None, None)
    ]
    rejects_df = Table(spark, f"{output_dir}/quotes_rejects").read()
    assert collect_tuples(rejects_df, "input_id", "row_pos", "reason") == [
        (1, None, "status"),
        (2, 0, "bad_date"),
    ]


def test_market_day_flags_are_parsed_strictly_by_json_type(spark, folder):
    divisions = [0, "0", "02", -1, "-1", 1.0, " 1", "１", True, 10**12, None]
    flags = [True, False, "true", 0, None]
    records = [{"HolidayDivision": value} for value in divisions]
    records += [{"IsTradingDay": value} for value in flags]
    folder.add("api_responses", page("market_days", *records))
    days = service.load_market_days(spark, str(folder)).orderBy("row_pos").collect()
    assert [day.holiday_division for day in days] == [0, 0, 2, -1] + [None] * 12
    assert [day.is_trading_day for day in days] == [None] * 11 + [
        True,
        False,
        None,
        None,
        None,
    ]
    assert service.scan_market_days(spark, str(folder), holiday_division=0).count() == 2


@pytest.mark.parametrize(
    ("job", "filters", "kept"),
    [
        (service.load_daily_quotes, {"code": "1", "from_date": date(2024, 1, 2)}, [2]),
        (service.load_listed_info, {"code": "", "on_date": date(2024, 1, 2)}, [1]),
        (service.load_statements, {"code": "1", "to_date": date(2024, 1, 2)}, [0]),
        (
            service.load_market_days,
            {"from_date": date(2024, 1, 2), "to_date": date(2024, 1, 3)},
            [1, 2],
        ),
    ],
)
def test_loads_apply_request_filters(spark, folder, job, filters, kept):
    records = [
        dict.fromkeys(["Date", "DisclosedDate"], f"2024-1-{day}")
        | dict.fromkeys(["Code", "LocalCode"], str(day % 2))
        for day in (1, 2, 3)
    ]
    endpoints = ("daily_quotes", "info", "statements", "market_days")
    folder.add("api_responses", *(page(endpoint, *records) for endpoint in endpoints))
    assert collect_tuples(job(spark, str(folder), **filters), "row_pos") == list(
        zip(kept)
    )


def test_endpoint_schema_can_be_extended_with_extra_fields(spark, folder):
    record = {"Date": "2024-01-05", "Code": "1", "MorningClose": 7}
    folder.add("api_responses", page("daily_quotes", record))
    loaded_df = service.load_daily_quotes(
        spark, str(folder), extra_fields=("MorningClose", "Code")
    )
    assert collect_tuples(loaded_df, "code", "MorningClose") == [("1", "7")]


def test_unknown_fields_are_preserved_with_json_types(spark, folder, output_dir):
    fields = r'''"Code": "1", "code": " a\"b ", "\u004e": 1.5e2, "Huge": 1e999, "Flag": false,
        "None": null, "Twice": 1, "Twice": "2", "List": [1, "x"], "Map": {"a": {}}, "": ""'''
    folder.add(
        "api_responses",
        {"endpoint": "info", "pull_id": 1, "body": f'{{"info": [{{}}, {{{fields}}}]}}'},
        page("info", {"Again": 1}, pull_id=1),
        page("other", {"Elsewhere": 1}),
        {"endpoint": "market_days", "body": '{"days": [{"Date": "x", "Code": true}]}'},
        {"endpoint": "statements", "body": "{"},
    )
    for _ in range(2):
        extra_fields_df = service.load_extra_fields(
            spark, str(folder), output_dir, array_names=("market_days=days",)
        )
    assert collect_tuples(extra_fields_df) == [
        (1, 1, "", "info", "string", "", None, None),
        (1, 1, "Flag", "info", "boolean", "false", None, None),
        (1, 1, "Huge", "info", "number", None, None, None),
        (1, 1, "List", "info", "array", None, None, '[1,"x"]'),
        (1, 1, "Map", "info", "object", None, None, '{"a":{}}'),
        (1, 1, "N", "info", "number", None, 150.0, None),
        (1, 1, "None", "info", "null", None, None, None),
        (1, 1, "Twice", "info", "string", "2", None, None),
        (1, 1, "code", "info", "string", ' a"b ', None, None),
        (4, 0, "Code", "market_days", "boolean", "true", None, None),
    ]
    rejects_df = Table(spark, f"{output_dir}/extra_fields_rejects").read()
    assert collect_tuples(rejects_df, "input_id", "reason") == [(5, "malformed")]


@pytest.mark.parametrize("load", [service.load_extra_fields, service.load_listed_info])
def test_intermediate_data_is_much_smaller_than_raw_pages(
    spark, folder, monkeypatch, load
):
    pages = [
        page("info", *[{"Code": "7" * 20_000, "Extra": n}] * 20) for n in range(10)
    ]
    folder.add("api_responses", *pages)
    staged_files, sizes = set(), []

    def get_cache_sizes():
        storage_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in storage_infos}

    def measure_and_write(dfs_by_table):
        urls = (url for df in dfs_by_table.values() for url in df.inputFiles())
        staged_files.update(Path(urlparse(url).path) for url in urls)
        sizes.extend(file.stat().st_size for file in staged_files)
        overwrite_all(dfs_by_table)
        sizes.extend(
            size
            for rdd_id, size in get_cache_sizes().items()
            if rdd_id not in existing_caches
        )

    existing_caches = get_cache_sizes()
    monkeypatch.setattr(service, "overwrite_all", measure_and_write)
    assert load(spark, str(folder)).count() == 200
    assert 0 < sum(sizes) < sum(len(response["body"]) for response in pages) / 10
    assert not any(file.exists() for file in staged_files)


def test_extra_field_names_are_case_sensitive(spark, folder):
    folder.add(
        "api_responses", page("daily_quotes", {"Date": "2024-01-05", "date": "x"})
    )
    loaded_df = service.load_daily_quotes(spark, str(folder), extra_fields=("date",))
    assert collect_tuples(loaded_df, "quote_date", "date") == [(date(2024, 1, 5), "x")]


def test_extra_fields_match_python_reference(spark, data_dir):
    expected = {
        (response_id, row_pos, name): value
        for endpoint in schemas.ENDPOINTS
        for response_id, row_pos, record in brute_force.read_deduplicated_records(
            data_dir, endpoint.name
        )
        for name, value in record.items()
        if name not in endpoint.json_names.values()
    }

    def decode_value(row):
        if row.json_type in ("array", "object", "boolean"):
            return json.loads(row.json_value or row.text_value)
        return row.number_value if row.json_type == "number" else row.text_value

    rows = service.load_extra_fields(spark, data_dir).collect()
    assert (
        len(rows) == len(expected) > 0
        and {row[:3]: decode_value(row) for row in rows} == expected
    )


def test_schema_drift_distinguishes_all_json_types_on_any_endpoint(spark, folder):
    values = ["1", 1, 1e300, True, None, [1], {"a": 1}]
    folder.add(
        "api_responses", page("new.kind", *({"f": value} for value in values), {})
    )
    drift_df = service.response_schema_drift(spark, str(folder))
    expected_shares = dict.fromkeys(
        ["string", "boolean", "null", "array", "object"], 1 / 8
    )
    expected_shares["number"] = 2 / 8
    assert dict(collect_tuples(drift_df, "json_type", "share")) == expected_shares


@pytest.mark.parametrize("short_pull_pages", [0, 3, 256])
def test_follows_cursor_chains_of_any_length(spark, folder, short_pull_pages):
    def make_pull(pull_id, *cursor_pairs):
        return [
            page("info", {}, {}, pull_id=pull_id, sent_key=sent_key, cursor=cursor)
            for sent_key, cursor in cursor_pairs
        ]

    cursors = [None, *(f"k{i}" for i in range(70)), None]
    folder.add(
        "api_responses",
        *make_pull(1, (None, "a"), ("a", None), ("a", "ignored"), ("stray", "a")),
        *make_pull(2, (None, "a"), ("a", "b"), ("c", None)),
        *make_pull(3, (None, "a"), ("a", "b"), ("b", "a")),
        *make_pull(4, ("a", None)),
        page("info", pull_id=5, status=500),
        *make_pull(6, *reversed(list(zip(cursors, cursors[1:])))),
        *make_pull(7, (None, "a"), ("a", "a")),
    )
    states_df = classify_pulls(
        read_input(spark, str(folder), "api_responses"), short_pull_pages
    )
    assert collect_tuples(states_df) == [
        (1, "complete", 2, 4, 1, None),
        (2, "interrupted", 2, 4, 1, "b"),
        (3, "loop", 3, 6, 0, None),
        (4, "not_started", 0, 0, 1, None),
        (5, "not_started", 0, 0, 0, None),
        (6, "complete", 71, 142, 0, None),
        (7, "loop", 2, 4, 0, None),
    ]
