"""Tests for column functions, using synthetic edge-case values."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbell.functions import cells, dates, ical, labels, links, numbers, text
from quarterbell.functions.filters import matches_request
from tests import brute_force
from tests.support import cell

CELL_TYPE = "struct<kind: string, text: string, num: double, ts: timestamp_ntz>"
batch_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in df.coalesce(1).select(function(F.col("value"))).collect()
    ]


def assert_column_results(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_parse_date_accepts_only_valid_hyphenated_dates(spark):
    valid = {
        "2024-01-05": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5),
        "0001-1-1": date(1, 1, 1),
    }
    valid |= {
        "2024-02-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024",
        "20240105",
        "2024/01/05",
        "12024-01-05",
    ]
    invalid += [
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "２０２４-01-05",
        "未定",
        "",
        None,
    ]
    assert_column_results(spark, dates.parse_date, valid | dict.fromkeys(invalid))


def test_number_parsers_accept_only_finite_ascii_decimals(spark):
    valid = {
        "120": 120.0,
        " -1.5 ": -1.5,
        ".5": 0.5,
        "5.": 5.0,
        "+12E2": 1200.0,
        "1e-999": 0.0,
    }
    invalid = [
        "-",
        ".",
        "1,250",
        "482D",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "１２０",
        "1e",
        "e1",
    ]
    invalid += ["1 2", "1-2", "1.2.3", "--1", "1\n", "\t1", " ", "", None]
    assert_column_results(spark, numbers.parse_number, valid | dict.fromkeys(invalid))
    assert_column_results(spark, numbers.parse_amount, dict.fromkeys(invalid))


def test_parse_amount_is_exact_and_rounds_half_away_from_zero(spark):
    amounts = {
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049": "0",
        "0E50": "0",
        " 5. ": "5",
    }
    amounts |= {
        "1E-99999999": "0",
        "12345678901234567890.12345": "12345678901234567890.1235",
    }
    expected = {raw_value: Decimal(amount) for raw_value, amount in amounts.items()}
    assert_column_results(
        spark,
        numbers.parse_amount,
        expected | dict.fromkeys(["1E20", "9" * 20 + ".99995"]),
    )


def test_clean_text_strips_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"　a　b\t\n": "a　b", "   ": "", None: "", "a  b": "a  b"}
    assert_column_results(spark, text.clean_text, expected)


def test_name_key_normalizes_width_and_whitespace_but_preserves_case(spark):
    assert_column_results(
        spark, text.name_key, {"Ａｂ　ｶﾞｽ ": "Abガス", "ガ": "ガ", "": "", None: None}
    )


def test_full_code_pads_only_four_character_codes(spark):
    assert_column_results(
        spark,
        text.full_code,
        {"815K": "815K0", "815K0": "815K0", "25": "25", "": "", None: None},
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (
            cells.cell_code,
            {25: "0025", 4821.9: "4821", 13010: "13010", 0.5: "0000", -25: "-025"},
        ),
        (
            cells.cell_code,
            {"25": "25", " 130E0　": "130E0", float("inf"): "inf", None: ""},
        ),
        (
            cells.cell_date,
            {
                datetime(2024, 1, 15, 10): date(2024, 1, 15),
                "2024-01-15": None,
                45306: None,
            },
        ),
        (
            cells.cell_year_end,
            {datetime(2026, 3, 31): "2026-03-31", " 2026-03": " 2026-03", None: ""},
        ),
    ],
)
def test_cells_are_parsed_by_type(spark, read, expected):
    assert apply_column_function(spark, read, map(cell, expected), CELL_TYPE) == list(
        expected.values()
    )


def test_fiscal_year_is_text_before_first_hyphen(spark):
    assert_column_results(
        spark,
        cells.fiscal_year_of,
        {"2026-03-31": "2026", "3月31日": "3月31日", "": ""},
    )


def test_extract_covered_period_returns_first_match_without_validation(spark):
    expected = {
        "plan: 2023-09-10 ~ 2025-09-10.": ("2023-09-10", "2025-09-10"),
        "2024-01-01~2024-12-31 or 2020-01-01~2020-12-31": ("2024-01-01", "2024-12-31"),
        "２０２３-02-30　~\n2022-01-01": ("２０２３-02-30", "2022-01-01"),
    }
    unmatched = dict.fromkeys(
        ["2024-01-01 ～ 2024-12-31", "2024-1-1 ~ 2024-2-2", "", None], (None, None)
    )
    assert_column_results(
        spark,
        lambda message: F.struct(*dates.extract_covered_period(message)),
        expected | unmatched,
    )


def test_horizon_bounds_are_inclusive(spark):
    expected = {
        date(2023, 12, 31): False,
        date(2024, 1, 1): True,
        date(2024, 12, 31): True,
    }
    expected[date(2025, 1, 1)] = False
    assert_column_results(
        spark,
        lambda day: dates.is_within_horizon(day, date(2024, 1, 1)),
        expected,
        "date",
    )
    assert_column_results(
        spark,
        lambda day: dates.horizon_end(day, 30),
        {date(2024, 1, 1): date(2024, 1, 31)},
        "date",
    )


def test_announcement_title_omits_empty_parts(spark):
    expected = {
        ("0025", "A", "Q1", "2025"): "[決算] A (0025) Q1 2025",
        ("0025", "A", "", "3月31日"): "[決算] A (0025) 3月31日",
        (None, None, None, None): "[決算]  ()",
    }

    def build_title(values):
        return labels.announcement_title(*(values[i] for i in range(4)))

    assert_column_results(spark, build_title, expected, "array<string>")


def test_matches_request_ignores_empty_filters_but_not_zero(spark):
    df = spark.createDataFrame(
        [(date(2024, 1, n), n % 2) for n in (1, 2, 3)], "day date, kind int"
    )

    def get_matching_days(**filters):
        return [
            row.day.day
            for row in df.filter(matches_request("day", **filters)).collect()
        ]

    assert get_matching_days(on_date="", from_date=None, kind="") == [1, 2, 3]
    assert get_matching_days(kind=0) == get_matching_days(on_date="2024-01-02") == [2]
    assert get_matching_days(from_date=date(2024, 1, 2), to_date="2024-01-03") == [2, 3]


def test_links_resolve_against_site_root(spark):
    expected = {
        "/a": "https://s/a",
        "a": "https://s/a",
        "//h/a": "https://s//h/a",
        "": "https://s/",
    }
    expected |= {"http://h/a": "http://h/a", "http_notes.xlsx": "http_notes.xlsx"}
    assert_column_results(
        spark, lambda href: links.to_absolute_url(href, "https://s"), expected
    )
    expected_is_workbook = {
        "a.xlsx": True,
        "a.XLSX": False,
        "a.xlsx?v=1": False,
        "a.xlsx ": False,
    }
    assert_column_results(spark, links.is_workbook_link, expected_is_workbook)


def collect_hrefs(spark, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page int, html string"
    ).coalesce(1)
    anchors_df = pages_df.select(
        "page", F.explode(links.extract_href_attributes("html")).alias("href")
    )
    hrefs_by_page = [[] for _ in pages]
    for page, href in anchors_df.select(
        "page", links.extract_href_value("href")
    ).collect():
        hrefs_by_page[page].append(href)
    return hrefs_by_page


HTML_FRAGMENTS = [
    '<a href="/1">',
    "<A HREF = '2 >\"' class=x>",
    "<a href=3/ rel=x>",
    "<a\nhref=\n4>",
    '<a href="5" href="6">',
    '<a data-href="no" href="">',
    "<a href>",
    '<a title="href=no" hreflang=no>',
    '<a title=">"href="7&amp;&#x38;&copy;"/>',
    "<a href=it's>",
    '<area href="no"><link href="no"><abbr href="no">',
    """<p title='<a href="no">'>""",
    '<!-- <a href="no"> -->',
    """<script>if (a<b) w('<a href="no"><!--')</script>""",
    '<STYLE media="a>b">/* <a href="no"> */</style >',
    "<!DOCTYPE html></a> 1 < 2 it's 表",
]


@batch_hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12).map("".join), min_size=30
    )
)
def test_href_extraction_matches_html_parser(spark, pages):
    pages = [*HTML_FRAGMENTS, *pages]
    assert collect_hrefs(spark, pages) == [
        brute_force.extract_hrefs(page) for page in pages
    ]


def test_href_extraction_handles_unclosed_and_very_large_markup(spark):
    n = 200_000
    suffixes = [
        '<a href="no"',
        "<!-- <a href=no>",
        "<script><a href=no>",
        "<a " * n,
        "<!--" * n,
    ]
    pages = [f"<a href=1>{suffix}" for suffix in suffixes]
    pages += [
        f"<a {'x=1 ' * n} href=1>",
        f"<!--{'-x' * n}--><script>{'<' * n}</script><a href=1>",
    ]
    assert collect_hrefs(spark, pages) == [["1"]] * len(pages)


@batch_hypothesis_settings
@given(st.lists(st.text("an ;,\\\r\né決𠮷\u0085", max_size=200), min_size=30))
def test_ical_escaping_and_folding_match_spec_and_round_trip(spark, texts):
    texts = [
        *texts,
        *("x" * n + "𠮷" * 40 for n in range(70, 78)),
        "x" * 75,
        "x" * 149,
        "x" * 150,
    ]

    def encode_and_decode(value):
        line = ical.fold_line(ical.escape_text(value))
        return F.struct(line, ical.unescape_text(ical.unfold_lines(line)))

    assert apply_column_function(spark, encode_and_decode, texts) == [
        (
            brute_force.fold_ical_line(brute_force.escape_ical_text(value)),
            value.replace("\r\n", "\n").replace("\r", "\n"),
        )
        for value in texts
    ]


def test_vevent_is_all_day_with_utc_dtstamp(spark):
    dtstamp = datetime(2025, 1, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    day = dates.parse_date(F.lit("0987-6-5"))
    [block] = apply_column_function(
        spark, lambda uid: ical.vevent(uid, uid, day, dtstamp), ["a"]
    )
    assert block.split("\r\n") == [
        "BEGIN:VEVENT",
        "DTSTART;VALUE=DATE:09870605",
        "DTSTAMP:20250101T000000Z",
        "SUMMARY:a",
        "UID:a",
        "END:VEVENT",
        "",
    ]
