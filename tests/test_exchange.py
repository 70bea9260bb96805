"""Tests for web page and workbook ingestion. The corrupt files here are synthetic."""

from collections import Counter
from datetime import datetime

from quarterbell.conventions import SOURCE_EXCEL
from quarterbell.plans import exchange, steps
from quarterbell.sinks.tables import Table
from tests import brute_force
from tests.brute_force import SITE_URL
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_tuples,
    make_sheet_values,
)
from tests.workbook_builder import build_raw_workbook, workbook

MAY_10 = datetime(2024, 5, 10)
MAY_13 = datetime(2024, 5, 13)


def test_links_match_html_parser(spark, data_dir):
    anchors = [
        (page["page_id"], *rest) for page, *rest in brute_force.anchors(data_dir)
    ]
    links = [anchor[:3] for anchor in anchors]
    assert_same_rows(exchange.extract_page_links(spark, data_dir).collect(), links)
    assert_same_rows(steps.absolutize_url(spark, data_dir).collect(), anchors)
    workbook_links = [link for link in links if link[2].endswith(".xlsx")]
    assert_same_rows(
        steps.filter_workbook_links(spark, data_dir).collect(), workbook_links
    )


def test_workbook_urls_include_link_and_page_counts(spark, data_dir):
    links = [
        (url, page["page_id"])
        for page, *_, url in brute_force.find_workbook_anchors(data_dir)
    ]
    n_links, n_pages = (
        Counter(url for url, _ in group) for group in (links, set(links))
    )
    expected = [(url, n_links[url], n_pages[url]) for url in n_links]
    assert_same_rows(
        exchange.discover_workbook_urls(spark, data_dir).collect(), expected
    )
    assert_same_rows(steps.distinct_links(spark, data_dir).collect(), zip(n_links))


def test_link_depth_matches_reference_graph_search(spark, data_dir):
    edges = [(page["url"], url) for page, *_, url in brute_force.anchors(data_dir)]
    depths = brute_force.compute_node_depths(edges, f"{SITE_URL}/schedule/index.html")
    page_urls, file_urls = (
        {row["url"] for row in read_input_rows(data_dir, table)}
        for table in ("schedule_pages", "workbook_files")
    )
    expected = [
        (url, depths.get(url), url in file_urls) for url in page_urls | file_urls
    ]
    assert_same_rows(exchange.page_link_depth(spark, data_dir).collect(), expected)


def test_cells_match_reference_reader(spark, data_dir):
    def to_cell_fields(value):
        if isinstance(value, datetime):
            return "date", None, None, value
        if isinstance(value, float):
            return "number", None, value, None
        return "text" if isinstance(value, str) else "bool", str(value), None, None

    expected = [
        (file["file_id"], row, column, *to_cell_fields(value))
        for file in brute_force.downloads(data_dir)
        for row, cells in (file["sheet"] or {}).items()
        for column, value in cells.items()
    ]
    assert_same_rows(exchange.scan_workbooks(spark, data_dir).collect(), expected)


def test_workbook_announcements_match_python_reference(spark, data_dir):
    detail_columns = [
        "company_name",
        "fiscal_year_end",
        "fiscal_quarter",
        "fiscal_year",
    ]
    expected = [
        (row["code"], *[str(row["event_date"])] * 2, *map(row.get, detail_columns))
        + (SOURCE_EXCEL, row["url"], row["row_pos"])
        for row in brute_force.get_linked_announcements(data_dir)
    ]
    assert_same_rows(
        exchange.load_workbook_announcements(spark, data_dir).collect(), expected
    )
    assert_same_rows(
        exchange.scan_workbook_announcements(spark, data_dir).collect(), expected
    )

    columns = ["file_id", "row_pos", "code", "event_date", *detail_columns]
    all_rows = [
        tuple(map(row.get, columns))
        for file in brute_force.downloads(data_dir)
        for row in brute_force.parse_sheet_announcements(file)
    ]
    assert_same_rows(
        collect_tuples(steps.union_workbooks(spark, data_dir), *columns), all_rows
    )


def test_ingest_counts_match_python_reference(spark, data_dir):
    n_loaded = Counter(
        row["url"] for row in brute_force.get_linked_announcements(data_dir)
    )
    counts = {
        url: (
            (
                1,
                1,
                len(list(brute_force.parse_sheet_announcements(file))),
                n_loaded[url],
            )
            if file and file["sheet"] is not None
            else (1, 0, 0, 0)
        )
        for url, file in brute_force.get_linked_workbooks(data_dir).items()
    }
    expected = [("workbook", url, *metrics) for url, metrics in counts.items()]
    expected.append(("total", "", *map(sum, zip(*counts.values()))))
    assert_same_rows(exchange.ingest_counts(spark, data_dir).collect(), expected)


def test_quarantine_stores_invalid_inputs_with_payloads(spark, data_dir, output_dir):
    def get_failure_reason(table, row, payload):
        if table == "api_responses":
            return brute_force.get_response_failure_reason(row)
        if row["status"] != 200 or not payload:
            return "status" if row["status"] != 200 else "empty"
        is_corrupt = (
            table == "workbook_files" and brute_force.parse_first_sheet(payload) is None
        )
        return "malformed" if is_corrupt else None

    payload_columns = {
        "api_responses": "body",
        "schedule_pages": "html",
        "workbook_files": "content",
    }
    expected = []
    for table, column in payload_columns.items():
        for row in read_input_rows(data_dir, table):
            payload = (
                row[column].encode() if isinstance(row[column], str) else row[column]
            )
            if reason := get_failure_reason(table, row, payload):
                expected.append(
                    (table, next(iter(row.values())), row["status"], reason, payload)
                )

    result_df = exchange.quarantine_bad_inputs(spark, data_dir, output_dir)
    assert_same_rows(result_df.collect(), [row[:4] for row in expected])
    stored_df = Table(spark, f"{output_dir}/quarantine").read()
    assert_same_rows(stored_df.drop("row_pos").collect(), expected)


def scan_workbook_cells(spark, folder, *contents, output_dir=None):
    folder.add(
        "workbook_files", *({"url": "u", "content": content} for content in contents)
    )
    cells = collect_tuples(exchange.scan_workbooks(spark, str(folder), output_dir))
    return [
        (*cell[1:4], *(value for value in cell[4:] if value is not None))
        for cell in cells
    ]


def test_reads_all_cell_storage_types(spark, folder):
    shared_strings = "<si><t> a </t></si>"
    shared_strings += (
        "<si><r><t>決</t></r><r><t>算</t></r><rPh><t>ケ</t></rPh></si><si><t/></si>"
    )
    rows_xml = """
        <row r="5"><c r="A5"><v>5</v></c></row>
        <row r="6"><c r="A6" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="C6" t="s"><v>2</v></c>
            <c r="D6" t="e"><v>#N/A</v></c><c r="E6" s="1"/><c r="AB6" t="b"><v>0</v></c></row>
        <row r="9"><c r="B9"><f>1+1</f><v>2.5</v></c><c r="C9" t="str"><f>A6</f><v>007</v></c></row>
        <row><c t="inlineStr"><is><t>x_x000D_y</t></is></c>
            <c t="d"><v>2024-05-10T00:00:00</v></c></row>"""
    assert scan_workbook_cells(
        spark, folder, build_raw_workbook(rows_xml, strings_xml=shared_strings)
    ) == [
        (6, 0, "text", " a "),
        (6, 1, "text", "決算"),
        (6, 27, "bool", "False"),
        (9, 1, "number", 2.5),
        (9, 2, "text", "007"),
        (10, 0, "text", "x\ry"),
        (10, 1, "date", MAY_10),
    ]


def test_date_format_detection_requires_date_placeholders(spark, folder):
    kind_by_format = {
        14: "date",
        57: "date",
        'yyyy"年"m"月"': "date",
        "[$-411]D/M": "date",
        3: "number",
    }
    kind_by_format |= {
        '0" days"': "number",
        "[Red]0": "number",
        r"0\m": "number",
        "General": "number",
    }
    cells_xml = "".join(
        f'<c s="{style}"><v>45422</v></c>' for style in range(len(kind_by_format))
    )
    cells = scan_workbook_cells(
        spark,
        folder,
        build_raw_workbook(
            f'<row r="6">{cells_xml}</row>', formats=list(kind_by_format)
        ),
    )
    assert [kind for _, _, kind, _ in cells] == list(kind_by_format.values())


def test_serial_dates_use_workbook_epoch(spark, folder):
    def build_date_workbook(*serials, **options):
        cells_xml = "".join(f'<c s="1"><v>{serial}</v></c>' for serial in serials)
        return build_raw_workbook(f'<row r="6">{cells_xml}</row>', **options)

    cells = scan_workbook_cells(
        spark,
        folder,
        build_date_workbook(1, 61, 45422.9999999, 1e300),
        build_date_workbook(43960.5, date1904=True),
    )
    assert [value for *_, value in cells] == [
        datetime(1900, 1, 1),
        datetime(1900, 3, 1),
        datetime(2024, 5, 11),
        1e300,
        datetime(2024, 5, 10, 12),
    ]


def test_unreadable_workbook_produces_one_reject_and_no_rows(spark, folder, output_dir):
    valid_file = workbook([1])
    row_xml = '<row r="6"><c><v>2</v></c></row>'
    corrupt_files = [
        valid_file[:200],
        b"<html>",
        build_raw_workbook(row_xml * 5_000 + "<row>"),
        b"",
        None,
    ]
    cells = scan_workbook_cells(
        spark, folder, *corrupt_files, workbook(), valid_file, output_dir=output_dir
    )
    assert cells == [(6, 0, "number", 1)]
    rejects_df = Table(spark, f"{output_dir}/unreadable_workbooks").read()
    reasons = ["malformed", "malformed", "malformed", "empty", "empty"]
    sorted_rejects = collect_tuples(rejects_df, "input_id", "reason", "payload")
    assert [row[1:] for row in sorted_rejects] == list(zip(reasons, corrupt_files))


def test_loads_only_latest_successful_download_of_linked_workbooks(
    spark, folder, output_dir
):
    def make_download(name, *rows, **fields):
        return {"url": f"{SITE_URL}/{name}.xlsx", "content": workbook(*rows), **fields}

    links = "".join(f"<a href={name}.xlsx>" for name in ("b", "/a", "broken", "gone"))
    folder.add("schedule_pages", {"url": SITE_URL, "html": links})
    folder.add(
        "workbook_files",
        make_download(
            "b",
            make_sheet_values(MAY_10, 25, "from b"),
            make_sheet_values(MAY_13, 25, "only in b"),
        ),
        make_download("a", make_sheet_values(MAY_10, 99, "outdated")),
        make_download(
            "a", make_sheet_values(MAY_10, 25, "from a"), ["2024-05-10", 26], [MAY_10]
        ),
        make_download("a", make_sheet_values(MAY_10, 98, "failed"), status=503),
        make_download(
            "broken", make_sheet_values(MAY_10, 97, "replaced by a broken file")
        ),
        make_download("broken", content=b"PK"),
        make_download("unlinked", make_sheet_values(MAY_10, 96)),
    )
    for _ in range(2):
        loaded_df = exchange.load_workbook_announcements(spark, str(folder), output_dir)
    assert collect_tuples(loaded_df, "code", "company_name") == [
        ("0025", "from a"),
        ("0025", "only in b"),
    ]
    rejects_df = Table(spark, f"{output_dir}/workbook_rejects").read()
    assert collect_tuples(rejects_df, "reason", "row_pos") == [
        ("malformed", None),
        ("no_code", 8),
        ("not_a_date", 7),
    ]
    counts_df = Table(spark, f"{output_dir}/ingest_counts").read()
    assert collect_tuples(counts_df.filter("scope = 'total'")) == [
        ("total", "", 4, 2, 3, 2)
    ]


def test_download_retry_plan_matches_python_reference(spark, data_dir):
    attempts = {}
    for file in read_input_rows(data_dir, "workbook_files"):
        attempts.setdefault(file["url"], []).append(file["fetched_at"])
    expected = []
    for url, file in brute_force.get_linked_workbooks(data_dir).items():
        attempt_stats = len(attempts.get(url, [])), max(
            attempts.get(url, []), default=None
        )
        if file is None:
            expected.append(
                (url, "status" if url in attempts else "never_tried", *attempt_stats)
            )
        elif file["sheet"] is None:
            expected.append(
                (url, "malformed" if file["content"] else "empty", *attempt_stats)
            )
    assert_same_rows(
        exchange.plan_workbook_downloads(spark, data_dir).collect(), expected
    )


def test_layout_drift_reports_shifted_column(spark, folder):
    shifted_file = build_raw_workbook(
        '<row r="5"><c r="B5" t="str"><v> date </v></c></row>'
    )
    contents = {"a": workbook([1, 2]), "b": workbook(), "c": shifted_file, "d": b"PK"}
    folder.add(
        "workbook_files",
        *({"url": url, "content": data} for url, data in contents.items()),
    )
    headers_df = exchange.workbook_layout_drift(spark, str(folder))
    assert collect_tuples(
        headers_df, "col_pos", "header", "n_workbooks", "example_url"
    ) == [
        (0, "", 1, "c"),
        (0, "date", 2, "a"),
        (1, "code", 2, "a"),
        (1, "date", 1, "c"),
    ]


def test_empty_file_in_landing_directory_is_rejected(spark, tmp_path, output_dir):
    landing_dir = tmp_path / "in 100%/workbook_files"
    landing_dir.mkdir(parents=True)
    assert exchange.scan_workbooks(spark, str(landing_dir.parent), output_dir).isEmpty()
    for name, content in {"a+b %41#.xlsx": workbook([1]), "empty.xlsx": b""}.items():
        (landing_dir / name).write_bytes(content)
    assert (
        exchange.scan_workbooks(spark, str(landing_dir.parent), output_dir).count() == 1
    )
    rejects_df = Table(spark, f"{output_dir}/unreadable_workbooks").read()
    assert collect_tuples(rejects_df, "reason") == [("empty",)]


def test_legacy_layout_drift_reports_moved_columns(spark, data_dir):
    def count_code_column_positions(job):
        return len(
            collect_tuples(job(spark, data_dir).filter("header = 'コード'"), "col_pos")
        )

    assert count_code_column_positions(exchange.legacy_layout_drift) > 1
