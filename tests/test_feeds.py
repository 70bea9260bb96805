"""Tests for feed publishing. The issuers, API errors and corrupt inputs here are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quarterbell.plans import events, exchange, feeds, service
from quarterbell.sinks import feeds as feed_sink
from quarterbell.sinks.feeds import feed_file_name, publish_feed, publish_feeds
from quarterbell.sinks.tables import Table
from quarterbell.sources.feeds import read_ordered_feeds
from tests import brute_force
from tests.brute_force import parse_feed, try_parse_date
from tests.support import (
    ARCHIVE_DAY,
    LANDING_DAY,
    assert_same_rows,
    write_files,
    page,
    collect_tuples,
    make_sheet_values,
)
from tests.workbook_builder import workbook

DTSTAMP = datetime(2025, 1, 1)
EVENTS_SCHEMA = "feed string, uid string, summary string, event_date date"


def test_published_calendar_matches_python_reference(spark, data_dir, output_dir):
    details_by_key = {}
    for *_, record in brute_force.read_deduplicated_records(data_dir, "announcement"):
        if day := try_parse_date(record.get("Date") or record.get("AnnouncementDate")):
            details = [
                record.get(name) or ""
                for name in ("CompanyName", "FiscalQuarter", "FiscalYear")
            ]
            details_by_key.setdefault((record.get("Code") or "", day), details)
    for row in brute_force.get_linked_announcements(data_dir):
        details = [row["company_name"], row["fiscal_quarter"], row["fiscal_year"]]
        details_by_key.setdefault((row["code"], row["event_date"]), details)

    expected = set()
    for (code, day), (name, *parts) in details_by_key.items():
        title = f"[決算] {name} ({code})" + "".join(
            f" {part}" for part in parts if part
        )
        title = title.replace("\r\n", "\n").replace("\r", "\n")
        expected.add((f"{code}-announcement-{day}", title, day, "announcement"))
    for *_, record in brute_force.read_deduplicated_records(data_dir, "market_days"):
        day = try_parse_date(record.get("Date"))
        is_closed = (
            str(record.get("HolidayDivision")) == "0"
            or record.get("IsTradingDay") is False
        )
        if day and is_closed and 0 <= (day - date(2025, 3, 1)).days <= 365:
            expected.add((f"holiday-{day}", "[休場日] 取引所休場", day, "holiday"))

    published_df = feeds.publish_calendar_feed(
        spark, data_dir, output_dir, run_date=LANDING_DAY
    )
    assert_same_rows(published_df.collect(), expected)
    written_events = [
        (event["UID"], event["SUMMARY"])
        for event in parse_feed(Path(output_dir, "calendar.ics"))
    ]
    assert written_events == [
        row[:2] for row in sorted(expected, key=lambda row: (row[2], row[0]))
    ]
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        "calendar.ics",
        "rejects",
    ]


def test_rendered_vevents_match_python_reference(spark, data_dir):
    expected = []
    for event in events.event_calendar(spark, data_dir, run_date=ARCHIVE_DAY).collect():
        lines = [
            "BEGIN:VEVENT",
            f"DTSTART;VALUE=DATE:{event.event_date:%Y%m%d}",
            "DTSTAMP:20250101T000000Z",
            f"SUMMARY:{brute_force.escape_ical_text(event.summary)}",
            f"UID:{brute_force.escape_ical_text(event.uid)}",
            "END:VEVENT",
        ]
        block = "".join(f"{brute_force.fold_ical_line(line)}\r\n" for line in lines)
        expected.append((event.uid, block, len(block.encode())))
    assert_same_rows(
        feeds.render_ics(spark, data_dir, run_date=ARCHIVE_DAY).collect(), expected
    )


def test_publishes_calendar_from_raw_landing_files(spark, folder, tmp_path, output_dir):
    announcements = [
        {"Date": "2025-05-09", "Code": "1"},
        {"Date": "soon", "Code": "2"},
        {"Code": "3"},
    ]
    landing_files = {
        "api_responses/announcement/1/1_200.json": json.dumps(
            {"announcement": announcements, "pagination_key": "a/b"}
        ),
        "api_responses/announcement/1/2_200_a%2Fb.json": '{"announcement": [',
        "api_responses/market_days/2/3_200.json": json.dumps(
            {
                "market_days": [
                    {"Date": day, "HolidayDivision": 0} for day in ("2025-3-1", "x")
                ]
            }
        ),
        "schedule_pages/schedule/index.html": '<a href="/files/q 1.xlsx"><a href="/bad.xlsx">',
        "workbook_files/files/q 1.xlsx": workbook(
            make_sheet_values(datetime(2025, 5, 12), 25)
        ),
        "workbook_files/bad.xlsx": "<html>",
    }
    data_dir = write_files(tmp_path / "landed (1)", landing_files)

    def publish_and_get_uids(**options):
        published_df = feeds.publish_calendar_feed(
            spark, data_dir, output_dir, run_date=LANDING_DAY, **options
        )
        return [uid for (uid,) in collect_tuples(published_df, "uid")]

    workbook_uids = ["0025-announcement-2025-05-12"]
    api_uids = ["1-announcement-2025-05-09", "holiday-2025-03-01"]
    assert publish_and_get_uids() == workbook_uids + api_uids
    assert collect_tuples(
        Table(spark, f"{output_dir}/rejects").read(), "reason", "payload"
    ) == [
        ("bad_date", b"soon"),
        ("bad_date", b"x"),
        ("malformed", b"<html>"),
        ("malformed", b'{"announcement": ['),
    ]
    assert publish_and_get_uids(use_service=False) == workbook_uids
    assert publish_and_get_uids(use_service=False, canonical_codes=True) == [
        "00250-announcement-2025-05-12"
    ]
    assert publish_and_get_uids(use_workbooks=False) == api_uids
    assert (
        publish_and_get_uids(pages_path=f"{folder}/schedule_pages.parquet") == api_uids
    )
    assert publish_and_get_uids(use_service=False, use_workbooks=False) == []
    with pytest.raises(RuntimeError, match="2 downloads are unusable"):
        publish_and_get_uids(max_unusable_inputs=1)
    assert parse_feed(Path(output_dir, "calendar.ics")) == []


@pytest.mark.parametrize(
    ("last_refusal", "knows_horizon", "closures"),
    [
        ("covers 2024-01-02 ~ 2024-01-03", False, ["holiday-2024-01-03"]),
        ("covers 2024-01-02 ~ 2024-01-03", True, []),
        ("covers 2024-01-02 ~ 2024-02-30", False, []),
        ("no period", False, []),
    ],
)
def test_horizon_without_data_falls_back_to_period_in_latest_api_error(
    spark, folder, last_refusal, knows_horizon, closures
):
    divisions = {"2024-01-01": 0, "2024-01-02": 1, "2024-01-03": "0"}
    divisions |= {"2025-03-03": 1} if knows_horizon else {}
    days = [
        {"Date": day, "HolidayDivision": division}
        for day, division in divisions.items()
    ]
    error_responses = (
        {
            "endpoint": "market_days",
            "status": 400,
            "body": json.dumps({"message": message}),
        }
        for message in ("covers 2023-01-01 ~ 2024-12-31", last_refusal)
    )
    folder.add("api_responses", page("market_days", *days), *error_responses)
    published_df = feeds.publish_calendar_feed(spark, str(folder), run_date=LANDING_DAY)
    assert collect_tuples(published_df, "uid") == list(zip(closures))


def test_reads_hidden_files_and_rejects_unrecognized_paths_without_failing(
    spark, tmp_path, output_dir
):
    workbook_paths = ["_media/a.xlsx", "x/_b.xlsx", "x/y/.z/deep/c.xlsx", "決算.xlsx"]
    invalid_paths = [
        "/.DS_Store",
        "/announcement/1/2_200.json.part",
        "/announcement/1/3_200_%zz.json",
    ]
    invalid_paths += [f"/market_days/1/{'9' * 30}_200.json"]
    files = {
        **{
            f"workbook_files/{path}": workbook(
                make_sheet_values(datetime(2025, 5, 12), code)
            )
            for code, path in enumerate(workbook_paths)
        },
        **{f"api_responses{path}": "{}" for path in invalid_paths},
        "api_responses/daily_quotes/2/2_200.json.part": "{",
        "api_responses/announcement/1/4_200.json": "",
        "schedule_pages/_index.html": "".join(
            f"<a href=/{path}>" for path in workbook_paths
        ).encode("shift_jis"),
    }
    data_dir = write_files(tmp_path / "landed", files)
    published_df = feeds.publish_calendar_feed(spark, data_dir, output_dir)
    assert collect_tuples(published_df, "uid") == [
        (f"000{n}-announcement-2025-05-12",) for n in range(4)
    ]
    rejects = collect_tuples(
        Table(spark, f"{output_dir}/rejects").read(), "reason", "payload"
    )
    assert rejects == [
        ("empty", b""),
        *(("stray", path.encode()) for path in invalid_paths),
    ]
    assert exchange.quarantine_bad_inputs(spark, data_dir).count() == 6
    assert collect_tuples(service.follow_page_cursors(spark, data_dir), "pull_id") == [
        (1,)
    ]


def test_holidays_use_default_run_date_and_custom_array_name(spark, folder):
    days = [date.today() + timedelta(offset) for offset in (-2, 2, 370)]
    body = {
        "trading_calendar": [{"Date": str(day), "HolidayDivision": "0"} for day in days]
    }
    folder.add("api_responses", {"endpoint": "market_days", "body": json.dumps(body)})
    folder.add(
        "market_days",
        *({"market_date": str(day), "holiday_division": "0"} for day in days),
    )
    published_df = feeds.publish_calendar_feed(
        spark, str(folder), market_days_array="trading_calendar"
    )
    assert collect_tuples(published_df, "event_date") == [(days[1],)]
    assert collect_tuples(events.event_calendar(spark, str(folder)), "event_date") == [
        (days[1],)
    ]
    assert (
        service.load_market_days(
            spark, str(folder), array_name="trading_calendar"
        ).count()
        == 3
    )


def test_skewed_feed_preserves_order_across_write_and_read_partitions(
    spark, as_on_a_cluster, configure, output_dir
):
    rows = [
        (
            "hot" if n % 4 else f"cold{n % 3}",
            f"u{n:04d}",
            "決" * (n % 90),
            date(2024, 1, 1) + timedelta(n % 50),
        )
        for n in range(2_000)
    ]
    current_dir = publish_feeds(
        spark.createDataFrame(rows, EVENTS_SCHEMA), output_dir, stamp=DTSTAMP
    )
    expected = []
    for feed in {row[0] for row in rows}:
        sorted_events = sorted(
            (day, uid, title) for name, uid, title, day in rows if name == feed
        )
        written_events = parse_feed(Path(current_dir, f"{feed}.ics"))
        assert [event["UID"] for event in written_events] == [
            uid for _, uid, _ in sorted_events
        ]
        expected += [
            (feed, n, uid, day, title)
            for n, (day, uid, title) in enumerate(sorted_events, 1)
        ]
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_same_rows(read_ordered_feeds(spark, current_dir).collect(), expected)


def test_feed_names_map_to_unique_files_inside_output_directory(spark, tmp_path):
    names = [
        "13010",
        "../up",
        "_hidden",
        ".",
        "a b",
        "a%20b",
        "*",
        "a:b",
        "表" * 300,
        "表" * 301,
        "",
    ]
    rows = [(name, "u", "s", date(2024, 1, 1)) for name in names]
    current_dir = publish_feeds(
        spark.createDataFrame(rows, EVENTS_SCHEMA), f"{tmp_path}/my feeds 100%"
    )
    assert {path.name for path in Path(current_dir).iterdir()} == set(
        map(feed_file_name, names)
    )
    assert collect_tuples(read_ordered_feeds(spark, current_dir), "feed") == sorted(
        zip(names)
    )


def test_rerun_removes_stale_feeds_and_failed_run_leaves_output_unchanged(
    spark, tmp_path
):
    def make_events_df(*names):
        return spark.createDataFrame(
            [(name, name, "s", date(2024, 1, 1)) for name in names], EVENTS_SCHEMA
        )

    def publish(df):
        publish_feeds(df, str(tmp_path), stamp=DTSTAMP)

    def read_output_files():
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    publish(make_events_df("kept", "ended"))
    original_content = (tmp_path / "current/kept.ics").read_bytes()
    publish(make_events_df("kept", "new"))
    publish_feed(make_events_df("single"), str(tmp_path / "all.ics"))
    assert sorted(path.name for path in (tmp_path / "current").iterdir()) == [
        "kept.ics",
        "new.ics",
    ]
    assert (tmp_path / "current/kept.ics").read_bytes() == original_content

    files_before = read_output_files()
    failing_df = make_events_df("other").withColumn(
        "summary", F.raise_error(F.col("uid")).cast("string")
    )
    with pytest.raises(Exception, match="other"):
        publish(failing_df)
    with pytest.raises(Exception, match="other"):
        publish_feed(failing_df, str(tmp_path / "all.ics"))
    assert read_output_files() == files_before


@pytest.mark.parametrize("failing", ["a.ics", "b.ics", "new.ics", "ended.ics"])
def test_feeds_remain_available_when_any_rename_fails(
    spark, tmp_path, monkeypatch, failing
):
    def publish(version, *names):
        rows = [(name, name, version, date(2024, 1, 1)) for name in names]
        publish_feeds(spark.createDataFrame(rows, EVENTS_SCHEMA), str(tmp_path))

    def read_feed_versions():
        files = (tmp_path / "current").iterdir()
        return {file.stem: parse_feed(file)[0]["SUMMARY"] for file in files}

    def open_with_failing_move(location, open_in_task=feed_sink.open_in_task):
        filesystem, path = open_in_task(location)

        def move(source, target):
            assert not source.endswith(failing), "rename refused"
            filesystem.move(source, target)

        return Mock(wraps=filesystem, move=move), path

    publish("first", "a", "b", "ended")
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="rename refused"
    ):
        patcher.setattr(feed_sink, "open_in_task", open_with_failing_move)
        publish("second", "a", "b", "new")
    assert set(read_feed_versions()) >= {"a", "b", "ended"}
    publish("third", "a", "b", "new")
    assert read_feed_versions() == dict.fromkeys(["a", "b", "new"], "third")


def test_task_retries_leave_no_duplicates_or_staging_files(
    spark, as_on_a_cluster, monkeypatch, tmp_path
):
    def fail_first_attempt(write):
        def wrapper(batches, staging):
            results = list(write(batches, staging))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield from results

        return wrapper

    for step in ("_write_segment", "_assemble_files"):
        monkeypatch.setattr(
            feed_sink, step, fail_first_attempt(getattr(feed_sink, step))
        )
    rows = [(str(n % 3), f"u{n:03d}", "s", date(2024, 1, 1)) for n in range(90)]
    current_dir = Path(
        publish_feeds(spark.createDataFrame(rows, EVENTS_SCHEMA), str(tmp_path))
    )
    assert list(tmp_path.iterdir()) == [current_dir]
    files = sorted(current_dir.iterdir())
    written_events = [
        (file.stem, event["UID"]) for file in files for event in parse_feed(file)
    ]
    assert written_events == sorted(row[:2] for row in rows)


def test_sector_without_events_gets_empty_feed(spark, folder, output_dir):
    folder.add(
        "listed_info",
        {"snapshot_date": "never", "sector17_code": "7"},
        {"sector17_code": ""},
    )
    summary_df = feeds.write_sector_feeds(spark, str(folder), output_dir)
    assert collect_tuples(summary_df) == [("7", 0, 0, None, None)]
    assert parse_feed(Path(output_dir, "sector_feeds/current/7.ics")) == []
