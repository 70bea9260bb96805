"""Streaming jobs produce the same results regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quarterbell.catalog import discover_jobs
from quarterbell.sinks.tables import Table
from quarterbell.sources.schemas import INPUT_SCHEMAS
from quarterbell.streaming import announcements, exchange, quotes, requests
from quarterbell.streaming.runner import StreamJob
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_rows,
    write_files,
    page,
    collect_tuples,
    make_sheet_row,
    make_sheet_values,
)
from tests.workbook_builder import workbook

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def may_datetime(day):
    return datetime(2024, 5, day)


def read_output_tables(spark, output_dir):
    paths = sorted(path.parent for path in Path(output_dir).glob("*/*/data"))
    tables = {path.name: Table(spark, str(path)).read() for path in paths}
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


@pytest.fixture
def landed(spark, data_root, folder):
    """Return an input folder with each table of the smallest dataset split into three files."""
    for name in INPUT_SCHEMAS:
        rows = read_input_rows(data_root / "sf0.001", name)
        for part in range(3):
            folder.add(name, *rows[part::3])
    return folder


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, landed, tmp_path, monkeypatch, configure, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    job = STREAMING_JOBS[name]
    data_dir = str(landed)
    original_run = StreamJob.run
    job(spark, data_dir, str(tmp_path / "smooth"))
    assert len(list(tmp_path.glob("smooth/*/checkpoint/commits/[0-9]"))) > 1

    def run_with_failure(self, stream, write_batch, *options):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            assert batch_id < 1, "stopped before the batch was checkpointed"

        original_run(self, stream, write_then_fail, *options)

    with monkeypatch.context() as patched:
        patched.setattr(StreamJob, "run", run_with_failure)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            job(spark, data_dir, str(tmp_path / "stopped"))
    job(spark, data_dir, str(tmp_path / "stopped"))
    restarted, baseline = (
        read_output_tables(spark, tmp_path / run_name)
        for run_name in ("stopped", "smooth")
    )
    assert restarted == baseline != {}


def test_each_url_is_queued_once_after_failure_between_table_writes(
    spark, data_dir, output_dir, monkeypatch
):
    call_counter = count()
    original_merge = Table.merge

    def fail_on_second_merge(*args):
        assert next(call_counter) != 1, "stopped after the queue was written"
        original_merge(*args)

    monkeypatch.setattr(Table, "merge", fail_on_second_merge)
    with pytest.raises(StreamingQueryException, match="stopped after"):
        exchange.stream_new_workbook_links(spark, data_dir, output_dir)
    links_df = exchange.stream_new_workbook_links(spark, data_dir, output_dir)

    fetch_times = {}
    for page_row, *_, url in brute_force.find_workbook_anchors(data_dir):
        fetch_times.setdefault(url, {})[page_row["page_id"]] = page_row["fetched_at"]
    expected = [
        (url, min(times.values()), max(times.values()), len(times))
        for url, times in fetch_times.items()
    ]
    assert_same_rows(links_df.collect(), expected)
    queue_df = Table(spark, f"{output_dir}/new_workbook_links/download_queue").read()
    assert collect_tuples(queue_df, "url") == sorted(zip(fetch_times))


def test_existing_table_without_checkpoint_raises(spark, folder, output_dir):
    Table(spark, f"{output_dir}/quote_ingest/bars").append(spark.range(1), batch_id=5)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        quotes.stream_quote_ingest(spark, str(folder), output_dir)


def test_workbook_stream_matches_python_reference(spark, data_dir):
    latest_by_url = {
        file["url"]: file
        for file in brute_force.downloads(data_dir)
        if file["sheet"] is not None
    }
    result_df = exchange.stream_workbook_ingest(spark, data_dir)
    expected_rows = (
        row
        for file in latest_by_url.values()
        for row in brute_force.parse_sheet_announcements(file)
    )
    assert_same_rows(
        result_df.collect(),
        [tuple(map(row.get, result_df.columns)) for row in expected_rows],
    )


def test_only_newer_readable_download_replaces_rows_for_url(spark, folder, output_dir):
    def make_download(url, day, *codes):
        content = workbook(
            *(make_sheet_values(may_datetime(10), code) for code in codes)
        )
        return {"url": url, "fetched_at": may_datetime(day), "content": content}

    folder.add(
        "workbook_files",
        *(make_download(url, 2, 1, 1) for url in ("broken", "emptied", "late", "new")),
    )
    exchange.stream_workbook_ingest(spark, str(folder), output_dir)
    # The corrupt content is synthetic test data.
    corrupt_download = {**make_download("broken", 3), "content": b"PK"}
    folder.add(
        "workbook_files",
        corrupt_download,
        make_download("emptied", 3),
        make_download("new", 3, 2),
    )
    folder.add(
        "workbook_files", make_download("late", 1, 3), make_download("emptied", 1, 3)
    )
    result_df = exchange.stream_workbook_ingest(spark, str(folder), output_dir)
    unchanged = [("broken", "0001")] * 2 + [("late", "0001")] * 2
    assert collect_tuples(result_df, "url", "code") == [*unchanged, ("new", "0002")]
    assert Table(spark, f"{output_dir}/workbook_ingest/quarantine").read().count() == 1


def test_workbook_files_are_ingested_incrementally(spark, tmp_path, output_dir):
    landing_dir = tmp_path / "workbook_files/2024"
    landing_dir.mkdir(parents=True)
    for code in (1, 2):
        (landing_dir / f"{code}.xlsx").write_bytes(
            workbook(make_sheet_values(may_datetime(10), code))
        )
        result_df = exchange.stream_workbook_ingest(
            spark, str(tmp_path), output_dir, site_url="s:"
        )
    assert collect_tuples(result_df, "url", "code") == [
        ("s:/2024/1.xlsx", "0001"),
        ("s:/2024/2.xlsx", "0002"),
    ]


def test_overwritten_workbook_file_replaces_previous_rows(spark, tmp_path, output_dir):
    def ingest(*codes):
        content = workbook(
            *(make_sheet_values(may_datetime(10), code) for code in codes)
        )
        data_dir = write_files(tmp_path, {"workbook_files/_media/q1.xlsx": content})
        return collect_tuples(
            exchange.stream_workbook_ingest(spark, data_dir, output_dir), "code"
        )

    write_files(tmp_path, {"workbook_files/empty.xlsx": b""})
    assert ingest(1, 2, 3) == [("0001",), ("0002",), ("0003",)]
    assert ingest(4) == [("0004",)]
    quarantine_df = Table(spark, f"{output_dir}/workbook_ingest/quarantine").read()
    assert collect_tuples(quarantine_df, "reason") == [("empty",)]


def test_unrecognized_file_is_quarantined_once(spark, tmp_path, output_dir):
    body = page("daily_quotes", {"Date": "2024-05-10", "Code": 1})["body"]
    file_names = ("1_200.json", "2_200.json.part")
    data_dir = write_files(
        tmp_path, {f"api_responses/daily_quotes/1/{name}": body for name in file_names}
    )
    for _ in range(2):
        assert quotes.stream_quote_ingest(spark, data_dir, output_dir).count() == 1
    quarantine_df = Table(spark, f"{output_dir}/quote_ingest/quarantine").read()
    (row,) = quarantine_df.collect()
    assert (row.reason, row.payload) == ("stray", b"/daily_quotes/1/2_200.json.part")


def test_appended_source_rows_are_ingested_and_truncation_raises(
    spark, data_dir, tmp_path, output_dir
):
    def ingest_and_count(n_rows):
        source_table = pq.read_table(f"{data_dir}/api_requests.parquet")[:n_rows]
        pq.write_table(source_table, tmp_path / "api_requests.parquet")
        counts_df = requests.stream_request_error_rates(
            spark, str(tmp_path), output_dir, batches=1
        )
        return sum(row.n_requests for row in counts_df.collect())

    assert [ingest_and_count(n_rows) for n_rows in (20, 100, 100)] == [20, 100, 100]
    with pytest.raises(ValueError, match="lost rows"):
        ingest_and_count(50)


def test_batch_exceeds_byte_limit_by_at_most_one_file(spark, folder, output_dir):
    for _ in range(4):
        folder.add("api_requests", {"endpoint": "info"})
    requests.stream_request_error_rates(
        spark, str(folder), output_dir, batches=1, batch_bytes=10
    )
    assert len(list(Path(output_dir).glob("*/checkpoint/commits/[0-9]"))) == 4


def test_late_rows_match_across_months_without_state_store(spark, folder, output_dir):
    def ingest(scheduled, disclosed):
        report = {
            "type_of_document": "FYFinancialStatements",
            "disclosure_number": disclosed,
        }
        folder.add("api_announcements", {"code": "1", "scheduled_date": scheduled})
        folder.add(
            "fin_statements", {"local_code": "1", "disclosed_date": disclosed, **report}
        )
        matches_df = announcements.stream_disclosure_matches(
            spark, str(folder), output_dir
        )
        return collect_tuples(matches_df, "disclosure_number", "days_late")

    assert ingest(scheduled="2024-05-31", disclosed="2024-08-01") == []
    expected = [("2024-06-07", 7), ("2024-08-01", 2)]
    assert ingest(scheduled="2024-07-30", disclosed="2024-06-07") == expected
    assert ingest(scheduled="2024-05-30", disclosed="2024-06-07") == expected
    assert not Path(output_dir, "disclosure_matches/checkpoint/state").exists()


def test_reschedule_batch_reads_only_affected_partitions(
    spark, folder, output_dir, monkeypatch
):
    def add_edition(day, codes):
        rows = (
            make_sheet_row(may_datetime(day), code, fetched_at=may_datetime(day))
            for code in codes
        )
        folder.add("workbook_rows", *rows)

    add_edition(1, range(1000, 1100))
    add_edition(2, range(1000, 1100))
    announcements.stream_reschedule_tracker(spark, str(folder), output_dir, batches=1)
    partition_counts, original_read = [], Table._read

    def counting_read(table, commit, partitions):
        partition_counts.append(len(partitions))
        return original_read(table, commit, partitions)

    monkeypatch.setattr(Table, "_read", counting_read)
    add_edition(3, [1000])
    states_df = announcements.stream_reschedule_tracker(spark, str(folder), output_dir)
    assert set(partition_counts[:-1]) == {1} and collect_tuples(
        states_df, "n_moves"
    ) == [(1,)] * 99 + [(2,)]


def test_late_api_row_replaces_workbook_row_in_feed(spark, folder, output_dir):
    def refresh_and_read_summaries():
        announcements.stream_calendar_refresh(spark, str(folder), output_dir)
        feed = brute_force.parse_feed(Path(output_dir, "calendar_refresh/calendar.ics"))
        return [event["SUMMARY"] for event in feed]

    folder.add("workbook_rows", make_sheet_row(may_datetime(10), "1", "Sheet"))
    assert refresh_and_read_summaries() == ["[決算] Sheet (1) Q1 2025"]
    folder.add(
        "api_announcements",
        {"scheduled_date": "2024-5-10", "code": "1", "company_name": "Service"},
    )
    assert refresh_and_read_summaries() == ["[決算] Service (1)"]


def test_polling_job_publishes_rows_that_arrive_while_running(
    spark, folder, output_dir
):
    feed_path = Path(output_dir, "calendar_refresh/calendar.ics")
    refresh = announcements.stream_calendar_refresh
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(refresh, spark, str(folder), output_dir, poll_seconds=1)
        try:
            for n_events in (1, 2):
                folder.add(
                    "api_announcements", {"scheduled_date": f"2024-5-{n_events}"}
                )
                deadline = time.monotonic() + 120
                while not (
                    feed_path.exists()
                    and len(brute_force.parse_feed(feed_path)) == n_events
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_out_of_order_edition_is_applied_in_fetch_time_order(spark, folder, output_dir):
    def ingest(fetch_day, scheduled_day):
        folder.add(
            "workbook_rows",
            make_sheet_row(
                may_datetime(scheduled_day),
                1301,
                fetched_at=may_datetime(fetch_day),
                row_pos=fetch_day,
            ),
        )
        states_df = announcements.stream_reschedule_tracker(
            spark, str(folder), output_dir
        )
        return collect_tuples(
            states_df, "first_date", "latest_date", "n_moves", "last_moved_at"
        )

    assert (
        ingest(fetch_day=1, scheduled_day=10)
        == ingest(fetch_day=3, scheduled_day=10)
        == []
    )
    reverted_state = [(date(2024, 5, 10), date(2024, 5, 10), 2, may_datetime(3))]
    assert ingest(fetch_day=2, scheduled_day=13) == reverted_state
    assert ingest(fetch_day=2, scheduled_day=13) == reverted_state
    assert (
        Table(spark, f"{output_dir}/reschedule_tracker/plan_updates").read().count()
        == 1
    )


def test_keeps_earliest_response_regardless_of_arrival_order(spark, folder, output_dir):
    for response_id in (2, 1, 3):
        record = {"Date": "2024-05-10", "Code": 1, "Close": response_id}
        folder.add(
            "api_responses",
            page("daily_quotes", record, pull_id=1, response_id=response_id),
        )
        bars_df = quotes.stream_quote_ingest(spark, str(folder), output_dir)
    assert collect_tuples(bars_df, "close_price") == [(1.0,)]
