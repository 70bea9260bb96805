"""Tests for stored tables and the jobs that merge into them."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterbell.operators.events import EVENT_COLUMNS, apply_changes
from quarterbell.operators.upserts import replace_keys
from quarterbell.plans import announcements, quotes, statements
from quarterbell.sinks.tables import Table, partition_by_period
from quarterbell.sources.schemas import STATEMENT_FIELDS
from tests.support import get_jobs_with_fixed_date, page, collect_tuples, run_sql

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
replace_by_day = partial(replace_keys, keys=["day"])


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, value int")


@pytest.fixture
def table(spark, frame, output_dir):
    table = Table(spark, output_dir, partition_by_period("day"))
    table.overwrite(frame((JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    return table


def test_merge_rewrites_only_affected_partitions(table, frame):
    before_df = table.read()
    table.merge(frame((FEBRUARY, 20)), replace_by_day)
    assert collect_tuples(table.read()) == [(None, 3), (JANUARY, 1), (FEBRUARY, 20)]
    assert collect_tuples(before_df) == [(None, 3), (JANUARY, 1), (FEBRUARY, 2)]
    [replaced_file] = set(before_df.inputFiles()) - set(table.read().inputFiles())
    [unused_folder] = table.unused_folders()
    assert "2024-02-01" in unused_folder and unused_folder in replaced_file


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(table, frame):
    def failing_merge(stored_df, incoming_df):
        return replace_by_day(stored_df, incoming_df).withColumn(
            "value", F.raise_error("stopped").cast("int")
        )

    rows_before = collect_tuples(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.merge(frame((JANUARY, 10)), failing_merge)
    assert collect_tuples(table.read()) == rows_before
    table.merge(frame((JANUARY, 10)), replace_by_day)
    assert (JANUARY, 10) in collect_tuples(table.read())


def test_append_is_idempotent_per_batch_id(table, frame):
    for batch_id in (0, 0, 1, 1):
        table.append(frame((JANUARY, 10 + batch_id)), batch_id)
    assert collect_tuples(table.read().filter("value >= 10"), "value") == [(10,), (11,)]


def test_empty_table_keeps_schema_and_missing_table_raises(spark, table, frame):
    table.overwrite(frame())
    assert (table.read().dtypes, table.read().count()) == (frame().dtypes, 0)
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{table.path}/other").read()


def test_quote_history_prunes_partitions_by_date_range(spark, data_dir, output_dir):
    date_range = {"from_date": date(2024, 1, 20), "to_date": date(2024, 2, 1)}
    bars_df = quotes.quote_history(spark, data_dir, output_dir, **date_range)
    assert len({Path(file).parent for file in bars_df.inputFiles()}) == 2
    stored_df = Table(spark, f"{output_dir}/quote_history").read()
    assert collect_tuples(bars_df) == collect_tuples(
        stored_df.filter(F.col("quote_date").between(*date_range.values()))
    )
    rejected_df = Table(spark, f"{output_dir}/quote_history_rejects").read().distinct()
    _, [(n_records,)] = run_sql(
        data_dir, "select count(distinct record_id) from daily_quotes"
    )
    assert (
        stored_df.agg(F.sum("n_fetches")).first()[0] + rejected_df.count() == n_records
    )


def test_upsert_replaces_stored_quotes_only_with_strictly_newer_ones(
    spark, folder, output_dir
):
    def make_response(code, fetch_day):
        return page(
            "daily_quotes",
            {"Date": "2024-1-5", "Code": code},
            fetched_at=datetime(2024, 2, fetch_day),
        )

    stored_quote = {
        "quote_date": "2024-01-05",
        "close_price": "1",
        "fetched_at": datetime(2024, 2, 2),
    }
    folder.add(
        "daily_quotes",
        *({**stored_quote, "code": code} for code in ("equal", "later", "stale")),
    )
    folder.add(
        "api_responses",
        make_response("equal", 2),
        make_response("later", 3),
        make_response("new", 1),
        make_response("stale", 1),
    )
    merged_df = quotes.upsert_daily_quotes(spark, str(folder), output_dir)
    assert collect_tuples(merged_df, "code", "close_price", "action") == [
        ("equal", 1.0, "kept"),
        ("later", None, "updated"),
        ("new", None, "inserted"),
        ("stale", 1.0, "kept"),
    ]


@pytest.mark.parametrize(
    "job", [quotes.upsert_daily_quotes, statements.upsert_statements]
)
def test_upsert_is_idempotent(spark, data_root, output_dir, job):
    first_df, second_df = (
        job(spark, str(data_root / "sf0.001"), output_dir) for _ in range(2)
    )
    assert collect_tuples(second_df.drop("action")) == collect_tuples(
        first_df.drop("action")
    )
    assert (
        set(collect_tuples(first_df, "action"))
        > set(collect_tuples(second_df, "action"))
        == {("kept",)}
    )


def test_stored_statements_keep_all_fields(spark, folder, output_dir):
    record = {"DisclosureNumber": "1", "DistributionsPerUnit(REIT)": "7"}
    statements.upsert_statements(
        spark, str(folder.add("api_responses", page("statements", record))), output_dir
    )
    stored_df = Table(spark, f"{output_dir}/stored_statements").read()
    assert stored_df.columns == [*STATEMENT_FIELDS, "fetched_at"]
    assert collect_tuples(stored_df, "distributions_per_unit") == [("7",)]


def test_calendar_changes_update_stored_calendar_idempotently(
    spark, data_dir, output_dir
):
    update_calendar, build_calendar = (
        get_jobs_with_fixed_date()[name]
        for name in ("calendar_changes", "event_calendar")
    )
    changes_df = update_calendar(spark, data_dir, output_dir)
    assert set(collect_tuples(changes_df, "change")) == {
        ("added",),
        ("removed",),
        ("retitled",),
    }
    calendar_table = Table(spark, f"{output_dir}/stored_calendar")
    new_calendar = collect_tuples(build_calendar(spark, data_dir), *EVENT_COLUMNS)
    assert collect_tuples(calendar_table.read()) == new_calendar
    calendar_table.merge(
        Table(spark, f"{output_dir}/calendar_changes").read(), apply_changes
    )
    assert collect_tuples(calendar_table.read()) == new_calendar
    assert update_calendar(spark, data_dir, output_dir).isEmpty()


def test_accepted_rejected_and_undated_counts_reconcile_with_input(
    spark, data_dir, output_dir
):
    announcements.reject_announcement_rows(spark, data_dir, output_dir)
    counts = [
        Table(spark, f"{output_dir}/{outcome}_announcements").read().count()
        for outcome in ("accepted", "rejected", "undated")
    ]
    input_count_sql = """
        select (select count(distinct record_id) from api_announcements)
            + (select count(distinct (source_file, row_pos)) from workbook_rows)"""
    assert all(counts) and [(sum(counts),)] == run_sql(data_dir, input_count_sql)[1]


def test_every_bar_is_either_clean_or_quarantined(spark, data_dir, output_dir):
    key_columns = ["code", "quote_date"]
    violations = collect_tuples(
        quotes.quote_quality_checks(spark, data_dir, output_dir), *key_columns
    )
    clean, quarantined = (
        collect_tuples(Table(spark, f"{output_dir}/{name}_bars").read(), *key_columns)
        for name in (
            "clean",
            "quarantined",
        )
    )
    assert quarantined == sorted(set(violations))
    assert sorted(clean + quarantined) == collect_tuples(
        quotes.split_adjusted_prices(spark, data_dir), *key_columns
    )
