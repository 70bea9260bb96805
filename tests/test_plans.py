"""Test the physical plan properties that determine whether jobs scale to large datasets."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from quarterbell import runtime
from quarterbell.catalog import discover_jobs
from quarterbell.operators.workbooks import get_latest_linked_downloads
from quarterbell.plans import (
    announcements,
    exchange,
    quotes,
    service,
    statements,
    steps,
)
from quarterbell.sources.inputs import read_input

LAZY_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "output_dir" not in job.__annotations__ and not job.__module__.endswith("models")
}
WRITING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "output_dir" in job.__annotations__ and not name.startswith("stream_")
}
SLOW_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.fixture
def plan_of(spark, data_root, capsys, as_on_a_cluster, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(job):
        job(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_lazy_jobs_avoid_cross_joins_and_row_at_a_time_udfs(plan_of, name):
    assert not re.findall(SLOW_OPERATORS, plan_of(LAZY_JOBS[name]))


@pytest.fixture
def written_plans(spark, data_root, as_on_a_cluster, monkeypatch):
    """Provide a function that runs a job and returns the physical plan of each table it writes."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args)

    def run(job):
        job(spark, str(data_root / "sf0.001"))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return run


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_writes_avoid_cross_joins_and_row_at_a_time_udfs(
    written_plans, side_by_side, name
):
    plans = side_by_side(lambda job_name: written_plans(WRITING_JOBS[job_name]))
    assert not re.findall(SLOW_OPERATORS, "".join(plans))


def test_quote_history_uses_single_scan_and_no_joins(written_plans):
    bars_plan = max(written_plans(quotes.quote_history), key=len)
    assert (
        bars_plan.count("FileScan"),
        bars_plan.count("Join"),
        bars_plan.count("Exchange"),
    ) == (1, 0, 3)


def test_workbooks_are_filtered_before_shuffle(plan_of):
    def select_workbooks(spark, data_dir):
        files_df = read_input(spark, data_dir, "workbook_files")
        return get_latest_linked_downloads(files_df, files_df.select("url").limit(2))

    _, pre_shuffle_plan = plan_of(select_workbooks).split("Exchange hashpartitioning")
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)
    assert "EqualTo(status,200)" in pre_shuffle_plan


def test_only_duplicate_pages_are_shuffled(plan_of):
    unique_plan, duplicates_plan = plan_of(service.scan_daily_quotes).split(
        "Exchange hashpartitioning"
    )
    assert "FileScan" in unique_plan and re.search(
        "BroadcastHashJoin.*Inner", duplicates_plan
    )


def test_duplicate_fetches_are_dropped_before_first_shuffle(plan_of):
    plan = plan_of(quotes.split_adjusted_prices)
    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("Exchange")[2])


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (announcements.merge_canonical_codes, 1),
        (announcements.source_agreement, 1),
        (quotes.quote_corrections, 3),
        (announcements.announcement_reschedules, 3),
        (statements.forecast_revisions, 3),
        (exchange.extract_page_links, 0),
        (quotes.rolling_quote_stats, 2),
        (quotes.ewma_volatility, 2),
    ],
)
def test_jobs_have_expected_shuffle_count(plan_of, job, n_shuffles):
    assert plan_of(job).count("Exchange") == n_shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(statements.latest_disclosure_per_period)
    assert "IsNotNull(disclosure_number)" in plan.partition("PushedFilters")[2]
    assert "total_assets" not in plan.partition("ReadSchema")[2]


def test_pages_are_parsed_and_links_decoded_once(plan_of):
    branches = plan_of(service.scan_daily_quotes).split("FileScan")[:-1]
    assert [
        len(re.findall(r"from_json\(\S*daily_quotes", branch)) for branch in branches
    ] == [1, 1]
    assert plan_of(exchange.discover_workbook_urls).count("ArrowEvalPython") == 1


def test_lookups_are_counted_without_materializing_results(plan_of):
    plan = plan_of(steps.filter_key_and_dates)
    assert plan.count("SortMergeJoin") == 1 and plan.count("FileScan") <= 8


def test_cache_is_materialized_on_entry_and_unpersisted_on_exit(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    with runtime.cached(spark.range(100).mapInArrow(count_rows, "id long")) as df:
        assert n_computed.value == 100
        assert runtime.run_concurrently(spark, df.count, df.union(df).count) == [
            100,
            200,
        ]
    assert n_computed.value == 100 and not df.storageLevel.useMemory


def test_checkpoints_and_outputs_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.resolve_output_dir(spark, None).startswith(shared_dir)
    assert (
        b"ReliableCheckpointRDD"
        in runtime.checkpoint(spark.range(3)).rdd.toDebugString()
    )


def test_cluster_without_shared_dir_raises():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)
