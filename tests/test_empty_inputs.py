"""Tests that every job runs on empty input tables."""

import pytest

from quarterbell.catalog import discover_jobs
from tests.support import collect_tuples

JOBS = discover_jobs()


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, folder, side_by_side, name):
    rows = side_by_side(
        lambda job_name: collect_tuples(JOBS[job_name](spark, str(folder)))
    )
    assert rows == ([("total", "", 0, 0, 0, 0)] if name == "ingest_counts" else [])
