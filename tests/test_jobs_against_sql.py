"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import math
from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from quarterbell.catalog import discover_jobs
from tests.awkward_data import make_dirty_copy
from tests.support import Folder, assert_matches_sql, get_jobs_with_fixed_date

JOBS = get_jobs_with_fixed_date()


def _find_reference_sql(name, module):
    sql_module = (
        "quarterbell.streaming.final_tables_sql"
        if "streaming" in module
        else f"{module}_sql"
    )
    constants = vars(import_module(sql_module)) if find_spec(sql_module) else {}
    return constants.get(name.upper()) or constants.get(f"UNSTAMPED_{name.upper()}")


REFERENCE_SQL = {
    name: sql
    for name, job in discover_jobs().items()
    if (sql := _find_reference_sql(name, job.__module__))
}


@pytest.fixture(scope="module")
def awkward_dir(spark, data_dir, tmp_path_factory):
    return str(make_dirty_copy(data_dir, Folder(tmp_path_factory.mktemp("awkward"))))


def compare(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir).drop("created_at")
    return assert_matches_sql(result_df, data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, side_by_side, name):
    assert side_by_side(partial(compare, spark, data_dir)) > 0


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql_on_dirty_data(
    spark, awkward_dir, side_by_side, name
):
    assert side_by_side(partial(compare, spark, awkward_dir)) > 0


@pytest.mark.parametrize("name", [name for name in JOBS if name not in REFERENCE_SQL])
def test_job_without_sql_returns_finite_values_on_dirty_data(
    spark, awkward_dir, side_by_side, name
):
    rows = side_by_side(lambda job_name: JOBS[job_name](spark, awkward_dir).collect())
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
