"""Test helpers for building input tables and comparing results."""

import json
import math
from datetime import date, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbell.catalog import discover_jobs
from quarterbell.sources.schemas import INPUT_SCHEMAS

FETCHED_AT = datetime(2024, 1, 1, 18)
# Run dates just after the end of the archive data and the landing data in the test tables.
ARCHIVE_DAY = date(2025, 1, 1)
LANDING_DAY = date(2025, 3, 1)


def get_jobs_with_fixed_date():
    """Return all jobs by name, pinning run dates that default to today to match the test data."""
    jobs = discover_jobs()
    dated_job_names = (
        name for name, job in jobs.items() if "run_date" in job.__annotations__
    )
    date_options = {name: {"run_date": ARCHIVE_DAY} for name in dated_job_names}
    date_options["publish_calendar_feed"]["run_date"] = LANDING_DAY
    date_options["calendar_changes"]["previous_run_date"] = date(2024, 10, 10)
    return jobs | {
        name: partial(jobs[name], **options) for name, options in date_options.items()
    }


def write_files(base_dir, files):
    """Write ``files``, a mapping of relative path to content, under ``base_dir``."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


class Folder:
    """A directory of input tables. Each call to ``add`` appends one Parquet file to a table."""

    def __init__(self, path: Path):
        self.path = path
        self._last_id = 0
        for name in INPUT_SCHEMAS:
            (path / f"{name}.parquet").mkdir(parents=True)

    def __str__(self):
        return str(self.path)

    def add(self, name, *rows):
        """Append rows to a table.

        By default, IDs auto-increment, the status is 200, the fetch and request timestamps
        and the source file are fixed, and all other columns are null.
        """
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        records = []
        for row in rows:
            assert set(row) <= set(schema.names)
            self._last_id += 1
            ids = {
                key: self._last_id
                for key in schema.names
                if key.endswith(("_id", "_pos"))
            }
            timestamps = {"fetched_at": FETCHED_AT, "requested_at": FETCHED_AT}
            records.append(
                {**ids, **timestamps, "status": 200, "source_file": "a.xlsx", **row}
            )
        table_dir = self.path / f"{name}.parquet"
        file_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
        # Write and then rename atomically so a streaming query never reads a partial file.
        pq.write_table(pa.Table.from_pylist(records, schema), self.path / "draft")
        (self.path / "draft").rename(file_path)
        return self


def page(endpoint, *records, cursor=None, **response):
    """Build an ``api_responses`` row containing the given records."""
    body = {endpoint: records} | ({"pagination_key": cursor} if cursor else {})
    return {"endpoint": endpoint, "body": json.dumps(body), **response}


def cell(value):
    """Convert a Python value to a ``workbook_rows`` cell."""
    if isinstance(value, datetime):
        return {"kind": "date", "text": str(value), "ts": value}
    if isinstance(value, int | float):
        return {"kind": "number", "text": str(value), "num": float(value)}
    return None if value is None else {"kind": "text", "text": value}


def make_sheet_values(
    day, code, name="Alpha", year_end=datetime(2025, 3, 31), quarter="Q1"
):
    """Return the cell values for one announcement in the exchange's column order."""
    return [day, code, name, None, year_end, None, None, quarter]


def make_sheet_row(*values, **row):
    return {"cells": [cell(value) for value in make_sheet_values(*values)], **row}


def read_input_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_tuples(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples."""
    df = df.select(*columns) if columns else df
    return sorted(map(tuple, df.collect()), key=_sort_key)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(f"{data_dir}/{name}.parquet")
            files = sorted(path.glob("*.parquet")) if path.is_dir() else [path]
            if files:
                conn.read_parquet(list(map(str, files))).create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
    return len(expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    """Sort nulls first. Round floats to six significant digits so noise does not reorder rows."""
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
