"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's built-in overwrite deletes a table before writing it, and cannot read from the table it
replaces. Here each write goes to a new directory under ``data/`` and becomes visible once a
manifest under ``commits/`` references it. Nothing is deleted, so concurrent readers are unaffected;
``Table.unused_folders`` lists what a retention job can delete. A table supports a single writer at
a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbell.functions.filters import matches_request
from quarterbell.runtime import (
    cached,
    empty_dataframe,
    run_concurrently,
    get_shuffle_partitions,
)
from quarterbell.storage import Storage

_PARTITION_COLUMN = "table_part"


def partition_by_period(date_col: str, period: str = "month") -> str:
    """Return a partition expression truncating a date to its ``month``, ``quarter`` or ``year``."""
    return f"trunc(cast({date_col} as date), '{period}')"


def partition_by_hash(spark: SparkSession, key: str) -> str:
    """Return a hash partition expression for non-date keys, one bucket per shuffle partition."""
    return f"pmod(xxhash64({key}), {get_shuffle_partitions(spark)})"


@dataclass
class _Commit:
    partition_by: str | None
    version: int = 0
    batch_id: int = -1
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)

    @property
    def has_partitions(self) -> bool:
        return bool(self.partition_by and self.folders)


class Table:
    """A versioned table at ``path``. New tables are partitioned by SQL expression ``partition_by``.

    Streaming writes pass ``batch_id`` for idempotency: an already committed batch is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._partition_by = partition_by
        self._storage = Storage(spark, self.path)

    def exists(self) -> bool:
        return self._last_commit().version > 0

    def read(
        self, partition_filter: Callable[[str], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the latest version, pruning partitions whose value fails ``partition_filter``."""
        commit = self._last_commit()
        if commit.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read(
            commit, [name for name in commit.folders if partition_filter(name)]
        )

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to. A table with no commits reads as empty."""
        commit = self._last_commit()
        commit.schema = commit.schema or df.schema.jsonValue()
        return self._read(commit, _get_affected_partitions(commit, df))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        commit = self._last_commit()
        commit.partition_by = self._partition_by or commit.partition_by
        commit.folders = {}
        self._write(commit, df)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if commit := self._next_commit(batch_id):
            self._write(commit, df)

    def merge(
        self,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``incoming`` with ``merge_fn(existing, incoming)``.

        Other partitions are neither read nor written, so a row's key must determine its partition.
        """
        if commit := self._next_commit(batch_id):
            commit.schema = commit.schema or incoming.schema.jsonValue()
            with cached(incoming) if commit.has_partitions else nullcontext():
                affected_partitions = _get_affected_partitions(commit, incoming)
                existing = self._read(commit, affected_partitions)
                for partition in affected_partitions:
                    commit.folders.pop(partition, None)
                self._write(commit, merge_fn(existing, incoming))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions or failed writes. Do not call during writes."""
        active_folders = {
            folder
            for folders in self._last_commit().folders.values()
            for folder in folders
        }
        write_dirs = self._storage.names_in(f"{self.path}/data")
        all_folders = (
            folder
            for write_dir in write_dirs
            for folder in self._written_folders(f"data/{write_dir}").values()
            or [f"data/{write_dir}"]
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _read(self, commit: _Commit, partitions: list[str]) -> DataFrame:
        folders = [
            folder for name in partitions for folder in commit.folders.get(name, [])
        ]
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _write(self, commit: _Commit, df: DataFrame) -> None:
        commit.version += 1
        commit.schema = df.schema.jsonValue()
        write_dir = f"data/{commit.version:08d}-{uuid.uuid4().hex[:12]}"
        if commit.partition_by:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.withColumn(_PARTITION_COLUMN, _partition_value(commit))
            writer = df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            )
            writer.parquet(f"{self.path}/{write_dir}")
            new_folders = self._written_folders(write_dir)
        else:
            df.write.parquet(f"{self.path}/{write_dir}")
            new_folders = {"none": write_dir}
        for partition, folder in new_folders.items():
            commit.folders.setdefault(partition, []).append(folder)
        self._publish(commit)

    def _written_folders(self, write_dir: str) -> dict[str, str]:
        names = self._storage.names_in(f"{self.path}/{write_dir}")
        partitions = (
            name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {name.partition("=")[2]: f"{write_dir}/{name}" for name in partitions}

    def _publish(self, commit: _Commit) -> None:
        tmp_path = f"{self.path}/commits/{uuid.uuid4().hex}.draft"
        self._storage.write_text(tmp_path, json.dumps(asdict(commit)))
        self._storage.move(tmp_path, self._commit_path(commit.version))

    def _last_commit(self) -> _Commit:
        """Find the latest commit by binary search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._storage.exists(self._commit_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        if not (version := bisect_left(range(1, upper_bound), True, key=is_missing)):
            return _Commit(self._partition_by)
        return _Commit(
            **json.loads(self._storage.read_text(self._commit_path(version)))
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _next_commit(self, batch_id: int | None) -> _Commit | None:
        commit = self._last_commit()
        if batch_id is not None:
            if batch_id <= commit.batch_id:
                return None
            commit.batch_id = batch_id
        return commit


def read_date_range(
    table: Table, date_col: str, from_date: date | None, to_date: date | None
) -> DataFrame:
    """Read a date range from a table partitioned by the month of ``date_col``."""
    start_month = (from_date or date.min).replace(day=1)
    end_date = to_date or date.max
    df = table.read(lambda month: start_month <= date.fromisoformat(month) <= end_date)
    return df.filter(matches_request(date_col, from_date=from_date, to_date=to_date))


def overwrite_all(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite several tables concurrently."""
    spark = next(iter(dfs_by_table)).spark
    run_concurrently(
        spark, *(partial(table.overwrite, df) for table, df in dfs_by_table.items())
    )


def _get_affected_partitions(commit: _Commit, df: DataFrame) -> list[str]:
    if not commit.has_partitions:
        return list(commit.folders)
    return [
        name for (name,) in df.select(_partition_value(commit)).distinct().collect()
    ]


def _partition_value(commit: _Commit) -> Column:
    return F.expr(f"coalesce(cast({commit.partition_by or 'null'} as string), 'none')")
