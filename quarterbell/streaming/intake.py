"""Staging for inputs that Spark's file source cannot stream directly.

The file source reads each path once and cannot split a file across micro-batches. New rows of a
single-file table, and listings of new or modified files in a landing directory, are therefore first
staged as numbered increments next to the checkpoint. Each staged file is one micro-batch.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from quarterbell.runtime import cached
from quarterbell.sources import landed
from quarterbell.storage import Storage


class MicroBatchPlanner:
    """Stage new input in ``staging_dir`` as numbered increments.

    Each increment is split into ``batches`` files, or more if needed to stay within
    ``batch_bytes`` of input per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        schema: str,
        batches: int,
        batch_bytes: int,
    ):
        self._spark = spark
        self._folder = staging_dir
        self._schema = schema
        self._batches = batches
        self._batch_bytes = batch_bytes
        self._storage = Storage(spark, staging_dir)
        self._storage.make_folder(staging_dir)

    def stream(self) -> DataFrame:
        return self._taken(self._spark.readStream.option("maxFilesPerTrigger", 1))

    def take_table_file(self, path: str) -> None:
        """Stage the file's new rows. Raise ValueError if any staged row was deleted or modified."""
        n_bytes, mtime = Storage(self._spark, path).size_and_time(path)
        file_version = f"{n_bytes}-{mtime}"
        increments = self._deliveries()
        if increments and increments[-1].endswith(f"-{file_version}"):
            return
        df = self._spark.read.schema(self._schema).parquet(path)
        if increments:
            staged_df = self._taken(self._spark.read)
            if not staged_df.exceptAll(df).isEmpty():
                raise ValueError(
                    f"{path} has lost rows that were streamed; use a new output_dir"
                )
            df = df.exceptAll(staged_df)
        self._deliver(df, df.columns[0], n_bytes, file_version)

    def take_landed_files(self, landing_dir: str) -> None:
        """Stage a listing of files that are new or whose size or modification time has changed.

        File contents are not copied.
        """
        listing_df = landed.list_files(self._spark, landing_dir)
        with cached(
            listing_df.subtract(self._taken(self._spark.read))
        ) as changed_files_df:
            (n_bytes,) = changed_files_df.agg(F.sum("size")).first()
            if n_bytes is not None:
                self._deliver(changed_files_df, "path", n_bytes, "files")

    def _deliver(self, df: DataFrame, order: str, n_bytes: int, suffix: str) -> None:
        n_files = max(self._batches, math.ceil(n_bytes / self._batch_bytes))
        name = f"{len(self._deliveries()):08d}-{suffix}"
        with self._storage.staging_folder(self._folder) as tmp_dir:
            df.repartitionByRange(n_files, order).write.parquet(f"{tmp_dir}/{name}")
            self._storage.move(f"{tmp_dir}/{name}", f"{self._folder}/{name}")

    def _deliveries(self) -> list[str]:
        return [
            name for name in self._storage.names_in(self._folder) if name[0].isdigit()
        ]

    def _taken(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._folder)
        )
