"""Shared setup for streaming jobs: file sources, checkpointing and output tables."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbell.conventions import SITE_URL
from quarterbell.runtime import empty_dataframe, resolve_output_dir
from quarterbell.sinks.tables import Table
from quarterbell.sources.inputs import is_landing_dir, locate_input, read_listed_files
from quarterbell.sources.landed import FILE_LISTING_SCHEMA
from quarterbell.sources.schemas import INPUT_SCHEMAS
from quarterbell.storage import Storage
from quarterbell.streaming.intake import MicroBatchPlanner

DEFAULT_BATCHES = 3
DEFAULT_BATCH_BYTES = 16 << 30


class StreamJob:
    """A streaming query whose checkpoint and output tables are stored in ``<output_dir>/<name>``.

    By default, the query processes the available data in about ``batches`` micro-batches and then
    stops. It uses more micro-batches if one would exceed ``batch_bytes`` for a single input. If
    ``poll_seconds`` is set, the query keeps polling at that interval, and each micro-batch reads
    all available data up to ``batch_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        batches: int = DEFAULT_BATCHES,
        batch_bytes: int = DEFAULT_BATCH_BYTES,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self._data_dir = data_dir
        self._batches = 1 if poll_seconds else batches
        self._batch_bytes = batch_bytes
        self._poll_seconds = poll_seconds
        self._storage = Storage(spark, self.folder)
        self._checkpoint = f"{self.folder}/checkpoint"
        self._intakes: list[Callable[[], None]] = []

    def source(self, name: str, site_url: str = SITE_URL) -> DataFrame:
        """Read the input ``name`` as a stream. Parquet directories are read without staging."""
        location = locate_input(self.spark, self._data_dir, name)
        storage = Storage(self.spark, location)
        if is_landing_dir(location, name):
            planner = self._intake(name, FILE_LISTING_SCHEMA)
            self._intakes.append(partial(planner.take_landed_files, location))
            return read_listed_files(planner.stream(), location, name, site_url)
        if not storage.is_folder(location):
            planner = self._intake(name, INPUT_SCHEMAS[name])
            self._intakes.append(partial(planner.take_table_file, location))
            return planner.stream()
        max_bytes = self._batch_bytes
        if not self._poll_seconds:
            n_bytes, _ = storage.size_and_time(location)
            max_bytes = min(max_bytes, math.ceil(max(n_bytes, 1) / self._batches))
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes)
        return reader.schema(INPUT_SCHEMAS[name]).parquet(location)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        table = Table(self.spark, f"{self.folder}/{name}", partition_by)
        if table.exists() and not self._storage.exists(self._checkpoint):
            # Batch IDs would restart at 0, so new batches would be treated as already written.
            raise FileNotFoundError(
                f"{table.path} has lost its checkpoint; use a new output_dir"
            )
        return table

    def run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int | None], None],
        output_mode: str = "append",
    ) -> None:
        """Run the query, calling ``write_batch`` with each micro-batch and its ID.

        Delivery is at least once: a micro-batch may be replayed after a restart.
        """
        self._take_in()
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        writer = writer.option("checkpointLocation", self._checkpoint)
        if self._poll_seconds:
            writer = writer.trigger(processingTime=f"{self._poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        try:
            while self._poll_seconds and not query.awaitTermination(self._poll_seconds):
                self._take_in()
            query.awaitTermination()
        finally:
            query.stop()
        if not self._storage.names_in(f"{self._checkpoint}/commits"):
            # No data has arrived yet. Write an empty batch so the tables exist for readers.
            write_batch(empty_dataframe(self.spark, stream_df.schema), None)

    def _intake(self, name: str, schema: str) -> MicroBatchPlanner:
        staging_dir = f"{self.folder}/intake/{name}"
        return MicroBatchPlanner(
            self.spark, staging_dir, schema, self._batches, self._batch_bytes
        )

    def _take_in(self) -> None:
        for stage_input in self._intakes:
            stage_input()
