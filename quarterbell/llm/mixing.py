"""Iterative parameter mixing (McDonald et al., 2010), with the weights kept in shared storage.

Tasks read the weights from storage, and their deltas are averaged and written block by block on the
executors, so the weights never pass through the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from quarterbell.llm.batches import aligned_zeros, release_memory
from quarterbell.storage import Storage, open_in_task

_BLOCK_ROWS = 256
_BLOCKS_PER_READ = 16
_BLOCK_SCHEMA = "block long, visits binary, weights binary"
_UPDATE_SCHEMA = "block long, visits binary, change binary"

PartitionTrainer = Callable[[Iterator[pa.RecordBatch], np.ndarray, np.ndarray], None]


@dataclass(frozen=True)
class StoredWeights:
    """Weight rows and visit counts, stored as blocks in Parquet ``files``. Missing blocks are zero."""

    n_rows: int
    width: int
    files: tuple[str, ...] = ()

    def load(self, dtype: type = np.float32) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights, rounded to ``dtype`` precision, and the visit count of each row."""
        weights = aligned_zeros(self.n_rows, self.width)
        visits = np.zeros(self.n_rows)
        for rows, block_visits, block_weights in self.blocks(dtype):
            visits[rows], weights[rows] = block_visits, block_weights
        return weights, visits

    def blocks(self, dtype: type) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for filesystem, path in map(open_in_task, self.files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                for batch in file.iter_batches(_BLOCKS_PER_READ, use_threads=False):
                    for row in batch.to_pylist():
                        visits, weights = _decode_block(
                            row["visits"], row["weights"], np.float32
                        )
                        yield _block_slice(row["block"]), visits, weights.astype(
                            dtype, copy=False
                        )


def train_and_average(
    examples: DataFrame,
    train_partition: PartitionTrainer,
    initial_weights: StoredWeights,
    output_dir: str,
) -> StoredWeights:
    """Write ``initial_weights`` plus the mean delta across partitions to a new ``output_dir``.

    ``train_partition`` receives one partition of ``examples`` and updates the weights and visit
    counts in place.
    """

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, visits = initial_weights.load(np.float16)
        train_partition(batches, weights, visits)
        for rows, base_visits, base_weights in initial_weights.blocks(np.float16):
            visits[rows] -= base_visits
            weights[rows] -= base_weights
        for block in np.unique(np.flatnonzero(visits) // _BLOCK_ROWS).tolist():
            visit_delta = visits[_block_slice(block)].tobytes()
            weight_delta = weights[_block_slice(block)].astype(np.float16).tobytes()
            yield pa.record_batch(
                {"block": [block], "visits": [visit_delta], "change": [weight_delta]}
            )
        release_memory()

    spark = examples.sparkSession
    stored_df = spark.read.schema(_BLOCK_SCHEMA).parquet(*initial_weights.files)
    updates_df = examples.mapInArrow(compute_deltas, _UPDATE_SCHEMA).unionByName(
        stored_df, allowMissingColumns=True
    )
    merged_rdd = updates_df.repartition("block").rdd.mapPartitions(_merge_updates)
    spark.createDataFrame(merged_rdd, _BLOCK_SCHEMA).write.option(
        "compression", "none"
    ).parquet(output_dir)
    # Shuffle files hold one model copy per task and would otherwise stay on disk during later steps.
    merged_rdd.cleanShuffleDependencies(blocking=True)
    storage = Storage(spark, output_dir)
    file_names = (
        name for name in storage.names_in(output_dir) if name.endswith(".parquet")
    )
    return replace(
        initial_weights,
        files=tuple(storage.qualify(f"{output_dir}/{name}") for name in file_names),
    )


def _merge_updates(rows: Iterable[Row]) -> Iterator[tuple[int, bytes, bytes]]:
    """Add the mean delta to each stored weight row, weighting tasks by their visit counts."""
    blocks = {}
    visit_sums = {}
    weighted_delta_sums = {}
    for row in rows:
        if row.change is None:
            blocks[row.block] = _decode_block(row.visits, row.weights, np.float32)
        else:
            visits, delta = _decode_block(row.visits, row.change, np.float16)
            visit_sums[row.block] = visit_sums.get(row.block, 0) + visits
            weighted_delta_sums[row.block] = (
                weighted_delta_sums.get(row.block, 0) + visits[:, None] * delta
            )
    for block, new_visits in visit_sums.items():
        delta = (
            weighted_delta_sums.pop(block) / np.maximum(new_visits, 1)[:, None]
        ).astype(np.float16)
        visits, weights = blocks.get(block, (0, 0))
        blocks[block] = visits + new_visits, weights + delta.astype(np.float32)
    for block, (visits, weights) in blocks.items():
        yield block, visits.tobytes(), weights.tobytes()


def _block_slice(block: int) -> slice:
    return slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)


def _decode_block(
    visits: bytes, values: bytes, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    row_visits = np.frombuffer(visits)
    return row_visits, np.frombuffer(values, dtype).reshape(len(row_visits), -1)
