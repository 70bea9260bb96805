"""Skew-resistant change detection over ordered histories of any length."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def detect_value_changes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose ``value_cols`` differ (null-safe) from the previous row with the same key.

    The previous values are added as the struct ``previous``. A window per key would put a hot
    key's entire history in one task. Instead, rows are range-partitioned evenly and compared within
    each partition; each partition's first row is then compared with the previous partition's last.
    """
    sort_cols = [*keys, *order]
    state = F.struct(F.struct(*keys).alias("key"), F.struct(*value_cols).alias("value"))
    prev_state = F.col("_before")
    is_partition_start = prev_state.isNull()
    is_change = (prev_state["key"] == state["key"]) & (
        prev_state["value"] != state["value"]
    )

    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ordered = ordered.withColumns({"_range": F.spark_partition_id(), "_state": state})
    schema = (
        ordered.withColumns({"_before": state, "_range_end": state})
        .drop("_state")
        .schema
    )
    candidates = ordered.mapInArrow(_detect_partition_changes, schema.toNullable())

    # The first rows of all partitions share one window group. Other rows are grouped by partition ID.
    boundary_window = Window.partitionBy(
        F.when(~is_partition_start, F.col("_range"))
    ).orderBy("_range")
    with_prev_state = candidates.withColumn(
        "_before", F.coalesce(prev_state, F.lag("_range_end").over(boundary_window))
    )
    return with_prev_state.filter(is_change).select(
        *df.columns, prev_state["value"].alias("previous")
    )


def _detect_partition_changes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's changed rows, then its first row with the last row's state."""
    first_row = last_state = None
    for batch in filter(len, batches):
        states, rows = batch["_state"], batch.drop_columns("_state")
        if first_row is None:
            first_row, last_state = rows[:1], states[:1]
        prev_states = pa.concat_arrays([last_state, states[:-1]])
        same_key, same_value = (
            _null_safe_equal(states.field(name), prev_states.field(name))
            for name in ("key", "value")
        )
        with_prev_state = _append_state_columns(
            rows, prev_states, pa.nulls(len(rows), states.type)
        )
        yield with_prev_state.filter(same_key & ~same_value)
        last_state = states[-1:]
    if first_row is not None:
        yield _append_state_columns(first_row, pa.nulls(1, last_state.type), last_state)


def _append_state_columns(
    batch: pa.RecordBatch, prev_states: pa.Array, end_states: pa.Array
) -> pa.RecordBatch:
    return batch.append_column("_before", prev_states).append_column(
        "_range_end", end_states
    )


def _null_safe_equal(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    field_matches = [
        pc.coalesce(
            pc.equal(left_field, right_field),
            pc.and_(left_field.is_null(), right_field.is_null()),
        )
        for left_field, right_field in zip(left.flatten(), right.flatten())
    ]
    return np.all(field_matches, axis=0)
