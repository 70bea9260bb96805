"""Helpers for running vectorized code over texts in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbell.functions.text import ColumnOrName

SLICE_BYTES = 2 << 20

_SCORING_SLICE_BYTES = 1 << 20
_ALIGNMENT_BYTES = 256

Columns = Mapping[str, pa.Array | np.ndarray]


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, the only columns that operators read."""
    return docs.select("doc_id", sanitize_text().alias("text"))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary array, each within ``max_bytes`` plus its last value."""
    sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def map_values(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a non-null ``column`` with the columns returned by ``func``, preserving row count."""
    passthrough_schema = df.drop(column).schema

    def transform_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **{name: batch[name] for name in passthrough_schema.names},
            **func(batch[column]),
        }

    fields = [*passthrough_schema, *StructType.fromDDL(schema)]
    return map_slices(df, column, transform_batch, StructType(fields), max_bytes)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df``, sized by the bytes in ``column``, to any number of output rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[column], max_bytes):
                yield pa.record_batch(dict(func(batch[row_slice])))
        release_memory()

    return df.mapInArrow(map_partition, schema)


def score_column(
    score_fn: Callable[[pa.Array], np.ndarray], text: ColumnOrName
) -> Column:
    """Wrap ``score_fn`` in an Arrow UDF, so rows can be filtered without a join or shuffle."""

    @F.arrow_udf("double")
    def text_score(texts: pa.Array) -> pa.Array:
        scores = [
            score_fn(texts[row_slice])
            for row_slice in iter_slices(texts, _SCORING_SLICE_BYTES)
        ]
        release_memory()
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return text_score(sanitize_text(text))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values`` as a contiguous byte buffer and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate cache-aligned float32 zeros, so that each row spans fewer cache lines."""
    n_bytes = 4 * np.prod(shape)
    buffer = np.zeros(n_bytes + _ALIGNMENT_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _ALIGNMENT_BYTES :][:n_bytes]
        .view(np.float32)
        .reshape(shape)
    )


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused, and each pool would retain its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
