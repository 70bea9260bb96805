"""Pack tokenized documents into fixed-length sequences with little padding.

Packing is planned on the histogram of chunk lengths, whose size depends on the sequence length and
not on the corpus. See Krell et al., "Efficient Sequence Packing without Cross-contamination"
(2021). ``ids`` columns are binary, with four little-endian bytes per token id.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.llm import batches
from quarterbell.llm.ranks import with_group_rank
from quarterbell.llm.words import TOKEN_ID_DTYPE
from quarterbell.operators.skew import broadcast_by_row_count
from quarterbell.runtime import checkpoint_without_stats


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``n_tokens`` each, as (length, repeats) ``runs``."""

    n_tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        *earlier_runs, (last_length, repeats) = self.runs
        runs = (
            (*earlier_runs, (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.n_tokens + length, runs, count)


class _PlacementRange(NamedTuple):
    """Placement of the chunks of one length with ranks in [``first_rank``, ``end_rank``)."""

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array], capacity: int
) -> DataFrame:
    """Tokenize ``docs`` into chunks of (doc_id, start, length, doc_tokens, ids).

    Only documents longer than ``capacity`` are split, into full chunks and one remainder. An empty
    or null text yields a chunk of the special tokens that ``tokenize`` always adds, such as EOS.
    """
    chunk_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def tokenize_and_chunk(texts: pa.Array) -> batches.Columns:
        data, offsets = batches.to_byte_buffer(tokenize(texts))
        n_chunks = -(-np.diff(offsets) // chunk_bytes)
        chunk_indices = batches.concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], n_chunks) + chunk_indices * chunk_bytes, len(data)
        )
        chunks = batches.from_byte_buffer(data, chunk_offsets)
        chunks = pa.ListArray.from_arrays(batches.sizes_to_offsets(n_chunks), chunks)
        return {
            "doc_tokens": np.diff(offsets) // TOKEN_ID_DTYPE.itemsize,
            "pieces": chunks,
        }

    schema = "doc_tokens long, pieces array<binary>"
    tokenized = batches.map_values(
        batches.select_id_and_text(docs), "text", tokenize_and_chunk, schema
    )
    return tokenized.select("*", F.posexplode("pieces").alias("number", "ids")).select(
        "doc_id",
        (F.col("number").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks`` (doc_id, start, length, any other columns).

    Both start at 0, have no gaps, and replace input columns of the same names. Chunks of equal
    length are ordered by a hash of their id and start, so the result is independent of partitioning.
    """
    chunks = checkpoint_without_stats(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    rows = np.array(
        list(_iter_placement_ranges(plan_packs(histogram, capacity))), np.int64
    )
    columns = dict(
        zip(_PlacementRange._fields, rows.reshape(-1, len(_PlacementRange._fields)).T)
    )
    placements = broadcast_by_row_count(
        chunks.sparkSession.createDataFrame(pa.table(columns)), len(rows)
    )

    keyed = chunks.select("doc_id", "start", "length", F.struct("*").alias("piece"))
    joined = with_group_rank(keyed, "length", ["doc_id", "start"], "rank").join(
        placements, "length"
    )
    return joined.filter("first_rank <= rank and rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div repeats as sequence_id",
        "first_offset + (rank - first_rank) % repeats * length as offset",
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, n_tokens, lengths, ids), padded to ``capacity``.

    A sequence whose token count is a power of two is left unpadded. ``lengths`` lists its chunk
    lengths, for building attention masks. Each aggregation group holds at most ``capacity`` ids.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded_ids = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Plan packs shortest-pack-first: add chunks, longest first, to the shortest pack if they fit.

    Packs with the same pattern are extended together, so the cost does not grow with the counts. A
    length that fits no existing pack opens new packs, each holding as many of its chunks as fit.
    """
    packs: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if packs and packs[0].n_tokens + length <= capacity:
                shortest = heapq.heappop(packs)
                n_placed = min(shortest.count, n_remaining)
                heapq.heappush(packs, shortest.extended(length, n_placed))
                if n_placed < shortest.count:
                    heapq.heappush(
                        packs, shortest._replace(count=shortest.count - n_placed)
                    )
            else:
                repeats = min(capacity // length, n_remaining)
                new_pattern = Pattern(
                    repeats * length, ((length, repeats),), n_remaining // repeats
                )
                heapq.heappush(packs, new_pattern)
                n_placed = new_pattern.count * repeats
            n_remaining -= n_placed
    return sorted(packs, reverse=True)


def _iter_placement_ranges(patterns: list[Pattern]) -> Iterator[_PlacementRange]:
    n_placed, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = n_placed[length]
            n_placed[length] += pattern.count * repeats
            yield _PlacementRange(
                length, first_rank, n_placed[length], repeats, first_sequence, offset
            )
            offset += length * repeats
        first_sequence += pattern.count
