"""Distributed approximate nearest-neighbour search by inner product, using LSH forests.

Trees are grouped into forests ("groves" in field and column names). The trees of a forest share
their first few hash bits, which identify a cell: the partition of the forest that one task holds.
Each query is therefore routed to one cell per forest, regardless of the number of cells, and
``hash_forest`` searches the subtrees within that cell. Candidates are scored exactly. Recall is
measured against brute-force search on a sample of the queries, and forests are added until it
reaches the target.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.llm.hash_forest import HASH_BITS, LSHForest, compute_lsh_hashes
from quarterbell.operators.skew import broadcast_by_row_count
from quarterbell.runtime import (
    checkpoint_without_stats,
    empty_dataframe,
    get_shuffle_partitions,
)

_log = logging.getLogger(__name__)

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEYS = ["size", "grove", "prefix"]
_MAX_VALUES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-10
_FOREST_COUNT_MARGIN = 1.2


class SearchParams(NamedTuple):
    """Search tuning parameters. A query scans at least ``n_candidates`` tree entries per forest."""

    target_recall: float = 0.95
    recall_queries: int = 200
    first_groves: int = 4
    trees_per_grove: int = 32
    n_candidates: int = 1024
    cell_rows: int = 16_384


class NeighbourSearchResult(NamedTuple):
    """``rows`` is (query_id, rank, vec_id, score). ``recall`` is measured on the sampled queries."""

    rows: DataFrame
    recall: float
    n_groves: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    params: SearchParams = SearchParams(),
) -> NeighbourSearchResult:
    """Find the ``k`` nearest ``vectors`` for each of ``queries``; both are (vec_id, embedding).

    A query never matches its own id, and gets all candidates if there are fewer than ``k``. Ties go
    to the smaller id. Only vectors of the same dimension are compared. Rows are dropped if their id
    is null, or their vector is null or zero or has a null or non-finite component. Rows with the
    same id count as a single query or candidate, using the best score.
    """
    index = checkpoint_without_stats(
        _drop_excess_duplicates(_filter_valid_vectors(vectors), k)
    )
    queries = checkpoint_without_stats(_filter_valid_vectors(queries))
    n_rows = index.count()
    cell_bits = min(math.ceil(math.log2(max(n_rows / params.cell_rows, 1))), HASH_BITS)
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(params.recall_queries)
    ground_truth = checkpoint_without_stats(
        _brute_force_search(index, sample.toArrow(), k)
    )

    top_k = empty_dataframe(index.sparkSession, _PAIR_SCHEMA)
    forest_ids = range(params.first_groves)
    while True:
        new_pairs = _search_forests(index, queries, k, forest_ids, cell_bits, params)
        top_k = checkpoint_without_stats(
            _top_k_per_query(top_k.drop("rank").union(new_pairs), k)
        )
        recall = _compute_recall(top_k, ground_truth)
        _log.info("recall %.3f with %d groves", recall, forest_ids.stop)
        if recall >= params.target_recall or params.n_candidates == math.inf:
            break
        if forest_ids.stop * params.n_candidates < n_rows:
            forest_ids = range(
                forest_ids.stop,
                _estimate_forest_count(forest_ids.stop, recall, params.target_recall),
            )
        else:
            # Adding forests would cost more than an exhaustive search of a single tree.
            forest_ids = range(forest_ids.stop, forest_ids.stop + 1)
            cell_bits = 0
            params = params._replace(trees_per_grove=1, n_candidates=math.inf)

    # Queries in nearly empty cells get fewer than k results, so retry them against the whole index.
    complete_ids = top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    incomplete = queries.join(complete_ids, "id", "left_anti")
    if cell_bits and not incomplete.isEmpty():
        top_k = _top_k_per_query(
            top_k.drop("rank").union(
                _search_forests(index, incomplete, k, range(1), 0, params)
            ),
            k,
        )
    return NeighbourSearchResult(
        top_k.select("query_id", "rank", "vec_id", "score"), recall, forest_ids.stop
    )


def _estimate_forest_count(n_forests: int, recall: float, target_recall: float) -> int:
    """Estimate the number of forests needed to reach ``target_recall``, capped at 4x ``n_forests``.

    Assumes each forest finds about the same fraction of the neighbours that the others missed.
    """
    if (1 - recall) ** 3 >= 1 - target_recall:
        return 4 * n_forests
    return math.ceil(
        _FOREST_COUNT_MARGIN
        * n_forests
        * math.log(1 - target_recall)
        / math.log(1 - recall)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    df = df.select(F.col("vec_id").cast("long").alias("id"), "embedding").dropna()
    return df.filter(
        F.forall("embedding", is_finite) & F.exists("embedding", lambda x: x != 0)
    )


def _drop_excess_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector; the rest always lose the tie-break."""
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("id"))
    return (
        df.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _search_forests(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    forest_ids: range,
    cell_bits: int,
    params: SearchParams,
) -> DataFrame:
    """Return the top ``k`` pairs for each query from each forest in ``forest_ids``."""
    n_trees = params.trees_per_grove
    min_candidates = max(params.n_candidates, n_trees * (k + 1))

    def search_cell(cell: pa.Table) -> pa.Table:
        query_rows = cell.filter(cell["is_query"])
        index_rows = cell.filter(pc.invert(cell["is_query"]))
        candidates = []
        if len(query_rows) and len(index_rows):
            forest = LSHForest(
                _to_matrix(index_rows["embedding"]), n_trees, cell["grove"][0].as_py()
            )
            candidates = forest.candidates(
                _to_matrix(query_rows["embedding"]), min_candidates
            )
        return _score_candidates(query_rows, index_rows, candidates, k)

    combined = index.withColumn("is_query", F.lit(False))
    combined = combined.unionByName(queries.withColumn("is_query", F.lit(True)))
    cells = _split_skewed_cells(
        _replicate_to_cells(combined, forest_ids, cell_bits), 2 * params.cell_rows
    )
    partition_keys = [*_CELL_KEYS, "index_block", "query_block"]
    cells = cells.repartition(
        get_shuffle_partitions(index.sparkSession), *partition_keys
    )
    return cells.groupBy(*partition_keys).applyInArrow(search_cell, _PAIR_SCHEMA)


def _replicate_to_cells(df: DataFrame, forest_ids: range, cell_bits: int) -> DataFrame:
    """Replicate each row once per forest, adding the keys of its cell in that forest."""

    @F.arrow_udf("array<long>")
    def compute_hash_prefixes(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        hashes = np.zeros((len(dims), len(forest_ids)), np.int64)
        for dim in np.unique(dims):
            vectors = _to_matrix(embeddings.filter(dims == dim))
            hashes[dims == dim] = np.transpose(
                [compute_lsh_hashes(vectors, forest_id, 0) for forest_id in forest_ids]
            )
        offsets = np.arange(len(dims) + 1) * len(forest_ids)
        return pa.ListArray.from_arrays(
            offsets, hashes.ravel() >> (HASH_BITS - cell_bits)
        )

    exploded = df.select(
        "*",
        F.posexplode_outer(compute_hash_prefixes("embedding")).alias("grove", "prefix"),
    )
    return exploded.withColumns(
        {"grove": F.col("grove") + forest_ids.start, "size": F.size("embedding")}
    )


def _split_skewed_cells(df: DataFrame, max_rows: int) -> DataFrame:
    """Salt skewed cells into index and query blocks, replicating rows to cover every block pair."""
    side_conditions = {
        "index_block": ~F.col("is_query"),
        "query_block": F.col("is_query"),
    }
    block_counts = [
        F.greatest(F.ceil(F.count_if(is_side) / max_rows), F.lit(1)).alias(block_col)
        for block_col, is_side in side_conditions.items()
    ]
    skewed_cells = (
        df.groupBy(*_CELL_KEYS)
        .agg(*block_counts)
        .filter(F.greatest(*side_conditions) > 1)
    )
    skewed_cells = checkpoint_without_stats(skewed_cells)
    df = df.join(
        broadcast_by_row_count(skewed_cells, skewed_cells.count()), _CELL_KEYS, "left"
    )
    for block_col, is_side in side_conditions.items():
        n_blocks = F.coalesce(block_col, F.lit(1))
        hashed_block = F.array(F.pmod(F.xxhash64("id"), n_blocks))
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        df = df.withColumn(
            block_col, F.explode(F.when(is_side, hashed_block).otherwise(all_blocks))
        )
    return df


def _brute_force_search(index: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours of a bounded ``sample`` of queries in one scan of the index."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_dims = pc.list_value_length(sample["embedding"]).to_numpy()
        for batch in batches:
            index_dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.intersect1d(index_dims, query_dims):
                query_rows = sample.filter(query_dims == dim)
                index_rows = batch.filter(index_dims == dim)
                candidates = [np.arange(len(index_rows))] * len(query_rows)
                yield from _score_candidates(
                    query_rows, pa.table(index_rows), candidates, k
                ).to_batches()

    return _top_k_per_query(index.mapInArrow(scan_partition, _PAIR_SCHEMA), k)


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    n_expected = ground_truth.count()
    hits = results.join(
        broadcast_by_row_count(ground_truth, n_expected),
        ["query_id", "vec_id"],
        "left_semi",
    )
    return hits.count() / n_expected if n_expected else 1.0


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    by_pair = pairs.repartition("query_id").groupBy("query_id", "vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = by_pair.agg(F.max("score").alias("score")).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k)


def _score_candidates(
    query_rows: pa.Table, index_rows: pa.Table, candidates: Iterable[np.ndarray], k: int
) -> pa.Table:
    """Score each query's ``candidates`` (row indices into ``index_rows``) and return the top ``k``."""
    ids = index_rows["id"].to_numpy()
    vectors = _to_matrix(index_rows["embedding"])
    tolerance = _ROUNDING_TOLERANCE * np.abs(vectors).max(initial=0)
    query_ids, vec_ids, top_scores = [], [], []
    for query_id, query, rows in zip(
        query_rows["id"].to_pylist(), _to_matrix(query_rows["embedding"]), candidates
    ):
        rows = rows[ids[rows] != query_id]
        if len(rows) > k:
            batches = np.array_split(
                rows, len(rows) * len(query) // _MAX_VALUES_PER_BATCH + 1
            )
            approx_scores = np.concatenate(
                [vectors.take(batch, axis=0) @ query for batch in batches]
            )
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - tolerance * np.abs(query).sum()
            ]
        # Score row by row: unlike a matrix product, this gives identical vectors identical scores.
        scores = (vectors[rows] * query).sum(axis=1)
        top_indices = np.lexsort((ids[rows], -scores))[:k]
        query_ids += [query_id] * len(top_indices)
        vec_ids += ids[rows[top_indices]].tolist()
        top_scores += scores[top_indices].tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, vec_ids, top_scores], schema=schema)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    values = pc.list_flatten(embeddings).to_numpy().astype(float)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))
