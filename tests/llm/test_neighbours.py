import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarterbell.llm import queries
from quarterbell.llm.hash_forest import HASH_BITS, LSHForest, compute_lsh_hashes
from quarterbell.llm.neighbours import SearchParams, find_nearest_neighbours
from tests.llm.texts import table_rows


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings, "rank": ids})
    )


def search(spark, vectors, k, params=SearchParams(), ids=None):
    df = make_embeddings_df(spark, vectors, ids)
    return find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k, params)


def validate_and_compute_recall(rows, vectors, k):
    """Validate each query's ranks, scores and order, then return recall@k against brute force."""
    rows_by_query, hits = defaultdict(list), []
    for row in sorted(rows):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours]
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        scores[query_id] = -np.inf
        hits.append(
            len(
                {row.vec_id for row in neighbours}
                & {*np.argsort(-scores, kind="stable")[:k]}
            )
        )
    return np.mean(hits) / k


def test_job_reaches_target_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array([row["embedding"] for row in table_rows(data_dir, "embeddings")])
    rows = queries.embedding_neighbours(spark, data_dir).collect()
    assert validate_and_compute_recall(rows, vectors, 20) >= 0.9


def test_adds_tree_groups_until_target_recall_is_reached(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 16)) * rng.lognormal(0, 0.3, (6000, 1))
    params = SearchParams(
        first_groves=2, trees_per_grove=8, n_candidates=100, cell_rows=800
    )
    result = search(spark, vectors, 5, params)
    assert result.n_groves > 2 and result.recall >= 0.95
    assert validate_and_compute_recall(result.rows.collect(), vectors, 5) >= 0.9


def test_full_recall_with_duplicate_vectors_and_skewed_buckets(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 8))
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + rng.normal(0, 0.01, (500, 8))
    result = search(
        spark,
        vectors,
        4,
        SearchParams(target_recall=1, trees_per_grove=4, cell_rows=10),
    )
    assert validate_and_compute_recall(result.rows.collect(), vectors, 4) == 1


def test_query_in_empty_buckets_still_returns_k_neighbours(spark):
    vectors = np.random.default_rng(3).normal(5, 0.1, (200, 8))
    vectors[20] *= -1
    result = search(
        spark, vectors, 3, SearchParams(target_recall=0, first_groves=1, cell_rows=100)
    )
    validate_and_compute_recall(result.rows.collect(), vectors, 3)


def test_excludes_invalid_vectors(spark):
    vectors = [[1, 0], [2, 1], [2, -1], [-1, 0], [2, 1], [3, 3, 3], [5, 5]]
    vectors += [None, [], [0, -0.0], [1, None], [math.nan, 1], [math.inf, 1]]
    ids = [0, 3, 2, 1, 3, 4, None, 20, 40, 60, 80, 100, 120]
    rows = search(spark, vectors, 20, ids=ids).rows.collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_forest_stops_at_deepest_level_with_enough_candidates():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(500, 6))
    query_vectors = rng.normal(size=(20, 6))
    differing_bits = np.array(
        [
            compute_lsh_hashes(query_vectors, 7, n)[:, None]
            ^ compute_lsh_hashes(vectors, 7, n)
            for n in (1, 2, 3)
        ]
    )
    for query_idx, candidates in enumerate(
        LSHForest(vectors, 3, 7).candidates(query_vectors, 25)
    ):
        levels = (
            differing_bits[:, query_idx] >> shift == 0 for shift in range(HASH_BITS + 1)
        )
        level = next(matches for matches in levels if matches.sum() >= 25)
        assert candidates.tolist() == np.flatnonzero(level.any(axis=0)).tolist()
