"""Approximate nearest-neighbour search for each code's peers, avoiding an all-pairs comparison.

Uses an inverted-file (IVF) index. K-means partitions the vectors into about sqrt(n) cells, and each
query is compared only with the members of its nearest cells. The number of cells to probe is
calibrated by an exhaustive search on a small sample. Each task emits only a block's top matches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quarterbell.models.vectors import to_matrix, fit_centroids
from quarterbell.operators.dedup import top_n_per_key
from quarterbell.runtime import checkpoint, empty_dataframe, get_shuffle_partitions

BLOCK_ROWS = 2_048

_PEER_SCHEMA = "code string, peer_rank int, peer_code string, similarity double"
_CANDIDATE_SCHEMA = "code string, visit int, peer_code string, similarity double"
_BLOCK_KEYS = ["cell", "visitor_block", "member_block"]
_MAX_CELLS = 2_048
_NUM_SAMPLE_CODES = 128
_MIN_CANDIDATES = 64


def find_nearest_peers(
    vectors: DataFrame,
    n_peers: int,
    quality: float = 0.97,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the top ``n_peers`` other codes for each code by dot product, ranked from 1.

    Similarities are exact, but the search is approximate: their sum is about ``quality`` times that
    of the true nearest neighbours.
    """
    n_codes = vectors.count()
    if n_codes < 2:
        return empty_dataframe(vectors.sparkSession, _PEER_SCHEMA)
    index = _IvfIndex(
        vectors, min(math.isqrt(n_codes), _MAX_CELLS), n_peers, block_rows
    )
    sample_vectors = vectors.orderBy(F.xxhash64("code"), "code").limit(
        _NUM_SAMPLE_CODES
    )
    n_probes = _estimate_num_probes(
        index.search(sample_vectors, index.n_cells), n_peers, quality
    )
    candidates = index.search(vectors, n_probes)
    peers = top_n_per_key(
        candidates, ["code"], [F.desc("similarity"), "peer_code"], n_peers, "peer_rank"
    )
    return peers.select("code", "peer_rank", "peer_code", "similarity")


class _IvfIndex:
    """An inverted-file index that assigns each vector to its nearest k-means centroid."""

    def __init__(self, vectors: DataFrame, n_cells: int, n_peers: int, block_rows: int):
        centroids = fit_centroids(vectors, n_cells, initMode="random", maxIter=4)
        self.n_cells = len(centroids)
        self._n_peers = n_peers
        self._block_rows = block_rows
        self._centres = vectors.sparkSession.sparkContext.broadcast(centroids)
        # Duplicate vectors are interchangeable as peers, so index only n_peers + 1 copies of each.
        members = top_n_per_key(
            vectors, [F.xxhash64("vector")], ["code"], n_peers + 1, "copy"
        )
        self._sizes = np.zeros(self.n_cells, int)
        self._members = checkpoint(
            members.withColumn("cell", self._nearest_cells(1)[0])
        )
        for cell, size in self._members.groupBy("cell").count().collect():
            self._sizes[cell] = size

    def search(self, vectors: DataFrame, n_probes: int) -> DataFrame:
        """Return each code's top candidates per probed cell. ``visit`` ranks cells by distance.

        To handle skew, each cell's members and queries are split into blocks based on row counts.
        """
        cells = self._nearest_cells(n_probes, self._n_peers + _MIN_CANDIDATES)
        probe_lists = checkpoint(vectors.withColumn("cells", cells))
        queries = probe_lists.select(
            "code", "vector", F.posexplode("cells").alias("visit", "cell")
        )
        block_counts = self._count_blocks(queries, "visitor_block").join(
            self._count_blocks(self._members, "member_block"), "cell"
        )
        block_pairs = _group_by_block_pair(
            queries, block_counts, "visitor_block", "member_block"
        ).cogroup(
            _group_by_block_pair(
                self._members, block_counts, "member_block", "visitor_block"
            )
        )
        # Fetch one extra match, since a query may match itself.
        n_matches = self._n_peers + 1
        candidates = block_pairs.applyInArrow(
            lambda left, right: _top_n_matches(left, right, n_matches),
            _CANDIDATE_SCHEMA,
        )
        return candidates.filter("code != peer_code")

    def _count_blocks(self, side: DataFrame, block_col: str) -> DataFrame:
        return side.groupBy("cell").agg(
            F.ceil(F.count("*") / self._block_rows).alias(f"{block_col}s")
        )

    def _nearest_cells(self, n: int, min_members: int = 0) -> Column:
        """Return each vector's ``n`` nearest cells, or more if needed to reach ``min_members``."""
        centroids, sizes = self._centres, self._sizes

        def find_nearest_cells(batch: pa.Array) -> pa.Array:
            distances = (centroids.value**2).sum(axis=1) - 2 * to_matrix(
                batch
            ) @ centroids.value.T
            order = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
            lengths = np.maximum(
                n, (sizes[order].cumsum(axis=1) < min_members).sum(axis=1) + 1
            )
            return pa.array([cells[:length] for cells, length in zip(order, lengths)])

        return F.arrow_udf(find_nearest_cells, "array<int>")("vector")


def _group_by_block_pair(
    side: DataFrame, block_counts: DataFrame, block_col: str, other_block_col: str
) -> GroupedData:
    """Hash each row to one block on its side and replicate it for every block on the other side."""
    # The block counts have one row per cell, so they are small enough to broadcast.
    replicated = side.join(F.broadcast(block_counts), "cell").select(
        *side.columns,
        F.pmod(F.xxhash64("code"), f"{block_col}s").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)).alias(
            other_block_col
        ),
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references in cogroup.
    replicated = replicated.toDF(*replicated.columns)
    return replicated.repartition(
        get_shuffle_partitions(side.sparkSession), *_BLOCK_KEYS
    ).groupBy(*_BLOCK_KEYS)


def _top_n_matches(queries: pa.Table, members: pa.Table, n: int) -> pa.Table:
    similarity = to_matrix(queries["vector"]) @ to_matrix(members["vector"]).T
    n = min(n, len(members))
    member_indices = np.argpartition(-similarity, n - 1, axis=1)[:, :n].ravel()
    query_indices = np.repeat(np.arange(len(queries)), n)
    matches = queries.select(["code", "visit"]).take(query_indices)
    matches = matches.append_column("peer_code", members["code"].take(member_indices))
    return matches.append_column(
        "similarity", pa.array(similarity[query_indices, member_indices])
    )


def _estimate_num_probes(
    sample_matches: DataFrame, n_peers: int, quality: float
) -> int:
    """Return the fewest probes that reach ``quality`` of the sample's best total similarity."""
    per_cell = top_n_per_key(
        sample_matches, ["code", "visit"], [F.desc("similarity")], n_peers, "place"
    )
    # Safe to collect: bounded by sample size * cells * peers, regardless of the number of codes.
    matches = per_cell.select("code", "visit", "place", "similarity").toArrow()
    code, probe, rank, similarity = (column.to_numpy() for column in matches.columns)
    _, code = np.unique(code, return_inverse=True)
    scores_by_probe = np.full((probe.max() + 1, code.max() + 1, n_peers), -1.0)
    scores_by_probe[probe, code, rank - 1] = similarity
    top_scores = np.full_like(scores_by_probe[0], -1.0)
    totals = []
    for probe_scores in scores_by_probe:
        top_scores = np.sort(np.hstack([top_scores, probe_scores]), axis=1)[
            :, -n_peers:
        ]
        totals.append(top_scores.sum())
    return (
        int(np.searchsorted(totals, totals[-1] - (1 - quality) * abs(totals[-1]))) + 1
    )
