"""An in-memory LSH Forest index over the vectors in a single task.

Each tree is a sorted array of hashes with one bit per random hyperplane, so vectors that share a
prefix with a query form a contiguous range. A query descends to its longest prefix match in any
tree. All trees then ascend together, one bit at a time, until their ranges hold enough candidates.
See Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
"""

from collections.abc import Iterator

import numpy as np

from quarterbell.llm.batches import concat_ranges

HASH_BITS = 32


def compute_lsh_hashes(vectors: np.ndarray, *seed: int) -> np.ndarray:
    """Hash each vector with ``HASH_BITS`` random hyperplanes, most significant bit first.

    The hyperplanes are orthogonal as far as the dimension allows, to avoid redundant bits.
    """
    dim = vectors.shape[1]
    gaussian = np.random.default_rng(seed).standard_normal(
        (-(-HASH_BITS // dim), dim, min(dim, HASH_BITS))
    )
    planes = np.hstack(np.linalg.qr(gaussian).Q)[:, :HASH_BITS]
    return np.packbits(vectors @ planes > 0).view(">u4").astype(np.int64)


class LSHForest:
    """An LSH Forest stored as one sorted array, with each hash prefixed by its tree id."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self._n_trees, self._seed = n_trees, seed
        keys = self._keys_of(vectors).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order // n_trees

    def candidates(
        self, queries: np.ndarray, min_matches: float
    ) -> Iterator[np.ndarray]:
        """Yield each query's distinct rows at the deepest level with ``min_matches`` in total."""
        keys = self._keys_of(queries)
        suffix_bits = self._descend(keys)
        starts = np.zeros_like(keys)
        ends = np.zeros_like(keys)
        pending = np.arange(len(keys))
        while len(pending):
            shift = suffix_bits[pending, None]
            prefixes = keys[pending] >> shift
            starts[pending] = self._places(prefixes << shift)
            ends[pending] = self._places((prefixes + 1) << shift)
            n_matches = (ends[pending] - starts[pending]).sum(axis=1)
            pending = pending[
                (n_matches < min_matches) & (suffix_bits[pending] < HASH_BITS)
            ]
            suffix_bits[pending] += 1
        for start, end in zip(starts, ends):
            rows = np.sort(self._rows[concat_ranges(start, end - start)])
            yield rows[np.diff(rows, prepend=-1) > 0]

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of bits left after each query's longest prefix match in any tree."""
        positions = self._places(keys)
        left_xor, right_xor = (
            self._keys.take(positions + offset, mode="clip") ^ keys
            for offset in (-1, 0)
        )
        _, bit_lengths = np.frexp(np.minimum(left_xor, right_xor).min(axis=1))
        return bit_lengths.astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return the insertion points of ``keys``, searching tree by tree for cache locality."""
        return np.searchsorted(self._keys, keys.T).T

    def _keys_of(self, vectors: np.ndarray) -> np.ndarray:
        tree_ids = range(1, self._n_trees + 1)
        keys = [
            tree_id << HASH_BITS | compute_lsh_hashes(vectors, self._seed, tree_id)
            for tree_id in tree_ids
        ]
        return np.stack(keys, axis=1)
