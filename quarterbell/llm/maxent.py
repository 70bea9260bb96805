"""Scoring and training for a hashed maximum-entropy model with a class-factored softmax.

The model predicts a word hierarchically: first its class, then one of the class's ``width`` slots,
and then, if several words share that slot, one branch at each internal tree node down to the word's
leaf. At each level, every context feature hashes to one row of ``width`` weights; the rows are
summed and added to the unigram log-probabilities. All-zero weights give the unigram model.
See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies
for Training Large Scale Neural Network Language Models" (2011).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quarterbell.llm.batches import aligned_zeros
from quarterbell.llm.descent import sigmoid
from quarterbell.llm.words import Words

# Lookback distances for each feature: the bigram, the trigram and two skip bigrams.
CONTEXT_FEATURES = ((1,), (1, 2), (2,), (3,))
N_TABLES = 3 * len(CONTEXT_FEATURES)

_CLASS, _SLOT, _BRANCH = np.arange(N_TABLES).reshape(3, -1, 1)
_CONTEXT_LENGTH = max(map(max, CONTEXT_FEATURES))
_BATCH_TOKENS = 1024
_LEARNING_RATE = 2.0
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CompressedMasses:
    """Deduplicated form of ``rows[index].ravel()``: tree nodes for rare words share rows."""

    rows: np.ndarray
    index: np.ndarray

    def __len__(self) -> int:
        return len(self.index) * self.rows.shape[1]

    def __getitem__(self, nodes: np.ndarray) -> np.ndarray:
        width = self.rows.shape[1]
        groups = nodes // width
        return self.rows.take(nodes + (self.index.take(groups) - groups) * width)


class MaxEnt:
    """Maximum-entropy language model with hashed features and a hierarchical softmax.

    ``mass`` holds the smoothed count of each slot, followed by the counts of each internal node's
    ``width`` branches. ``parents`` holds the slot or branch that each internal node splits. A slot
    or branch that is not split is a leaf and represents one word, both as a target and as context.
    ``weights`` holds ``N_TABLES`` tables of equal size.
    """

    def __init__(
        self,
        mass: CompressedMasses | np.ndarray,
        weights: np.ndarray,
        parents: Sequence[int] = (),
    ):
        self._weights = weights
        self._parents = np.asarray(parents, np.int64)
        self._width = weights.shape[1]
        self._table_rows = len(weights) // N_TABLES
        if isinstance(mass, np.ndarray):
            mass = CompressedMasses(
                mass.reshape(-1, self._width), np.arange(len(mass) // self._width)
            )
        self._mass = CompressedMasses(mass.rows.astype(np.float32), mass.index)
        slot_index, self._fork_index = np.split(mass.index, [self._width])
        self._slot_mass = self._mass.rows[slot_index]
        # Reuse buffers: page faults on new arrays of this size would cost more than the arithmetic.
        self._scratch = aligned_zeros(2, _BATCH_TOKENS, self._width)

    def log10_rates(self, tokens: Words, leaves: np.ndarray) -> np.ndarray:
        """Return ``log10(leaf probability / leaf mass)`` for each token.

        All softmaxes are exact. Tokens are grouped by class to keep their weight rows in cache.
        """
        stream, positions = self._stream(tokens, leaves)
        rates = np.ones(len(leaves))
        slots = leaves.astype(np.int64)
        for batch, internal_nodes, targets in self._climb(slots):
            rows = self._rows(
                self._contexts(stream, positions[batch]), _BRANCH, internal_nodes
            )
            branch_mass = self._mass.rows.take(
                self._fork_index.take(internal_nodes), axis=0
            )
            rates[batch] *= (
                self._rate(rows, branch_mass, targets) * self._mass[slots[batch]]
            )
        slot_mass = self._slot_mass.astype(float)
        class_mass = slot_mass.sum(axis=1)
        classes = (slots // self._width).astype(np.int16)
        class_ends = np.cumsum(np.bincount(classes, minlength=self._width))
        for class_id, token_indices in enumerate(
            np.split(np.argsort(classes, kind="stable"), class_ends[:-1])
        ):
            for start in range(0, len(token_indices), _BATCH_TOKENS):
                batch = token_indices[start : start + _BATCH_TOKENS]
                contexts = self._contexts(stream, positions[batch])
                class_rows = self._rows(contexts, _CLASS, 0)
                slot_rows = self._rows(contexts, _SLOT, class_id)
                class_prob = (
                    self._rate(class_rows, class_mass, class_id) * class_mass[class_id]
                )
                slot_offsets = slots[batch] - class_id * self._width
                rates[batch] *= class_prob * self._rate(
                    slot_rows, slot_mass[class_id], slot_offsets
                )
        return np.log10(rates)

    def learn(
        self,
        tokens: Words,
        leaves: np.ndarray,
        visit_counts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one epoch of stochastic gradient ascent, updating weights and ``visit_counts`` in place.

        Uses a sampled softmax: each target is contrasted with one negative sample from the unigram
        distribution. This estimates the same model (Ma and Collins, 2018) while updating only two
        weights per row. A row's step size decays with its visit count, both in earlier batches and
        in the current one.
        """
        stream, positions = self._stream(tokens, leaves)
        rng.shuffle(positions)
        # Use the built-in dtypes: ``add.at`` is 30x slower with an unpickled array's dtype copy.
        weights, visit_counts = self._weights.view(np.float32).reshape(
            -1
        ), visit_counts.view(np.float64)

        def apply_gradient_step(
            rows: np.ndarray, targets: np.ndarray, negatives: np.ndarray
        ) -> None:
            target_idx, negative_idx = (
                rows * self._width + outcome for outcome in (targets, negatives)
            )
            margin = (weights.take(target_idx) - weights.take(negative_idx)).sum(axis=0)
            prior_visits = visit_counts.take(rows)
            np.add.at(visit_counts, rows.ravel(), 1.0)
            batch_visits = (visit_counts.take(rows) - prior_visits).astype(np.float32)
            damping = batch_visits + np.sqrt(prior_visits.astype(np.float32) + 100)
            step = (_LEARNING_RATE * sigmoid(-margin) / damping).ravel()
            np.add.at(weights, target_idx.ravel(), step)
            np.subtract.at(weights, negative_idx.ravel(), step)

        slots = stream[positions]
        for batch, internal_nodes, targets in self._climb(slots):
            rows = self._rows(
                self._contexts(stream, positions[batch]), _BRANCH, internal_nodes
            )
            cumulative_mass = self._branch_ends.take(
                self._fork_index.take(internal_nodes), axis=0
            )
            thresholds = cumulative_mass[:, -1:] * rng.random(
                (len(internal_nodes), 1), np.float32
            )
            apply_gradient_step(
                rows, targets, (cumulative_mass > thresholds).argmax(axis=1)
            )
        slot_mass = self._slot_mass.astype(float)
        classes, slot_offsets = np.divmod(slots, self._width)
        negative_classes = _sample_categorical(
            slot_mass.sum(axis=1)[None], np.zeros_like(classes), rng
        )
        negative_offsets = _sample_categorical(slot_mass, classes, rng)
        for start in range(0, len(positions), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            contexts = self._contexts(stream, positions[batch])
            apply_gradient_step(
                self._rows(contexts, _CLASS, 0), classes[batch], negative_classes[batch]
            )
            slot_rows = self._rows(contexts, _SLOT, classes[batch])
            apply_gradient_step(slot_rows, slot_offsets[batch], negative_offsets[batch])

    @cached_property
    def _branch_ends(self) -> np.ndarray:
        return np.cumsum(self._mass.rows, axis=1)

    def _climb(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk ``nodes`` up to their slots in place, yielding (token, internal node, branch) batches."""
        n_slots = self._slot_mass.size
        while len(pending := np.flatnonzero(nodes >= n_slots)):
            for start in range(0, len(pending), _BATCH_TOKENS):
                batch = pending[start : start + _BATCH_TOKENS]
                internal_nodes, branches = np.divmod(
                    nodes[batch] - n_slots, self._width
                )
                nodes[batch] = self._parents.take(internal_nodes)
                yield batch, internal_nodes, branches

    def _stream(
        self, tokens: Words, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves with start-token padding before each text, and each token's position."""
        positions = np.arange(len(leaves)) + _CONTEXT_LENGTH * (tokens.texts() + 1)
        stream = np.full(
            len(leaves) + _CONTEXT_LENGTH * len(tokens.sizes), len(self._mass), np.int64
        )
        stream[positions] = leaves
        return stream, positions

    def _contexts(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Hash the context words of each feature for each token."""
        contexts = np.zeros((len(CONTEXT_FEATURES), len(positions)), np.uint64)
        for context, distances in zip(contexts, CONTEXT_FEATURES):
            for distance in distances:
                context += stream.take(positions - distance).view(np.uint64)
                context *= _GOLDEN_RATIO
        return contexts ^ contexts >> 32

    def _rows(
        self, contexts: np.ndarray, tables: np.ndarray, group_ids: np.ndarray | int
    ) -> np.ndarray:
        """Hash ``contexts`` and ``group_ids`` (classes or internal nodes) to rows of ``tables``."""
        keys = (contexts.view(np.int64) + group_ids).view(np.uint64)
        hashes = (keys * _GOLDEN_RATIO >> 32).view(np.int64)
        return (hashes * self._table_rows >> 32) + tables * self._table_rows

    def _rate(
        self, rows: np.ndarray, mass: np.ndarray, targets: np.ndarray | int
    ) -> np.ndarray:
        """Return the probability of each of the ``targets`` divided by its ``mass``."""
        scores, buffer = self._scratch[:, : rows.shape[1]]
        self._weights.take(rows[0], axis=0, out=scores, mode="clip")
        for feature_rows in rows[1:]:
            scores += self._weights.take(feature_rows, axis=0, out=buffer, mode="clip")
        np.exp(scores, out=scores)
        mass = mass.astype(np.float32, copy=False)
        normalizers = (
            scores @ mass if mass.ndim == 1 else np.einsum("ij,ij->i", scores, mass)
        )
        return scores[np.arange(len(scores)), targets].astype(float) / normalizers


def _sample_categorical(
    masses: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a column index for each of ``rows``, weighted by that row of ``masses``."""
    samples = np.empty(len(rows), np.int16)
    order = np.argsort(rows.astype(np.int16), kind="stable")
    sizes = np.bincount(rows)
    for mass, indices in zip(masses, np.split(order, np.cumsum(sizes))):
        if len(indices):
            counts = rng.multinomial(len(indices), mass / mass.sum())
            samples[indices] = rng.permutation(np.repeat(np.arange(len(mass)), counts))
    return samples
