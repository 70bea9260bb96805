"""Cues: the word and stem features used by lexicons and the toxicity classifier.

Texts are lowercased and punctuation is treated as whitespace. A term with a trailing space matches
a whole word. Any other term is a stem, and matches words by prefix.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.llm import batches
from quarterbell.llm.words import Words, lookup_indices, split_words

STEM_LENGTHS = range(4, 9)
MAX_CUE_WORDS = 3

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„…–—"
_MIN_LOG_LIKELIHOOD_RATIO = 5.0


class Cue(NamedTuple):
    """A binary feature, set when at least ``n_words`` distinct words in a text match ``term``."""

    term: str
    n_words: int = 1


class HitMatrix(NamedTuple):
    """A sparse binary matrix in COO format: text ``texts[i]`` matches cue ``cues[i]``."""

    texts: np.ndarray
    cues: np.ndarray
    shape: tuple[int, int]

    def sum_by_text(self, cue_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, cue_values[self.cues], self.shape[0])

    def sum_by_cue(self, text_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.cues, text_values[self.texts], self.shape[1])


class CueMatcher:
    """Match texts against distinct cues. Cost is nearly independent of the number of cues."""

    def __init__(self, cues: Sequence[Cue]):
        for term, n_words in cues:
            is_valid_term = term.endswith(" ") or len(term) in STEM_LENGTHS
            if not is_valid_term or not 1 <= n_words <= MAX_CUE_WORDS:
                raise ValueError(
                    f"{term!r}: stems have 4 to 8 letters, and cues 1 to 3 words"
                )
        terms = pa.array([cue.term for cue in cues], pa.string()).dictionary_encode()
        self._terms = terms.dictionary
        self._n_cues = len(cues)
        self._cue_at = np.full((len(self._terms), MAX_CUE_WORDS + 1), -1)
        n_words = np.array([cue.n_words for cue in cues], int)
        self._cue_at[terms.indices.to_numpy(), n_words] = np.arange(len(cues))

    def __call__(self, texts: pa.Array) -> HitMatrix:
        words = _split_normalized_words(texts)
        term_ids = lookup_indices(_expand_terms(words.distinct), self._terms)
        text_idx, term_idx, n_words = _match_terms(words, term_ids)
        cue_idx = self._cue_at[term_idx, n_words]
        return HitMatrix(
            text_idx[cue_idx >= 0], cue_idx[cue_idx >= 0], (len(texts), self._n_cues)
        )


def has_any_cue(cues: Sequence[Cue]) -> Column:
    """Check whether the ``text`` column matches at least one of the ``cues``."""
    matcher = CueMatcher(cues)
    ones = np.ones(len(cues))
    return (
        batches.score_column(lambda texts: matcher(texts).sum_by_text(ones), "text") > 0
    )


def select_top_cues(sample_df: DataFrame, n_cues: int | None = None) -> list[Cue]:
    """Select the cues in ``sample_df`` (text, label) most strongly associated with high labels.

    Cues are ranked by the log-likelihood ratio of their mean label against the overall mean.
    If ``n_cues`` is None, all cues that meet the minimum ratio are returned, with no limit.
    """

    def count_cues(batch: pa.RecordBatch) -> batches.Columns:
        words = _split_normalized_words(batch["text"])
        terms = _expand_terms(words.distinct).dictionary_encode()
        text_idx, term_idx, n_words = _match_terms(
            words, terms.indices.fill_null(-1).to_numpy()
        )
        cue_idx = term_idx * (MAX_CUE_WORDS + 1) + n_words
        n_texts = np.bincount(cue_idx)
        label_sums = np.bincount(cue_idx, batch["label"].to_numpy()[text_idx])
        matched_cues = np.flatnonzero(n_texts)
        return {
            "term": terms.dictionary.take(matched_cues // (MAX_CUE_WORDS + 1)),
            "n_words": matched_cues % (MAX_CUE_WORDS + 1),
            "n_texts": n_texts[matched_cues],
            "total": label_sums[matched_cues].astype(float),
        }

    base_rate = sample_df.agg(F.avg("label")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    schema = "term string, n_words long, n_texts long, total double"
    rate = F.sum("total") / F.sum("n_texts")
    kl_divergence = _weighted_log_ratio(rate, base_rate) + _weighted_log_ratio(
        1 - rate, 1 - base_rate
    )
    signed_llr = F.round(
        F.signum(rate - base_rate) * F.sum("n_texts") * kl_divergence, 6
    )
    by_cue = batches.map_slices(sample_df, "text", count_cues, schema).groupBy(
        "term", "n_words"
    )
    significant_df = by_cue.agg(signed_llr.alias("evidence")).filter(
        F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    ranked_df = significant_df.orderBy(F.desc("evidence"), F.desc("n_words"), "term")
    if n_cues is not None:
        ranked_df = ranked_df.limit(n_cues)
    return [Cue(row.term, row.n_words) for row in ranked_df.collect()]


def collect_hits(
    sample_df: DataFrame, cues: Sequence[Cue]
) -> tuple[HitMatrix, np.ndarray]:
    """Collect the hits and labels of a bounded ``sample_df`` (key, text, label) to the driver."""
    matcher = CueMatcher(cues)

    def match_cues(texts: pa.Array) -> batches.Columns:
        hits = matcher(texts)
        offsets = np.searchsorted(hits.texts, np.arange(len(texts) + 1))
        return {"cues": pa.ListArray.from_arrays(offsets, hits.cues.astype(np.int32))}

    table = (
        batches.map_values(sample_df, "text", match_cues, "cues array<int>")
        .toArrow()
        .sort_by("key")
    )
    cue_lists = table["cues"].combine_chunks()
    text_idx = pc.list_parent_indices(cue_lists).to_numpy()
    shape = (len(table), len(cues))
    return (
        HitMatrix(text_idx, cue_lists.flatten().to_numpy(), shape),
        table["label"].to_numpy(),
    )


def _weighted_log_ratio(observed: Column, expected: float) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _split_normalized_words(texts: pa.Array) -> Words:
    data, offsets = batches.to_byte_buffer(pc.utf8_lower(texts))
    normalized = batches.from_byte_buffer(_PUNCTUATION_TO_SPACE.take(data), offsets)
    return split_words(normalized.view(pa.string()))


def _expand_terms(words: pa.Array) -> pa.Array:
    """Return all whole-word terms, then the stems of each length (null for shorter words)."""
    words = pc.utf8_trim(words, _UNICODE_PUNCTUATION)
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.less(lengths, length), None, pc.utf8_slice_codeunits(words, 0, length)
        )
        for length in STEM_LENGTHS
    )
    return pa.concat_arrays([pc.binary_join_element_wise(words, " ", ""), *stems])


def _match_terms(
    words: Words, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text, term, n_words) matches in text order, given ids for ``_expand_terms`` output."""
    term_ids = term_ids.reshape(len(STEM_LENGTHS) + 1, len(words.distinct))
    has_match = (term_ids >= 0).any(axis=0)[words.index]
    pairs, _ = np.unique(
        words.texts()[has_match] << 32 | words.index[has_match], return_counts=True
    )
    text_idx, word_idx = np.divmod(pairs, 1 << 32)
    word_term_ids = term_ids[:, word_idx]
    pairs, n_words = np.unique(
        (text_idx << 32 | word_term_ids)[word_term_ids >= 0], return_counts=True
    )
    n_words = np.minimum(n_words, MAX_CUE_WORDS)
    text_idx, term_idx = np.divmod(np.repeat(pairs, n_words), 1 << 32)
    return text_idx, term_idx, batches.concat_ranges(np.ones_like(n_words), n_words)
