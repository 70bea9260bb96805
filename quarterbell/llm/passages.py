"""Split texts into passages and extract a vector of frequency features for each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbell.llm.batches import to_byte_buffer, concat_ranges, sizes_to_offsets
from quarterbell.llm.words import Words, split_words

MAX_PASSAGE_WORDS = 48

# Byte classes. Class 0 covers all remaining bytes: control characters and non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
)
_BYTE_CLASSES += tuple(string.punctuation)
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)
_IS_SPACE = np.array([chr(byte) in string.whitespace for byte in range(256)])
_MAX_WORD_LENGTH = 12
_N_WORD_BUCKETS = 32
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

N_FEATURES = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + _N_WORD_BUCKETS + 4


class Bags(NamedTuple):
    """Passage ``features`` in text order, with the number of passages per text in ``sizes``."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)[:-1]

    def take(self, text_indices: np.ndarray) -> "Bags":
        sizes = self.sizes[text_indices]
        return Bags(
            self.features[concat_ranges(self.starts[text_indices], sizes)], sizes
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``MAX_PASSAGE_WORDS`` words and featurize them.

    A text with no words yields one passage. The features are the square roots of the relative
    frequencies of byte classes, word lengths, word hash buckets and three types of repetition, and
    of the passage's word count as a fraction of the maximum.
    """
    words = split_words(texts)
    sizes = np.maximum(1, -(-words.sizes // MAX_PASSAGE_WORDS))
    passage_offsets = sizes_to_offsets(sizes)
    text_ids = words.texts()
    passage_ids = (
        passage_offsets[text_ids]
        + words.positions() * sizes[text_ids] // words.sizes[text_ids]
    )
    n_passages = passage_offsets[-1]
    length_bins = (
        np.minimum(pc.utf8_length(words.distinct).to_numpy(), _MAX_WORD_LENGTH) - 1
    )
    byte_passage_ids, byte_classes = _classify_passage_bytes(
        texts, passage_ids, passage_offsets
    )
    frequencies = [
        _relative_frequencies(
            byte_passage_ids, n_passages, byte_classes, len(_BYTE_CLASSES) + 1
        ),
        _relative_frequencies(
            passage_ids, n_passages, length_bins[words.index], _MAX_WORD_LENGTH
        ),
        _relative_frequencies(
            passage_ids,
            n_passages,
            _hash_words_to_buckets(words.distinct)[words.index],
            _N_WORD_BUCKETS,
        ),
        *(
            _relative_frequencies(passage_ids, n_passages, flag, 2)[:, 1:]
            for flag in _repetition_flags(words, text_ids, passage_ids)
        ),
        np.bincount(passage_ids, minlength=n_passages)[:, None] / MAX_PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.hstack(frequencies)).astype(np.float16), sizes)


def _relative_frequencies(
    passage_ids: np.ndarray, n_passages: int, bin_ids: np.ndarray, n_bins: int
) -> np.ndarray:
    counts = np.bincount(passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins)
    counts = counts.reshape(n_passages, n_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _classify_passage_bytes(
    texts: pa.Array, passage_ids: np.ndarray, passage_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's passage id and class. A passage extends up to the next one's first word."""
    data, offsets = to_byte_buffer(texts)
    is_space = _IS_SPACE.take(data)
    after_space = np.concatenate([[True], is_space])
    after_space[offsets] = True
    word_starts = np.flatnonzero(after_space[:-1] & ~is_space)
    is_first_word = np.diff(passage_ids, prepend=-1) > 0
    bounds = np.zeros(passage_offsets[-1] + 1, np.int64)
    bounds[passage_ids[is_first_word]] = word_starts[is_first_word]
    bounds[passage_offsets] = offsets
    return np.repeat(
        np.arange(len(bounds) - 1), np.diff(bounds)
    ), _BYTE_CLASS_LOOKUP.take(data)


def _hash_words_to_buckets(distinct_words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(distinct_words)
    byte_positions = concat_ranges(
        np.ones(len(distinct_words), np.int64), np.diff(offsets)
    )
    checksums = np.diff(sizes_to_offsets(data * byte_positions**3)[offsets])
    return (checksums * _HASH_MULTIPLIER >> 40) % _N_WORD_BUCKETS


def _repetition_flags(
    words: Words, text_ids: np.ndarray, passage_ids: np.ndarray
) -> list[np.ndarray]:
    """Flag words that repeat the previous word, recur in their passage, or end a repeated trigram."""
    positions = words.positions()
    lag1, lag2 = (
        np.where(positions >= lag, np.roll(words.index, lag), -1) for lag in (1, 2)
    )
    trigram_hashes = (
        (text_ids * _HASH_MULTIPLIER + lag2) * _HASH_MULTIPLIER + lag1
    ) * _HASH_MULTIPLIER + words.index
    return [
        lag1 == words.index,
        _is_duplicated(passage_ids << 32 | words.index),
        _is_duplicated(trigram_hashes),
    ]


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    flags = np.zeros(len(keys), bool)
    flags[order[duplicate_positions]] = flags[order[duplicate_positions + 1]] = True
    return flags
