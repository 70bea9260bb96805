"""Texts as dictionary-encoded word arrays, so that each distinct word is processed only once."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbell.llm.batches import to_byte_buffer, from_byte_buffer, sizes_to_offsets

# Token ids are serialised in the format trainers read: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


class Words(NamedTuple):
    """The words of text ``i`` are ``distinct[index[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.index)) - np.repeat(self.offsets[:-1], self.sizes)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return Words.of(
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(values, vocabulary.cast(values.type)).fill_null(-1).to_numpy()


class WordIdCache(dict[str, bytes]):
    """Maps words to token ids using ``encode``, caching the first ``capacity`` short words."""

    LONGEST_KEPT = 64

    def __init__(self, encode: Callable[[str], bytes], capacity: int = 650_000):
        super().__init__()
        self._encode, self._capacity = encode, capacity

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < self._capacity and len(word) <= self.LONGEST_KEPT:
            self[word] = ids
        return ids

    def of_texts(
        self, words: Words, prefix: Iterable[int], suffix: Iterable[int]
    ) -> pa.Array:
        """Return the token ids of each text, wrapped in the ``prefix`` and ``suffix`` ids."""
        ids = list(map(self.__getitem__, words.distinct.to_numpy(zero_copy_only=False)))
        data, offsets = to_byte_buffer(
            pa.array(ids, pa.large_binary()).take(words.index)
        )
        prefix, suffix = (
            np.array(affix, TOKEN_ID_DTYPE).tobytes() for affix in (prefix, suffix)
        )
        body = from_byte_buffer(data, offsets[words.offsets])
        return pc.binary_join_element_wise(prefix, body, suffix, b"")
