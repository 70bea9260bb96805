"""Cached encoding for ``tokenizers`` definitions that drop whitespace and split off punctuation."""

import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarterbell.llm.words import TOKEN_ID_DTYPE, WordIdCache, split_words

# The Latin, Greek and Cyrillic alphabets lie below this code point.
_ALPHABET_CODEPOINT_LIMIT = 0x500
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
_PROBE_TEXT = " One  two's,\n\t3 Fóur?! ЖЁЛТЫЙ. x1\r\n"


class WordTokenizer:
    """Encodes texts as ``tokenizers`` ids followed by ``end_id``, caching the ids of each word.

    The library spends most of its time on normalisation and pre-tokenization. For alphabetic words
    both reduce to a table lookup, so a fast path calls the model directly. All other words use the
    full pipeline. Raises ValueError if the tokenizer is incompatible with these optimisations.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
            raise ValueError(
                "the tokenizer does not normalise text and split it at white space"
            )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        letters = filter(str.isalpha, map(chr, range(_ALPHABET_CODEPOINT_LIMIT)))
        normalised = {
            letter: tokenizer.normalizer.normalize_str(letter) for letter in letters
        }
        normalised = {
            letter: form
            for letter, form in normalised.items()
            if normalised.get(form) == form
        }
        pre_tokenized = {
            form: tokenizer.pre_tokenizer.pre_tokenize_str(form)[0][0]
            for form in normalised
        }
        self._normal = str.maketrans(normalised)
        self._spelled = str.maketrans(pre_tokenized)
        self._plain_word = re.compile(
            f"([{''.join(normalised)}]+)([{_TRAILING_PUNCTUATION}]*)"
        )
        self._tokenize, self._ids = tokenizer.model.tokenize, WordIdCache(self._encode)

        probe_ids = np.frombuffer(
            self(pa.array([_PROBE_TEXT]))[0].as_py(), TOKEN_ID_DTYPE
        )[:-1]
        if (
            probe_ids.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "the tokenizer's ids depend on white space or adjacent marks"
            )

    def __reduce__(self) -> tuple:
        return WordTokenizer, (self._definition, self._end_id)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._ids.of_texts(split_words(texts), [], [self._end_id])

    def _encode(self, word: str) -> bytes:
        if not (match := self._plain_word.fullmatch(word)):
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        elif (normalised := match[1].translate(self._normal)) != word:
            return self._ids[normalised] + self._ids[match[2]]
        else:
            ids = [token.id for token in self._tokenize(word.translate(self._spelled))]
        return struct.pack(f"<{len(ids)}I", *ids)
