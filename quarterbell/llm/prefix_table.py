"""BPE tokenization of a word in a single left-to-right pass, without applying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's concatenated text returns the same two tokens. So among the pieces that end a
prefix, exactly one is compatible with the token before it. An Aho-Corasick automaton finds those
pieces, a table stores the compatible one for each prefix, and the ids are recovered by backtracking.
The running time is linear in the word's length.
"""

import math
from itertools import pairwise

import ahocorasick

from quarterbell.llm.piece_model import NORMAL, PieceModel
from quarterbell.llm.words import TOKEN_ID_DTYPE

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 500_000

# Intermediate merge state of a token: (first symbol, last symbol, score of the next merge).
_Stage = tuple[str, str, float]


class PrefixTable:
    """BPE encoder. Uses internal token indices, since a character in a piece may have no model id."""

    def __init__(self, model: PieceModel):
        normal_ids = [
            piece_id for piece_id, kind in enumerate(model.kinds) if kind == NORMAL
        ]
        self._scores = {
            model.texts[piece_id]: model.scores[piece_id] for piece_id in normal_ids
        }
        self._byte_ids = {
            byte: _token_id_to_bytes(piece_id)
            for byte, piece_id in model.byte_ids().items()
        }
        self._texts = sorted({*self._scores, *"".join(self._scores)})
        ids_by_text = {
            model.texts[piece_id]: _token_id_to_bytes(piece_id)
            for piece_id in normal_ids
        }
        self._ids = [ids_by_text.get(text) or self._spell(text) for text in self._texts]
        self._stages = [self._merge(text) for text in self._texts]
        self._automaton = ahocorasick.Automaton()
        for token, text in enumerate(self._texts):
            is_reachable = self._stages[token][-1][0] == text
            if is_reachable:
                self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()
        self._verdicts: dict[int, bool] = {}

    def encode(self, word: str) -> bytes:
        """Encode ``word`` as token ids, using byte fallback for out-of-vocabulary characters."""
        last_tokens = self._last_tokens(word)
        ids = []
        end = len(word)
        while end:
            token = last_tokens[end]
            ids.append(
                self._spell(word[end - 1]) if token is None else self._ids[token]
            )
            end -= 1 if token is None else len(self._texts[token])
        return b"".join(reversed(ids))

    def _last_tokens(self, word: str) -> list[int | None]:
        """Return each prefix's last token, or None if it is empty or ends in an unknown character."""
        table: list[int | None] = [None] * (len(word) + 1)
        pair_cache = self._verdicts
        n_tokens = len(self._texts)
        for position, (token, length) in self._automaton.iter(word):
            if table[end := position + 1] is not None:
                continue
            if (prev_token := table[end - length]) is not None:
                if (
                    is_compatible := pair_cache.get(
                        pair_key := prev_token * n_tokens + token
                    )
                ) is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self._compatible(
                        prev_token, token
                    )
                if not is_compatible:
                    continue
            table[end] = token
        return table

    def _compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges by descending score and check that none crosses the boundary.

        Ties are broken in favour of the leftmost merge.
        """
        left_stages = iter(self._stages[left])
        right_stages = iter(self._stages[right])
        (_, tail, left_score), (head, _, right_score) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_stages)
            else:
                head, _, right_score = next(right_stages)

    def _merge(self, text: str) -> list[_Stage]:
        """Apply BPE merges to the characters of a vocabulary token and return each stage."""
        symbols, stages = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            stages.append(
                (
                    symbols[0],
                    symbols[-1],
                    best_score := max(scores, default=_NO_MERGE_SCORE),
                )
            )
            if best_score == _NO_MERGE_SCORE:
                return stages
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
