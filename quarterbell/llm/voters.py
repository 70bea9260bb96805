"""Noisy labelling functions for the toxicity model. Each one flags a text or abstains."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterbell.llm.cues import (
    Cue,
    CueMatcher,
    HitMatrix,
    collect_hits,
    has_any_cue,
    select_top_cues,
)

# Votes are packed into a bitmask, so there are at most 2 ** MAX_LABELLING_FUNCTIONS vote patterns.
MAX_LABELLING_FUNCTIONS = 20

# General English abuse. A trailing asterisk marks a stem (prefix match).
SEED_LEXICONS = {
    "insults": "cretin* dimwit* dumb* fool fools idiot* imbecil* jerk loser* moron* stupid*",
    "contempt": "despicab* disgust* hateful pathetic repulsiv* revolting useless vile worthless",
    "dehumanising": "filth* garbage parasite* pigs rats scum* subhuman* trash vermin",
    "profanity": "asshole* bastard* bitch* bullshit* crap damn* fuck* piss* shit*",
    "violence": "behead* lynch* murder* slaughter strangle stab torture",
}

# Regexes for abusive phrases, in RE2 syntax.
SEED_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:total|piece of))\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| (?:am|are) going to) (?:kill|hurt|beat|end) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|go die|drop dead|hope you die|(?:rot|burn) in hell)\b",
    "dismissal": r"(?i)\b(?:shut up|shut your mouth|get lost|go to hell|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

_FALSE_POSITIVE_COST = 2.0
_MIN_GAIN = 2.0


class LabellingFunctions:
    """Lexicons followed by regex patterns. A lexicon flags any text containing one of its cues."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[Cue]], patterns: Mapping[str, str]
    ):
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self.names = [*lexicons, *patterns]
        if not 1 <= len(self.names) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} voters")
        cue_masks: dict[Cue, int] = {}
        for bit, cues in enumerate(lexicons.values()):
            cue_masks |= {cue: cue_masks.get(cue, 0) | 1 << bit for cue in cues}
        self.cues = list(cue_masks)
        self._flags = np.array(list(cue_masks.values()), np.int32)
        self._finder = CueMatcher(self.cues)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return one bitmask per text, where bit ``i`` is the vote of ``names[i]``."""
        hits = self._finder(texts)
        votes = np.zeros(len(texts), np.int32)
        np.bitwise_or.at(votes, hits.texts, self._flags[hits.cues])
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[np.asarray(pc.match_substring_regex(texts, pattern))] |= 1 << bit
        return votes


def parse_lexicon(entries: str) -> list[Cue]:
    """Parse whitespace-separated words and stems (marked by a trailing ``*``) into cues."""
    words = entries.lower().split()
    return [Cue(word[:-1] if word.endswith("*") else f"{word} ") for word in words]


def mine_lexicons(
    sample: DataFrame, n_cues: int, n_lexicons: int
) -> dict[str, list[Cue]]:
    """Mine lexicons for the languages and slang in a bounded ``sample`` (key, text, label).

    Cues are assigned round-robin so that the lexicons have similar coverage.
    """
    cues = _select_covering_cues(sample, n_cues) if n_lexicons > 0 else []
    return {
        f"mined_{i}": cues[i::n_lexicons] for i in range(min(n_lexicons, len(cues)))
    }


def _select_covering_cues(sample: DataFrame, n_cues: int) -> list[Cue]:
    """Select cues that cover the toxic texts, considering the top ``n_cues`` candidates at a time.

    Every word of a text with many near-duplicates ranks highly and can crowd out other candidates.
    Mining therefore repeats on the unflagged texts while all ``n_cues`` candidates match multiple
    toxic texts.
    """
    cover, unflagged = [], sample
    while True:
        candidates = select_top_cues(unflagged, n_cues)
        hits, labels = collect_hits(unflagged, candidates)
        selected = list(_greedy_set_cover(candidates, hits, labels))
        cover += selected
        if not selected or (hits.sum_by_cue(labels) >= _MIN_GAIN).sum() < n_cues:
            return cover
        unflagged = sample.filter(~has_any_cue(cover))


def _greedy_set_cover(
    cues: Sequence[Cue], hits: HitMatrix, labels: np.ndarray
) -> Iterator[Cue]:
    """Yield cues greedily by marginal gain.

    Only uncovered texts count towards the gain, so words that just co-occur with abuse are skipped.
    """
    text_weights = labels - _FALSE_POSITIVE_COST * (1 - labels)
    while (gains := hits.sum_by_cue(text_weights)).max(initial=0) >= _MIN_GAIN:
        best = np.argmax(gains)
        text_weights[hits.texts[hits.cues == best]] = 0
        yield cues[best]
