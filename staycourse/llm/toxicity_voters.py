"""Lexicons and regex patterns for abusive language, and the labeling functions (voters) based on their match counts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from staycourse.llm.arrays import row_sums
from staycourse.llm.words import Words

STEM_BYTES = 5

# Common abusive words, by category.
ABUSIVE_WORDS = {
    "insults": """clown cretin dimwit dumb dumbass fool idiot idiotic idiots imbecile jerk loser losers moron morons
        pathetic stupid twit worthless""",
    "contempt": "degenerate disgusting filth filthy freak lowlife parasites scum scumbag subhuman trash vermin vile",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucked fucker fucking prick shit slut whore",
    "foreign_insults": """abruti arschloch cabrón connard crétin dummkopf estúpido gilipollas idiota imbécil imbécile
        merde mierda pendejo salaud salope scheiße trottel""",
}
# Words that are weak evidence for one class but are not conclusive.
HINT_WORDS = {
    "violence": "destroy die exterminate hate kill murder slaughter strangle",
    "courtesy": "appreciate grateful kindly please sincerely sorry thank thanks welcome",
}
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)?(?: such| just)?(?: an?)? (?:idiot|stupid|moron|loser|fool|disgrace)",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) you|kill yourself|go to hell|shut up|drop dead)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t|stup[1!]d)",
    "outburst": r"[!?]{3}",
}
LEARNED_WORDS = ("sure_words", "likely_words")
LEARNED_STEMS = "stems"

# `abuse` counts the words that match any abusive or learned lexicon.
SIGNALS = (
    *ABUSIVE_WORDS,
    *LEARNED_WORDS,
    LEARNED_STEMS,
    *HINT_WORDS,
    *PATTERNS,
    "abuse",
)

Counts = Mapping[str, np.ndarray]


class Voter(NamedTuple):
    name: str
    says_toxic: bool
    fires: Callable[[Counts], np.ndarray]


def _make_signal_voter(
    signal: str, says_toxic: bool = True, at_least: int = 1
) -> Voter:
    """Create a voter that fires when `signal` has `at_least` or more matches, and at least one per 500 words."""
    return Voter(
        signal,
        says_toxic,
        lambda counts: counts[signal] >= np.maximum(counts["words"] / 500, at_least),
    )


VOTERS = (
    *map(_make_signal_voter, (*ABUSIVE_WORDS, *LEARNED_WORDS, "violence", *PATTERNS)),
    _make_signal_voter(LEARNED_STEMS, at_least=2),
    Voter("repeated_abuse", True, lambda counts: counts["abuse"] > 1),
    Voter("dense_abuse", True, lambda counts: counts["abuse"] > counts["words"] / 100),
    Voter(
        "hardly_any_abuse",
        False,
        lambda counts: counts["abuse"] <= np.maximum(counts["words"] / 250, 1),
    ),
    _make_signal_voter("courtesy", says_toxic=False),
)


@dataclass(frozen=True)
class Lexicons:
    """Word and stem lookup tables for all lexicons. `flags` holds a bitmask per word, with one bit per signal."""

    words: pd.Index
    flags: np.ndarray
    stems: pd.Index

    @classmethod
    def of(cls, learned_hashes: Mapping[str, np.ndarray]) -> "Lexicons":
        """Combine the built-in lexicons with the learned word and stem hashes."""
        word_hashes = {
            name: Words.normalized(pa.array([text])).hashes
            for name, text in (ABUSIVE_WORDS | HINT_WORDS).items()
        }
        word_hashes |= {name: learned_hashes[name] for name in LEARNED_WORDS}
        words = pd.Index(np.unique(np.concatenate(list(word_hashes.values()))))
        flags = np.zeros(len(words) + 1, np.int32)
        for name, hashes in word_hashes.items():
            flags[words.get_indexer(hashes)] |= _signal_bitmask(name) | (
                0 if name in HINT_WORDS else _signal_bitmask("abuse")
            )
        return cls(words, flags, pd.Index(learned_hashes[LEARNED_STEMS]))

    def count(self, texts: pa.Array, words: Words) -> Counts:
        """Return per-text match counts for each of `SIGNALS`, plus the word count under the key `words`."""
        flags = self.flags[self.words.get_indexer(words.hashes)]
        flags[self.stems.get_indexer(words.stems(STEM_BYTES)) >= 0] |= _signal_bitmask(
            LEARNED_STEMS
        ) | _signal_bitmask("abuse")
        match_indices = np.flatnonzero(flags)
        match_offsets = np.searchsorted(match_indices, words.offsets)
        counts = {
            name: row_sums(
                flags[match_indices] & _signal_bitmask(name) > 0, match_offsets
            )
            for name in SIGNALS
        }
        has_regex_match = pc.match_substring_regex(
            texts, "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
        )
        for name, pattern in PATTERNS.items():
            counts[name][np.asarray(has_regex_match)] = pc.count_substring_regex(
                texts.filter(has_regex_match), pattern
            )
        return counts | {"words": words.counts}


def compute_votes(counts: Counts) -> np.ndarray:
    """Return a binary matrix with one row per text and one column per voter, set to 1 where the voter fires."""
    return np.column_stack([voter.fires(counts) for voter in VOTERS]).astype(np.int64)


def _signal_bitmask(signal: str) -> int:
    return 1 << SIGNALS.index(signal)
