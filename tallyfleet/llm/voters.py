"""Cheap, noisy labelling heuristics for toxicity: lexicons and regular expressions that either vote or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfleet.llm.arrays import Ragged, hash_runs
from tallyfleet.llm.label_model import UNKNOWN

# A document's votes are packed into a signed 64-bit bitmask.
MAX_VOTERS = 63

_WORD_BYTES = bytes(
    char.isalnum() or not char.isascii() for char in map(int.to_bytes, range(256))
)
_PREFILTER_SIZE = 2**20


def word_hashes(texts: Ragged) -> Ragged:
    """Return a signed 64-bit hash of every word in each text, after ASCII lowercasing.

    A word is a run of letters, digits and non-ASCII bytes.
    """
    hashes = hash_runs(
        Ragged(np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets),
        _WORD_BYTES,
    )
    return Ragged(hashes.values.view(np.int64), hashes.offsets)


class Vocabulary:
    """A set of word hashes, indexed in ascending order."""

    def __init__(self, *parts: np.ndarray):
        self.words = np.unique(np.concatenate([np.empty(0, np.int64), *parts]))
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[self.words & (_PREFILTER_SIZE - 1)] = True

    def find(self, hashes: Ragged) -> Ragged:
        """Map each text's word hashes to vocabulary indices, dropping out-of-vocabulary words."""
        candidate_positions = np.flatnonzero(
            self._sieve.take(hashes.values & (_PREFILTER_SIZE - 1))
        )
        indices = np.searchsorted(self.words, hashes.values[candidate_positions])
        in_vocabulary = (
            self.words.take(indices, mode="clip") == hashes.values[candidate_positions]
        )
        return Ragged(
            indices[in_vocabulary],
            np.searchsorted(candidate_positions[in_vocabulary], hashes.offsets),
        )


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Votes if a text has at least `min_hits` lexicon matches, making up at least `min_share` of its words.

    A lexicon learnt from labelled texts would leak their labels when applied to them. To prevent this, `left_out`
    holds leave-one-out word lists for labels 0 and 1: the words that would have been selected without that text.
    """

    name: str
    words: np.ndarray
    toxic: bool = True
    min_hits: int = 1
    min_share: float = 0.001
    left_out: Sequence[np.ndarray] = ()

    @classmethod
    def of(cls, name: str, text: str, **kwargs) -> "Lexicon":
        """Build a lexicon from the words in `text`."""
        return cls(
            name, word_hashes(Ragged.of_bytes(pa.array([text]))).values, **kwargs
        )


@dataclass(frozen=True)
class Pattern:
    """Votes if an RE2 expression matches anywhere in a text's bytes. Matching takes linear time."""

    name: str
    expression: str
    toxic: bool = True

    def matches(self, texts: Ragged) -> np.ndarray:
        """Return a boolean mask of the texts that match the pattern."""
        return pc.match_substring_regex(texts.to_binary(), self.expression).to_numpy(
            zero_copy_only=False
        )


Voter = Lexicon | Pattern

# The defaults cover common English abuse, plus two non-toxic signals. Other languages and slang must be learnt from
# labels or added as custom voters.
VOTERS: tuple[Voter, ...] = (
    Lexicon.of(
        "insults",
        "idiot idiots moron morons imbecile cretin fool loser losers clown jerk dimwit halfwit",
    ),
    Lexicon.of(
        "contempt",
        "stupid dumb brainless pathetic worthless useless disgusting repulsive despicable vile",
    ),
    Lexicon.of(
        "dehumanising",
        "scum trash garbage filth vermin parasite parasites subhuman cockroaches maggot",
    ),
    Lexicon.of(
        "profanity",
        "fuck fucking fucker shit bullshit bitch bastard asshole dickhead prick wanker",
    ),
    Lexicon.of(
        "violence",
        "kill murder strangle stab slaughter exterminate lynch torture",
        min_hits=2,
    ),
    Lexicon.of(
        "courtesy",
        "please thanks thank kindly welcome appreciate sorry regards",
        toxic=False,
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total|utter))\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|drop dead|get lost|(?:nobody|no one) (?:likes|wants) you)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:(?:kill|hang) yourself|(?:i|we)(?:'ll| will) (?:kill|hurt|beat) you|hope you die)\b",
    ),
    Pattern(
        "masked_abuse",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[1!][o0]t|m0r[o0]n)",
    ),
    Pattern("shouting", r"(?:\b[A-Z]{2,} ){2}[A-Z]{2,}!"),
    Pattern(
        "formal",
        r"(?i)\b(?:according to|for example|in conclusion|all rights reserved)\b",
        toxic=False,
    ),
)


class VoterEnsemble:
    """Applies a set of voters to texts, sharing one vocabulary lookup across all lexicons."""

    def __init__(self, voters: Sequence[Voter]):
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"a panel has at most {MAX_VOTERS} voters, not {len(voters)}"
            )
        self.lexicons = [voter for voter in voters if isinstance(voter, Lexicon)]
        self.patterns = [voter for voter in voters if isinstance(voter, Pattern)]
        self.voters: list[Voter] = [*self.lexicons, *self.patterns]
        word_lists = [
            [*(lexicon.left_out or [lexicon.words] * 2), lexicon.words]
            for lexicon in self.lexicons
        ]
        self.vocabulary = Vocabulary(*chain.from_iterable(word_lists))
        self._listed = [
            np.array(
                [np.isin(self.vocabulary.words, words) for words in words_by_label]
            )
            for words_by_label in word_lists
        ]

    def votes(
        self, texts: Ragged, words: Ragged, labels: np.ndarray | int = UNKNOWN
    ) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter.

        `words` holds the texts' `word_hashes`. `labels` holds their training labels, which select the leave-one-out
        word lists.
        """
        word_indices = self.vocabulary.find(words)
        lengths = words.lengths()
        votes = np.zeros((len(lengths), len(self.voters)), bool)
        rows = word_indices.owners()
        labels = np.broadcast_to(labels, lengths.shape)[rows]
        for column, (lexicon, in_lexicon) in enumerate(
            zip(self.lexicons, self._listed)
        ):
            hits = np.bincount(
                rows[in_lexicon[labels, word_indices.values]], minlength=len(lengths)
            )
            votes[:, column] = (hits >= lexicon.min_hits) & (
                hits >= lexicon.min_share * lengths
            )
        for column, pattern in enumerate(self.patterns, len(self.lexicons)):
            votes[:, column] = pattern.matches(texts)
        return votes
