"""Logistic regression on hashed word n-grams, trained online with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from tallyfleet.llm.arrays import GOLDEN_GAMMA, Ragged, hash_runs, mix64

# Whitespace separates tokens. Runs of letters, digits and non-ASCII bytes form tokens, as do runs of punctuation.
_BYTE_CLASSES = bytes(
    0 if char.isspace() else 1 if char.isalnum() or not char.isascii() else 2
    for char in map(int.to_bytes, range(256))
)
_WORD_BYTE_PATTERN = r"[0-9A-Za-z\x80-\xFF]"
_BIAS, _ECHO = 0, 1


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters and the size of the hashed feature space.

    Features are case-sensitive unigrams and bigrams, with counts normalized by the number of tokens in the text.
    Bigrams of two identical tokens, and bigrams that repeat the preceding two tokens, map to one shared feature,
    so repetition is detected even for tokens not seen in training.
    """

    hash_bits: int = 18
    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    @property
    def n_features(self) -> int:
        return 2**self.hash_bits + 2

    def features(self, texts: Ragged) -> Ragged:
        """Return two feature indices per token of each UTF-8 text: its unigram and the bigram that ends with it."""
        tokens = hash_runs(texts, _BYTE_CLASSES)
        is_first = np.zeros(len(tokens.values) + 1, bool)
        is_first[tokens.offsets] = True
        prev_tokens = np.where(is_first[:-1], np.uint64(1), np.roll(tokens.values, 1))
        bigrams = mix64(prev_tokens * GOLDEN_GAMMA + tokens.values)
        features = (
            np.column_stack([tokens.values, bigrams]) >> np.uint64(64 - self.hash_bits)
        ).view(np.int64) + 2
        features[2:, 1][
            (bigrams[2:] == bigrams[:-2]) & ~is_first[2:-1] & ~is_first[1:-2]
        ] = _ECHO
        features[tokens.values == prev_tokens, 1] = _ECHO
        return Ragged(features, tokens.offsets)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the regularized loss, given the gradient (`z`) and squared gradient (`n`) sums."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, texts: Ragged, labels: np.ndarray
    ) -> None:
        """Update the accumulators `z` and `n` in place, one training example at a time."""
        for features, label in zip(self.features(texts).rows(), labels):
            active, counts = np.unique(np.append(features, _BIAS), return_counts=True)
            values = np.where(active == _BIAS, 1, counts / max(len(features), 1))
            z_old, n_old = z[active], n[active]
            weights = self.weights(z_old, n_old)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[active] = n_new = n_old + gradient**2
            z[active] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )

    def score(self, weights: np.ndarray, texts: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each text, computed with a sparse dot product.

        The bias is uninformative for a text with no letters or digits, so it scores 0 unless all weights are zero.
        """
        features = self.features(texts)
        lengths = features.lengths()
        weight_sums = np.zeros(len(features.offsets) - 1)
        feature_weights = weights.take(features.values.ravel())
        weight_sums[lengths > 0] = np.add.reduceat(
            feature_weights, 2 * features.offsets[:-1][lengths > 0], dtype=np.float64
        )
        has_words = pc.match_substring_regex(
            texts.to_binary(), _WORD_BYTE_PATTERN
        ).to_numpy(zero_copy_only=False)
        return (has_words | ~weights.any()) * _sigmoid(
            weights[_BIAS] + weight_sums / np.maximum(lengths, 1)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
