"""A keyed pseudorandom permutation of [0, size) for any size, computed independently for each index."""

import hashlib

import numpy as np

from tallyfleet.llm.arrays import mix64

_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network over the next even power of two, with cycle-walking back into range.

    That domain is less than four times `size`, so each index is encrypted fewer than four times on average.
    Intended for shuffling; it is not cryptographically secure.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._keys)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index at each permuted position."""
        return self._walk(positions, self._keys[::-1])

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"numbers must be at least 0 and below {self._size}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mask = np.uint64(2 ** int(self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        # The final swap makes the network its own inverse when the round keys are reversed.
        return (right << self._half_bits) | left
