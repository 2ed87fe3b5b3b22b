"""NumPy and Arrow helpers for working on many texts at once inside a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Rows of different lengths, laid end to end: row i is values[offsets[i]:offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """A view of the bytes of a string or binary array without nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """The numbers of a list array. A null list counts as empty."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_ranges(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """A copy of the given ranges of `values`, one row each."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            values.take(
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ),
            offsets,
        )

    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> Iterator[np.ndarray]:
        """A view of each row in turn."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def blocks(self, n_rows: int) -> Iterator["Ragged"]:
        """Views of `n_rows` rows at a time. The last has fewer, perhaps none."""
        for first in range(0, len(self.offsets), n_rows):
            offsets = self.offsets[first : first + n_rows + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        """A copy of the given rows. Arrow copies them whole, without an index for each value."""
        return Ragged.of_bytes(self.to_binary().take(rows)).view(self.values.dtype)

    def view(self, dtype: np.dtype | str) -> "Ragged":
        """Rows of bytes as the numbers that are packed in them, without a copy."""
        return Ragged(self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize)

    def to_binary(self) -> pa.Array:
        """The memory of each row as one binary value, without copying it."""
        offsets = self.offsets.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """The rows as a list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive rows starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length in turn: [2, 3] gives [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_runs(texts: Ragged, byte_classes: bytes) -> Ragged:
    """For each text, a 64-bit hash of every run of bytes of one class. Runs of class 0 only separate the others."""
    raw = texts.values.tobytes()
    classes = np.frombuffer(raw.translate(byte_classes), np.uint8)
    changes = np.ones(len(raw) + 1, bool)
    changes[1:-1] = classes[1:] != classes[:-1]
    changes[texts.offsets] = True
    borders = np.flatnonzero(changes)
    wanted = np.flatnonzero(classes[borders[:-1]] != 0)
    starts = borders[wanted]
    return Ragged(
        _hash_slices(raw, starts, borders[wanted + 1] - starts),
        np.searchsorted(starts, texts.offsets),
    )


def make_block_reader(raw: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that reads, at many positions at once, up to eight bytes as one unsigned integer."""
    eight_from = np.ndarray(len(raw) + 8, "<u8", raw + bytes(16), strides=(1,))
    return lambda positions, counts: eight_from[positions] & _BYTE_MASKS.take(
        counts, mode="clip"
    )


def _hash_slices(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hashes of each slice's eight-byte blocks, each bound to its distance from the slice's end."""
    read = make_block_reader(raw)

    def block_hashes(positions: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(mix64(read(positions, left)) + left.view(np.uint64) * GOLDEN_GAMMA)

    hashes = block_hashes(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    slices = np.repeat(longer, further)
    skipped = 8 * (ragged_arange(further) + 1)
    np.add.at(
        hashes,
        slices,
        block_hashes(starts[slices] + skipped, lengths[slices] - skipped),
    )
    return hashes
