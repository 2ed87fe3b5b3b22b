"""Content-defined chunking: boundaries depend on local content, so an edit shifts only nearby boundaries."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyfleet.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

_WINDOW_BYTES = 32
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint32)


@dataclass(frozen=True)
class Chunker:
    """Ends each chunk at the first candidate boundary after `smallest` bytes, up to a maximum of `largest` bytes.

    A position is a candidate boundary if the rolling gear hash of the preceding 32 bytes is below a threshold, which
    happens once every `spacing` bytes on average.
    """

    smallest: int = 512
    spacing: int = 1536
    largest: int = 8192

    def __post_init__(self):
        if not _WINDOW_BYTES <= self.smallest <= self.largest or self.spacing < 2:
            raise ValueError(
                f"chunks need {_WINDOW_BYTES} <= smallest <= largest, and a spacing of 2 or more"
            )

    def split(self, texts: Ragged) -> Iterator[list[bytes]]:
        """Yield the list of chunks for each text. An empty text yields an empty list."""
        # The hash sums each byte's gear value shifted by its lag, so five doublings cover the 32-byte window.
        hashes = _GEAR_TABLE.take(texts.values)
        for lag in (1, 2, 4, 8, 16):
            hashes[lag:] += hashes[:-lag] << np.uint32(lag)
        boundaries = [
            *(np.flatnonzero(hashes < 2**32 // self.spacing) + 1).tolist(),
            len(hashes),
        ]
        raw_bytes = texts.values.tobytes()
        for start, end in pairwise(texts.offsets.tolist()):
            chunks = []
            while start < end:
                chunk_end = min(
                    boundaries[
                        bisect_left(boundaries, min(start + self.smallest, end))
                    ],
                    start + self.largest,
                    end,
                )
                chunks.append(raw_bytes[start:chunk_end])
                start = chunk_end
            yield chunks
