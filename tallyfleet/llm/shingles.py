"""Convert texts to sets of word shingles, sorted by a corpus-wide ordering that puts rare shingles first."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfleet.llm.arrays import GOLDEN_GAMMA, Ragged, hash_runs, mix64
from tallyfleet.llm.documents import Batches, Columns, map_batches, iter_text_slices

_WORD_BYTES = bytes(not char.isspace() for char in map(int.to_bytes, range(256)))
_HASH_BITS = np.uint64(56)
_SEGMENTS = 64


def shingle_hashes(texts: Ragged, width: int) -> Ragged:
    """Return a 56-bit hash for every shingle of `width` consecutive words in each text.

    A text with fewer words produces a single shingle, or none if it has no words. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    lowercased = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    word_hashes = hash_runs(Ragged(lowercased, texts.offsets), _WORD_BYTES)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], width - 1), 0
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(
        len(word_hashes.offsets) - 1
    )
    counts = np.maximum(word_hashes.lengths() - width + 1, word_hashes.lengths() > 0)
    return Ragged.of_ranges(
        mix64(window_hashes) >> (np.uint64(64) - _HASH_BITS), starts, counts
    )


@dataclass(frozen=True)
class ShingleOrder:
    """A total order on shingles: by the frequency level of their bucket in a fixed-size table, then by hash.

    The order does not affect which pairs match. The closer it is to true frequency order, the fewer sets are compared.
    """

    width: int
    levels: np.ndarray

    @classmethod
    def count(cls, df: DataFrame, width: int, bucket_bits: int) -> "ShingleOrder":
        """Count the shingles of the `text` column in 2 ** bucket_bits hash buckets. Only the counts are collected."""
        n_buckets = max(2**bucket_bits, _SEGMENTS)

        def compress_segments(segments: dict[int, np.ndarray]) -> Columns:
            return list(segments), [
                pa.compress(counts, "zstd", asbytes=True)
                for counts in segments.values()
            ]

        def decompress_counts(counts: bytes, dtype: type) -> np.ndarray:
            return np.frombuffer(
                pa.decompress(
                    counts, n_buckets // _SEGMENTS * np.dtype(dtype).itemsize, "zstd"
                ),
                dtype,
            )

        def count_partition(batches: Batches) -> Iterator[Columns]:
            counts = np.zeros(n_buckets, np.uint32)
            for _, texts in iter_text_slices(batches):
                np.add.at(
                    counts,
                    shingle_hashes(texts, width).values.view(np.int64)
                    & (n_buckets - 1),
                    np.uint32(1),
                )
            yield compress_segments(
                {
                    i: part
                    for i, part in enumerate(np.split(counts, _SEGMENTS))
                    if part.any()
                }
            )

        def merge_counts(batches: Batches) -> Iterator[Columns]:
            totals = defaultdict(lambda: np.zeros(n_buckets // _SEGMENTS, np.int64))
            for batch in batches:
                for segment_id, counts in zip(
                    batch["segment"].to_pylist(), batch["counts"].to_pylist()
                ):
                    totals[segment_id] += decompress_counts(counts, np.uint32)
            yield compress_segments(totals)

        schema = "segment int, counts binary"
        table = np.zeros((_SEGMENTS, n_buckets // _SEGMENTS), np.float32)
        partial_counts_df = map_batches(
            df.select("text"), count_partition, schema
        ).repartition("segment")
        for segment_id, counts in map_batches(
            partial_counts_df, merge_counts, schema
        ).collect():
            table[segment_id] = decompress_counts(counts, np.int64)
        # Shingles that occur once add roughly the same count to every bucket, so subtract the minimum as a noise floor.
        return cls(
            width,
            np.minimum(8 * np.log2(1 + table.ravel() - table.min()), 255).astype(
                np.uint8
            ),
        )

    def sets(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as sorted integers, with the frequency level above the hash bits."""
        shingles = shingle_hashes(texts, self.width)
        tokens = shingles.values
        tokens |= (
            self.levels.take(tokens.view(np.int64) & (len(self.levels) - 1)).astype(
                np.uint64
            )
            << _HASH_BITS
        )
        for row in shingles.rows():
            row.sort()
        is_first_occurrence = np.ones(len(tokens) + 1, bool)
        is_first_occurrence[1:-1] = tokens[1:] != tokens[:-1]
        is_first_occurrence[shingles.offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return Ragged(
            tokens[distinct_indices],
            np.searchsorted(distinct_indices, shingles.offsets),
        )
