"""Vectorized byte-pair encoding (BPE) merges over pre-tokenized pieces, with a cache for previously seen pieces."""

import heapq
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tallyfleet.llm.arrays import GOLDEN_GAMMA, Ragged, make_block_reader, mix64

ID_TYPE = np.dtype("<u4")


def encode_by_pieces(
    texts: Ragged, starts: np.ndarray, encode: Callable[[Ragged], Ragged]
) -> Ragged:
    """Return each text's token ids by splitting at the byte offsets in `starts` and applying `encode` to the pieces."""
    ids = encode(Ragged(texts.values, np.append(starts, len(texts.values))))
    return Ragged(ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)])


class PairMerger:
    """Merges the lowest-ranked pair of adjacent ids in each piece, leftmost first, until no merge rule applies."""

    # Pieces up to this length use the vectorized, quadratic-time merge. Longer ones are merged one by one with a heap.
    _WIDEST = 64

    # Pieces start out as a small set of single-byte ids. Ranks for pairs of ids below this bound use a dense table.
    _SMALL_IDS = 512

    def __init__(
        self, pair_ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
    ):
        """`merged_ids` maps each rank to the token id produced by merging a pair of that rank."""
        self._pair_ranks = pair_ranks
        self._merged_ids = np.array(merged_ids, ID_TYPE)
        self._no_rank = len(merged_ids)
        self._pairs = pd.Index(
            self._pair_keys(*np.array(list(pair_ranks), ID_TYPE).reshape(-1, 2).T)
        )
        self._ranks = np.array([*pair_ranks.values(), self._no_rank], np.int32)
        self._small_ranks = self._rank(
            *np.indices((self._SMALL_IDS, self._SMALL_IDS), ID_TYPE)
        )

    def merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Ragged:
        """Return the fully merged ids of the pieces at the given ranges of `symbols`, which is modified in place."""
        lengths = lengths.copy()
        long_pieces = np.flatnonzero(lengths > self._WIDEST)
        self._merge_side_by_side(symbols, starts, lengths)
        for piece in long_pieces:
            ids = self._merge_alone(symbols[starts[piece] :][: lengths[piece]].tolist())
            symbols[starts[piece] :][: len(ids)], lengths[piece] = ids, len(ids)
        return Ragged.of_ranges(symbols, starts, lengths)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left.astype(np.uint64) << np.uint64(32)) | right) * GOLDEN_GAMMA

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer(self._pair_keys(left, right).ravel())
        ].reshape(left.shape)

    def _first_ranks(self, ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id paired with the id in the next row."""
        if ids.max(initial=0) < self._SMALL_IDS:
            return self._small_ranks.take(ids[:-1] * self._SMALL_IDS + ids[1:])
        return self._rank(ids[:-1], ids[1:])

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short pieces in place, vectorized as the columns of a matrix.

        Each merge step removes one row, after which pieces of the new length are appended as columns.
        """
        max_len = int(lengths.max(initial=1, where=lengths <= self._WIDEST))
        pieces = np.empty(0, np.intp)
        ids = np.empty((max_len, 0), ID_TYPE)
        ranks = np.empty((max_len - 1, 0), np.int32)
        for length in range(max_len, 1, -1):
            positions = np.arange(length, dtype=np.int32)[:, None]
            new_pieces = np.flatnonzero(lengths == length)
            new_ids = symbols.take(starts[new_pieces] + positions)
            pieces = np.append(pieces, new_pieces)
            ids = np.hstack([ids, new_ids])
            ranks = np.hstack([ranks, self._first_ranks(new_ids)])

            rank, pos = np.divmod(
                (ranks * self._WIDEST + positions[:-1]).min(axis=0), self._WIDEST
            )
            done = np.flatnonzero(rank == self._no_rank)
            active = np.flatnonzero(rank != self._no_rank)
            symbols[starts[pieces[done]] + positions], lengths[pieces[done]] = (
                ids[:, done],
                length,
            )
            pieces = pieces[active]
            ids = ids.take(active, axis=1)
            ranks = ranks.take(active, axis=1)
            pos = pos[active]

            ids = _delete_cells(ids, pos)
            ranks = _delete_cells(ranks, pos)
            ids[pos, np.arange(len(pos))] = self._merged_ids[rank[active]]
            for pair_pos in (pos - 1, pos):
                columns = np.flatnonzero((pair_pos >= 0) & (pair_pos < length - 2))
                flat_idx = pair_pos[columns] * np.intp(len(pos)) + columns
                ranks.put(
                    flat_idx,
                    self._rank(ids.take(flat_idx), ids.take(flat_idx + len(pos))),
                )
        symbols[starts[pieces]], lengths[pieces] = ids[0], 1

    def _merge_alone(self, ids: list[int | None]) -> list[int]:
        get_rank, size = self._pair_ranks.get, len(ids)
        heap = [
            (rank, pos)
            for pos, pair in enumerate(pairwise(ids))
            if (rank := get_rank(pair)) is not None
        ]
        heapq.heapify(heap)
        # Doubly linked list. None marks ids removed by a merge and is also the sentinel at both ends.
        ids, prev_pos, next_pos = (
            [*ids, None],
            list(range(-1, size)),
            list(range(1, size + 1)),
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = int(self._merged_ids[rank]), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [symbol for symbol in ids if symbol is not None]


def _delete_cells(matrix: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Remove the cell at `row_idx` from each column. Branchless arithmetic is faster here than `np.where`."""
    result = matrix[:-1] - matrix[1:]
    result *= np.arange(len(result), dtype=row_idx.dtype)[:, None] < row_idx
    result += matrix[1:]
    return result


class PieceCache:
    """Fixed-size, direct-mapped cache of token ids for pieces of up to 15 bytes.

    Each slot points to a row in the id store and is keyed on the piece's bytes and length, so hash collisions cannot
    cause false hits. The cache is cleared when the store is full.
    """

    _LONGEST = 15

    # Number of pieces per lookup batch, chosen to keep the working arrays in the CPU cache.
    _BLOCK = 2**14

    def __init__(
        self,
        encode_misses: Callable[[Ragged], Ragged],
        slot_bits: int = 20,
        capacity: int = 2**23,
    ):
        self._encode_new = encode_misses
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((2**slot_bits, 2), np.uint64)
        self._rows = np.zeros(2**slot_bits, np.int32)
        self._store = Ragged(
            np.empty(capacity, ID_TYPE), np.zeros(capacity // 4, np.int64)
        )
        self._n_rows = 0

    def encode(self, pieces: Ragged) -> Ragged:
        """Return the token ids of each piece. Pieces must be non-empty."""
        rows = np.concatenate(
            [self._find(block) for block in pieces.blocks(self._BLOCK)]
        )
        misses = np.flatnonzero(rows < 0)
        distinct_misses = pieces.to_binary().take(misses).dictionary_encode()
        rows[misses] = self._n_rows + distinct_misses.indices.to_numpy()
        return self._add(Ragged.of_bytes(distinct_misses.dictionary)).take(rows)

    def _locate(self, pieces: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's slot and the two 64-bit halves of its cache key."""
        starts = pieces.offsets[:-1]
        read = make_block_reader(pieces.values.tobytes())
        lengths = np.minimum(pieces.lengths(), self._LONGEST + 1)
        heads = read(starts, lengths)
        tails = (read(starts + 8, lengths - 8) << np.uint64(8)) | lengths.view(
            np.uint64
        )
        return (
            (mix64(heads * GOLDEN_GAMMA + tails) >> self._shift).view(np.int64),
            heads,
            tails,
        )

    def _find(self, pieces: Ragged) -> np.ndarray:
        """Return each piece's row in the store, or -1 on a cache miss."""
        slots, heads, tails = self._locate(pieces)
        keys = self._keys.take(slots, axis=0)
        return np.where(
            (keys[:, 0] == heads) & (keys[:, 1] == tails), self._rows.take(slots), -1
        )

    def _add(self, pieces: Ragged) -> Ragged:
        """Encode and cache distinct pieces. Return the previously stored rows followed by the new ones."""
        encoded, (values, offsets), start = (
            self._encode_new(pieces),
            self._store,
            self._n_rows,
        )
        used = offsets[start]
        end = start + len(encoded.offsets)
        if end > len(offsets) or used + len(encoded.values) > len(values):
            self._keys[:], self._n_rows = 0, 0
            return Ragged(
                np.append(values[:used], encoded.values),
                np.append(offsets[:start], used + encoded.offsets),
            )
        values[used : used + len(encoded.values)], offsets[start:end] = (
            encoded.values,
            used + encoded.offsets,
        )
        self._n_rows = end - 1

        cacheable, (slots, heads, tails) = np.flatnonzero(
            pieces.lengths() <= self._LONGEST
        ), self._locate(pieces)
        slots = slots[cacheable]
        self._rows[slots] = start + cacheable
        # When new pieces collide on a slot, read back which row was stored so the key comes from the same piece.
        stored_idx = self._rows[slots] - start
        self._keys[slots, 0], self._keys[slots, 1] = (
            heads[stored_idx],
            tails[stored_idx],
        )
        return Ragged(values, offsets[:end])
