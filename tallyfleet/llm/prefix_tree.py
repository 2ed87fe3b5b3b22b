"""Exact Jaccard similarity self-join using a prefix tree, for sorted sets that fit in a single task's memory."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tallyfleet.llm.arrays import Ragged, lengths_to_offsets


def is_similar(overlap, size, other_size, percent: int):
    """Check whether sets with the given sizes and overlap have a Jaccard similarity of at least `percent` percent."""
    return (100 + percent) * overlap >= percent * (size + other_size)


class PrefixTree:
    """A path-compressed trie of sets sorted in ascending order.

    The trie is stored as a sorted list of paths and their longest common prefix (LCP) lengths, so a node is a range of
    paths. Elements unique to one set count towards its size but are omitted from its path.

    All sets probe the tree in a single traversal. A probe's overlap with an edge is computed once for the whole
    subtree, and the probe is pruned as soon as the remaining lengths on either side cannot reach the required overlap.
    """

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        sizes = np.array([len(elements) for elements in sets])
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared_positions = np.flatnonzero(counts[codes] > 1)
        dense_codes = (np.cumsum(counts > 1) - 1)[codes[shared_positions]]
        paths = list(
            Ragged(
                dense_codes,
                np.searchsorted(shared_positions, lengths_to_offsets(sizes)),
            ).rows()
        )
        candidates = (
            set_idx
            for set_idx, path in enumerate(paths)
            if 100 * len(path) >= percent * sizes[set_idx] > 0
        )

        self._percent = percent
        self._n_elements = np.count_nonzero(counts > 1)
        self._numbers = np.array(
            sorted(
                candidates, key=lambda set_idx: paths[set_idx].astype(">u4").tobytes()
            ),
            np.intp,
        )
        self._paths, self._sizes = [paths[set_idx] for set_idx in self._numbers], sizes[
            self._numbers
        ]
        self._common = np.array(
            [
                _common_prefix_length(*neighbours)
                for neighbours in pairwise(self._paths)
            ],
            np.intp,
        )
        self._lengths = np.array([len(path) for path in self._paths], np.intp)
        self._ends = np.cumsum(self._lengths)
        path_indices = np.repeat(np.arange(len(self._paths)), self._lengths)
        elements = np.concatenate([np.empty(0, np.intp), *self._paths])
        self._entries = path_indices * self._n_elements + elements
        self._holds = np.zeros(len(self._paths) * self._n_elements, bool)
        self._holds[self._entries] = True

    def pairs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each similar pair once, grouped as (set index, indices of matching sets, overlaps)."""
        return self._walk(None)

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Merge the component labels of similar sets, keeping the minimum. Skip sets that already share a label."""
        labels = labels.copy()
        for set_idx, matches, _ in self._walk(labels):
            labels_to_merge = np.append(labels[matches], labels[set_idx])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _walk(
        self, labels: np.ndarray | None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        n_paths = len(self._paths)
        stack = (
            [(0, n_paths, 0, np.arange(n_paths), np.zeros(n_paths, np.intp))]
            if n_paths > 1
            else []
        )
        while stack:
            start, end, depth, probes, overlaps = stack.pop()
            is_active = probes < end - 1
            if (
                labels is not None
                and (
                    (subtree_labels := labels[self._numbers[start:end]])
                    == subtree_labels[0]
                ).all()
            ):
                is_active &= labels[self._numbers[probes]] != subtree_labels[0]
            if not is_active.any():
                continue
            lcp_lengths = self._common[start : end - 1]
            branch_depth = lcp_lengths.min(initial=self._lengths[start])
            probes, overlaps = self._follow_edge(
                start, end, depth, branch_depth, probes[is_active], overlaps[is_active]
            )
            if len(probes) and end - start == 1:
                yield self._numbers[start], self._numbers[probes], overlaps
            elif len(probes):
                child_bounds = [
                    start,
                    *(start + 1 + np.flatnonzero(lcp_lengths == branch_depth)).tolist(),
                    end,
                ]
                stack += reversed(
                    [
                        (*child, branch_depth, probes, overlaps)
                        for child in pairwise(child_bounds)
                    ]
                )

    def _follow_edge(
        self,
        start: int,
        end: int,
        depth: int,
        branch_depth: int,
        probes: np.ndarray,
        overlaps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance from `depth` to `branch_depth` and return the probes that can still match, with their overlaps."""
        path = self._paths[start]
        row_offsets = probes * self._n_elements
        overlaps = overlaps + np.count_nonzero(
            self._holds.take(row_offsets[:, None] + path[depth:branch_depth]), axis=1
        )
        n_remaining = self._ends[probes] - np.searchsorted(
            self._entries,
            row_offsets + (path[branch_depth - 1] + 1 if branch_depth else 0),
        )
        max_overlaps = overlaps + np.minimum(
            n_remaining, self._lengths[start:end].max() - branch_depth
        )
        can_match = is_similar(
            max_overlaps,
            self._sizes[probes],
            self._sizes[start:end].min(),
            self._percent,
        )
        return probes[can_match], overlaps[can_match]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
