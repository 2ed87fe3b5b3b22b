"""A grouping genetic algorithm for bin packing, run on a pool of items small enough for a single task.

A packing is an array that maps each item to its bin. Genes are whole bins rather than individual items, so a child
inherits well-filled bins intact.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 16
_MAX_REMOVED_BINS = 24
_JITTER = 0.2


class GeneticPacker:
    """Generates, evaluates and evolves packings for items of the given lengths. Deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: tuple[int, ...]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: bin count, with ties favoring uneven fills, which are closer to freeing a bin."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with a slightly perturbed item order."""
        empty_packing = np.full(len(self._lengths), _UNPLACED)
        return [
            self._best_fit(empty_packing, _JITTER if i else 0)
            for i in range(population_size)
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Produce one child per generation and return the best `population_size` packings in order of cost."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            costs = sorted(packings_by_cost)[:population_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            # Choose each parent by binary tournament selection.
            recipient, donor = (
                packings_by_cost[costs[rank]]
                for rank in self._random.integers(len(costs), size=(2, 2)).min(axis=1)
            )
            child = self._best_fit(self._mutate(self.inject(recipient, donor)), _JITTER)
            packings_by_cost.setdefault(self.cost(child), child)
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def inject(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by copying a random sample of the donor's well-filled bins into the recipient.

        Recipient bins that share an item with the copied bins are removed, leaving their other items unplaced.
        """
        fills = self.fills(donor)
        well_filled = np.flatnonzero(fills >= np.median(fills))
        selected_bins = self._random.choice(
            well_filled, self._random.integers(_MAX_INJECTED_BINS) + 1
        )
        is_injected = _boolean_mask(len(fills), selected_bins)[donor]
        is_displaced = _boolean_mask(recipient.max() + 1, recipient[is_injected])[
            recipient
        ]
        return np.where(
            is_injected,
            recipient.max() + 1 + donor,
            np.where(is_displaced, _UNPLACED, recipient),
        )

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few bins, sampled in proportion to their free space, and leave their items unplaced."""
        fills = self.fills(packing)
        weights = np.where(fills > 0, self._capacity - fills + 0.01, 0)
        selected_bins = self._random.choice(
            len(fills),
            self._random.integers(_MAX_REMOVED_BINS) + 1,
            p=weights / weights.sum(),
        )
        return np.where(
            _boolean_mask(len(fills), selected_bins)[packing], _UNPLACED, packing
        )

    def _best_fit(self, packing: np.ndarray, jitter: float) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits in, then renumber the bins from 0."""
        fills = self.fills(packing)
        items = np.flatnonzero(packing == _UNPLACED)
        priority = self._lengths[items] * (1 + jitter * self._random.random(len(items)))
        items = items[np.argsort(-priority, kind="stable")]
        open_bins = np.flatnonzero((fills > 0) & (fills < self._capacity))
        bins_by_free_space = sorted(
            zip((self._capacity - fills[open_bins]).tolist(), open_bins.tolist())
        )
        assignments, n_bins = [], len(fills)
        for length in self._lengths[items].tolist():
            if (index := bisect_left(bins_by_free_space, (length,))) < len(
                bins_by_free_space
            ):
                free_space, bin_id = bins_by_free_space.pop(index)
            else:
                free_space = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if free_space > length:
                insort(bins_by_free_space, (free_space - length, bin_id))
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(_boolean_mask(n_bins, packing), dtype=np.int32) - 1)[packing]


def _boolean_mask(size: int, indices: np.ndarray) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask
