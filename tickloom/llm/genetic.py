"""Grouping genetic algorithm (Falkenauer, 1996) for bin packing, run by each island between migrations.

A packing is an array that maps each item to its bin. Bins are numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

MAX_INJECTED_BINS = 8
MUTATED_BINS = 3


@dataclass(frozen=True)
class Island:
    """A single island, holding the item ``lengths``, the bin ``capacity`` and its own random number generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Fill the population to ``population_size``, breed ``num_children`` and return the survivors, best first.

        The initial packing is best-fit decreasing and the best always survives, so the result is never worse than that.
        A packing that reaches the lower bound is optimal and is returned as the only survivor.
        """
        lower_bound = self.fewest_bins()
        by_cost = {
            self.cost(packing): packing
            for packing in population or [self.best_fit_decreasing()]
        }
        num_initial = max(population_size - len(by_cost), 0)
        for i in range(num_initial + num_children):
            if min(by_cost)[0] == lower_bound:
                break
            child = (
                self.best_fit_decreasing(noise=0.3)
                if i < num_initial
                else self._breed(by_cost)
            )
            # Deduplicate by cost so the population does not fill up with copies.
            by_cost[self.cost(child)] = child
            while len(by_cost) > population_size:
                del by_cost[max(by_cost)]
        survivors = [by_cost[cost] for cost in sorted(by_cost)]
        return survivors[:1] if min(by_cost)[0] == lower_bound else survivors

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count: all items must fit, and no two over half capacity can share a bin."""
        return max(
            -(-int(self.lengths.sum()) // self.capacity),
            int((2 * self.lengths > self.capacity).sum()),
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def best_fit_decreasing(self, noise: float = 0.0) -> np.ndarray:
        return self._refit(np.full(len(self.lengths), -1), noise)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole well-filled bins from ``donor`` and remove the ``receiver`` bins that share items with them.

        Prefers donor bins holding items that the receiver has in a less full bin. Displaced items are set to -1.
        """
        loads = self._fills(donor)
        well_filled = loads[donor] >= np.median(loads)
        improves_load = well_filled & (loads[donor] > self._fills(receiver)[receiver])
        candidate_bins = donor[improves_load if improves_load.any() else well_filled]
        injected = np.isin(
            donor,
            self.random.choice(
                candidate_bins, self.random.integers(1, MAX_INJECTED_BINS + 1)
            ),
        )
        remaining = np.where(np.isin(receiver, receiver[injected]), -1, receiver)
        return np.where(injected, donor + receiver.max() + 1, remaining)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few bins, sampled at random and weighted by free space."""
        loads = self._fills(packing)
        weights = np.where(loads > 0, self.capacity - loads + 1, 0)
        removed_bins = self.random.choice(
            len(loads), MUTATED_BINS, p=weights / weights.sum()
        )
        return np.where(np.isin(packing, removed_bins), -1, packing)

    def _breed(self, by_cost: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
        costs = sorted(by_cost)
        first_rank, second_rank, donor_rank = self.random.integers(len(costs), size=3)
        child = self.crossover(
            by_cost[costs[min(first_rank, second_rank)]], by_cost[costs[donor_rank]]
        )
        return self._refit(self.mutate(child), noise=self.random.random())

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, weights=self.lengths)[1:].astype(np.int64)

    def _refit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Reinsert displaced items using best-fit decreasing, with the sort order perturbed by ``noise``."""
        loads = self._fills(packing)
        open_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[open_ids]).tolist(), open_ids.tolist())
        )
        num_bins = len(loads)
        displaced = np.flatnonzero(packing < 0)
        weights = self.lengths[displaced] * (
            1 + noise * self.random.random(len(displaced))
        )
        displaced = displaced[np.argsort(-weights, kind="stable")]
        assigned_bins = []
        for length in self.lengths[displaced].tolist():
            if (pos := bisect_left(open_bins, (length,))) < len(open_bins):
                free_space, bin_id = open_bins.pop(pos)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
            assigned_bins.append(bin_id)
        packing[displaced] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)
