"""A grouping genetic algorithm for bin packing, in which each gene is a whole bin.

A *packing* maps each item to a bin index. Bin indices are contiguous and start at 0.
See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", Journal of Heuristics, 1996.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 4
_MUTATED_BINS = 6
_ORDER_NOISE = 0.1


class Island:
    """Evolves a population of packings for one set of items, using its own random number generator."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths = lengths.astype(np.int32)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, so ties go to the packing closer to freeing a bin."""
        fill_ratios = self._loads(packing) / self.capacity
        return float(len(fill_ratios) - np.mean(fill_ratios**2))

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing with randomly perturbed item orders.

        The first order is unperturbed, so the result is never worse than plain best-fit decreasing.
        """
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        noise = self._random.normal(1, _ORDER_NOISE, (count, len(self.lengths)))
        noise[0] = 1
        return [
            self._best_fit(
                empty_packing, np.argsort(-self.lengths * factors, kind="stable")
            )
            for factors in noise
        ]

    def evolve(
        self, packings: Sequence[np.ndarray], size: int, generations: int
    ) -> list[tuple[float, np.ndarray]]:
        """Evolve one child per generation and return the ``size`` best packings with their costs, best first."""
        population = {self.cost(packing): packing for packing in packings}
        min_bins = self._fewest_bins()
        for _ in range(generations):
            best_costs = sorted(population)[:size]
            population = {cost: population[cost] for cost in best_costs}
            if best_costs[0] < min_bins:
                break
            cost_a, cost_b, donor_cost = self._random.choice(best_costs, 3)
            child = self.crossover(
                population[min(cost_a, cost_b)], population[donor_cost]
            )
            population[self.cost(child)] = child
        return [(cost, population[cost]) for cost in sorted(population)[:size]]

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove parent bins that share items with them, and reinsert displaced items.

        A donor bin is only eligible if it packs its items more tightly than the parent does. As a mutation, a few
        more parent bins are emptied, sampled in proportion to their free space.
        """
        parent_loads = self._loads(parent)
        donor_loads = self._loads(donor)
        gains = np.bincount(donor, donor_loads[donor] - parent_loads[parent]) * (
            donor_loads >= np.median(donor_loads)
        )
        injected = self._draw(gains, _INJECTED_BINS)[donor]
        removed = self._draw(self.capacity - parent_loads, _MUTATED_BINS)
        removed[parent[injected]] = True
        child = np.where(
            injected,
            len(parent_loads) + donor,
            np.where(removed[parent], _UNASSIGNED, parent),
        )
        self._trade_up(child)
        displaced = np.flatnonzero(child == _UNASSIGNED)
        return self._best_fit(
            child, displaced[np.argsort(-self.lengths[displaced], kind="stable")]
        )

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of up to ``count`` positive-weight indices, sampled by weight without replacement."""
        selected = np.zeros(len(weights), bool)
        selected[
            np.argsort(weights / self._random.exponential(size=len(weights)))[-count:]
        ] = True
        return selected & (weights > 0)

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items with shorter packed ones where capacity allows; short items are easier to reinsert."""
        free_space = np.append(self.capacity - self._loads(packing), 0).astype(np.int32)
        movable = np.flatnonzero((free_space[packing] > 0) | (packing == _UNASSIGNED))
        lengths = self.lengths[movable]
        bins = packing[movable].astype(np.int64)
        for item in self._random.permutation(np.flatnonzero(bins == _UNASSIGNED)):
            while True:
                gains = lengths[item] - lengths
                evicted = (gains * (gains <= free_space[bins])).argmax()
                if not 0 < gains[evicted] <= free_space[bins[evicted]]:
                    break
                free_space[bins[evicted]] -= gains[evicted]
                bins[item], bins[evicted], item = bins[evicted], _UNASSIGNED, evicted
        packing[movable] = bins

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin that fits it, opening a new bin if none does."""
        packing, loads = packing.copy(), self._loads(packing)
        open_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[open_ids]).tolist(), open_ids.tolist())
        )
        bin_count = len(loads)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            if (best_index := bisect_left(open_bins, (length, 0))) < len(open_bins):
                free_space, bin_id = open_bins.pop(best_index)
            else:
                free_space = self.capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            packing[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def _fewest_bins(self) -> int:
        """Return a lower bound on the bin count, from the total length and the number of items over half capacity."""
        return max(
            -(-int(self.lengths.sum()) // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
