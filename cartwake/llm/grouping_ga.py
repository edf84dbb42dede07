"""One island of the grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin id. Genes are whole bins, so crossover and mutation operate on
bins, and displaced items are reinserted by best fit.
"""

from bisect import bisect_left, insort

import numpy as np

POPULATION_SIZE = 5

_INJECTED_BINS = 4
_DISSOLVED_BINS = 4
_UNASSIGNED = -1


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth lower bound on the bin count, which accounts for unusable space beside large items."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    cum_counts, cum_sizes = (
        np.append(0, np.cumsum(terms))
        for terms in (counts, counts * np.arange(capacity + 1))
    )
    min_sizes = np.arange(capacity // 2 + 1)
    singleton_bins = cum_counts[-1] - cum_counts[capacity - min_sizes + 1]
    bounds = (
        singleton_bins
        - (cum_sizes[min_sizes] - cum_sizes[capacity - min_sizes + 1]) // capacity
    )
    return int(max(bounds.max(), counts[capacity // 2 + 1 :].sum()))


class Island:
    """A population of packings of the same items, fittest first. Seeded by best fit unless `packings` are given."""

    def __init__(
        self,
        sizes: np.ndarray,
        capacity: int,
        packings: list[np.ndarray],
        rng: np.random.Generator,
    ):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._bound = bin_count_lower_bound(self._sizes, capacity)
        self._ranked: list[tuple[tuple[int, int], np.ndarray]] = []
        for packing in packings:
            self._admit(packing)
        for i in range(0 if packings else POPULATION_SIZE):
            if not self._is_optimal():
                self._admit(
                    self._best_fit(np.full(len(sizes), _UNASSIGNED), disorder=0.02 * i)
                )

    @property
    def packings(self) -> list[np.ndarray]:
        return [packing for _, packing in self._ranked]

    def evolve(self, num_rounds: int) -> None:
        """Run `num_rounds` of crossover and mutation, stopping early if the best packing is provably optimal."""
        for _ in range(num_rounds):
            if self._is_optimal():
                return
            child = self.crossover(self._tournament(), self._tournament())
            self._admit(child)
            self._admit(self._mutate(child))

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins intact, drop the receiver bins they overlap, and repack the displaced items."""
        donor_loads = self._loads(donor)[donor]
        gains = np.maximum(donor_loads - self._loads(receiver)[receiver], 0) + 0.01
        is_injected = np.isin(
            donor,
            donor[
                self._pick(gains * (donor_loads / self._capacity) ** 2, _INJECTED_BINS)
            ],
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = (
            receiver.max() + 1 + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        return self._best_fit(child, disorder=0)

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a few underfilled bins along with as many random bins, whose items may fit the free space better."""
        free_space = self._capacity - self._loads(packing)
        removed_bins = np.r_[
            self._pick(free_space + 0.01, _DISSOLVED_BINS),
            self._pick(np.ones(len(free_space)), _DISSOLVED_BINS),
        ]
        return self._best_fit(
            np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing), disorder=0.2
        )

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Pack the unassigned items by best-fit decreasing, with `disorder` adding noise to the sort order."""
        items = np.flatnonzero(packing == _UNASSIGNED)
        is_assigned = packing != _UNASSIGNED
        items = items[
            np.argsort(
                -self._sizes[items] * self._random.normal(1, disorder, len(items)),
                kind="stable",
            )
        ]
        loads = np.bincount(packing[is_assigned], self._sizes[is_assigned]).astype(
            np.int64
        )
        min_size = self._sizes[items].min(initial=self._capacity)
        usable_bins = np.flatnonzero((loads > 0) & (loads + min_size <= self._capacity))
        open_bins = sorted(
            zip(
                (self._capacity - loads[usable_bins]).tolist(),
                usable_bins.tolist(),
                strict=True,
            )
        )
        next_bin_id = len(loads)

        bin_ids = []
        for size in self._sizes[items].tolist():
            if (best_index := bisect_left(open_bins, (size,))) < len(open_bins):
                free_space, bin_id = open_bins.pop(best_index)
            else:
                free_space = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            bin_ids.append(bin_id)
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        packing[items] = bin_ids
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes)

    def _admit(self, packing: np.ndarray) -> None:
        """Insert a packing if its cost is new. Rank by fewest bins, then most uneven loads (closer to freeing a bin)."""
        loads = self._loads(packing)
        cost = (len(loads), -int(loads @ loads))
        if all(cost != existing_cost for existing_cost, _ in self._ranked):
            insort(self._ranked, (cost, packing), key=lambda entry: entry[0])
            del self._ranked[POPULATION_SIZE:]

    def _is_optimal(self) -> bool:
        return bool(self._ranked) and self._ranked[0][0][0] <= self._bound

    def _tournament(self) -> np.ndarray:
        return self._ranked[self._random.integers(len(self._ranked), size=2).min()][1]

    def _pick(self, weights: np.ndarray, num_samples: int) -> np.ndarray:
        cum_weights = np.cumsum(weights)
        return cum_weights.searchsorted(
            self._random.random(num_samples) * cum_weights[-1]
        )
