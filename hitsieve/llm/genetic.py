"""Falkenauer's grouping genetic algorithm for bin packing, applied to one island's bounded pool of items.

A packing is an array that maps each item to its bin. Genes are whole bins, not individual item assignments.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
INJECTION_RATE = 0.03
BINS_TO_UNPACK = 8
ORDER_NOISE = 0.02


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings of ``sizes`` into bins of ``capacity``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best fit over slightly perturbed item orders.

        The first packing is plain best-fit decreasing, so the result is never worse than that baseline.
        """
        return [
            self.best_fit(np.full(len(self.sizes), UNASSIGNED), ORDER_NOISE * i)
            for i in range(count)
        ]

    def evolve(
        self, population: list[np.ndarray], max_size: int, births: int
    ) -> list[np.ndarray]:
        """Generate up to ``births`` offspring and return the ``max_size`` fittest packings, best first.

        Stops early if a packing reaches the lower bound on the number of bins.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )[:max_size]
        min_bins = -(-int(self.sizes.sum()) // self.capacity)
        for _ in range(births):
            if ranked[0][0][0] == min_bins:
                break
            recipient, donor = (
                ranked[i][1]
                for i in self.random.choice(len(ranked), 2, replace=len(ranked) < 2)
            )
            child = self.best_fit(
                self.mutate(self.cross(recipient, donor)),
                ORDER_NOISE * self.random.random(),
            )
            insort(ranked, (self.cost(child), child), key=lambda pair: pair[0])
            del ranked[max_size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, as a nearly empty bin is easier to remove."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's fuller bins into the recipient.

        Recipient bins that contain an injected item are removed, and their remaining items become unassigned.
        """
        loads = self._fills(donor)
        candidate_bins = np.flatnonzero(loads >= np.median(loads))
        selected_bins = self.random.choice(
            candidate_bins, 1 + int(INJECTION_RATE * len(candidate_bins)), replace=False
        )
        is_injected = np.isin(donor, selected_bins)
        child = np.where(
            np.isin(recipient, recipient[is_injected]), UNASSIGNED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, weighted by unused capacity."""
        loads = self._fills(packing)
        priority = (
            (loads > 0)
            * (self.capacity - loads + 0.01)
            / self.random.exponential(size=len(loads))
        )
        return np.where(
            np.isin(packing, np.argsort(priority)[-BINS_TO_UNPACK:]),
            UNASSIGNED,
            packing,
        )

    def best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item in the fullest bin that fits it, in decreasing size order perturbed by noise."""
        packing, loads, pending = (
            packing.copy(),
            self._fills(packing),
            np.flatnonzero(packing == UNASSIGNED),
        )
        pending = pending[
            np.argsort(
                -self.sizes[pending] * self.random.lognormal(0, noise, len(pending)),
                kind="stable",
            )
        ]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_list = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        num_bins, assignments = len(loads), []
        for size in self.sizes[pending].tolist():
            i = bisect_left(free_list, (size, 0))
            free_space, bin_id = (
                free_list.pop(i) if i < len(free_list) else (self.capacity, num_bins)
            )
            num_bins += bin_id == num_bins
            assignments.append(bin_id)
            if free_space > size:
                insort(free_list, (free_space - size, bin_id))
        packing[pending] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNASSIGNED, self.sizes)[1:].astype(np.int64)
