"""BagMinHash (Ertl, 2018) signatures for estimating weighted Jaccard similarity.

A weight ``w`` covers the unit levels 1 to ``w``. Each level of each element has a rate-1 Poisson
process, seeded only by the element, whose points are assigned to random slots; each slot keeps its
earliest point. Two bags collide in a slot if and only if the earliest point across their levels
comes from a level that both cover, which has probability ``sum(min) / sum(max)``.

Rather than being simulated individually, levels are grouped into ranges 1, 2, 3-4, 5-8 and so on.
Each range uses one process with the sum of its levels' rates, and each point is assigned to a level
by random bisection. A process stops once it exceeds the maximum value in its signature. A bag of
``n`` elements therefore needs about ``n + m log m`` points for ``m`` slots, instead of ``n * m``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
    mix64,
)
from starmart.llm.words import Words


@dataclass(frozen=True)
class Bags:
    """Multisets as ragged arrays of distinct ``elements`` and positive integer ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[str], shingle_size: int) -> "Bags":
        """Build a bag of word shingles for each text, weighted by frequency."""
        shingles, offsets = Words(texts).shingles(shingle_size)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        run_offsets = find_run_offsets(shingles, offsets_to_row_indices(offsets))
        return cls(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, offsets),
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute a signature of ``num_slots`` values per bag; empty bags get infinite values."""
        range_counts = np.frexp(self.weights - 1)[1] + 1
        element_ids = np.repeat(np.arange(len(self.weights)), range_counts)
        range_ids = ranges(np.zeros_like(self.weights), range_counts)
        levels_below = (1 << range_ids) >> 1
        rates = np.maximum(levels_below, 1)
        covered = self.weights[element_ids] - levels_below
        seeds = mix64(self.elements[element_ids] ^ mix64(range_ids.astype(np.uint64)))
        bag_ids = offsets_to_row_indices(self.bounds)[element_ids]

        min_times = np.full((len(self.bounds) - 1, num_slots), np.inf)
        active = np.arange(len(seeds))
        last_times = np.zeros(len(seeds))
        num_draws = 0
        while len(active):
            steps = np.arange(
                num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
            )
            bits = mix64(seeds[active] + steps[:, None] * GOLDEN_GAMMA)
            active_rates = rates[active]
            active_bag_ids = bag_ids[active]
            interarrival_times = -np.log(
                ((bits >> np.uint64(16)).view(np.int64) + 0.5) / 2**48
            )
            times = last_times + np.cumsum(interarrival_times, axis=0) / active_rates
            last_times = times[-1].copy()
            num_draws = num_draws + len(steps)

            partial = np.flatnonzero(covered[active] < active_rates)
            levels = mix64(bits[:, partial]).view(np.int64) & active_rates[partial] - 1
            times[:, partial] = np.where(
                levels < covered[active[partial]], times[:, partial], np.inf
            )
            cells = active_bag_ids * num_slots + (
                (bits.view(np.int64) & 0xFFFF) * num_slots >> 16
            )
            np.minimum.at(min_times.ravel(), cells.ravel(), times.ravel())

            is_active = last_times < min_times.max(axis=1)[active_bag_ids]
            active = active[is_active]
            last_times = last_times[is_active]
        # Round to float32 to mask last-digit differences in log results across CPUs.
        return min_times.astype(np.float32)

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """Hash each signature into ``bands`` LSH band keys, each covering ``rows`` slots."""
        slots = self.signatures(bands * rows).view(np.uint32).reshape(-1, bands, rows)
        keys = np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(rows):
            keys = mix64(keys + slots[:, :, row])
        return keys.view(np.int64)


class WeightedJaccard:
    """Exact weighted Jaccard similarity between non-empty bags."""

    def __init__(self, bags: Bags):
        unique_elements, self._numbers = np.unique(bags.elements, return_inverse=True)
        self._held = np.zeros(len(unique_elements), np.int64)
        self._bags = bags
        self._sizes = np.diff(bags.bounds)
        self._totals = np.add.reduceat(bags.weights, bags.bounds[:-1])

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return ``sum(min) / sum(max)`` of the weights of bag ``query`` and each candidate."""
        bags, sizes = self._bags, self._sizes[candidates]
        query_slice = slice(*bags.bounds[query : query + 2])
        candidate_indices = ranges(bags.bounds[candidates], sizes)
        self._held[self._numbers[query_slice]] = bags.weights[query_slice]
        minima = np.minimum(
            self._held[self._numbers[candidate_indices]],
            bags.weights[candidate_indices],
        )
        self._held[self._numbers[query_slice]] = 0
        intersection = np.add.reduceat(minima, np.cumsum(sizes) - sizes)
        return intersection / (
            self._totals[query] + self._totals[candidates] - intersection
        )
