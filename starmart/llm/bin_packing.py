"""Bin packing on a histogram of item sizes: dominance reduction, then best fit decreasing.

See Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
Items of the same size are interchangeable and identical bins are processed together, so runtime and
plan size depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Bin assignment for items ``first_item`` to ``end_item - 1`` of one size.

    They fill consecutive bins from ``first_bin`` on, ``per_bin`` in each, starting at ``offset``.
    """

    size: int
    first_item: int
    end_item: int
    first_bin: int
    per_bin: int
    offset: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign all items in a size-to-count histogram to bins numbered consecutively from 0.

    There are O(capacity * log(capacity)) placements: each fixed set exhausts one of its sizes, each
    size adds at most two groups of identical bins, and filling a group more than halves its free
    space.
    """
    if not all(size is not None and 0 < size <= capacity for size in histogram):
        raise ValueError(f"Item sizes must lie between 1 and {capacity}")
    fixed, remaining = reduce_by_dominance(histogram, capacity)
    plan = _PackingPlan(capacity)
    for sizes, copies in fixed:
        plan.add_closed_bins(sizes, copies)
    for size in sorted(remaining, reverse=True):
        plan.best_fit(size, remaining[size])
    return plan.placements


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Fix bins of up to three items that are guaranteed to be part of an optimal packing.

    Returns the fixed sets of sizes, each with its number of copies, and the remaining histogram.
    Removing items only removes alternatives, so a set remains dominant for all its copies.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed, previous_count = [], None
    while previous_count != len(fixed):
        previous_count = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (
                sizes := _find_dominant_set(counts, size, capacity)
            ):
                required = Counter(sizes)
                copies = min(
                    int(counts[item_size]) // per_bin
                    for item_size, per_bin in required.items()
                )
                counts[list(required)] -= copies * np.array(list(required.values()))
                fixed.append((sizes, copies))
    return fixed, {size: int(counts[size]) for size in np.flatnonzero(counts).tolist()}


def _find_dominant_set(
    counts: np.ndarray, size: int, capacity: int
) -> tuple[int, ...] | None:
    """Find a feasible set containing the item that dominates all alternatives, or return None."""
    free_space = capacity - size
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return (size,)
    largest = int(candidates[-1])
    max_extra_items = np.count_nonzero(np.cumsum(candidates[:3]) <= free_space)
    if largest == free_space or max_extra_items == 1:
        return size, largest
    if max_extra_items == 3:
        return None

    # Pair each item with the largest preceding one that also fits; these pairs dominate all others.
    fit_counts = np.searchsorted(candidates, free_space - candidates, side="right")
    pair_indices = np.minimum(fit_counts, np.arange(len(candidates))) - 1
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if (larger + smaller).max() <= largest:
        return size, largest
    if larger[-1] == largest and smaller[-1] == smaller.max():
        return size, largest, int(smaller[-1])
    return None


class _PackingPlan:
    """Tracks placements and groups of open bins as (free space, first bin, number of bins)."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._placed = Counter()
        self._bins = 0
        self._open: list[tuple[int, int, int]] = []

    def add_closed_bins(self, sizes: tuple[int, ...], num_bins: int) -> None:
        first_bin = self._new_bins(num_bins)
        free_space = self._capacity
        for size in sizes:
            self._place(size, first_bin, num_bins, 1, free_space)
            free_space -= size

    def best_fit(self, size: int, num_items: int) -> None:
        """Place items in the fullest bin that fits, which stays the best fit until no more fit."""
        while num_items:
            best_index = bisect_left(self._open, (size,))
            if best_index < len(self._open):
                free_space, first_bin, num_bins = self._open.pop(best_index)
            else:
                free_space = self._capacity
                num_bins = -(-num_items // (self._capacity // size))
                first_bin = self._new_bins(num_bins)
            per_bin = min(free_space // size, num_items)
            used_bins = min(num_bins, num_items // per_bin)
            self._place(size, first_bin, used_bins, per_bin, free_space)
            num_items -= used_bins * per_bin
            insort(self._open, (free_space - per_bin * size, first_bin, used_bins))
            if used_bins < num_bins:
                insort(
                    self._open,
                    (free_space, first_bin + used_bins, num_bins - used_bins),
                )

    def _new_bins(self, num_bins: int) -> int:
        self._bins += num_bins
        return self._bins - num_bins

    def _place(
        self, size: int, first_bin: int, num_bins: int, per_bin: int, free_space: int
    ) -> None:
        first_item = self._placed[size]
        self._placed[size] = end_item = first_item + num_bins * per_bin
        offset = self._capacity - free_space
        self.placements.append(
            Placement(size, first_item, end_item, first_bin, per_bin, offset)
        )
