"""Sparse suffix sorting using mergesort and polynomial hash comparisons.

Precomputed prefix hashes give the hash of any substring in constant time. A binary search over
lengths finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order. A hash collision can only overestimate the LCP, so the final order is verified against the
raw bytes and the sort is retried with another base if verification fails.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import ranges, run_heads, splitmix64

_MODULUS = 1 << 64


def hash_bases() -> Iterator[int]:
    """Yield an infinite sequence of odd hash bases that is deterministic across tasks."""
    return (int(splitmix64(np.array([seed], np.uint64))[0]) | 1 for seed in count(1))


class HashedText:
    """A byte array with precomputed polynomial prefix hashes, modulo 2**64."""

    def __init__(self, data: np.ndarray, base: int):
        self.data = data
        powers, self._inverse_powers = _powers(base, max(len(data).bit_length(), 20))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[: len(data)] * data, out=self._prefixes[1:])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return position-independent hashes of the ``length``-byte substrings at ``starts``."""
        shifted_hashes = self._prefixes[starts + length] - self._prefixes[starts]
        return shifted_hashes * self._inverse_powers[starts]

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``limit`` bytes."""
        lcp_lengths = np.zeros(len(left), np.int64)
        candidates = np.flatnonzero(self.data[left] == self.data[right])
        pairs = np.stack([left[candidates], right[candidates]])
        prefix_hashes = self._prefixes[pairs]
        inverse_powers = self._inverse_powers[pairs]
        match_lengths = lcp_lengths[candidates]
        for bit in reversed(range(limit.bit_length())):
            probe_lengths = np.minimum(match_lengths + (1 << bit), limit)
            hashes = (
                self._prefixes[pairs + probe_lengths] - prefix_hashes
            ) * inverse_powers
            match_lengths = np.where(
                hashes[0] == hashes[1], probe_lengths, match_lengths
            )
        lcp_lengths[candidates] = match_lengths
        return lcp_lengths

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix is <= its right suffix on the first ``depth`` bytes."""
        lcp_lengths = self.common_extensions(left, right, depth - 1)
        return self.data[left + lcp_lengths] <= self.data[right + lcp_lengths]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. Each suffix must be at least that long.

    Returns the suffix array and a mask of the entries that differ from their predecessor. Equal
    suffixes adjacent in ``starts`` are sorted as a single run, which keeps periodic text cheap.
    """
    for base in bases or hash_bases():
        text = HashedText(data, base)
        run_starts = np.flatnonzero(run_heads(text.hashes(starts, depth)))
        order = _mergesort(text, starts[run_starts], depth)
        suffixes = starts[
            ranges(run_starts[order], np.diff(run_starts, append=len(starts))[order])
        ]
        sort_keys = sliding_window_view(data, depth)[suffixes].view(f"S{depth}").ravel()
        if (sort_keys[:-1] <= sort_keys[1:]).all():
            return suffixes, run_heads(sort_keys)
    raise ValueError("Hashes collided under every base")


def _mergesort(text: HashedText, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes, using bottom-up mergesort.

    Each merge binary-searches the left run for the insertion point of every right-run suffix.
    """
    indices = order = np.arange(len(starts))
    for level in range(max(len(starts) - 1, 0).bit_length()):
        width, suffixes = 1 << level, starts[order]
        in_right_run = indices & width > 0
        right_indices = indices[in_right_run]
        low = right_indices - right_indices % width - width
        high = low + width
        right_suffixes = suffixes[right_indices]
        for bit in reversed(range(level + 1)):
            probe = np.minimum(low + (1 << bit), high)
            low = np.where(
                text.in_order(suffixes[probe - 1], right_suffixes, depth), probe, low
            )
        # The running maximum guarantees a valid permutation even if a collision corrupts a search.
        from_right = np.zeros(len(starts), bool)
        from_right[np.maximum.accumulate(low) + right_indices % width] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = (
            order[in_right_run],
            order[~in_right_run],
        )
        order = merged
    return order


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of ``base`` and of its modular inverse."""
    factors = base, pow(base, -1, _MODULUS)
    return tuple(
        np.cumprod(np.full(1 << bits, factor, np.uint64)) for factor in factors
    )
