"""Build a sparse suffix array for one block of text, using mergesort with hash-based comparisons.

Polynomial prefix hashes allow constant-time substring equality checks (Karp and Rabin, 1987). A binary search
over them finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. The
result is verified against the raw bytes, and the sort is retried with a different base after a hash collision.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Use a prime modulus. Modulo a power of two, some long strings collide for every base, so retries would never help.
_PRIME = (1 << 31) - 1


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, and each suffix's LCP length with its predecessor in the same group."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per suffix, shared by suffixes in a group whose first ``prefix_length`` bytes match."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


def _modular_powers(base: int, count: int) -> np.ndarray:
    powers, filled = np.ones(count, np.int64), 1
    while step := min(filled, count - filled):
        powers[filled : filled + step] = (
            powers[:step] * pow(base, filled, _PRIME) % _PRIME
        )
        filled += step
    return powers


class _HashedSuffixes:
    """Vectorized comparison of suffix pairs using rolling hashes."""

    def __init__(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self.content = np.append(content, np.uint8(0))
        self.starts = starts
        self.lengths = lengths
        self.powers = _modular_powers(base, len(self.content))
        self.sums = np.append(0, np.cumsum(content * self.powers[:-1]))

    def _hash(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return each substring's hash, scaled by ``base ** start``."""
        return (self.sums[start + length] - self.sums[start]) % _PRIME

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_start = self.starts[left]
        right_start = self.starts[right]
        low = np.zeros_like(left)
        high = np.minimum(self.lengths[left], self.lengths[right])
        left_power = self.powers[left_start]
        right_power = self.powers[right_start]
        while (low < high).any():
            middle = (low + high + 1) // 2
            difference = (
                self._hash(left_start, middle) * right_power
                - self._hash(right_start, middle) * left_power
            )
            equal = difference % _PRIME == 0
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def _byte(self, suffixes: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        """Return the byte at ``offset`` in each suffix, or -1 at the end of the suffix."""
        return np.where(
            offset < self.lengths[suffixes],
            self.content[self.starts[suffixes] + offset],
            np.int16(-1),
        )

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs: negative if the left sorts first, 0 if they are equal, and positive otherwise."""
        lcp = self.common_extension(left, right)
        return self._byte(left, lcp) - self._byte(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and shares exactly ``lcp`` leading bytes."""
        left_byte = self._byte(left, lcp)
        right_byte = self._byte(right, lcp)
        offsets = np.arange(lcp.sum()) - np.repeat(np.cumsum(lcp) - lcp, lcp)
        left_prefix, right_prefix = (
            self.content[np.repeat(self.starts[ids], lcp) + offsets]
            for ids in (left, right)
        )
        return bool(
            ((left_byte < right_byte) | (left_byte < 0)).all()
            and (left_prefix == right_prefix).all()
        )


def _mergesort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Sort all groups at once with bottom-up mergesort, binary searching each suffix's rank in the adjacent run."""
    group_start = np.searchsorted(groups, groups)
    group_end = np.searchsorted(groups, groups, "right")
    order, width = np.arange(len(groups)), 1
    while len(indices := np.flatnonzero(group_end - group_start > width)):
        run, rank = np.divmod(indices - group_start[indices], width)
        other_start = np.minimum(
            group_start[indices] + (run ^ 1) * width, group_end[indices]
        )
        low = other_start.copy()
        high = np.minimum(other_start + width, group_end[indices])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            # Break ties in favour of the left run to keep the sort stable.
            is_before = (
                suffixes.compare(order[middle], order[indices[active]])
                < run[active] % 2
            )
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
        order[group_start[indices] + (run & ~1) * width + rank + low - other_start] = (
            order[indices]
        )
        width *= 2
    return order


def sort_suffixes(
    content: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    first_bases: Iterable[int] = (),
) -> SuffixArray:
    """Sort the suffixes of ``content`` at ``starts``, truncated to ``lengths``, within each group.

    ``groups`` must be in ascending order. The result is exact and independent of the hash base.
    ``first_bases`` are tried first, followed by random bases.
    """
    successors = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    bases = itertools.chain(
        first_bases, (random.randrange(2, _PRIME) for _ in itertools.count())
    )
    while True:
        suffixes = _HashedSuffixes(content, starts, lengths, next(bases))
        order = _mergesort(suffixes, groups)
        adjacent_pairs = order[successors - 1], order[successors]
        lcp = np.full(len(order), -1)
        lcp[successors] = suffixes.common_extension(*adjacent_pairs)
        if np.bincount(order, minlength=len(order)).all() and suffixes.verify(
            *adjacent_pairs, lcp[successors]
        ):
            return SuffixArray(order, lcp)
