"""Find the periodic runs of a sequence by merging suffix classes in order of decreasing common prefix length.

Adjacent suffix array entries form edges, weighted by their longest common prefix (LCP). Kruskal's algorithm
processes edges by descending weight, so when two classes merge, the edge weight is the LCP of any pair of suffixes
across them. Each class keeps its positions sorted. Two positions that become adjacent, at most that LCP apart,
start a substring whose period is their distance. This period is minimal, or another position would lie between them.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from operator import itemgetter

import numpy as np

_BLOCK = 512
_first = itemgetter(0)


class _SortedPositionSet:
    """A sorted set, stored in blocks so that an insert shifts few elements regardless of the set's size."""

    __slots__ = ("blocks", "size")

    def __init__(self, position: int):
        self.blocks, self.size = [[position]], 1

    def descending(self) -> list[int]:
        return [
            position for block in reversed(self.blocks) for position in reversed(block)
        ]

    def insert(self, position: int) -> tuple[int | None, int | None]:
        """Insert a position and return its predecessor and successor."""
        block_index = max(bisect(self.blocks, position, key=_first) - 1, 0)
        block = self.blocks[block_index]
        index = bisect(block, position)
        predecessor = block[index - 1] if index else None
        if index < len(block):
            successor = block[index]
        else:
            successor = (
                self.blocks[block_index + 1][0]
                if block_index + 1 < len(self.blocks)
                else None
            )
        block.insert(index, position)
        self.size += 1
        if len(block) > 2 * _BLOCK:
            self.blocks[block_index : block_index + 1] = block[:_BLOCK], block[_BLOCK:]
        return predecessor, successor


def _find_adjacent_suffixes(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffixes, in text order, and their suffix array predecessors, where their LCP may reach ``min_lcp``.

    Uses prefix doubling, sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    order = np.argsort(symbols)
    rank = np.empty(len(symbols), np.int64)
    active = np.arange(len(symbols))
    keys = symbols[order]
    width = 1
    candidates = active
    while len(active):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[active]] = np.maximum.accumulate(np.where(is_group_start, active, 0))
        if width <= min_lcp:
            candidates = active[~is_group_start]
        active = active[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[active]
        keys = rank[tied] * len(symbols) + rank[tied + width]
        key_order = np.argsort(keys)
        order[active], keys, width = tied[key_order], keys[key_order], 2 * width
    candidates = candidates[np.argsort(order[candidates])]
    return order[candidates], order[candidates - 1]


def _iter_lcp_edges(
    symbols: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over the LCP and positions of adjacent suffixes sharing at least ``min_lcp`` symbols, longest first.

    The LCP drops by at most one from one text position to the next (Kasai et al., 2001).
    """
    suffixes, neighbours = _find_adjacent_suffixes(symbols, min_lcp)
    text = memoryview(symbols)
    lcps = np.empty(len(suffixes), np.int64)
    match_end = 0
    for i, (suffix, shift) in enumerate(
        zip(memoryview(suffixes), memoryview(neighbours - suffixes))
    ):
        match_end = max(match_end, suffix)
        while text[match_end] == text[match_end + shift]:
            match_end += 1
        lcps[i] = match_end - suffix
    edge_order = np.argsort(-lcps, kind="stable")[: np.count_nonzero(lcps >= min_lcp)]
    return zip(
        *(memoryview(column[edge_order]) for column in (lcps, suffixes, neighbours))
    )


def find_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return sorted ``(start, period, length)`` tuples for maximal runs meeting ``min_length`` and ``min_repeats``.

    The last symbol must be a unique sentinel. Edges whose LCP is too short to produce such a run are skipped.
    """
    min_lcp = min(
        max(min_length, min_repeats * period) - period
        for period in range(1, min_length + 1)
    )
    text, runs = memoryview(symbols), []
    classes: dict[int, _SortedPositionSet] = {}

    def add_run_if_valid(start: int, period: int, lcp: int) -> None:
        is_long_enough = period + lcp >= max(min_length, min_repeats * period)
        if is_long_enough and (
            start == 0 or text[start - 1] != text[start - 1 + period]
        ):
            runs.append((start, period, period + lcp))

    for lcp, suffix, neighbour in _iter_lcp_edges(symbols, min_lcp):
        smaller = classes.get(suffix) or classes.setdefault(
            suffix, _SortedPositionSet(suffix)
        )
        larger = classes.get(neighbour) or classes.setdefault(
            neighbour, _SortedPositionSet(neighbour)
        )
        if smaller.size > larger.size:
            smaller, larger = larger, smaller
        last_inserted = None
        for position in smaller.descending():
            predecessor, successor = larger.insert(position)
            if predecessor is not None and position - predecessor <= lcp:
                add_run_if_valid(predecessor, position - predecessor, lcp)
            # Skip the last inserted position, which was already adjacent to this one before the merge.
            if successor != last_inserted and successor - position <= lcp:
                add_run_if_valid(position, successor - position, lcp)
            classes[position], last_inserted = larger, position
    return sorted(runs)
