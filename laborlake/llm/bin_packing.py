"""Bin packing over a histogram of item lengths, whose size depends on the capacity rather than the item count."""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A packing pattern: the item lengths in one bin and the number of bins that use it."""

    lengths: tuple[int, ...]
    bins: int


def _find_dominant_set(
    item: int, remaining: Counter[int], lengths: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return a set of up to three items that dominates all feasible sets containing ``item``, or None if not found.

    Set A dominates set B if B can be partitioned into groups that are each no longer than a distinct item
    of A. Swapping those groups and items turns any optimal packing into one that contains A.
    """

    def iter_available(candidates: Iterable[int], *taken: int) -> Iterator[int]:
        for length in candidates:
            yield from [length] * min(
                remaining[length] - (item, *taken).count(length), 3
            )

    def find_longest(limit: int, *taken: int) -> int | None:
        return next(
            iter_available(
                reversed(lengths[: bisect.bisect_right(lengths, limit)]), *taken
            ),
            None,
        )

    def can_fit(count: int, longer_than: int = 0) -> bool:
        shortest = list(
            itertools.islice(
                iter_available(lengths[bisect.bisect_right(lengths, longer_than) :]),
                count,
            )
        )
        return len(shortest) == count and sum(shortest) <= free_space

    free_space = capacity - item
    second = find_longest(free_space)
    if second is None:
        return (item,)
    if second == free_space or not can_fit(2):
        return item, second
    if can_fit(3):
        return None
    third = find_longest(free_space - second, second)
    if third is not None:
        return None if can_fit(2, longer_than=third) else (item, second, third)
    short_items = iter_available(
        lengths[: bisect.bisect_right(lengths, free_space // 2)]
    )
    max_pair_length = max(
        shorter + (find_longest(free_space - shorter, shorter) or 0)
        for shorter in short_items
    )
    return (item, second) if max_pair_length <= second else None


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter[int]]:
    """Return bins that belong to an optimal packing (Martello and Toth, 1990), and the remaining item counts.

    Removing items only eliminates alternatives, so a dominant set is reused until its items run out.
    """
    remaining = +Counter(counts)
    fixed = []
    prev_num_fixed = None
    while prev_num_fixed != len(fixed):
        prev_num_fixed = len(fixed)
        lengths = sorted(+remaining)
        for item in lengths[::-1]:
            while remaining[item] and (
                dominant := _find_dominant_set(item, remaining, lengths, capacity)
            ):
                num_bins = min(
                    remaining[length] // dominant.count(length) for length in dominant
                )
                fixed.append(Pattern(tuple(sorted(dominant, reverse=True)), num_bins))
                for length in dominant:
                    remaining[length] -= num_bins
                    if not remaining[length]:
                        lengths.remove(length)
    return fixed, +remaining


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack items using best-fit decreasing, filling identical bins in bulk."""
    groups = [(capacity, Pattern((), sum(counts.values())))]
    for length in sorted(counts, reverse=True):
        num_remaining = counts[length]
        while num_remaining:
            free_space, pattern = groups.pop(
                bisect.bisect_left(groups, length, key=lambda group: group[0])
            )
            # A bin that takes one item remains the best fit for the next, as long as it has space.
            per_bin = min(free_space // length, num_remaining)
            num_filled = min(pattern.bins, num_remaining // per_bin)
            num_remaining -= num_filled * per_bin
            bisect.insort(
                groups,
                (
                    free_space - per_bin * length,
                    Pattern(pattern.lengths + (length,) * per_bin, num_filled),
                ),
            )
            if num_filled < pattern.bins:
                bisect.insort(
                    groups,
                    (free_space, Pattern(pattern.lengths, pattern.bins - num_filled)),
                )
    return [pattern for _, pattern in groups if pattern.lengths]


def pack(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return the patterns fixed by dominance reduction, followed by best-fit patterns for the remaining items."""
    fixed, remaining = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(remaining, capacity)
