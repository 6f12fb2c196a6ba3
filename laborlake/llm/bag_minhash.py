"""Batch computation of BagMinHash signatures (Ertl, 2018).

Each unit of an element's weight has its own Poisson process, whose points are assigned to random
signature components. Each component keeps the minimum arrival time, so the probability that two bags
match on a component is exactly their weighted Jaccard similarity.

Instead of simulating each process separately, a range of units is treated as one process with their
combined rate, and is split only while its next point could still lower the signature. The initial ranges
are the octaves 1, 2, 3-4, 5-8 and so on, so the common weight of 1 needs no splits and a large weight
needs a logarithmic number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from laborlake.llm.hashing import GOLDEN_GAMMA, mix64

# When few processes remain, each advances by several points per step, up to this total.
_POINTS_PER_STEP = 1 << 15


class _PoissonProcesses(NamedTuple):
    """Per-process arrays: bag index, RNG state, next arrival time, range size and weight from the range start."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray
    units: np.ndarray
    owned: np.ndarray

    def where(self, condition: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(condition)
        return (
            self
            if len(indices) == len(condition)
            else _PoissonProcesses(*(field[indices] for field in self))
        )


def _joined(*parts: _PoissonProcesses) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))


def _waiting_time(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40))


def _init_octave_processes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _PoissonProcesses:
    octaves, offset = [], 0
    while len(elements):
        units = np.full(len(elements), max(offset, 1))
        state = mix64(elements + np.uint64(offset))
        octaves.append(
            _PoissonProcesses(
                bag_ids,
                state,
                _waiting_time(mix64(state)) / units,
                units,
                weights - offset,
            )
        )
        offset += max(offset, 1)
        has_weight_left = weights > offset
        bag_ids = bag_ids[has_weight_left]
        elements = elements[has_weight_left]
        weights = weights[has_weight_left]
    return _joined(*octaves)


def _split_ranges(ranges: _PoissonProcesses) -> _PoissonProcesses:
    """Split each range in two. One half inherits the next arrival time and the other samples a later one."""
    units = ranges.units // 2
    inheriting_side = mix64(ranges.state) & np.uint64(1)
    halves = []
    for side in (0, 1):
        state = mix64(ranges.state ^ np.uint64(side + 1))
        time = ranges.time + np.where(
            inheriting_side == side, 0, _waiting_time(mix64(state)) / units
        )
        halves.append(
            _PoissonProcesses(
                ranges.bag, state, time, units, ranges.owned - side * units
            )
        )
    children = _joined(*halves)
    return children.where(children.owned > 0)


def _advance_unit_processes(
    processes: _PoissonProcesses, signatures: np.ndarray
) -> _PoissonProcesses:
    """Advance single-unit processes, updating ``signatures`` in place with their next points."""
    size = signatures.shape[1]
    num_points = min(max(_POINTS_PER_STEP // max(len(processes.bag), 1), 1), size)
    states = (
        processes.state
        + GOLDEN_GAMMA * np.arange(num_points + 1, dtype=np.uint64)[:, None]
    )
    random_bits = mix64(states)
    times = np.vstack([processes.time, _waiting_time(random_bits[1:])])
    for i in range(num_points):
        times[i + 1] += times[i]
    components = (random_bits[:-1].view(np.int64) & 0xFFFFFF) * size >> 24
    np.minimum.at(
        signatures.ravel(),
        (processes.bag * size + components).ravel(),
        times[:-1].ravel(),
    )
    return processes._replace(state=states[-1], time=times[-1])


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Return a signature of ``size`` hashes for each bag.

    Each bag must be non-empty and consist of distinct 64-bit hashes and their positive integer weights.
    """
    elements, weights = map(np.concatenate, zip(*bags))
    active = _init_octave_processes(
        np.repeat(np.arange(len(bags)), [len(bag[0]) for bag in bags]),
        elements,
        weights,
    )
    signatures = np.full((len(bags), size), np.inf)
    while len(active.bag):
        active = _joined(
            _advance_unit_processes(active.where(active.units == 1), signatures),
            _split_ranges(active.where(active.units > 1)),
        )
        active = active.where(active.time < signatures.max(axis=1)[active.bag])
    # Round to float32 because the low-order bits of a logarithm can differ across platforms.
    return signatures.astype(np.float32).view(np.uint32).astype(np.uint64)
