"""Hash functions for NumPy arrays. All arithmetic wraps around at 64 bits."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 that decorrelates similar inputs."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base**1`` through ``base**count``."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(content: np.ndarray, base_powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash (sum of ``content[i] * base_powers[i]``) of every prefix, starting at length 0."""
    hashes = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(content * base_powers[: len(content)], out=hashes[1:])
    return hashes
