"""Split text into short windows and measure their compressed size under a Zstandard dictionary."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import zstandard

# Maximum window size. A window is a single word, or a chunk of a word that exceeds this size.
WINDOW_BYTES = 32
_MIN_MATCH = 6
_WINDOW_CACHE_SIZE = 1 << 18
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_WINDOW_PATTERN = re.compile(b"[^ ]{1,%d}" % WINDOW_BYTES)
# Zstandard stores short inputs uncompressed unless they shrink significantly, which would hide a gain of a few bytes.
_PADDING = bytes(32)
# A sequence that occurs in no window. It is added to every dictionary to measure the baseline cost of a full match.
_BASELINE_BYTES = bytes(range(1, WINDOW_BYTES + 3))


def normalize_bytes(text: str) -> bytes:
    """Lowercase and encode text, replacing ASCII punctuation and control characters with spaces."""
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE)


def split_windows(text: str) -> list[bytes]:
    """Apply :func:`normalize_bytes` and split the result into words, chunking any longer than ``WINDOW_BYTES``."""
    normalized = normalize_bytes(text)
    words = normalized.split()
    return (
        words
        if max(map(len, words), default=0) <= WINDOW_BYTES
        else _WINDOW_PATTERN.findall(normalized)
    )


def framed(window: bytes) -> bytes:
    """Surround a window with spaces and pad it to the minimum match length for compression."""
    return b" %-*s " % (_MIN_MATCH - 2, window)


def train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a dictionary that contains each of the given windows in full."""
    if not windows:
        return b""
    # The trainer skips the last bytes of each sample and requires at least five samples.
    samples = [framed(window) + b"##" for window in windows] + [b"#" * 8] * 5
    dict_size = 1024 + 2 * sum(map(len, samples))
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=_MIN_MATCH, f=22, split_point=1.0
    ).as_bytes()
    # Trained segments can end mid-window, so append any window that is not fully matched.
    return dictionary + b"".join(
        map(framed, filter(make_cost_function(dictionary), windows))
    )


def make_cost_function(
    dictionary: bytes, reference_size: int = 0
) -> Callable[[bytes], int]:
    """Build a function that returns a window's compressed size in excess of a full dictionary match.

    Only the dictionary's raw content is used, since per-dictionary entropy tables would make costs differ on every
    window. Trailing padding makes a match cost the same at any offset, including in a dictionary of
    ``reference_size`` bytes.
    """
    offset_bits = max(len(dictionary) + 256, reference_size + 256, 1024).bit_length()
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=offset_bits + 2,
        chain_log=offset_bits + 2,
        hash_log=offset_bits,
        search_log=7,
        min_match=_MIN_MATCH,
    )
    # Prepend a byte because Zstandard finds no match at the very start of the dictionary.
    content = b"#" + dictionary + _BASELINE_BYTES + b"#" * (1 << offset_bits)
    zstd_dict = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    baseline_sizes = [
        len(compress(_BASELINE_BYTES[:length] + _PADDING))
        for length in range(len(_BASELINE_BYTES) + 1)
    ]

    def compute_cost(window: bytes) -> int:
        framed_window = framed(window)
        return max(
            len(compress(framed_window + _PADDING))
            - baseline_sizes[len(framed_window)],
            0,
        )

    return compute_cost


class _GainCache(dict):
    """A bounded cache of gains by window, which avoids recompression since most windows recur."""

    def __init__(self, dictionary: bytes, reference: bytes):
        super().__init__()
        self._own_cost = make_cost_function(dictionary, len(reference))
        self._rival_cost = make_cost_function(reference, len(dictionary))
        self._unmatched = [
            self._own_cost(_BASELINE_BYTES[:length][::-1])
            for length in range(WINDOW_BYTES + 1)
        ]

    def __missing__(self, window: bytes) -> float:
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        cost = self._own_cost(window)
        reference_cost = (
            self._rival_cost(window) if cost < self._unmatched[len(window)] else cost
        )
        gain = self[window] = (
            1 - cost / reference_cost if reference_cost > cost else 0.0
        )
        return gain


def make_gain_function(dictionary: bytes, reference: bytes) -> Callable[[bytes], float]:
    """Build a function returning the fraction (0 to 1) of a window's cost that ``dictionary`` saves over ``reference``."""
    return _GainCache(dictionary, reference).__getitem__
