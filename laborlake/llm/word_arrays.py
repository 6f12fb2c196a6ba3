"""Vectorized splitting of texts into flat arrays of dictionary-encoded words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to each text's size, so that slices of short texts also have a bounded row count.
_ROW_BYTES = 256


class EncodedWords(NamedTuple):
    """The ``vocabulary`` index (``ids``) and source text index (``owners``) of each word, in reading order."""

    ids: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of whole texts. Only the last text in a slice can push it over ``max_bytes``."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    boundaries = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1, append=-1)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Distinct words never share an id."""
    token_lists = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    tokens = token_lists.flatten().view(pa.large_binary())
    encoded = tokens.dictionary_encode()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), token_lists.value_lengths().to_numpy()
    )
    return EncodedWords(
        encoded.indices.to_numpy()[is_word], text_indices[is_word], encoded.dictionary
    )
