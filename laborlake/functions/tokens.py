"""Sentence splitting and word tokenisation for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_TOKEN_RUN = r"[\p{L}\p{N}+#]++"
_TOKEN = rf"{_TOKEN_RUN}(?:\.{_TOKEN_RUN})*+"
_SENTENCE = r"(?U)(?=\S)(?:[^\n.!?]++|[.!?](?!\s))*+[.!?]?"


def tokens(text: Column | str) -> Column:
    """Extract lower-case tokens of letters, numbers, ``+``, ``#`` and inner dots, so c++, c# and node.js stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)


def sentences(text: Column | str) -> Column:
    """Split text into sentences at newlines and at whitespace after ``.``, ``!`` or ``?``.

    No sentence is blank or has leading whitespace, but one at the end of a line may have trailing whitespace.
    """
    return F.regexp_extract_all(text, F.lit(_SENTENCE), 0)


def split_on_whitespace(text: Column | str) -> Column:
    """Lower-case the text and split it on any whitespace, keeping punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[^{_SPACE}]++"), 0)


def sorted_words(text: Column | str) -> Column:
    """Return the lower-cased words of a text, sorted by code point and joined by single spaces."""
    return F.array_join(F.sort_array(split_on_whitespace(text)), " ")
