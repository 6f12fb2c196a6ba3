"""Title similarity scores from 0 to 100, implemented as column expressions that run in the JVM.

A custom :data:`Scorer` can be built from Spark functions or as a pandas UDF and passed wherever titles are
matched. It receives the posted title and the occupation, both lowercased with their tokens sorted and joined
by single spaces. Higher is better, and null or NaN means that the pair must not be matched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Scorer = Callable[[Column, Column], Column]

# At this word size, the sum of two words and a carry still fits in a signed 64-bit integer.
_WORD_BITS = 62
_ALL_ONES = (1 << _WORD_BITS) - 1
_REGEX_METACHARACTERS = ".$|()[{^?*+\\"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _position_mask(char: Column, reversed_text: Column) -> Column:
    """Build a bitmask of the positions of ``char`` in a chunk of up to ``_WORD_BITS`` characters, passed reversed.

    Splitting on the character finds all occurrences at once, and the segment lengths give the gaps between them.
    """
    pattern = F.when(
        F.contains(F.lit(_REGEX_METACHARACTERS), char), F.concat(F.lit("\\"), char)
    ).otherwise(char)
    gaps = F.slice(F.split(reversed_text, pattern), 2, _WORD_BITS)
    return F.aggregate(
        gaps,
        F.lit(0).cast("long"),
        lambda mask, gap: F.call_function("shiftleft", 2 * mask + 1, F.length(gap)),
    )


def _advance_lcs_word(
    row: Column, match_mask: Column, carry: Column | int = 0
) -> Column:
    """Compute one word of the next LCS table row. The top bit holds the carry into the next word."""
    return _bind_once(
        row.bitwiseAND(match_mask),
        lambda matched: (row + matched + carry).bitwiseOR(row - matched),
    )


def _lcs_in_one_word(text: Column, chars: Column) -> Column:
    def compute_last_row(reversed_text: Column) -> Column:
        def advance_row(row: Column, char: Column) -> Column:
            return _advance_lcs_word(
                row, _position_mask(char, reversed_text)
            ).bitwiseAND(_ALL_ONES)

        return F.aggregate(chars, F.lit(_ALL_ONES), advance_row)

    return _WORD_BITS - F.bit_count(_bind_once(F.reverse(text), compute_last_row))


def _lcs_in_many_words(text: Column, chars: Column) -> Column:
    def init_word(start: Column) -> Column:
        reversed_text = F.reverse(F.substr(text, start, F.lit(_WORD_BITS)))
        return F.struct(reversed_text.alias("backwards"), F.lit(_ALL_ONES).alias("row"))

    def advance_row(words: Column, char: Column) -> Column:
        def advance_word(acc: Column, word: Column) -> Column:
            carry = F.shiftright(
                F.zeroifnull(F.try_element_at(acc, F.lit(-1))["row"]), _WORD_BITS
            )
            row = _advance_lcs_word(
                word["row"].bitwiseAND(_ALL_ONES),
                _position_mask(char, word["backwards"]),
                carry,
            )
            return F.array_append(acc, word.withField("row", row))

        return F.aggregate(words, F.slice(words, 1, 0), advance_word)

    words = F.transform(
        F.sequence(F.lit(1), F.length(text), F.lit(_WORD_BITS)), init_word
    )
    last_row = F.aggregate(
        chars, words.cast("array<struct<backwards: string, row: long>>"), advance_row
    )
    zero_counts = F.transform(
        last_row,
        lambda word: _WORD_BITS - F.bit_count(word["row"].bitwiseAND(_ALL_ONES)),
    )
    return F.aggregate(zero_counts, F.lit(0), lambda total, count: total + count)


def lcs_length(left: Column, right: Column) -> Column:
    """Return the longest common subsequence (LCS) length in code points, or null if either string is null.

    The dynamic programming table is computed one row at a time, packed into 64-bit integers (Hyyrö,
    "Bit-parallel LCS-length computation revisited", 2004). Strings can be any length; the shorter one
    determines the row width.
    """
    left_is_shorter = F.length(left) <= F.length(right)
    shorter = F.when(left_is_shorter, left).otherwise(right)
    longer = F.when(left_is_shorter, right).otherwise(left)
    chars = F.split(longer, "")
    width = F.when(left_is_shorter.isNotNull(), F.length(shorter))
    return (
        F.when(width == 0, 0)
        .when(width <= _WORD_BITS, _lcs_in_one_word(shorter, chars))
        .when(width > _WORD_BITS, _lcs_in_many_words(shorter, chars))
    )


def lcs_score(title: Column, occupation: Column) -> Column:
    """Compute the standard title similarity, ``200 * LCS / (sum of the lengths)``. Two empty strings score 100."""
    total_length = F.length(title) + F.length(occupation)
    return F.when(total_length == 0, 100.0).otherwise(
        200.0 * lcs_length(title, occupation) / total_length
    )


def scorer_name(scorer: str | Scorer) -> str:
    """Return a scorer identifier that is stable across runs and changes when the scorer's expression changes."""
    if isinstance(scorer, str):
        return scorer
    # Spark generates new numeric suffixes for lambda variables on each call, so strip them before hashing.
    expression = re.sub(
        r"\b([xyz])_\d+", r"\1", repr(scorer(F.col("title"), F.col("occupation")))
    )
    return f"expression {hashlib.sha256(expression.encode()).hexdigest()[:16]}"
