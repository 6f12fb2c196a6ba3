"""Cleaning of scraped text: mojibake repair, Unicode normalization and whitespace normalization."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlake.functions.arrays import with_value

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
# Unicode space separators (category Zs), and all characters with the White_Space property.
SPACE_SEPARATORS = "".join(
    map(chr, (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)
WHITE_SPACE = (
    "\n\t\r\v\f\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}" + SPACE_SEPARATORS
)
# Cleaning also treats the four ASCII information separators as whitespace.
_CLEANED_SPACE = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

Replacements = Sequence[tuple[str, str]]

# UTF-8 sequences incorrectly decoded as Windows-1252, paired with their replacements. Applied in order.
PUNCTUATION_REPAIRS: Replacements = (("â€™", "'"), ("â€œ", '"'), ("â€", '"'), ("Â", ""))
LETTER_REPAIRS: Replacements = (
    ("Ã©", "é"),
    ("Ã¨", "è"),
    ("Ã¡", "á"),
    ("Ã ", "à"),
    ("Ã³", "ó"),
    ("Ã²", "ò"),
    ("Ã\N{SOFT HYPHEN}", "í"),
    ("Ã±", "ñ"),
    ("Ã§", "ç"),
    ("Ã¼", "ü"),
    ("Ã¶", "ö"),
    ("Ã¤", "ä"),
)
# These start with the two-character sequence in PUNCTUATION_REPAIRS, so they only match if applied before it.
LONGER_REPAIRS: Replacements = (
    ("â€“", "–"),
    ("â€”", "—"),
    ("â€¢", "•"),
    ("â€¦", "…"),
    ("â€‹", ""),
    ("â€Š", " "),
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_spaces(text: Column | str) -> Column:
    """Trim space separators, including non-breaking and wide spaces. Tabs and newlines are preserved.

    Trimming by a character set scans the whole string, so it is only done when either end is non-ASCII.
    """
    trimmed = F.trim(text)
    has_non_ascii_end = (trimmed >= "\x80") | (
        F.substring(trimmed.cast("binary"), -1, 1) >= F.lit(b"\x80")
    )
    return F.when(
        has_non_ascii_end, F.btrim(trimmed, F.lit(SPACE_SEPARATORS))
    ).otherwise(trimmed)


def has_non_space_chars(text: Column | str) -> Column:
    """Check whether :func:`trim_spaces` would return a non-empty string, using only a left trim."""
    return F.ltrim(text, F.lit(SPACE_SEPARATORS)) != ""


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def replace_in_order(text: Column | str, replacements: Replacements) -> Column:
    """Apply literal replacements in order, replacing all occurrences of each.

    Most values need no replacements, so a single regex search for the first characters acts as a pre-check.
    """
    replaced = text
    for search, replacement in replacements:
        replaced = F.replace(replaced, F.lit(search), F.lit(replacement))
    first_characters = re.escape(
        "".join(sorted({search[0] for search, _ in replacements}))
    )
    return F.coalesce(
        F.when(F.rlike(text, F.lit(f"[{first_characters}]")), replaced), text
    )


def repair_mojibake(text: Column | str, longest_first: bool = False) -> Column:
    """Repair UTF-8 text that was decoded as Windows-1252.

    The default replacement order, used for all stored text, turns a garbled bullet or dash into
    a quote plus a leftover character. Set ``longest_first`` to repair those as well.
    """
    priority_repairs = LONGER_REPAIRS if longest_first else ()
    return replace_in_order(
        text, (*priority_repairs, *PUNCTUATION_REPAIRS, *LETTER_REPAIRS)
    )


def normalize_unicode(text: Column | str) -> Column:
    """Apply NFKC normalization, which also converts non-breaking spaces to regular ones. Nulls are preserved.

    Spark has no built-in function for this but bundles ICU, so normalization can run in the JVM.
    """

    def to_nfkc(value: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), value, F.lit(True)),
        )

    return with_value(text, to_nfkc)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse runs of spaces and tabs to one space and runs of blank lines to one, then trim both ends."""
    single_spaced = F.regexp_replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), "  +", " "
    )
    collapsed = F.regexp_replace(
        single_spaced, r"\n[\p{IsWhite_Space}\x1c-\x1f]*\n", "\n\n"
    )
    return F.btrim(collapsed, F.lit(_CLEANED_SPACE))


def clean_text(text: Column | str) -> Column:
    """Repair mojibake, then normalize Unicode and whitespace. Nulls are preserved."""
    return normalize_whitespace(normalize_unicode(repair_mojibake(text)))
