"""Column expressions that parse HTML into text nodes ("pieces") and elements, and join the text in three formats."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType

from laborlake.functions import markup_scan, text
from laborlake.functions.arrays import with_value
from laborlake.functions.markup_scan import scan
from laborlake.schemas import build_schema

# Pickle the scanner by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup_scan)

_STRING_ARRAY_TYPE = ArrayType(StringType())
_ELEMENT_SCHEMA = build_schema(
    **dict.fromkeys(("tag", "class", "href", "type", "code"), StringType()),
    first_piece=IntegerType(),
    end_piece=IntegerType(),
)
_OUTLINE_SCHEMA = build_schema(
    pieces=_STRING_ARRAY_TYPE, elements=ArrayType(_ELEMENT_SCHEMA)
)
# As Python objects, outlines use far more memory than the source HTML, so limit how many are buffered.
_HELD_PAGES, _HELD_CHARACTERS = 256, 1 << 18


def make_page_scanner(
    parse_page: Callable[[str], Any], result_type: DataType
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that applies ``parse_page`` to an Arrow batch in small chunks to limit memory use."""
    arrow_type = to_arrow_type(result_type)

    def parse_in_chunks(pages: pa.Array) -> Iterator[pa.Array]:
        results, char_count = [], 0
        for scalar in pages:
            page = scalar.as_py() or ""
            results.append(parse_page(page))
            char_count += len(page)
            if len(results) == _HELD_PAGES or char_count >= _HELD_CHARACTERS:
                yield pa.array(results, arrow_type)
                results, char_count = [], 0
        yield pa.array(results, arrow_type)

    def scan_html(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(parse_in_chunks(pages)))

    return scan_html


def _apply_page_udf(
    html: Column | str, parse_page: Callable[[str], Any], result_type: DataType
) -> Column:
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and evaluate it twice.
    return F.arrow_udf(
        make_page_scanner(parse_page, result_type), result_type
    ).asNondeterministic()(html)


def outline(html: Column | str, tags: frozenset[str]) -> Column:
    """Parse a page into a struct of its text ``pieces`` and the ``elements`` matching ``tags``."""
    return _apply_page_udf(html, lambda page: scan(page, tags), _OUTLINE_SCHEMA)


def text_pieces(html: Column | str) -> Column:
    """Extract the text between tags and decode character references, skipping scripts and comments."""
    return _apply_page_udf(html, lambda page: scan(page)[0], _STRING_ARRAY_TYPE)


def list_item_hrefs(html: Column | str) -> Column:
    """Extract the first link's ``href`` from each ``li`` element, or null if it has no link."""

    def extract_hrefs(page: str) -> list[str | None]:
        return [
            element.get("inner_href")
            for element in scan(page, ("li", "a"))[1]
            if element["tag"] == "li"
        ]

    return _apply_page_udf(html, extract_hrefs, _STRING_ARRAY_TYPE)


def element_pieces(pieces: Column, element: Column) -> Column:
    """Return the text pieces inside an outline element, or null if the element is null."""
    start = element["first_piece"]
    return F.slice(pieces, start + 1, element["end_piece"] - start)


def raw_text(pieces: Column | str) -> Column:
    """Concatenate the text pieces unchanged, with no separator."""
    return F.array_join(pieces, "")


def tight_text(pieces: Column | str) -> Column:
    """The stripped pieces joined by nothing, so ``Data <b>Engineer</b>`` reads ``DataEngineer``."""
    return F.array_join(F.transform(pieces, text.strip), "")


def line_text(pieces: Column | str) -> Column:
    """Strip the text pieces, drop empty ones and join the rest with newlines."""
    return F.array_join(F.array_remove(F.transform(pieces, text.strip), ""), "\n")


def clean_description(html: Column | str) -> Column:
    """Convert text that may contain HTML to normalized plain text, preserving line breaks. Never returns null."""
    plain_text = line_text(text_pieces(html))
    repaired = with_value(
        plain_text, lambda lines: text.replace_in_order(lines, text.PUNCTUATION_REPAIRS)
    )
    return text.normalize_whitespace(text.normalize_unicode(repaired))
