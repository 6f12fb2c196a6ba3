"""Strict, typed parsing of JSON that may be malformed or have an unexpected structure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_document(text: Column | str, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless the entire input is one valid JSON value.

    ``from_json`` ignores content after the first value. To detect it, the text is first parsed inside an
    array whose second item must be a sentinel. The sentinel is the text's own hash, so the input can't forge it.
    """
    sentinel = F.sha1(text)
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        F.get(wrapped, 1) == sentinel, F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )


def prefix_json_strings(text: Column | str) -> Column:
    """Prefix every string in a JSON document with ``$``, including keys.

    Parsing a value as a string returns its JSON text, except that strings lose their quotes. The prefix keeps
    them distinguishable from numbers and arrays. Unlike variant parsing, this approach allows duplicate keys.
    """
    return F.regexp_replace(text, _STRING_PATTERN, r'"\$$1"')


def json_array_objects(text: Column) -> Column:
    """Parse a JSON array, returning each object as JSON text and every other item as null."""
    items = parse_document(text, "array<string>")
    # String items lose their quotes, so pad any leading brace in a copy to distinguish them from objects.
    padded_items = parse_document(
        F.replace(text, F.lit('"{'), F.lit('" {')), "array<string>"
    )
    return F.zip_with(
        items, padded_items, lambda item, padded: F.when(padded.startswith("{"), item)
    )


def _has_type(value: Column, type_pattern: str) -> Column:
    return F.schema_of_variant(value).rlike(f"^(?:{type_pattern})")


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(_has_type(value, "STRING"), value.cast("string"))


def is_string_or_null(value: Column) -> Column:
    """Check whether a variant is a JSON string or JSON null."""
    return _has_type(value, "STRING|VOID")
