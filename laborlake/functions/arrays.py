"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first item that satisfies ``predicate``, or null."""
    return F.get(F.filter(items, predicate), 0)


def first_text_where(
    items: Column,
    extract_text: Callable[[Column], Column],
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the first extracted text that satisfies ``predicate``, or null. Extraction stops at the first match."""

    def keep_first_match(acc: Column, item: Column) -> Column:
        return F.coalesce(acc, first_where(F.array(extract_text(item)), predicate))

    return F.aggregate(items, F.lit(None).cast("string"), keep_first_match)


def with_value(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
