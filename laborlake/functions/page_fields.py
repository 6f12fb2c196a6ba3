"""Column expressions that extract job posting fields from a parsed page outline."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlake.functions import json_values
from laborlake.functions.arrays import first_text_where, first_where, with_value
from laborlake.functions.markup import element_pieces, line_text, tight_text

# HTML tags needed for field extraction.
FIELD_TAGS = frozenset(
    {"h1", "a", "span", "div", "section", "main", "article", "script"}
)

# Keywords that identify a header line as a location.
PLACE_WORDS = (
    "remote",
    "egypt",
    "cairo",
    "dubai",
    "saudi",
    "uk",
    "usa",
    "canada",
    "germany",
    "france",
    "australia",
)
# Regex matching employment types in lowercase text.
EMPLOYMENT_TYPES = "full.?time|part.?time|contract|internship|temporary|freelance"
# Work arrangement labels and their keywords, in priority order.
FLEXIBILITY_LABELS = {
    "Remote": ("remote",),
    "Hybrid": ("hybrid",),
    "On-site": ("on-site", "onsite"),
}


@dataclasses.dataclass(frozen=True)
class Site:
    """Extraction settings for a job site. CSS classes and paths are matched as case-sensitive substrings."""

    base_url: str = "https://jobs.example"
    title_class: str = "topcard__title"
    company_path: str = "/company/"
    location_class: str = "topcard__flavor"
    description_classes: Sequence[str] = (
        "show-more-less-html__markup",
        "description__text",
    )
    fallback_classes: Sequence[str] = ("description", "details")
    # A fallback container is only used as the description if its text is longer than this.
    fallback_min_length: int = 100
    place_words: Sequence[str] = PLACE_WORDS

    def __hash__(self) -> int:
        # The sequence fields may be lists, which are unhashable.
        return hash(repr(self))


DEFAULT_SITE = Site()


def _alternation_pattern(literals: Sequence[str]) -> str:
    return "|".join(map(re.escape, literals))


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])"


def _filter_elements(
    elements: Column, tags: Sequence[str], classes: Sequence[str] = ()
) -> Column:
    """Keep elements that match one of ``tags`` and, if provided, one of ``classes``."""

    def is_match(element: Column) -> Column:
        has_tag = element["tag"].isin(*tags)
        return (
            has_tag & element["class"].rlike(_alternation_pattern(classes))
            if classes
            else has_tag
        )

    return F.filter(elements, is_match)


def absolute_url(href: Column, site: Site = DEFAULT_SITE) -> Column:
    """Make a site-relative URL absolute. Leaves ``http`` URLs unchanged and returns null for anything else."""
    return F.when(href.startswith("/"), F.concat(F.lit(site.base_url), href)).when(
        href.startswith("http"), href
    )


def contains_place_word(text: Column, site: Site = DEFAULT_SITE) -> Column:
    """Check whether the text contains one of the site's location keywords as a whole word. Never returns null."""
    return F.coalesce(
        F.lower(text).rlike(
            _whole_word_pattern(_alternation_pattern(site.place_words))
        ),
        F.lit(False),
    )


def title_text(pieces: Column, elements: Column, site: Site = DEFAULT_SITE) -> Column:
    """Return the text of the first ``h1`` with the title class, falling back to the first ``h1``."""
    headings = F.concat(
        _filter_elements(elements, ["h1"], [site.title_class]),
        _filter_elements(elements, ["h1"]),
    )
    return first_text_where(
        headings, lambda heading: tight_text(element_pieces(pieces, heading))
    )


def company_link(elements: Column, site: Site = DEFAULT_SITE) -> Column:
    """Return the first link element that points to a company page."""
    return first_where(
        _filter_elements(elements, ["a"]),
        lambda link: link["href"].contains(site.company_path),
    )


def location_text(
    pieces: Column, elements: Column, site: Site = DEFAULT_SITE
) -> Column:
    """Return the first header line with a location keyword. This can match a company name like "Acme Egypt"."""
    return first_text_where(
        _filter_elements(elements, ["span", "div"], [site.location_class]),
        lambda element: tight_text(element_pieces(pieces, element)),
        lambda line: contains_place_word(line, site),
    )


def _script_description(code: Column) -> Column:
    """Extract the first job posting description in a JSON-LD script as a variant, or null if there is none."""
    objects = F.when(
        code.rlike(r"^\s*\["), json_values.json_array_objects(code)
    ).otherwise(F.array(code))
    items = F.transform(
        objects,
        lambda item: json_values.parse_document(
            item, "struct<`@type`: variant, description: variant>"
        ),
    )

    def should_stop(item: Column) -> Column:
        is_posting = json_values.string_value(item["@type"]) == "JobPosting"
        return item.isNull() | (is_posting & item["description"].isNotNull())

    return first_where(items, should_stop)["description"]


def structured_description(elements: Column) -> Column:
    """Return the first JSON-LD job posting description as a struct with a ``text`` field, or null.

    ``text`` is null if the description is JSON null. A script is skipped if it is malformed, if a
    non-object item precedes the posting, or if the description is neither a string nor null.
    """
    scripts = F.filter(
        _filter_elements(elements, ["script"]),
        lambda script: script["type"] == "application/ld+json",
    )
    descriptions = F.transform(scripts["code"], _script_description)
    valid_descriptions = F.filter(descriptions, json_values.is_string_or_null)
    return F.get(
        F.transform(
            valid_descriptions,
            lambda value: F.struct(value.cast("string").alias("text")),
        ),
        0,
    )


def select_description(
    pieces: Column, elements: Column, site: Site = DEFAULT_SITE
) -> Column:
    """Return a struct with the ``tier`` and raw ``text`` of the highest-priority description source.

    The tiers, in order, are structured data, the description container, a long fallback container and the
    page's main content. The first source present is used even if it is empty. Returns null if there is none.
    """

    def get_text(container: Column) -> Column:
        return line_text(element_pieces(pieces, container))

    def is_long(text: Column) -> Column:
        return F.length(text) > site.fallback_min_length

    def build_tier(
        tier: int,
        source: Column,
        extract: Callable[[Column], Column] = lambda value: value,
    ) -> Column:
        def to_struct(value: Column) -> Column:
            return F.when(
                value.isNotNull(),
                F.struct(F.lit(tier).alias("tier"), extract(value).alias("text")),
            )

        return with_value(source, to_struct)

    return F.coalesce(
        build_tier(
            1, structured_description(elements), lambda description: description["text"]
        ),
        build_tier(
            2,
            first_text_where(
                _filter_elements(elements, ["div"], site.description_classes), get_text
            ),
        ),
        build_tier(
            3,
            first_text_where(
                _filter_elements(elements, ["div", "section"], site.fallback_classes),
                get_text,
                is_long,
            ),
        ),
        build_tier(
            4,
            first_text_where(
                F.concat(
                    _filter_elements(elements, ["main"]),
                    _filter_elements(elements, ["article"]),
                ),
                get_text,
            ),
        ),
    )


def employment_type(lowercase_text: Column) -> Column:
    """Extract the first employment type from lowercase text, keeping its spelling and capitalizing each word."""
    matched = F.regexp_extract(
        lowercase_text, "(?d)" + _whole_word_pattern(EMPLOYMENT_TYPES), 0
    )
    words = F.regexp_extract_all(matched, F.lit(r"\p{L}+\P{L}*"), 0)
    capitalized = F.transform(
        words, lambda word: F.overlay(word, F.upper(F.substring(word, 1, 1)), 1)
    )
    return first_where(
        F.array(F.array_join(capitalized, "")), lambda label: label != ""
    )


def job_flexibility(lowercase_text: Column) -> Column:
    """Classify lowercase text as Remote, Hybrid or On-site, in that priority. Returns null if no keyword matches."""
    return F.coalesce(
        *(
            F.when(lowercase_text.contains(word), label)
            for label, words in FLEXIBILITY_LABELS.items()
            for word in words
        )
    )
