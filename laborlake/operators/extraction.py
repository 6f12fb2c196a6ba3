"""Extract job postings from fetched pages.

Pages are parsed in the scan stage and deduplicated afterwards, so only the extracted values are
shuffled, never the HTML. The extraction expressions take a second or two to build, so they are
cached per site.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions import markup, page_fields
from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.functions.text import clean_text
from laborlake.schemas import POSTING_COLUMNS

FIRST_ERROR_STATUS = 400


def is_successful_fetch() -> Column:
    """Return whether a fetch received a response that is not an HTTP error. Never null."""
    return F.col("status").isNotNull() & (F.col("status") < FIRST_ERROR_STATUS)


def _parse_page_outlines(pages: DataFrame, tags: frozenset[str]) -> DataFrame:
    parsed = pages.where(is_successful_fetch()).withColumn(
        "outline", markup.outline("html", tags)
    )
    return parsed.select("*", "outline.*").drop("html", "outline")


def _deduplicate_fetches(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select("fetch_id", *columns).dropDuplicates(["fetch_id"])


@cache
def _header_steps(site: Site) -> tuple[dict[str, Column], ...]:
    pieces = F.col("pieces")
    elements = F.col("elements")
    link = F.col("company_link")
    fields = {
        "job_title": page_fields.title_text(pieces, elements, site),
        "company": markup.tight_text(markup.element_pieces(pieces, link)),
        "company_url": page_fields.absolute_url(link["href"], site),
        "location": page_fields.location_text(pieces, elements, site),
    }
    cleaned_fields = {name: clean_text(name) for name in ("job_title", "company")}
    return (
        {"company_link": page_fields.company_link(elements, site)},
        fields,
        cleaned_fields,
    )


def _with_header(outlines: DataFrame, site: Site) -> DataFrame:
    for step in _header_steps(site):
        outlines = outlines.withColumns(step)
    return outlines


@cache
def _description_steps(site: Site) -> tuple[Column, dict[str, Column]]:
    description = page_fields.select_description(
        F.col("pieces"), F.col("elements"), site
    )
    return description, {
        "tier": F.col("chosen.tier"),
        "job_description": clean_text("chosen.text"),
    }


def _with_description(outlines: DataFrame, site: Site) -> DataFrame:
    description, fields = _description_steps(site)
    # Drop the outline here so that it isn't carried through the second HTML parse.
    with_description = outlines.withColumn("chosen", description).drop(
        "pieces", "elements"
    )
    return with_description.withColumns(fields)


def with_plain_description(df: DataFrame) -> DataFrame:
    """Parse the selected ``job_description`` as HTML again to produce the final plain text.

    Each parsing pass in a task uses its own Python worker. If the rows are shuffled anyway, apply this after
    the shuffle: each task then needs only one worker, and dropped rows aren't parsed.
    """
    return df.withColumn("job_description", markup.clean_description("job_description"))


def _with_work_terms(outlines: DataFrame) -> DataFrame:
    text = F.col("lowered_text")
    return outlines.withColumn(
        "lowered_text", F.lower(markup.raw_text("pieces"))
    ).withColumns(
        {
            "employment_type": page_fields.employment_type(text),
            "job_flexibility": page_fields.job_flexibility(text),
        }
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Return the visible text of each successful fetch in the three formats used for extraction."""
    return _deduplicate_fetches(
        _parse_page_outlines(pages, frozenset()), "pieces"
    ).select(
        "fetch_id",
        markup.line_text("pieces").alias("line_text"),
        markup.tight_text("pieces").alias("tight_text"),
        markup.raw_text("pieces").alias("raw_text"),
    )


def header_fields(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract the job title, company, company URL and location of each successful fetch."""
    fields = _with_header(
        _parse_page_outlines(pages, frozenset({"h1", "a", "span", "div"})), site
    )
    return _deduplicate_fetches(
        fields, "job_title", "company", "company_url", "location"
    )


def extract_structured_descriptions(pages: DataFrame) -> DataFrame:
    """Return the raw JSON-LD job description of each successful fetch, and whether one was found."""
    scripts = _parse_page_outlines(pages, frozenset({"script"}))
    descriptions = scripts.withColumn(
        "winner", page_fields.structured_description(F.col("elements"))
    )
    found = F.col("winner").isNotNull().alias("found")
    return _deduplicate_fetches(
        descriptions, found, F.col("winner.text").alias("description")
    )


def extract_descriptions(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract the cleaned description and its source tier for each successful fetch."""
    fields = _with_description(
        _parse_page_outlines(
            pages, frozenset({"script", "div", "section", "main", "article"})
        ),
        site,
    )
    return with_plain_description(
        _deduplicate_fetches(fields, "tier", "job_description")
    )


def extract_work_terms(pages: DataFrame) -> DataFrame:
    """Extract employment type and job flexibility from the full visible text of each successful fetch."""
    return _deduplicate_fetches(
        _with_work_terms(_parse_page_outlines(pages, frozenset())),
        "employment_type",
        "job_flexibility",
    )


def extract_draft_postings(
    pages: DataFrame, site: Site = DEFAULT_SITE, *carried: str
) -> DataFrame:
    """Extract postings like :func:`postings_as_delivered`, without applying :func:`with_plain_description`."""
    fields = _with_description(
        _with_work_terms(
            _with_header(_parse_page_outlines(pages, page_fields.FIELD_TAGS), site)
        ),
        site,
    )
    renamed = fields.withColumnRenamed("url", "job_link")
    return renamed.select(
        "fetch_id", "run_id", "fetched_at", *carried, *POSTING_COLUMNS
    )


def postings_as_delivered(
    pages: DataFrame, site: Site = DEFAULT_SITE, *carried: str
) -> DataFrame:
    """Extract one posting per successful row of ``pages`` without a shuffle. Duplicates are kept."""
    return with_plain_description(extract_draft_postings(pages, site, *carried))


def postings(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract one posting per successful fetch. A missing description is empty; other missing fields are null."""
    return with_plain_description(
        extract_draft_postings(pages, site).dropDuplicates(["fetch_id"])
    )
