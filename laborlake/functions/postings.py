"""Column expressions for stored postings: locations, skill lists, pay and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlake.functions.text import null_if_empty, trim_spaces

PLACE_COLUMNS = ("city", "governorate", "country")
# Natural key of a job opening, stable across reposts and different URLs.
OPENING_KEY = ("job_title", "company_name", *PLACE_COLUMNS)

_LIST_ITEM_PATTERN = r"[^,\p{Zs}](?:[^,]*[^,\p{Zs}])?"


def split_location(location: Column | str) -> dict[str, Column]:
    """Map the last three comma-separated parts to city, governorate and country. Missing or blank parts are null."""
    parts = F.split(location, ",")
    return {
        name: null_if_empty(trim_spaces(F.try_element_at(parts, F.lit(position))))
        for position, name in enumerate(PLACE_COLUMNS, start=-len(PLACE_COLUMNS))
    }


def fill_missing_place() -> dict[str, Column]:
    """Return the three location columns with nulls replaced by empty strings."""
    return {name: F.coalesce(name, F.lit("")) for name in PLACE_COLUMNS}


def normalize_url(url: Column | str) -> Column:
    """Trim a URL, returning null if it is blank."""
    return null_if_empty(trim_spaces(url))


def normalize_flexibility(flexibility: Column | str) -> Column:
    """The trimmed label, or "Not Specified" if it is missing, blank or reads "undefined"."""
    label = trim_spaces(flexibility)
    return F.when(~F.lower(label).isin("", "undefined"), label).otherwise(
        "Not Specified"
    )


def split_names(names: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty names, keeping duplicates. Never returns null."""
    return F.regexp_extract_all(
        F.coalesce(names, F.lit("")), F.lit(_LIST_ITEM_PATTERN), 0
    )


def all_skill_names() -> Column:
    """Return the distinct skill names across ``hard_skills`` and ``soft_skills``."""
    return F.array_distinct(split_names(F.concat_ws(",", "hard_skills", "soft_skills")))


def join_names(names: Column | str) -> Column:
    """Serialize an array of names for storage: sorted by code point and joined with a comma and a space."""
    return F.array_join(F.sort_array(names), ", ")


def valid_pay_or_null(amount: Column) -> Column:
    """Return the amount if it is finite and positive, otherwise null."""
    return F.when((amount > 0) & (amount < float("inf")), amount)


def hashed_key(*parts: Column | str) -> Column:
    """Return the MD5 hash of the parts concatenated with no separator, or null if any part is null."""
    return F.md5(F.concat(*parts))


def company_id() -> Column:
    """Return the company surrogate key for a staged row."""
    return hashed_key("company_name")


def location_id() -> Column:
    """Return the location surrogate key for a staged row. Never returns null."""
    return hashed_key(*fill_missing_place().values())


def posting_id() -> Column:
    """Return the job opening surrogate key for a staged row, or null if the title or company is null."""
    return hashed_key("job_title", "company_name", *fill_missing_place().values())


def fact_keys() -> dict[str, Column]:
    """Return the four fact table keys for a staged row."""
    return {
        "posting_id": posting_id(),
        "date_id": F.col("posting_date"),
        "company_id": company_id(),
        "location_id": location_id(),
    }
