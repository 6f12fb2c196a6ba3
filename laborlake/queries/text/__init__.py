"""Queries that clean and filter the text of scraped records."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions import markup, text
from laborlake.operators import language, search
from laborlake.sources.landed import read_distinct, read_table

SEARCH_LOCATION = "Egypt"
SEARCH_CUTOFF = datetime.datetime(2025, 10, 20)


def repair_mojibake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair mojibake in each description using both the default and the longest-first replacement order."""
    repaired = text.repair_mojibake("job_description")
    return read_distinct(spark, sf_dir, "posting_records").select(
        "record_id",
        repaired.alias("repaired"),
        text.repair_mojibake("job_description", longest_first=True).alias(
            "repaired_longest_first"
        ),
        (~repaired.eqNullSafe(F.col("job_description"))).alias("changed"),
    )


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair encoding and normalize Unicode and whitespace in titles, company names and descriptions."""
    cleaned_columns = (
        text.clean_text(name).alias(name)
        for name in ("job_title", "company", "job_description")
    )
    return read_distinct(spark, sf_dir, "posting_records").select(
        "record_id", *cleaned_columns
    )


def clean_description(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert descriptions that may contain HTML to plain text, preserving paragraphs and lists."""
    plain_text = markup.clean_description("job_description").alias("job_description")
    return read_distinct(spark, sf_dir, "posting_records").select(
        "record_id", plain_text
    )


def filter_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily search: return postings in one location from the last 24 hours that match any search term."""
    terms = language.get_word_list(read_table(spark, sf_dir, "word_lists"), "search")
    return search.search_postings(
        read_table(spark, sf_dir, "posting_records"),
        terms,
        SEARCH_LOCATION,
        SEARCH_CUTOFF,
    )


def filter_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each description's language from its stop words and flag whether it is English."""
    records = read_distinct(spark, sf_dir, "posting_records")
    return language.detect_languages(records, read_table(spark, sf_dir, "word_lists"))
