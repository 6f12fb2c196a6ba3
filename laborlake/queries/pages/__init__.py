"""Queries over fetched listing pages and posting detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators import crawl, extraction, reconcile
from laborlake.sources.landed import read_table


def html_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each detail page in line-separated, concatenated and raw form."""
    return extraction.extract_page_texts(read_table(spark, sf_dir, "detail_pages"))


def extract_listing_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the absolute posting URL of every item on each listing page."""
    return crawl.listing_links(read_table(spark, sf_dir, "listing_pages"))


def dedup_first_seen_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate links per crawl run, keeping the first occurrence along with its fetched page."""
    return crawl.first_seen_links(
        read_table(spark, sf_dir, "listing_pages"),
        read_table(spark, sf_dir, "detail_pages"),
    )


def limit_first_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Limit each crawl run to its daily quota of fetched postings, in discovery order."""
    return crawl.apply_run_quota(dedup_first_seen_links(spark, sf_dir))


def pending_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl queue: listed links that a run has not fetched yet and that are eligible for retry."""
    return crawl.find_pending_fetches(
        dedup_first_seen_links(spark, sf_dir), read_table(spark, sf_dir, "detail_pages")
    )


def extract_header_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title, company, company URL and location from each detail page."""
    return extraction.header_fields(read_table(spark, sf_dir, "detail_pages"))


def extract_jsonld_description(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the job description from each detail page's JSON-LD."""
    return extraction.extract_structured_descriptions(
        read_table(spark, sf_dir, "detail_pages")
    )


def extract_description(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and clean each detail page's description, using the highest-priority source available."""
    return extraction.extract_descriptions(read_table(spark, sf_dir, "detail_pages"))


def classify_work_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each detail page by employment type and flexibility (remote, hybrid or on-site)."""
    return extraction.extract_work_terms(read_table(spark, sf_dir, "detail_pages"))


def extract_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all archived detail pages into postings, whether or not they appear on a listing page."""
    return extraction.postings(read_table(spark, sf_dir, "detail_pages"))


def crawl_yield_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many listed links became usable postings per crawl run, and where the rest were dropped."""
    return crawl.build_yield_report(
        read_table(spark, sf_dir, "listing_pages"),
        read_table(spark, sf_dir, "detail_pages"),
    )


def reconcile_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the daily run publishes each listed link or, if not, which stage drops it and why."""
    tables = ("listing_pages", "detail_pages", "raw_job_postings", "word_lists")
    return reconcile.classify_link_outcomes(
        *(read_table(spark, sf_dir, name) for name in tables)
    )
