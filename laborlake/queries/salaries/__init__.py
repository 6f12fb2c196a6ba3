"""Queries for salary API responses, purchasing power parity (PPP) and title-to-occupation matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators import salaries, titles
from laborlake.sources.landed import read_distinct, read_table


def parse_salary_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse salary API responses into one row per histogram bucket."""
    return salaries.parse_salary_buckets(
        read_distinct(spark, sf_dir, "salary_responses")
    )


def histogram_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count-weighted mean, median, and 10th and 90th percentiles of each salary histogram."""
    return salaries.with_histogram_stats(
        read_distinct(spark, sf_dir, "salary_responses")
    ).drop("fetched_at")


def latest_ppp_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's latest PPP factor for converting US salaries to local salaries."""
    return salaries.get_latest_ppp_factors(read_table(spark, sf_dir, "ppp_responses"))


def salary_to_local_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current salary lookup table by converting each occupation's US figures to local monthly pay."""
    return salaries.build_salary_lookup(
        read_table(spark, sf_dir, "salary_responses"),
        read_table(spark, sf_dir, "ppp_responses"),
    )


def fuzzy_title_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match each job title to its highest-scoring occupation using an exact search."""
    records, taxonomy = (
        read_table(spark, sf_dir, name)
        for name in ("posting_records", "occupation_titles")
    )
    return titles.match_titles(records, taxonomy)


def approx_title_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each job title to an occupation guaranteed to score within five points of the best match."""
    records, taxonomy = (
        read_table(spark, sf_dir, name)
        for name in ("posting_records", "occupation_titles")
    )
    return titles.match_titles_approximately(records, taxonomy)


def audit_stored_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the score of each stored title-to-occupation match with the best match in the current taxonomy."""
    taxonomy = read_table(spark, sf_dir, "occupation_titles")
    return titles.audit_matches(
        read_distinct(spark, sf_dir, "raw_job_postings"), taxonomy
    )


def evaluate_title_scorers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored postings each scorer and threshold would match, and how many agree with the stored match."""
    taxonomy = read_table(spark, sf_dir, "occupation_titles")
    return titles.build_scorer_report(
        read_distinct(spark, sf_dir, "raw_job_postings"), taxonomy
    )


def enrich_salaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each scraped posting with its matched occupation and that occupation's local monthly salary."""
    records = read_table(spark, sf_dir, "posting_records").select(
        "record_id", "job_link", "job_title"
    )
    taxonomy = read_table(spark, sf_dir, "occupation_titles")
    return salaries.with_salaries(
        records.distinct(), taxonomy, salary_to_local_monthly(spark, sf_dir)
    )


def pending_salary_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the salary client's queue: matched occupations whose response is missing, unusable or stale."""
    taxonomy, responses = (
        read_table(spark, sf_dir, name)
        for name in ("occupation_titles", "salary_responses")
    )
    return salaries.find_pending_lookups(
        read_distinct(spark, sf_dir, "posting_records"), taxonomy, responses
    )


def reprice_stored_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare stored salaries with values recomputed from the point-in-time response and the latest PPP factor."""
    responses, ppp = (
        read_distinct(spark, sf_dir, name)
        for name in ("salary_responses", "ppp_responses")
    )
    return salaries.recompute_median_salaries(
        read_distinct(spark, sf_dir, "raw_job_postings"), responses, ppp
    )


def family_salary_benchmarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a salary range per job family from the pooled histograms of its occupations."""
    taxonomy, responses = (
        read_table(spark, sf_dir, name)
        for name in ("occupation_titles", "salary_responses")
    )
    return salaries.compute_family_benchmarks(taxonomy, responses)


def salary_benchmark_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the month-over-month change in each occupation's median salary."""
    return salaries.compute_benchmark_drift(
        read_distinct(spark, sf_dir, "salary_responses")
    )
