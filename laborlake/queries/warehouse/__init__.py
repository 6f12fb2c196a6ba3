"""Warehouse models computed directly from the stored postings, and reports on those models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators import quality, star, upsert
from laborlake.plans import star_schema
from laborlake.sources.dataset import publish_table
from laborlake.sources.landed import read_table
from laborlake.sources.scratch import create_scratch_folder

BUILD_DATE = datetime.date(2025, 10, 20)


def stg_job_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the staging model: trim values, rename columns and drop postings without a description."""
    return star.stage_postings(
        read_table(spark, sf_dir, "raw_job_postings"), BUILD_DATE
    )


def dim_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the company dimension, with one row per company name."""
    return star.dim_company(stg_job_postings(spark, sf_dir))


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the location dimension, with one row per city, governorate and country."""
    return star.dim_location(stg_job_postings(spark, sf_dir))


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the date dimension from the staged posting dates."""
    return star.dim_date(stg_job_postings(spark, sf_dir))


def dim_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the skill dimension, with each listed skill labeled Hard or Soft."""
    return star.dim_skills(stg_job_postings(spark, sf_dir))


def fact_job_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact table, with one posting per title, company and location."""
    return star.fact_job_postings(stg_job_postings(spark, sf_dir))


def fact_job_posting_skill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the bridge table between postings and skills."""
    return star.fact_job_posting_skill(stg_job_postings(spark, sf_dir))


def check_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the 21 data quality checks on the star schema and return their results."""
    return star_schema.check_models(
        star_schema.build_models(stg_job_postings(spark, sf_dir))
    )


def check_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values that fail each star schema check, with a row count per value."""
    return quality.failing_values(
        star_schema.build_models(stg_job_postings(spark, sf_dir)), star_schema.CHECKS
    )


def key_collision_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find collisions in hashed surrogate keys, which cause check failures or join fan-out."""
    return star.find_key_collisions(
        star_schema.materialize_posting_index(stg_job_postings(spark, sf_dir))
    )


def upsert_batch_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return upsert metrics per pending batch: links inserted and replaced, rows deleted and resulting table size."""
    return upsert.build_batch_log(
        read_table(spark, sf_dir, "raw_job_postings"),
        read_table(spark, sf_dir, "posting_batches"),
    )


def posting_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the history that upserts overwrite: each version of a link with its effective dates."""
    history = upsert.build_version_history(read_table(spark, sf_dir, "posting_batches"))
    return publish_table(
        create_scratch_folder(spark, "history"), "posting_version_history", history
    )
