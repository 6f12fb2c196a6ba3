"""Third daily job: build the star schema from the raw table, run data quality checks and publish it."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laborlake.functions.postings import OPENING_KEY
from laborlake.operators import quality, star
from laborlake.operators.joins import is_broadcastable
from laborlake.operators.quality import accepted_values, not_null, relationships, unique
from laborlake.plans.raw_table import POSTINGS_TABLE
from laborlake.schemas import RAW_JOB_POSTINGS, SKILL_COLUMNS
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import checkpoint_eagerly, scratch_scope

STAGING = "stg_job_postings"
FACT = "fact_job_postings"
BRIDGE = "fact_job_posting_skill"
CHECK_REPORT = "check_report"
CHECK_FAILURES = "check_failures"
WRITE_METRICS = "write_metrics"
FACT_CHANGES = "fact_changes"
INDEX = "posting_index"

STAR_MODELS = {
    "dim_company": star.dim_company,
    "dim_location": star.dim_location,
    "dim_date": star.dim_date,
    "dim_skills": star.dim_skills,
    FACT: star.fact_job_postings,
    BRIDGE: star.fact_job_posting_skill,
}
MODELS = (STAGING, *STAR_MODELS)

CHECKS = (
    unique("dim_company", "company_id"),
    not_null("dim_company", "company_id"),
    unique("dim_location", "location_id"),
    not_null("dim_location", "location_id"),
    unique("dim_date", "date_id"),
    not_null("dim_date", "date_id"),
    not_null("dim_skills", "skill_id"),
    not_null("dim_skills", "skill_name"),
    accepted_values("dim_skills", "skill_type", ["Soft", "Hard"]),
    unique(FACT, "posting_id"),
    not_null(FACT, "posting_id"),
    not_null(FACT, "company_id"),
    relationships(FACT, "company_id", "dim_company"),
    not_null(FACT, "location_id"),
    relationships(FACT, "location_id", "dim_location"),
    not_null(FACT, "date_id"),
    relationships(FACT, "date_id", "dim_date"),
    not_null(BRIDGE, "posting_id"),
    relationships(BRIDGE, "posting_id", FACT),
    not_null(BRIDGE, "skill_id"),
    relationships(BRIDGE, "skill_id", "dim_skills"),
)


def build_posting_index(staged_df: DataFrame) -> DataFrame:
    """Select each staged row's ID, URL and opening key, plus the narrow columns used by the dimensions and bridge."""
    return staged_df.select(
        "row_id", "job_url", *OPENING_KEY, "company_url", "posting_date", *SKILL_COLUMNS
    )


def materialize_posting_index(staged_df: DataFrame) -> DataFrame:
    """Checkpoint the result of :func:`build_posting_index`.

    Staging has to scan every description to filter out blank ones. The checkpoint lets five models share
    a single scan.
    """
    return checkpoint_eagerly(build_posting_index(staged_df))


def build_models(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Build all seven models from the staged postings."""
    index_df = materialize_posting_index(staged_df)
    return {STAGING: staged_df} | {
        name: build_model(staged_df if name == FACT else index_df)
        for name, build_model in STAR_MODELS.items()
    }


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the declared quality checks and return the report, including checks that passed."""
    return quality.run_checks(models, CHECKS)


def publish_checks(published: Dataset, failures_df: DataFrame) -> None:
    """Write the values that failed the declared checks, and their summary report, to a star dataset."""
    published.replace(CHECK_FAILURES, failures_df)
    published.replace(
        CHECK_REPORT, quality.build_check_report(published.read(CHECK_FAILURES), CHECKS)
    )


def read_staged_source(
    spark: SparkSession, source: str, source_version: int, build_date: str
) -> DataFrame:
    """Read and stage one version of a raw table. Version 0 denotes a plain Parquet file or folder."""
    if source_version:
        raw_df = Dataset(spark, source, source_version).read(POSTINGS_TABLE)
    else:
        raw_df = spark.read.schema(RAW_JOB_POSTINGS).parquet(source)
    return star.stage_postings(raw_df, datetime.date.fromisoformat(build_date))


def get_published_models(
    published: Dataset, staged_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return a star dataset's seven models. Views are evaluated against the raw version the tables were built from."""
    if "built_from" not in published.notes:
        raise LookupError(f"no star schema has been published at {published.location}")
    if all(name in published for name in MODELS):
        return {name: published.read(name) for name in MODELS}
    if staged_df is None:
        staged_df = read_staged_source(published.spark, **published.notes["built_from"])
    model_builders = {STAGING: lambda df: df} | STAR_MODELS
    return {
        name: published.read(name) if name in published else build_model(staged_df)
        for name, build_model in model_builders.items()
    }


def define_staging_views(published: Dataset) -> None:
    """Create or replace any registered staging views in the catalog, using the latest build date."""
    build_date = datetime.date.fromisoformat(
        published.notes["built_from"]["build_date"]
    )
    for view_name, raw_table_name in published.notes.get("staging_views", {}).items():
        if published.spark.catalog.tableExists(raw_table_name):
            published.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS {star.build_staging_query(raw_table_name, build_date)}"
            )


def _enforce_failure_thresholds(
    observer: quality.WriteCheckObserver, max_failing_share: float
) -> None:
    violations = [
        f"{failed_count} of {row_count} rows fail {check.name} on {check.table}.{check.column}"
        for check, (failed_count, row_count) in observer.counts().items()
        if failed_count > max_failing_share * row_count
    ]
    if violations:
        raise ValueError(f"the build is not published: {'; '.join(violations)}")


def run_build(
    spark: SparkSession,
    source: str,
    target: str,
    build_date: datetime.date,
    views: Collection[str] = (STAGING,),
    max_failing_share: float = 1.0,
) -> None:
    """Build the seven models from ``source`` and publish them to ``target`` with their check report.

    Models named in ``views`` are published as views; the rest are materialized as tables. They replace the previous
    build atomically. Row-level check metrics are collected during the writes. If more than ``max_failing_share`` of
    a table's rows fail one of these checks, the previous build is kept. By default, failures never block publishing.
    """
    if unknown_models := set(views) - set(MODELS):
        raise ValueError(f"no such models: {sorted(unknown_models)}")
    raw_dataset = Dataset(spark, source)
    build_metadata = {
        "source": raw_dataset.location,
        "source_version": raw_dataset.version,
        "build_date": str(build_date),
    }
    published = Dataset(spark, target)
    published.notes["built_from"] = build_metadata
    for name in (*views, FACT_CHANGES):
        published.withdraw(name)

    staged_df = read_staged_source(spark, **build_metadata)
    observer = quality.WriteCheckObserver(spark, CHECKS)

    def publish(models: Mapping[str, DataFrame]) -> None:
        tables = {
            name: observer.watched(name, df)
            for name, df in models.items()
            if name not in views
        }
        run_concurrently(
            spark, [partial(published.replace, name, df) for name, df in tables.items()]
        )

    def publish_from_index() -> None:
        published.replace(INDEX, build_posting_index(staged_df))
        publish(
            {
                name: build_model(published.read(INDEX))
                for name, build_model in STAR_MODELS.items()
                if name != FACT
            }
        )

    def publish_large_build(index_df: DataFrame) -> None:
        """Publish the models without shuffling postings that have no duplicates."""
        dimensions = {
            name: build_model(index_df)
            for name, build_model in STAR_MODELS.items()
            if name not in (FACT, BRIDGE)
        }
        duplicate_postings, _ = run_concurrently(
            spark,
            [partial(star.repeated_postings, index_df), partial(publish, dimensions)],
        )
        skills_df = published.read("dim_skills") if "dim_skills" in published else None
        fact_df = STAR_MODELS[FACT](staged_df, duplicate_postings)
        bridge_df = STAR_MODELS[BRIDGE](index_df, duplicate_postings, skills_df)
        publish({STAGING: staged_df, FACT: fact_df, BRIDGE: bridge_df})

    if is_broadcastable(staged_df):
        run_concurrently(
            spark,
            [
                publish_from_index,
                lambda: publish(
                    {STAGING: staged_df, FACT: STAR_MODELS[FACT](staged_df)}
                ),
            ],
        )
    else:
        published.replace(INDEX, build_posting_index(staged_df))
        with scratch_scope(spark):
            publish_large_build(published.read(INDEX))
    _enforce_failure_thresholds(observer, max_failing_share)
    report_tasks = [
        lambda: publish_checks(
            published,
            observer.failing_values(get_published_models(published, staged_df)),
        ),
        lambda: published.replace(WRITE_METRICS, observer.metrics()),
    ]
    run_concurrently(spark, report_tasks)
    published.commit()
    define_staging_views(published)


def load_models(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Return the published models by name and register each as a temporary view for ``spark.sql``."""
    models = get_published_models(Dataset(spark, target))
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def read_check_report(spark: SparkSession, target: str) -> DataFrame:
    """Read the quality check report for the published models."""
    return Dataset(spark, target).read(CHECK_REPORT)


def read_write_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Read the last full build's write metrics: the failed and total row counts for each row-level check."""
    return Dataset(spark, target).read(WRITE_METRICS)
