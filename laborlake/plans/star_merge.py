"""Incrementally merge new raw table loads into a published star schema.

A load can change which row survives deduplication, so the rows for the loaded links are recomputed together
with their duplicates. The narrow index published with the models identifies these rows, and a single scan of
the raw table reads them. Either the changed keys or an approximate membership filter of them is broadcast, so
few unaffected rows are shuffled. Only model files that contain a changed key are rewritten.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions import postings
from laborlake.operators import quality, star
from laborlake.operators.sieve import KeySet
from laborlake.operators.upsert import keep_last_load
from laborlake.plans import star_schema
from laborlake.plans.raw_table import LINK_KEY, POSTINGS_TABLE
from laborlake.plans.star_schema import (
    BRIDGE,
    CHECK_FAILURES,
    CHECKS,
    FACT,
    FACT_CHANGES,
    INDEX,
    STAGING,
    STAR_MODELS,
)
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import scratch_scope, written

_DIMENSION_KEYS = {
    "dim_company": ("company_name",),
    "dim_location": postings.PLACE_COLUMNS,
    "dim_date": ("date_id",),
    "dim_skills": ("skill_name", "skill_type"),
}
# Fact rows that share this key are rebuilt together, so null hashes and hash collisions are harmless.
_FACT_KEY = ("job_title", "company_id", "location_id")


def _with_fact_keys(staged: DataFrame) -> DataFrame:
    return staged.withColumns(postings.fact_keys())


def _build_key_set(rows: DataFrame, *key_columns: str) -> KeySet:
    return KeySet(written(rows.select(*key_columns).distinct()))


def _replace(published: Dataset, name: str, keys: KeySet, rows: DataFrame) -> None:
    """Replace the model's rows that match ``keys`` with ``rows``. Does nothing if the model is a view."""
    if name in published:
        published.upsert(
            name,
            rows,
            keys.table.columns,
            removed_keys=keys.table,
            null_keys_match=True,
        )


def _merge_dimension(
    published: Dataset, name: str, touched: DataFrame, index: DataFrame
) -> None:
    build_dimension = STAR_MODELS[name]
    keys = _build_key_set(build_dimension(touched), *_DIMENSION_KEYS[name])
    _replace(published, name, keys, keys.matching(build_dimension(index)))


def _merge_bridge(published: Dataset, touched: DataFrame, index: DataFrame) -> None:
    keys = _build_key_set(_with_fact_keys(touched), "posting_id")
    _replace(
        published,
        BRIDGE,
        keys,
        star.fact_job_posting_skill(keys.matching(_with_fact_keys(index))),
    )


def _rerun_checks(published: Dataset, touched: DataFrame) -> None:
    """Recheck only the values in the ``touched`` rows, since checks evaluate each value independently."""
    changed_models = {
        name: build_model(touched)
        for name, build_model in (STAR_MODELS | {FACT: _with_fact_keys}).items()
    }
    affected_values = _build_key_set(
        quality.extract_checked_values(changed_models, CHECKS), "value"
    )
    failures_df = quality.failing_values(
        star_schema.get_published_models(published), CHECKS, among=affected_values.table
    )
    star_schema.publish_checks(
        published,
        affected_values.others(published.read(CHECK_FAILURES)).union(failures_df),
    )


def _merge(
    published: Dataset,
    previous_raw_df: DataFrame,
    upserted_df: DataFrame,
    latest_version: int,
    build_date: datetime.date,
) -> None:
    def stage(raw_df: DataFrame) -> DataFrame:
        return star.stage_postings(raw_df, build_date, *LINK_KEY, "version")

    index_df = published.read(INDEX)
    incoming_df = stage(upserted_df)
    url_keys = _build_key_set(
        upserted_df.withColumn("job_url", postings.normalize_url("job_link")), "job_url"
    )
    # The previous and newly loaded rows for these URLs together cover every possible change.
    touched = written(
        url_keys.matching(index_df).union(star_schema.build_posting_index(incoming_df))
    )
    fact_keys = _build_key_set(_with_fact_keys(touched), *_FACT_KEY)
    candidates_df = (
        _build_key_set(fact_keys.likely(_with_fact_keys(index_df)), "row_id")
        .likely(previous_raw_df)
        .withColumn("version", F.lit(0))
    )
    before_df = written(
        fact_keys.matching(_with_fact_keys(stage(candidates_df))).select(
            *incoming_df.columns
        )
    )

    # Rows from the latest load cannot have been superseded.
    is_latest = F.col("version") == latest_version
    retained_df = written(
        keep_last_load(
            before_df.union(incoming_df.where(~is_latest)),
            upserted_df,
            LINK_KEY,
            "version",
        )
    )
    after_df = retained_df.unionByName(incoming_df.where(is_latest)).drop(
        *LINK_KEY, "version"
    )
    old_facts_df = star.deduplicate_postings(before_df)
    new_facts_df = star.deduplicate_postings(after_df)
    staging_updates_df = url_keys.matching(after_df)

    def merge_from_index() -> None:
        _replace(
            published,
            INDEX,
            url_keys,
            star_schema.build_posting_index(staging_updates_df),
        )
        source_dfs = touched, published.read(INDEX)
        dimension_tasks = (
            partial(_merge_dimension, published, name, *source_dfs)
            for name in _DIMENSION_KEYS
        )
        run_concurrently(
            published.spark,
            [*dimension_tasks, partial(_merge_bridge, published, *source_dfs)],
        )

    merge_tasks = [
        merge_from_index,
        partial(
            _replace,
            published,
            FACT,
            fact_keys,
            new_facts_df.select(*star.FACT_COLUMNS),
        ),
        partial(_replace, published, STAGING, url_keys, staging_updates_df),
        partial(
            published.replace,
            FACT_CHANGES,
            star.find_fact_changes(old_facts_df, new_facts_df),
        ),
    ]
    run_concurrently(published.spark, merge_tasks)
    _rerun_checks(published, touched)


def run_merge(spark: SparkSession, target: str) -> bool:
    """Merge new raw table loads into the star schema at ``target`` and return whether there were any.

    The result matches a full rebuild with the same build date. The models are committed together with a new
    check report and the changed fact rows. Falls back to a full rebuild if the raw table was overwritten,
    for example by a backfill, or if the models' source version has expired.
    """
    published = Dataset(spark, target)
    build_metadata = published.notes.get("built_from", {})
    if not build_metadata.get("source_version"):
        raise ValueError(
            f"{target} holds no star schema that was built from a versioned raw table"
        )
    raw_dataset = Dataset(spark, build_metadata["source"])
    previous_version = build_metadata["source_version"]
    if raw_dataset.version == previous_version:
        return False

    build_date = datetime.date.fromisoformat(build_metadata["build_date"])
    upserted_df = raw_dataset.upserted_since(POSTINGS_TABLE, previous_version)
    if upserted_df is None:
        views = [name for name in star_schema.MODELS if name not in published]
        star_schema.run_build(spark, raw_dataset.location, target, build_date, views)
        return True
    published.notes["built_from"] = build_metadata | {
        "source_version": raw_dataset.version
    }
    with scratch_scope(spark):
        _merge(
            published,
            Dataset(spark, raw_dataset.location, previous_version).read(POSTINGS_TABLE),
            upserted_df,
            raw_dataset.version,
            build_date,
        )
    published.commit()
    return True


def read_fact_changes(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact rows inserted, updated or deleted by the last merge. The result is empty after a full build."""
    published = Dataset(spark, target)
    if FACT_CHANGES in published:
        return published.read(FACT_CHANGES)
    empty_df = star.deduplicate_postings(
        star_schema.get_published_models(published)[STAGING].limit(0)
    )
    return star.find_fact_changes(empty_df, empty_df)
