"""Streaming jobs that keep the latest version of each posting link, regardless of arrival order.

No watermark is needed: stale, duplicate and replayed rows never supersede versions that have already been seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.operators.extraction import postings_as_delivered
from laborlake.operators.ranking import top_per_key
from laborlake.operators.star import explode_stored_skills
from laborlake.operators.upsert import (
    IDENTITY_COLUMNS,
    get_latest_per_link,
    find_rows_to_upsert,
    with_identity,
)
from laborlake.plans.lookups import Lookups
from laborlake.plans.raw_table import LINK_KEY
from laborlake.schemas import SKILL_COLUMNS
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import checkpoint_eagerly
from laborlake.streaming.gathering import ConflictPolicy, buffer_micro_batch
from laborlake.streaming.runner import StreamJob

SKILL_DEMAND = "skill_demand"
_CURRENT_LINKS = "current_links"

_BATCH_VERSION = ("batch_date", "fetched_at", "row_id")
_FETCH_VERSION = ("fetched_at", "row_id")


def _with_version_markers(stream: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Add an ``_advanced`` marker row to the stream for each link whose version increases in a micro-batch.

    The keyed state stores only each link's maximum version and its processing time, not the full row. It uses a
    plain aggregation, so links with many rows are partially aggregated in each task before the shuffle.
    """
    # current_timestamp() is constant within a micro-batch and returns the same value on replay.
    negated_batch_time = -F.unix_micros(F.current_timestamp())
    keyed_df = with_identity(stream)
    max_version = F.max(F.struct(*version_cols, "earliness")).alias("newest")
    versions_df = (
        keyed_df.withColumn("earliness", negated_batch_time)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(max_version)
    )
    markers_df = versions_df.where(
        F.col("newest.earliness") == negated_batch_time
    ).select(*IDENTITY_COLUMNS, F.lit(True).alias("_advanced"))
    return keyed_df.unionByName(markers_df, allowMissingColumns=True)


def _get_latest_updates(batch_df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row of each link marked by :func:`_with_version_markers`; it sorts right after the marker."""
    top_two_df = top_per_key(
        batch_df,
        IDENTITY_COLUMNS,
        [F.desc(name) for name in ("_advanced", *version_cols)],
        2,
        "_place",
    )
    follows_marker = F.lag("_advanced").over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy("_place")
    )
    return top_two_df.withColumn("_advanced", follows_marker).where("_advanced")


def start_batch_upsert(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Upsert enriched batches into a raw table as they land, keeping the latest row per link.

    Versions are ordered by batch date, then fetch time. Rows without a link are each kept once. Updates are
    identified from streaming state, without reading the table, and merged according to the job's merge policy.
    """

    def process_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        buffer_micro_batch(
            dataset,
            _get_latest_updates(batch_df, _BATCH_VERSION),
            ConflictPolicy(_BATCH_VERSION),
            job.pace,
        )

    return job.start(
        _with_version_markers(job.read(spark, "posting_batches"), _BATCH_VERSION),
        process_batch,
    )


def start_page_load(
    spark: SparkSession, job: StreamJob, lookups: Lookups, site: Site = DEFAULT_SITE
) -> StreamingQuery:
    """Load English posting pages, enriched with salaries and skills, into a raw table using the job's merge policy.

    A streamed posting overwrites non-streamed rows, and streamed rows with an earlier fetch time. Newly landed
    salary responses and dictionary entries apply from the next micro-batch. A page's eligibility is only known
    after language detection, so versions are compared at each merge instead of being kept in streaming state.
    """

    def process_batch(extracted_df: DataFrame, dataset: Dataset) -> None:
        # Checkpoint because each step below reads its input more than once.
        records_df = checkpoint_eagerly(
            extracted_df.withColumnRenamed("fetch_id", "record_id")
        )
        english_df = lookups.add_skills(records_df).withColumnRenamed(
            "record_id", "row_id"
        )
        enriched_df = lookups.add_salaries(
            checkpoint_eagerly(get_latest_per_link(english_df, _FETCH_VERSION))
        )
        buffer_micro_batch(
            dataset,
            enriched_df,
            ConflictPolicy(_FETCH_VERSION, only_streamed_rivals=True),
            job.pace,
        )

    return job.start(
        postings_as_delivered(job.read(spark, "detail_pages"), site),
        process_batch,
        lookups.prepare,
    )


def _skill_demand_deltas(links_df: DataFrame, sign: int) -> DataFrame:
    remote_flag = F.col("is_remote").cast("bigint")
    skills_df = explode_stored_skills(links_df, "is_remote")
    return skills_df.select(
        "skill_name",
        "skill_type",
        F.lit(sign).cast("bigint").alias("links"),
        (remote_flag * sign).alias("remote_links"),
    )


def start_skill_demand(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Maintain total and remote link counts per skill, based on each link's current row.

    Each micro-batch increments the counts for its new versions and decrements them for the versions they replace.
    The counts are committed atomically with the links' current rows, so the two are always consistent.
    """

    def process_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        latest_df = get_latest_per_link(batch_df, _BATCH_VERSION)
        if _CURRENT_LINKS in dataset:
            existing_df = dataset.read(_CURRENT_LINKS)
            latest_df = checkpoint_eagerly(
                find_rows_to_upsert(latest_df, existing_df, _BATCH_VERSION, batch_df)
            )
            replaced_df = existing_df.join(latest_df, LINK_KEY, "left_semi")
            counts_df = (
                dataset.read(SKILL_DEMAND)
                .union(_skill_demand_deltas(latest_df, 1))
                .union(_skill_demand_deltas(replaced_df, -1))
            )
        else:
            latest_df = checkpoint_eagerly(latest_df)
            counts_df = _skill_demand_deltas(latest_df, 1)
        totals_df = counts_df.groupBy("skill_name", "skill_type").agg(
            F.sum("links").alias("links"), F.sum("remote_links").alias("remote_links")
        )
        writes = [
            lambda: dataset.replace(SKILL_DEMAND, totals_df.where(F.col("links") > 0)),
            lambda: dataset.upsert(_CURRENT_LINKS, latest_df, LINK_KEY),
        ]
        run_concurrently(spark, writes)
        dataset.commit()

    is_remote = F.col("job_flexibility").eqNullSafe("Remote").alias("is_remote")
    postings_df = job.read(spark, "posting_batches").where(
        F.col("job_link").isNotNull()
    )
    return job.start(
        postings_df.select("job_link", *_BATCH_VERSION, is_remote, *SKILL_COLUMNS),
        process_batch,
    )
