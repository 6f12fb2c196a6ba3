"""Streaming jobs that monitor a running crawl: link discovery, fetch timeliness and fetch health.

None of these jobs uses a watermark, because late-arriving pages must never be dropped. Their state holds ids,
links and timestamps, never HTML.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.operators.crawl import extract_raw_links
from laborlake.operators.extraction import is_successful_fetch
from laborlake.operators.joins import as_of_join, look_up
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import checkpoint_eagerly
from laborlake.streaming.runner import StreamJob, deduplicate_stream

LINK_REGISTER = "link_register"
FETCH_HEALTH = "fetch_health"
LINK_FETCHES = "link_fetches"
_FETCHES = "fetches"

THROTTLED_STATUS = 429
FETCH_DEADLINE = datetime.timedelta(minutes=30)

_RUN_LINK_KEY = ["run_id", "job_link"]
_SIGHTING_COLUMNS = ["listing_fetch_id", "job_link", "run_id", "listed_at"]


def start_link_register(
    spark: SparkSession, job: StreamJob, site: Site = DEFAULT_SITE
) -> StreamingQuery:
    """Start a query that maintains each listed link's first and last seen times, first run id and sighting count."""
    links_df = extract_raw_links(job.read(spark, "listing_pages"), site).where(
        F.col("job_link").isNotNull()
    )
    link_stats_df = (
        deduplicate_stream(links_df.drop("page_no", "href"), ["fetch_id", "item_no"])
        .groupBy("job_link")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min_by("run_id", F.struct("fetched_at", "fetch_id")).alias(
                "first_run_id"
            ),
            F.count("*").alias("sightings"),
        )
    )
    return job.keep_table(link_stats_df, LINK_REGISTER, ["job_link"])


def start_fetch_health(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Start a query that maintains hourly fetch counts and failure metrics for posting detail pages."""
    hour_start = F.col("fetched_at").cast("date").cast(
        "timestamp_ntz"
    ) + F.make_dt_interval(hours=F.hour("fetched_at"))
    is_empty = F.zeroifnull(F.octet_length("html")) == 0
    fetches_df = job.read(spark, "detail_pages").select(
        "fetch_id", "status", hour_start.alias("hour_start"), is_empty.alias("is_empty")
    )
    hourly_stats_df = (
        deduplicate_stream(fetches_df, ["fetch_id"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~is_successful_fetch()).alias("failed"),
            F.count_if(F.col("status") == THROTTLED_STATUS).alias("throttled"),
            F.count_if(F.col("status").isNull()).alias("no_response"),
            F.count_if(is_successful_fetch() & F.col("is_empty")).alias("empty_pages"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("fetches"))
    )
    return job.keep_table(hourly_stats_df, FETCH_HEALTH, ["hour_start"])


def match_fetches(
    sightings_df: DataFrame,
    fetches_df: DataFrame,
    deadline: datetime.timedelta = FETCH_DEADLINE,
) -> DataFrame:
    """Join each link sighting to its earliest fetch in the same run, within ``deadline`` before or after it."""
    window_starts_df = sightings_df.withColumn("time", F.col("listed_at") - deadline)
    events_df = fetches_df.withColumns(
        {"time": F.col("fetched_at"), "next": F.struct("fetched_at", "fetch_id")}
    )
    joined_df = as_of_join(
        window_starts_df, events_df, _RUN_LINK_KEY, "time", "next", forward=True
    )
    fetch_in_window = F.when(
        F.col("next.fetched_at") <= F.col("listed_at") + deadline, F.col("next")
    )
    result_df = joined_df.withColumn("fetch", fetch_in_window)
    return result_df.select(
        *_SIGHTING_COLUMNS,
        F.col("fetch.fetch_id").alias("detail_fetch_id"),
        "fetch.fetched_at",
    )


def start_link_fetch_match(
    spark: SparkSession,
    job: StreamJob,
    site: Site = DEFAULT_SITE,
    deadline: datetime.timedelta = FETCH_DEADLINE,
) -> StreamingQuery:
    """Start a query that maintains one row per listing page and link, with its fetch within ``deadline``, or nulls.

    A link is written as soon as it is listed, and updated if a matching fetch arrives later. A stream-stream
    outer join can't do this, because it buffers unmatched links until the watermark passes.
    """

    def upsert_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        events_df = checkpoint_eagerly(batch_df.distinct())
        sightings_df = events_df.where("is_listing").selectExpr(
            "fetch_id AS listing_fetch_id",
            "job_link",
            "run_id",
            "fetched_at AS listed_at",
        )
        fetches_df = new_fetches_df = events_df.where(~F.col("is_listing")).drop(
            "is_listing"
        )
        if LINK_FETCHES in dataset:
            batch_keys_df = events_df.select(*_RUN_LINK_KEY).distinct()
            # The lower bound lets the scans skip the files of all earlier runs.
            run_filter = F.col("run_id") >= F.lit(
                events_df.agg(F.min("run_id")).first()[0]
            )
            existing_sightings_df, existing_fetches_df = (
                look_up(
                    dataset.read(name).where(run_filter),
                    batch_keys_df,
                    _RUN_LINK_KEY,
                    "left_semi",
                )
                for name in (LINK_FETCHES, _FETCHES)
            )
            sightings_df = sightings_df.union(
                existing_sightings_df.select(*_SIGHTING_COLUMNS)
            ).distinct()
            fetches_df = new_fetches_df.unionByName(existing_fetches_df)
        writes = [
            lambda: dataset.upsert(
                LINK_FETCHES,
                match_fetches(sightings_df, fetches_df, deadline),
                _SIGHTING_COLUMNS[:2],
            ),
            lambda: dataset.upsert(_FETCHES, new_fetches_df, ["fetch_id"]),
        ]
        run_concurrently(spark, writes)
        dataset.commit()

    links_df = extract_raw_links(job.read(spark, "listing_pages"), site).where(
        F.col("job_link").isNotNull()
    )
    successful_fetches_df = (
        job.read(spark, "detail_pages")
        .where(is_successful_fetch())
        .withColumnRenamed("url", "job_link")
    )
    columns = ["fetch_id", *_RUN_LINK_KEY, "fetched_at"]
    combined_df = links_df.select(*columns, F.lit(True).alias("is_listing")).union(
        successful_fetches_df.select(*columns, F.lit(False))
    )
    return job.start(combined_df, upsert_batch)
