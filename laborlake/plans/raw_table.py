"""Manage the raw postings table and load dated batches into it.

The table is bucketed by link. A load shuffles only the incoming rows, appends one file to each affected
bucket, and rewrites only the files that contain a replaced link.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.columns import conform_to_schema, create_empty_df
from laborlake.operators.joins import salted_look_up
from laborlake.operators.upsert import merge_batches, keep_last_load
from laborlake.schemas import RAW_JOB_POSTINGS, RAW_TABLE
from laborlake.sources import files
from laborlake.sources.buckets import BucketSpec
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import scratch_scope, written

POSTINGS_TABLE = "raw_job_postings"
LINK_KEY = ["job_link"]
_UNLINKED_ROW_KEY = ["batch_date", "row_id", "fetched_at"]
_IMPORTED_BUCKET_BYTES = 64 << 20


def link_buckets(num_buckets: int, **options: int) -> BucketSpec:
    """Return a raw table bucket spec. Use at least one bucket per core, but few enough that each fills a file."""
    return BucketSpec(*LINK_KEY, num_buckets, "fetched_at", **options)


def get_bucket_spec(table: Dataset) -> BucketSpec | None:
    """Return the raw table's bucket spec, defaulting to one bucket per cluster core for a new table."""
    return (
        table.buckets(POSTINGS_TABLE)
        if POSTINGS_TABLE in table
        else link_buckets(table.spark.sparkContext.defaultParallelism)
    )


def _estimate_bucket_spec(source_df: DataFrame) -> BucketSpec:
    """Choose a bucket count that is a multiple of the core count and high enough to sort each without spilling."""
    spark = source_df.sparkSession
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    total_bytes = sum(
        files.get_disk_usage(spark, unquote(path)).size_bytes
        for path in source_df.inputFiles()
    )
    return link_buckets(
        num_cores * max(math.ceil(total_bytes / num_cores / _IMPORTED_BUCKET_BYTES), 1)
    )


def import_postings(
    source_df: DataFrame, location: str, buckets: BucketSpec | None = None
) -> None:
    """Initialize a raw table from a copy of existing postings. Does nothing if the table already exists.

    Missing columns are filled with nulls, except ``row_id``, which defaults to a content hash. If ``buckets``
    is omitted, the bucket count is estimated from the size of the input files.
    """
    table = Dataset(source_df.sparkSession, location)
    if POSTINGS_TABLE not in table:
        with_ids_df = (
            source_df
            if "row_id" in source_df.columns
            else source_df.withColumn("row_id", F.xxhash64("*"))
        )
        postings_df = conform_to_schema(with_ids_df, RAW_TABLE).withColumn(
            "streamed", F.lit(False)
        )
        table.replace(
            POSTINGS_TABLE,
            postings_df,
            buckets=buckets or _estimate_bucket_spec(source_df),
        )
        table.commit()


def compact(
    spark: SparkSession, location: str, buckets: BucketSpec | None = None
) -> None:
    """Compact the small files in each bucket, or rebucket the table if ``buckets`` is given."""
    table = Dataset(spark, location)
    if buckets:
        table.rebucket(POSTINGS_TABLE, buckets)
    else:
        table.compact(POSTINGS_TABLE)
    table.commit()


def read_postings(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a raw table."""
    return Dataset(spark, location).read(POSTINGS_TABLE)


def bucket_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return row, link, file and byte counts per ``bucket``, plus the row count of its most frequent link.

    Run :func:`compact` if there are many small files, and add buckets if they have grown to many gigabytes.
    """
    table = Dataset(spark, location)
    if table.buckets(POSTINGS_TABLE) is None:
        raise ValueError(f"the raw table at {location} is not bucketed")
    bucket_col = F.pmod(
        F.hash(*LINK_KEY), F.lit(table.buckets(POSTINGS_TABLE).number)
    ).alias("bucket")
    postings_df = table.read(POSTINGS_TABLE)
    if not table.data_files(POSTINGS_TABLE):
        postings_df = postings_df.withColumn(
            "_metadata", F.lit(None).cast("struct<file_path: string, file_size: long>")
        )
    metadata_df = postings_df.select(
        bucket_col, *LINK_KEY, "_metadata.file_path", "_metadata.file_size"
    )
    link_counts_df = metadata_df.groupBy("bucket", *LINK_KEY).count()
    files_df = metadata_df.drop(*LINK_KEY).distinct()
    return (
        link_counts_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("job_link").alias("links"),
            F.max(F.when(F.col("job_link").isNotNull(), F.col("count"))).alias(
                "most_rows_of_a_link"
            ),
            F.count("file_path").alias("files"),
            F.sum("file_size").alias("size_bytes"),
        )
    )


def upsert(
    table: Dataset, rows: DataFrame, removed_links: DataFrame | None = None
) -> None:
    """Upsert ``rows`` by link and delete ``removed_links``, without committing.

    Unlike :func:`load`, this expects ``rows`` to be materialized and to match the table schema.
    """
    if POSTINGS_TABLE in table:
        table.upsert(POSTINGS_TABLE, rows, LINK_KEY, removed_links)
    else:
        table.replace(POSTINGS_TABLE, rows, buckets=get_bucket_spec(table))


def build_loaded_batches_metadata(
    table: Dataset, feed: str, digests: Mapping[str, str]
) -> dict[str, Any]:
    """Build the commit metadata that adds ``digests``, keyed by date, to a feed's loaded batches."""
    digests_by_feed = table.notes.get("loaded_batches", {})
    return {
        "loaded_batches": digests_by_feed
        | {feed: digests_by_feed.get(feed, {}) | digests}
    }


def load(table: Dataset, rows: DataFrame, streamed: bool = False, **notes: Any) -> None:
    """Upsert ``rows`` in a single commit, replacing all existing rows with a matching link.

    Columns are matched by name and type. Null links never match, and the first load creates the table.
    """
    if missing_columns := [
        name for name in RAW_JOB_POSTINGS.names if name not in rows.columns
    ]:
        raise ValueError(
            f"rows are replaced whole, so a load without {missing_columns} would erase stored values"
        )
    with scratch_scope(table.spark):
        upsert(
            table,
            written(
                conform_to_schema(
                    rows.withColumn("streamed", F.lit(streamed)), RAW_TABLE
                )
            ),
        )
    table.commit(**notes)


def _compute_batch_digests(
    batches: DataFrame, digest_columns: Sequence[str]
) -> dict[str, str]:
    """Compute an order-independent digest per batch date from the row count and the sum of row hashes."""
    digest = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*digest_columns).cast("decimal(28)"))
    )
    return dict(
        batches.dropna(subset=["batch_date"])
        .groupBy(F.col("batch_date").cast("string"))
        .agg(digest)
        .collect()
    )


def load_batches(
    batches: DataFrame,
    location: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    feed: str = "batches",
    digest_columns: Sequence[str] = ("row_id",),
) -> list[str]:
    """Load the new or changed batches of ``feed``, one per ``batch_date``, and return their dates.

    ``transform`` is applied to the pending rows before loading. All pending batches are merged into a single
    load, equivalent to applying them in date order. A digest of each batch's ``digest_columns`` is committed
    with the data, so reruns are idempotent, interrupted runs lose no batches, and late-arriving rows are
    detected. The table is created if it doesn't exist, even when no batches are pending.
    """
    table = Dataset(batches.sparkSession, location)
    digests_by_feed = table.notes.get("loaded_batches", {})
    loaded_digests = digests_by_feed.get(feed, {})
    digests = _compute_batch_digests(batches, digest_columns)
    pending_dates = sorted(
        date for date, digest in digests.items() if loaded_digests.get(date) != digest
    )
    if not pending_dates:
        import_postings(create_empty_df(table.spark, RAW_TABLE), location)
        return []

    pending_df = batches.where(
        F.col("batch_date").isin(*map(datetime.date.fromisoformat, pending_dates))
    )
    upsert_df = transform(pending_df) if transform else pending_df
    if len(pending_dates) > 1:
        upsert_df = merge_batches(upsert_df)
    if any(
        max(feed_digests) > pending_dates[0]
        for feed_digests in digests_by_feed.values()
    ):
        # A late-arriving batch must not overwrite newer batches that are already loaded.
        upsert_df = keep_last_load(
            upsert_df,
            table.read(POSTINGS_TABLE).where(F.col("batch_date") > pending_dates[0]),
            LINK_KEY,
            "batch_date",
        )
    if loaded_digests.keys() & pending_dates:
        # Reloading a changed batch upserts by link, which would duplicate existing rows with a null link.
        unlinked_keys_df = (
            table.read(POSTINGS_TABLE)
            .where("job_link IS NULL")
            .select(*_UNLINKED_ROW_KEY)
            .distinct()
        )
        upsert_df = salted_look_up(
            upsert_df,
            written(unlinked_keys_df),
            _UNLINKED_ROW_KEY,
            "left_anti",
            [F.col("job_link").isNull()],
        )
    load(table, upsert_df, **build_loaded_batches_metadata(table, feed, digests))
    return pending_dates
