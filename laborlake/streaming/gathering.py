"""Buffer the latest rows of many small micro-batches and merge them into the raw table according to a merge policy.

Each micro-batch is only appended to a staging table, at a cost independent of the raw table. A merge upserts the
latest buffered row per link, unless the raw table has a newer one, and clears the staging table in the same commit.
Duplicate rows buffered by a replay are therefore harmless.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborlake.operators.columns import conform_to_schema
from laborlake.operators.upsert import get_latest_per_link, find_rows_to_upsert
from laborlake.plans import raw_table
from laborlake.plans.raw_table import LINK_KEY, POSTINGS_TABLE
from laborlake.schemas import RAW_TABLE
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import scratch_scope, written
from laborlake.streaming.runner import MERGE_EVERY_BATCH, Pace, StreamJob

BUFFERED_POSTINGS = "gathered_postings"
_ROWS_PER_FILE = 20_000


class ConflictPolicy(NamedTuple):
    """The version columns that determine a link's latest row, and whether non-streamed rows are always overwritten."""

    version: Sequence[str]
    only_streamed_rivals: bool = False


class _Backlog(NamedTuple):
    """Buffer state: row count, start time, the raw table's row count at that time, and the :class:`ConflictPolicy`."""

    rows: int
    since: float
    table_rows: int
    contest: Sequence

    def is_due(self, policy: Pace) -> bool:
        return (
            self.rows >= policy.share * self.table_rows
            or time.time() - self.since >= policy.max_wait.total_seconds()
        )


def _get_backlog(dataset: Dataset) -> _Backlog | None:
    return _Backlog(*dataset.notes["backlog"]) if BUFFERED_POSTINGS in dataset else None


def _get_pending_upserts(dataset: Dataset) -> DataFrame:
    policy = ConflictPolicy(*_get_backlog(dataset).contest)
    buffered_df = dataset.read(BUFFERED_POSTINGS)
    latest_df = get_latest_per_link(buffered_df, policy.version)
    if POSTINGS_TABLE not in dataset:
        return latest_df
    existing_df = (
        dataset.read(POSTINGS_TABLE).where("streamed")
        if policy.only_streamed_rivals
        else dataset.read(POSTINGS_TABLE)
    )
    return find_rows_to_upsert(latest_df, existing_df, policy.version, buffered_df)


def _merge_buffer(dataset: Dataset) -> None:
    raw_table.upsert(dataset, written(_get_pending_upserts(dataset)))
    dataset.withdraw(BUFFERED_POSTINGS)


def _coalesce_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Coalesce a micro-batch to avoid writing one small file per task, each with more metadata than data."""
    batch_df = written(batch_df)
    return batch_df.coalesce(batch_df.count() // _ROWS_PER_FILE + 1)


def buffer_micro_batch(
    dataset: Dataset,
    updates_df: DataFrame,
    conflict_policy: ConflictPolicy,
    merge_policy: Pace,
) -> None:
    """Buffer and commit a micro-batch's updates, merging the buffer if due. The first batch creates the raw table."""
    backlog = _get_backlog(dataset)
    if backlog is None:
        table_rows = (
            dataset.read(POSTINGS_TABLE).count()
            if POSTINGS_TABLE in dataset and merge_policy.share
            else 0
        )
        backlog = _Backlog(0, time.time(), table_rows, conflict_policy)
    batch_df = conform_to_schema(
        updates_df.withColumn("streamed", F.lit(True)), RAW_TABLE
    )
    dataset.append(
        BUFFERED_POSTINGS,
        _coalesce_micro_batch(batch_df) if merge_policy.share else batch_df,
    )
    buffered_count = dataset.read(BUFFERED_POSTINGS).count()
    if POSTINGS_TABLE in dataset and buffered_count == backlog.rows:
        return
    dataset.notes["backlog"] = backlog._replace(rows=buffered_count)
    if _get_backlog(dataset).is_due(merge_policy):
        _merge_buffer(dataset)
    dataset.commit()


def flush_buffer(
    spark: SparkSession, job: StreamJob, merge_policy: Pace = MERGE_EVERY_BATCH
) -> bool:
    """Merge a job's buffered rows if due (by default, regardless of count). Return whether a merge ran."""
    with job.lock, scratch_scope(spark):
        dataset = Dataset(spark, job.target)
        if BUFFERED_POSTINGS not in dataset or not _get_backlog(dataset).is_due(
            merge_policy
        ):
            return False
        _merge_buffer(dataset)
        dataset.commit()
        return True


def run_to_end(
    spark: SparkSession, job: StreamJob, query: StreamingQuery, poll_seconds: float = 10
) -> None:
    """Await query termination, then flush the buffer. Polling enforces ``max_wait`` even while the stream is idle."""
    while not query.awaitTermination(poll_seconds):
        flush_buffer(spark, job, job.pace)
    flush_buffer(spark, job)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """Read the raw table with pending upserts applied (merge-on-read), at the cost of an extra join."""
    dataset = Dataset(spark, target)
    if BUFFERED_POSTINGS not in dataset:
        return dataset.read(POSTINGS_TABLE)
    upserts_df = written(_get_pending_upserts(dataset))
    return upserts_df.unionByName(
        dataset.read_matching(
            POSTINGS_TABLE, upserts_df.select(*LINK_KEY).dropna(), "left_anti"
        )
    )
