"""Daily enrichment job: load a hand-off into the raw table, keeping the latest English record per link.

The raw dataset includes a load log with one row per change to a link's current fetch. Incoming records are
compared with the link's latest log entry, which avoids rescanning old records and descriptions.
"""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.columns import conform_to_schema
from laborlake.operators.joins import repartition_by_key
from laborlake.operators.upsert import filter_newer_than_stored, get_latest_per_link
from laborlake.plans import raw_table
from laborlake.plans.handoff import RECORDS_TABLE
from laborlake.plans.intake import WITHDRAWN_RECORDS_TABLE
from laborlake.plans.lookups import Lookups
from laborlake.plans.raw_table import LINK_KEY, POSTINGS_TABLE
from laborlake.schemas import RAW_TABLE
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import written

LOAD_LOG_TABLE = "page_loads"
_FEED = "pages"
_VERSION_COLUMNS = ("fetched_at", "row_id")


def _materialize_distinct_links(df: DataFrame) -> DataFrame:
    return written(df.select(*LINK_KEY).distinct())


def _get_current_fetches(dataset: Dataset, links_df: DataFrame) -> DataFrame:
    """Return the current fetch and ``first_load`` number for each given link, omitting links with no current fetch."""
    log_by_link = dataset.read_matching(LOAD_LOG_TABLE, links_df).groupBy(*LINK_KEY)
    latest_df = log_by_link.agg(
        F.max_by(F.struct(*_VERSION_COLUMNS), "load_no").alias("last"),
        F.min("load_no").alias("first_load"),
    )
    return written(
        latest_df.select(*LINK_KEY, "last.*", "first_load").dropna(subset="row_id")
    )


def _read_replaced_rows(
    dataset: Dataset, removed_links_df: DataFrame
) -> list[DataFrame]:
    """Read each link's rows as of the table version before its first load, skipping expired versions."""
    first_loads = (
        removed_links_df.where(F.col("first_load") > dataset.oldest_version())
        .select("first_load")
        .distinct()
        .collect()
    )
    return [
        Dataset(dataset.spark, dataset.location, load_no - 1).read_matching(
            POSTINGS_TABLE,
            removed_links_df.where(F.col("first_load") == load_no).select(*LINK_KEY),
        )
        for [load_no] in first_loads
    ]


def _resolve_link_changes(
    dataset: Dataset, handoff: Dataset, latest_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the records to upsert and any links whose current fetch was withdrawn without a replacement."""
    if LOAD_LOG_TABLE not in dataset:
        return latest_df, None
    if (
        WITHDRAWN_RECORDS_TABLE not in handoff
        or handoff.read(WITHDRAWN_RECORDS_TABLE).isEmpty()
    ):
        return (
            written(
                filter_newer_than_stored(
                    latest_df,
                    _get_current_fetches(
                        dataset, _materialize_distinct_links(latest_df)
                    ),
                    _VERSION_COLUMNS,
                )
            ),
            None,
        )
    withdrawn_df = handoff.read(WITHDRAWN_RECORDS_TABLE).select(
        *LINK_KEY, F.col("fetch_id").alias("row_id")
    )
    current_df = _get_current_fetches(
        dataset,
        _materialize_distinct_links(
            latest_df.select(*LINK_KEY).union(withdrawn_df.select(*LINK_KEY))
        ),
    )
    updates_df = written(
        filter_newer_than_stored(
            latest_df,
            current_df.join(withdrawn_df, withdrawn_df.columns, "left_anti"),
            _VERSION_COLUMNS,
        )
    )
    removed_links_df = written(
        current_df.join(withdrawn_df, withdrawn_df.columns, "left_semi").join(
            updates_df, LINK_KEY, "left_anti"
        )
    )
    if removed_links_df.isEmpty():
        return updates_df, None
    # If another feed has since overwritten the withdrawn fetch, keep that feed's rows.
    existing_df = dataset.read_matching(
        POSTINGS_TABLE, removed_links_df.select(*LINK_KEY)
    )
    return updates_df, written(
        removed_links_df.join(existing_df, withdrawn_df.columns, "left_semi")
    )


def _build_log_entries(
    dataset: Dataset, changes_df: DataFrame, run_date: datetime.date
) -> DataFrame:
    existing_df = (
        dataset.read_matching(POSTINGS_TABLE, changes_df.select(*LINK_KEY))
        if POSTINGS_TABLE in dataset
        else changes_df.limit(0)
    )
    return changes_df.join(
        existing_df.groupBy(*LINK_KEY).count(), LINK_KEY, "left"
    ).select(
        F.lit(run_date.isoformat()).cast("date").alias("run_date"),
        F.lit(dataset.version + 1).alias("load_no"),
        *(
            *LINK_KEY,
            *_VERSION_COLUMNS,
            "job_title",
            "median_salary_egp",
            "hard_skills",
        ),
        F.zeroifnull("count").alias("removed_rows"),
    )


def load_handoff(
    spark: SparkSession,
    handoff_path: str,
    raw_path: str,
    lookups: Lookups,
    run_date: datetime.date,
) -> bool:
    """Idempotently load the latest hand-off from :func:`~laborlake.plans.intake.run_intake`.

    The most recently fetched English record for a link replaces all of that link's rows, unless a later fetch is
    already loaded. If withdrawals leave a link with no such record, the rows replaced by its first one are restored.
    The table, load log and hand-off marker are committed atomically. Returns whether any link changed.
    """
    handoff = Dataset(spark, handoff_path)
    dataset = Dataset(spark, raw_path)
    handoff_id = f"{handoff.location} {handoff.version}"
    if (
        "settings" not in handoff.notes
        or dataset.notes.get("loaded_handoff") == handoff_id
    ):
        return False

    records_df = repartition_by_key(
        handoff.read(RECORDS_TABLE).withColumnRenamed("fetch_id", "record_id"),
        "record_id",
    )
    english_df = lookups.add_skills(records_df).withColumnRenamed("record_id", "row_id")
    batch_df = english_df.withColumns(
        {
            "batch_date": F.lit(run_date.isoformat()).cast("date"),
            "streamed": F.lit(False),
        }
    )
    updates_df, removed_links_df = _resolve_link_changes(
        dataset,
        handoff,
        written(
            conform_to_schema(
                get_latest_per_link(batch_df, _VERSION_COLUMNS), RAW_TABLE
            )
        ),
    )
    upsert_df = changes_df = updates_df
    if removed_links_df is not None:
        upsert_df = reduce(
            DataFrame.unionByName,
            _read_replaced_rows(dataset, removed_links_df),
            updates_df,
        )
        changes_df = updates_df.unionByName(
            removed_links_df.select(*LINK_KEY), allowMissingColumns=True
        )

    log_entries_df = _build_log_entries(dataset, changes_df, run_date)
    buckets = raw_table.get_bucket_spec(dataset)
    write_tasks = [
        partial(raw_table.upsert, dataset, upsert_df, removed_links_df),
        partial(dataset.append, LOAD_LOG_TABLE, log_entries_df, buckets=buckets),
    ]
    *_, is_unchanged = run_concurrently(spark, [*write_tasks, changes_df.isEmpty])
    dataset.commit(
        loaded_handoff=handoff_id,
        **raw_table.build_loaded_batches_metadata(
            dataset, _FEED, {str(run_date): handoff_id}
        ),
    )
    return not is_unchanged
