"""Incremental scrape job of the daily pipeline. Reads only page files landed since its last successful run.

Extracted listing links and fetched postings are stored as state alongside the handoff, so a link and its fetch
can land days apart, in either order. Once both are present, they are joined into a *record*. A record is
withdrawn if an earlier fetch of its link arrives late, or if late-arriving links push it beyond the quota.
State and output are committed atomically, so an interrupted job marks no files as processed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.operators import crawl
from laborlake.operators.columns import conform_to_schema
from laborlake.operators.extraction import postings_as_delivered
from laborlake.operators.joins import broadcast_if_small
from laborlake.operators.ranking import first_per_key
from laborlake.plans.handoff import RECORDS_TABLE
from laborlake.plans.lookups import Lookups
from laborlake.schemas import SCRAPED_RECORDS
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import read_files, list_data_files
from laborlake.sources.scratch import written

PROCESSED_FILES_TABLE = "taken_files"
LISTED_LINKS_TABLE = "listed_links"
FETCHED_POSTINGS_TABLE = "fetched_postings"
WITHDRAWN_RECORDS_TABLE = "withdrawn_records"

_PAGE_SOURCE_BY_TABLE = {
    LISTED_LINKS_TABLE: "listing_pages",
    FETCHED_POSTINGS_TABLE: "detail_pages",
}
_RunFilter = Callable[[DataFrame], DataFrame]


def _find_unprocessed_files(
    spark: SparkSession, landed: str, state: Dataset
) -> DataFrame:
    listings, details = (
        list_data_files(spark, landed, source).withColumn("pages", F.lit(source))
        for source in _PAGE_SOURCE_BY_TABLE.values()
    )
    files = listings.union(details)
    return (
        files.join(state.read(PROCESSED_FILES_TABLE), files.columns, "left_anti")
        if PROCESSED_FILES_TABLE in state
        else files
    )


def _keep_all_runs(rows: DataFrame) -> DataFrame:
    return rows


def _make_run_filter(rows: DataFrame) -> _RunFilter:
    """Build a filter for the crawl runs in ``rows``. Its ``run_id`` lower bound lets scans skip files from earlier runs."""
    run_ids = written(rows.select("run_id").distinct())
    [min_run_id] = run_ids.agg(F.min("run_id")).first()
    return lambda df: df.where(F.col("run_id") >= min_run_id).join(
        broadcast_if_small(run_ids), "run_id", "left_semi"
    )


def _extract_and_append(
    state: Dataset, name: str, pages: DataFrame, site: Site, scope: _RunFilter
) -> None:
    """Extract links or postings and append them to state table ``name``, skipping redelivered pages by ``fetch_id``."""
    if name in state:
        duplicate_ids = (
            pages.select("fetch_id")
            .distinct()
            .join(scope(state.read(name)), "fetch_id", "left_semi")
        )
        pages = pages.join(
            broadcast_if_small(written(duplicate_ids)), "fetch_id", "left_anti"
        )
    if name == LISTED_LINKS_TABLE:
        state.append(
            name,
            crawl.extract_raw_links(pages, site)
            .dropna(subset="job_link")
            .drop("href", "fetched_at"),
        )
    else:
        state.append(name, postings_as_delivered(pages, site))


def _get_record_keys(state: Dataset, scope: _RunFilter) -> DataFrame:
    """Return the ``run_id``, ``job_link`` and ``fetch_id`` of each record in ``state`` for the crawl runs in ``scope``."""
    links = crawl.join_earliest_fetches(
        scope(state.read(LISTED_LINKS_TABLE)), scope(state.read(FETCHED_POSTINGS_TABLE))
    ).dropna(subset="fetch_id")
    quota = state.notes["settings"]["quota"]
    return (crawl.apply_run_quota(links, quota) if quota else links).select(
        "run_id", "job_link", "fetch_id"
    )


def _capture_changes(
    previous_state: Dataset, state: Dataset, scope: _RunFilter
) -> tuple[DataFrame, _RunFilter]:
    """Write the keys of withdrawn records to ``state``. Return the record keys to emit and a filter for their runs."""
    old_keys, new_keys = run_concurrently(
        state.spark,
        [
            partial(written, _get_record_keys(snapshot, scope))
            for snapshot in (previous_state, state)
        ],
    )
    state.replace(WITHDRAWN_RECORDS_TABLE, old_keys.subtract(new_keys))
    if state.read(WITHDRAWN_RECORDS_TABLE).isEmpty():
        return new_keys.subtract(old_keys), scope
    # After a withdrawal, any remaining record for the same link may now be its latest English record.
    affected_links = state.read(WITHDRAWN_RECORDS_TABLE).select("job_link").distinct()
    candidate_keys = _get_record_keys(
        state,
        _make_run_filter(
            state.read(FETCHED_POSTINGS_TABLE).join(
                affected_links, "job_link", "left_semi"
            )
        ),
    )
    output_keys = written(
        new_keys.subtract(old_keys).unionByName(
            candidate_keys.join(affected_links, "job_link", "left_semi")
        )
    )
    return output_keys, _make_run_filter(output_keys)


def _read_new_pages(
    spark: SparkSession, landed: str, paths: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    return {
        name: read_files(spark, landed, source, paths.get(source, []))
        for name, source in _PAGE_SOURCE_BY_TABLE.items()
    }


def run_intake(
    spark: SparkSession,
    landed: str,
    handoff: str,
    lookups: Lookups,
    site: Site = DEFAULT_SITE,
    quota: int | None = None,
) -> bool:
    """Extract unprocessed page files and write new or potentially affected records, with salaries, to the handoff.

    Files are identified by path, size and modification time. With no new files and unchanged settings, this is a
    no-op that returns False. A settings change re-emits all records from stored state; only a change of ``site``
    reprocesses old pages. The handoff must be loaded before the next call overwrites it.
    """
    previous_state = Dataset(spark, handoff)
    state = Dataset(spark, handoff)
    previous_settings = previous_state.notes.get("settings")
    settings = {"site": repr(site), "quota": quota or 0} | lookups.settings
    state.notes["settings"] = settings
    state.withdraw(WITHDRAWN_RECORDS_TABLE)
    if previous_settings and previous_settings["site"] != settings["site"]:
        for name in (PROCESSED_FILES_TABLE, *_PAGE_SOURCE_BY_TABLE):
            state.withdraw(name)

    unprocessed_files = written(_find_unprocessed_files(spark, landed, state))
    paths = dict(
        unprocessed_files.groupBy("pages").agg(F.collect_list("path")).collect()
    )
    if not paths and previous_settings == settings:
        return False
    pages, scope = _read_new_pages(spark, landed, paths), _keep_all_runs
    if previous_settings == settings:
        scope = _make_run_filter(
            pages[LISTED_LINKS_TABLE]
            .select("run_id")
            .union(pages[FETCHED_POSTINGS_TABLE].select("run_id"))
        )
    extraction_tasks = [
        partial(_extract_and_append, state, name, pages[name], site, scope)
        for name in (FETCHED_POSTINGS_TABLE, LISTED_LINKS_TABLE)
    ]
    run_concurrently(
        spark,
        [
            *extraction_tasks,
            partial(state.append, PROCESSED_FILES_TABLE, unprocessed_files),
            lookups.prepare,
        ],
    )

    if previous_settings == settings:
        output_keys, scope = _capture_changes(previous_state, state, scope)
    else:
        output_keys = _get_record_keys(state, scope)
        if previous_settings:
            state.replace(
                WITHDRAWN_RECORDS_TABLE, _get_record_keys(previous_state, scope)
            )
    postings = scope(state.read(FETCHED_POSTINGS_TABLE)).join(
        output_keys, "fetch_id", "left_semi"
    )
    postings_with_salaries = lookups.add_salaries(
        written(first_per_key(postings, ["fetch_id"], ["fetched_at"]))
    )
    state.replace(
        RECORDS_TABLE,
        conform_to_schema(postings_with_salaries, SCRAPED_RECORDS),
        file_format="json",
    )
    state.commit()
    return True
