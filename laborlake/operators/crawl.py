"""Transformations for crawl runs: extract links from listing pages and match them to detail page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions import markup
from laborlake.functions.page_fields import DEFAULT_SITE, Site, absolute_url
from laborlake.operators.extraction import (
    extract_draft_postings,
    is_successful_fetch,
    with_plain_description,
)
from laborlake.operators.ranking import first_per_key, with_row_number, top_per_key

DAILY_QUOTA = 200
# Retryable HTTP statuses, and the maximum number of retries per page.
RETRIED_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 5

_RUN_LINK_KEY = ["run_id", "job_link"]
_FETCH_ORDER = ["fetched_at", "fetch_id"]
# Threshold for the per-group row limit that Spark pushes down ahead of the shuffle when ranking.
_MAX_PUSHDOWN_LIMIT = 1000


def extract_raw_links(listing_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per linked list item in each successfully fetched listing page, without a shuffle."""
    hrefs_df = listing_pages.where(is_successful_fetch()).withColumn(
        "hrefs", markup.list_item_hrefs("html")
    )
    links = hrefs_df.select(
        "fetch_id",
        "run_id",
        "page_no",
        "fetched_at",
        F.posexplode("hrefs").alias("item_no", "href"),
    )
    return links.where(F.col("href").isNotNull()).withColumn(
        "job_link", absolute_url(F.col("href"), site)
    )


def listing_links(listing_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the link for each item on each listing page. ``job_link`` is null if the URL is invalid."""
    links = extract_raw_links(listing_pages, site)
    return links.select(
        "fetch_id", "item_no", "run_id", "page_no", "href", "job_link"
    ).distinct()


def _get_distinct_links(listing_pages: DataFrame, site: Site) -> DataFrame:
    return (
        extract_raw_links(listing_pages, site)
        .select(*_RUN_LINK_KEY)
        .dropna()
        .distinct()
    )


def join_earliest_fetches(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Deduplicate links per run, keeping the first listing position, and left join each link's earliest fetch."""
    first_position = F.min(F.struct("page_no", "item_no")).alias("first")
    first_seen_df = (
        links.where(F.col("job_link").isNotNull())
        .groupBy(*_RUN_LINK_KEY)
        .agg(first_position, F.count("*").alias("sightings"))
    )
    earliest_fetch_df = fetches.groupBy(*_RUN_LINK_KEY).agg(
        F.min(F.struct(*_FETCH_ORDER))["fetch_id"].alias("fetch_id")
    )
    return first_seen_df.join(earliest_fetch_df, _RUN_LINK_KEY, "left").select(
        *_RUN_LINK_KEY, "first.*", "sightings", "fetch_id"
    )


def first_seen_links(
    listing_pages: DataFrame, detail_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the first occurrence of each link per run, with its earliest successful fetch, if any."""
    fetches = detail_pages.where(is_successful_fetch()).withColumnRenamed(
        "url", "job_link"
    )
    return join_earliest_fetches(listing_links(listing_pages, site), fetches)


def apply_run_quota(links: DataFrame, quota: int | None = DAILY_QUOTA) -> DataFrame:
    """Keep the first ``quota`` fetched links per run, numbered in discovery order. 0 or None disables the limit."""
    fetched_df = links.where(F.col("fetch_id").isNotNull())
    if quota and quota < _MAX_PUSHDOWN_LIMIT:
        ranked_df = top_per_key(
            fetched_df,
            ["run_id"],
            ["page_no", "item_no", "job_link"],
            quota,
            "posting_no",
        )
    else:
        ranked_df = with_row_number(
            fetched_df, ["run_id"], ["page_no", "item_no"], ["job_link"], "posting_no"
        )
        ranked_df = (
            ranked_df.where(F.col("posting_no") <= quota) if quota else ranked_df
        )
    return ranked_df.select(
        "run_id", F.col("posting_no").cast("int"), "job_link", "fetch_id"
    )


def extract_listed_postings(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    site: Site = DEFAULT_SITE,
    quota: int | None = None,
) -> DataFrame:
    """Extract the posting from the earliest successful fetch per run and listed link, up to ``quota`` per run."""
    earliest_postings_df = first_per_key(
        extract_draft_postings(detail_pages, site), _RUN_LINK_KEY, _FETCH_ORDER
    )
    if quota:
        selected_links_df = apply_run_quota(
            first_seen_links(listing_pages, detail_pages, site), quota
        )
    else:
        selected_links_df = _get_distinct_links(listing_pages, site)
    return with_plain_description(
        earliest_postings_df.join(selected_links_df, _RUN_LINK_KEY, "left_semi")
    )


def find_pending_fetches(
    links: DataFrame, detail_pages: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return the links from :func:`first_seen_links` that a run has not fetched and should still attempt.

    A link is excluded after a non-retryable error or once its retries are exhausted.
    """
    failed_attempts_df = (
        detail_pages.where(~is_successful_fetch())
        .groupBy("run_id", F.col("url").alias("job_link"))
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
            F.count_if(~F.col("status").isin(*RETRIED_STATUSES)).alias(
                "lasting_errors"
            ),
        )
    )
    unfetched_df = (
        links.where(F.col("fetch_id").isNull())
        .join(failed_attempts_df, _RUN_LINK_KEY, "left")
        .fillna(0, ["attempts"])
    )
    is_retryable = (F.zeroifnull("lasting_errors") == 0) & (
        F.col("attempts") <= max_retries
    )
    return unfetched_df.where(is_retryable).drop(
        "sightings", "fetch_id", "lasting_errors"
    )


def union_fetches(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Union listing and detail page fetches without deduplicating, and add the fetch date and outcome."""
    pages = listing_pages.withColumn("kind", F.lit("listing")).unionByName(
        detail_pages.withColumn("kind", F.lit("detail")), allowMissingColumns=True
    )
    outcome = (
        F.when(is_successful_fetch(), "ok")
        .when(F.col("status").isNull(), "no_response")
        .otherwise("http_error")
    )
    return pages.withColumns(
        {"fetch_date": F.col("fetched_at").cast("date"), "outcome": outcome}
    )


def build_yield_report(
    listing_pages: DataFrame, detail_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report per run how many listed links became usable postings, and at which stage the rest dropped out."""
    fetch_counts_df = (
        union_fetches(listing_pages, detail_pages)
        .dropDuplicates(["kind", "fetch_id"])
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("kind") == "listing").alias("listing_fetches"),
            F.count_if(F.col("kind") == "detail").alias("detail_fetches"),
            F.count_if(~is_successful_fetch()).alias("failed_fetches"),
        )
    )

    column_by_flag = {
        "with_title": "job_title",
        "with_location": "location",
        "with_description": "job_description",
    }
    drafts_df = extract_draft_postings(detail_pages, site).select(
        *_RUN_LINK_KEY, *_FETCH_ORDER, *column_by_flag.values()
    )
    completeness_df = with_plain_description(
        first_per_key(drafts_df, _RUN_LINK_KEY, _FETCH_ORDER)
    ).select(
        *_RUN_LINK_KEY,
        *_FETCH_ORDER,
        *((F.col(column) != "").alias(flag) for flag, column in column_by_flag.items()),
    )
    is_listed = F.col("listed").isNotNull()
    is_fetched = F.col("fetch_id").isNotNull()
    link_counts_df = (
        _get_distinct_links(listing_pages, site)
        .withColumn("listed", F.lit(True))
        .join(completeness_df, _RUN_LINK_KEY, "full")
        .groupBy("run_id")
        .agg(
            F.count_if(is_listed).alias("listed_links"),
            F.count_if(is_listed & is_fetched).alias("fetched_links"),
            *(
                F.count_if(is_listed & F.col(flag)).alias(flag)
                for flag in column_by_flag
            ),
            F.count_if(~is_listed).alias("unlisted_urls"),
        )
    )
    return fetch_counts_df.join(link_counts_df, "run_id", "left").fillna(0)
