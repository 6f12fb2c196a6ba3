"""Reconcile listed links against the daily run's rules to show whether each is published or why it is dropped."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.functions.postings import OPENING_KEY, fill_missing_place
from laborlake.operators import crawl, star
from laborlake.operators.columns import conform_to_schema
from laborlake.operators.joins import broadcast_if_small, look_up
from laborlake.operators.language import detect_languages
from laborlake.operators.upsert import get_latest_per_link
from laborlake.schemas import RAW_JOB_POSTINGS
from laborlake.sources.scratch import written


def _compute_load_outcomes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incoming link's replaced row count, its opening's fact row, and whether it survives deduplication.

    Only stored rows that share a link or job opening with an incoming row are considered.
    """

    def stage(df: DataFrame) -> DataFrame:
        # The build date doesn't affect which row survives deduplication.
        staged = star.stage_postings(
            conform_to_schema(df, RAW_JOB_POSTINGS), datetime.date.max
        ).withColumns(fill_missing_place())
        return staged.withColumn(
            "identity", F.struct("row_id", "fetched_at", "job_url")
        )

    links = broadcast_if_small(written(incoming.select("row_id", "job_link")))
    openings = broadcast_if_small(
        written(stage(incoming).select(*OPENING_KEY).distinct())
    )
    replaced_counts = (
        stored.join(links, "job_link", "left_semi")
        .groupBy("job_link")
        .agg(F.count("*").alias("replaced_rows"))
    )
    stored_matches = look_up(
        stage(stored.join(links, "job_link", "left_anti")),
        openings,
        OPENING_KEY,
        "left_semi",
    )
    facts = star.deduplicate_postings(stored_matches.union(stage(incoming))).select(
        *OPENING_KEY,
        "posting_id",
        F.col("job_url").alias("published_url"),
        F.col("identity").alias("survivor"),
    )
    incoming_with_facts = look_up(
        stage(incoming).select("row_id", "identity", *OPENING_KEY), facts, OPENING_KEY
    )
    return (
        incoming.select("row_id", "job_link")
        .join(incoming_with_facts, "row_id")
        .join(replaced_counts, "job_link", "left")
        .select(
            "job_link",
            F.col("row_id").alias("loaded_fetch_id"),
            F.zeroifnull("replaced_rows").alias("replaced_rows"),
            "posting_id",
            "published_url",
            (F.col("identity") == F.col("survivor")).alias("survives"),
        )
    )


def classify_link_outcomes(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    stored: DataFrame,
    word_lists: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the outcome (``fate``) per run and listed link if the pages were loaded into the ``stored`` postings.

    The first matching outcome applies: not_fetched, no_description, not_english, superseded (by another run's
    fetch), duplicate (of a row kept in the fact table), published. ``loaded_fetch_id`` is the fetch loaded for the
    link, which may be from any run. The last two outcomes include ``replaced_rows`` and the fact row's ID and URL.
    """
    records = written(crawl.extract_listed_postings(listing_pages, detail_pages, site))
    records = records.withColumnRenamed("fetch_id", "record_id")
    language_flags = written(
        detect_languages(records, word_lists).select("record_id", "is_english")
    )
    english_records = records.join(
        language_flags.where("is_english"), "record_id", "left_semi"
    ).withColumnRenamed("record_id", "row_id")
    load_outcomes = _compute_load_outcomes(
        written(get_latest_per_link(english_records, ["fetched_at", "row_id"])), stored
    )

    has_description = (F.col("job_description") != "").alias("is_described")
    record_flags = records.select(
        "record_id", "run_id", "job_link", has_description
    ).join(language_flags, "record_id")
    links = crawl.first_seen_links(listing_pages, detail_pages, site).join(
        record_flags, ["run_id", "job_link"], "left"
    )
    is_loaded = F.col("fetch_id") == F.col("loaded_fetch_id")
    outcome = (
        F.when(F.col("fetch_id").isNull(), "not_fetched")
        .when(~F.col("is_described"), "no_description")
        .when(~F.col("is_english"), "not_english")
        .when(~is_loaded, "superseded")
        .when(~F.col("survives"), "duplicate")
        .otherwise("published")
    )
    load_columns = ("replaced_rows", "posting_id", "published_url")
    load_exprs = (F.when(is_loaded, F.col(name)).alias(name) for name in load_columns)
    joined = look_up(links, load_outcomes, ["job_link"])
    return joined.select(
        "run_id",
        "job_link",
        "fetch_id",
        outcome.alias("fate"),
        "loaded_fetch_id",
        *load_exprs,
    )
