"""Batch jobs exposed as queries. Each writes to a new scratch folder and returns its published output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.plans import (
    backfill,
    daily,
    enrich,
    feeds,
    guides,
    handoff,
    ingest,
    raw_table,
    rematch,
    scrape,
    sql_warehouse,
    star_merge,
    star_schema,
    validation,
)
from laborlake.plans.lookups import Pricing, SkillRules
from laborlake.queries.warehouse import BUILD_DATE
from laborlake.sources.landed import read_distinct, read_table, table_path
from laborlake.sources.scratch import create_scratch_folder, written

MARKETS = (
    feeds.Market("egypt", Pricing("EG", pay_share=0.7, match_threshold=0)),
    feeds.Market("saudi", Pricing("SA", pay_share=0.8, match_threshold=60)),
    feeds.Market("emirates", Pricing("AE", pay_share=0.9, match_threshold=70)),
    feeds.Market("germany", Pricing("DE", pay_share=1, match_threshold=80)),
)
BACKFILL_RULES = SkillRules(
    trigger_words=(*SkillRules.trigger_words, "exposure", "comfortable"),
    trigger_similarity=0.8,
    blocked_names=(*SkillRules.blocked_names, "structured query language"),
)
REMATCH_THRESHOLD = 60

# Key column of each model.
_MODEL_KEYS = {
    "stg_job_postings": "job_url",
    "dim_company": "company_id",
    "dim_location": "location_id",
    "dim_date": "date_id",
    "dim_skills": "skill_id",
    "fact_job_postings": "posting_id",
    "fact_job_posting_skill": "posting_id",
}


def _seed_warehouse(spark: SparkSession, folder: str) -> daily.Warehouse:
    warehouse = daily.Warehouse(create_scratch_folder(spark, "warehouse"))
    raw_table.import_postings(
        read_table(spark, folder, "raw_job_postings"), warehouse.raw
    )
    return warehouse


def scrape_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first daily job: parse landed pages and return the salary-enriched records from the handoff files."""
    location = create_scratch_folder(spark, "handoff")
    scrape.run_scrape(spark, sf_dir, location)
    return handoff.read_records(spark, location)


def enrich_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the second daily job: enrich and load the English records, then return the raw table."""
    warehouse = _seed_warehouse(spark, sf_dir)
    enrich.run_enrich(spark, sf_dir, warehouse.raw)
    return raw_table.read_postings(spark, warehouse.raw).drop("streamed")


def build_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the third daily job and return the row, distinct key, check and failed check counts per published model."""
    target = create_scratch_folder(spark, "star")
    star_schema.run_build(
        spark, table_path(sf_dir, "raw_job_postings"), target, BUILD_DATE
    )
    model_counts = [
        df.agg(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct(_MODEL_KEYS[model]).alias("key_count"),
        )
        for model, df in star_schema.load_models(spark, target).items()
    ]
    checks = star_schema.read_check_report(spark, target).groupBy("model")
    check_counts = checks.agg(
        F.count("*").alias("checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
    )
    return (
        reduce(DataFrame.union, model_counts)
        .join(check_counts, "model", "left")
        .fillna(0)
    )


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full daily pipeline and return the fact table with a skill count per posting."""
    warehouse = _seed_warehouse(spark, sf_dir)
    daily.run_daily(spark, sf_dir, warehouse, BUILD_DATE)
    models = star_schema.load_models(spark, warehouse.star)
    bridge_df = models[star_schema.BRIDGE].dropna(subset=["posting_id"])
    skill_counts = bridge_df.groupBy(F.col("posting_id").alias("key")).agg(
        F.count("*").alias("skill_count")
    )
    # Salt null join keys to avoid skewing them into one task. The numeric salt never matches a real key.
    null_key_salt = F.xxhash64(
        "job_url", "job_title", "company_id", "location_id"
    ).cast("string")
    fact_df = models[star_schema.FACT].withColumn(
        "key", F.coalesce("posting_id", null_key_salt)
    )
    return (
        fact_df.join(skill_counts, "key", "left").drop("key").fillna(0, ["skill_count"])
    )


def upsert_raw_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the pending batches by job link and return the raw table."""
    warehouse = _seed_warehouse(spark, sf_dir)
    raw_table.load_batches(read_table(spark, sf_dir, "posting_batches"), warehouse.raw)
    return raw_table.read_postings(spark, warehouse.raw).drop("streamed")


def raw_bucket_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of rows and files across 16 buckets after loading the pending batches."""
    location = create_scratch_folder(spark, "raw")
    raw_table.import_postings(
        read_table(spark, sf_dir, "raw_job_postings"),
        location,
        raw_table.link_buckets(16),
    )
    raw_table.load_batches(read_table(spark, sf_dir, "posting_batches"), location)
    return raw_table.bucket_profile(spark, location)


def refresh_star_incrementally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the pending batches into a published star schema and return the changed fact rows."""
    warehouse = _seed_warehouse(spark, sf_dir)
    star_schema.run_build(spark, warehouse.raw, warehouse.star, BUILD_DATE)
    raw_table.load_batches(read_table(spark, sf_dir, "posting_batches"), warehouse.raw)
    star_merge.run_merge(spark, warehouse.star)
    return star_merge.read_fact_changes(spark, warehouse.star)


def backfill_stored_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill skills using stricter extraction rules and return a change report for every stored row."""
    warehouse = _seed_warehouse(spark, sf_dir)
    backfill.run_backfill(spark, sf_dir, warehouse.raw, BACKFILL_RULES)
    return backfill.read_report(spark, warehouse.raw)


def _levenshtein_score(title: Column, occupation: Column) -> Column:
    """Return the Levenshtein similarity (0-100), normalized by the length of the longer title."""
    max_length = F.greatest(F.length(title), F.length(occupation))
    return F.when(max_length == 0, 100.0).otherwise(
        100 * (max_length - F.levenshtein(title, occupation)) / max_length
    )


def _bounded_levenshtein_score(title: Column, occupation: Column) -> Column:
    """Return :func:`_levenshtein_score`, or null below the threshold. Exits early once the edit limit is exceeded."""
    max_edits = F.floor(
        (100 - REMATCH_THRESHOLD)
        * F.greatest(F.length(title), F.length(occupation))
        / 100
    )
    meets_threshold = (
        F.call_function("levenshtein", title, occupation, max_edits.cast("int")) >= 0
    )
    return F.when(meets_threshold, _levenshtein_score(title, occupation))


def rematch_stored_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rematch titles by edit distance, recompute salaries and return a change report for every stored row."""
    warehouse = _seed_warehouse(spark, sf_dir)
    salary_config = Pricing(
        match_threshold=REMATCH_THRESHOLD, scorer=_bounded_levenshtein_score
    )
    rematch.run_rematch(spark, sf_dir, warehouse.raw, salary_config)
    return rematch.read_report(spark, warehouse.raw)


def publish_sql_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row and null counts for every column in the SQL warehouse after a build, a load and a rebuild."""
    root = create_scratch_folder(spark, "warehouse")
    namespace = f"warehouse_{root.rpartition('-')[2]}"
    sql_warehouse.load(read_table(spark, sf_dir, "raw_job_postings"), namespace, root)

    def snapshot_profile(stage: str) -> DataFrame:
        return written(
            sql_warehouse.column_profile(spark, namespace).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    sql_warehouse.build_warehouse(spark, namespace, root, BUILD_DATE)
    build_profile = snapshot_profile("built")
    sql_warehouse.load(read_table(spark, sf_dir, "posting_batches"), namespace, root)
    load_profile = snapshot_profile("loaded")
    sql_warehouse.build_warehouse(spark, namespace, root, BUILD_DATE)
    return build_profile.union(load_profile).union(snapshot_profile("rebuilt"))


def checks_during_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metrics for the 12 row-level checks, collected while the build writes its models."""
    target = create_scratch_folder(spark, "star")
    star_schema.run_build(
        spark, table_path(sf_dir, "raw_job_postings"), target, BUILD_DATE
    )
    return star_schema.read_write_metrics(spark, target)


def publish_occupation_guides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a JSON guide for each occupation and read back all entries."""
    target = create_scratch_folder(spark, "guides")
    guides.run_guides(spark, table_path(sf_dir, "raw_job_postings"), target)
    return guides.read_entries(spark, target)


def publish_market_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return daily feeds for four national markets, each with its own PPP factor and match threshold."""
    target = create_scratch_folder(spark, "feeds")
    feeds.run_feeds(spark, sf_dir, target, MARKETS)
    return feeds.read_feeds(spark, target)


def ingest_landed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the landed pages and return every fetch, stored or quarantined, with its HTML length and MD5 hash."""
    archive = create_scratch_folder(spark, "archive")
    ingest.run_ingest(spark, sf_dir, archive)
    fetch_columns = (
        "kind",
        "fetch_id",
        "run_id",
        "url",
        "status",
        "fetch_date",
        "outcome",
    )
    html_metrics = (
        F.length("html").cast("bigint").alias("html_chars"),
        F.md5("html").alias("html_md5"),
    )
    return ingest.read_fetches(spark, archive).select(*fetch_columns, *html_metrics)


def posting_records_handoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the scraped records through JSON Lines files using the fixed handoff schema."""
    location = create_scratch_folder(spark, "handoff")
    handoff.write_records(read_table(spark, sf_dir, "posting_records"), location)
    return handoff.read_records(spark, location)


def validate_posting_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the pending batches and return one row per failed check of each quarantined record."""
    location = create_scratch_folder(spark, "validated")
    batches, taxonomy = (
        read_distinct(spark, sf_dir, name)
        for name in ("posting_batches", "occupation_titles")
    )
    validation.run_validation(batches, taxonomy, location)
    failures = validation.read_quarantined(spark, location).select(
        "row_id", "batch_date", F.inline("failed_checks")
    )
    return failures.select(
        "row_id", "check_name", "column_name", "batch_date", "failed_value"
    )
