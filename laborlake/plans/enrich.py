"""Second job of the daily pipeline: filter to English postings, extract skills and load the raw table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.joins import repartition_by_key
from laborlake.operators.upsert import get_latest_per_link
from laborlake.plans.lookups import Lookups, Pricing, SkillRules
from laborlake.plans.raw_table import load_batches
from laborlake.sources.landed import read_table
from laborlake.sources.scratch import written


def run_enrich(
    spark: SparkSession,
    landing_path: str,
    raw_table_path: str,
    salary_config: Pricing = Pricing(),
    rules: SkillRules = SkillRules(),
) -> list[str]:
    """Enrich the dated ``posting_records`` batches with skills and salaries, load them and return the newly loaded dates.

    The language filter runs first, so a link whose new text isn't English keeps its existing rows.
    """
    lookups = Lookups(spark, landing_path, salary_config, rules)

    def enrich_records(pending: DataFrame) -> DataFrame:
        lookups.prepare()
        english_postings = written(lookups.add_skills(pending))
        return lookups.add_salaries(english_postings).withColumnRenamed(
            "record_id", "row_id"
        )

    return load_batches(
        read_table(spark, landing_path, "posting_records"),
        raw_table_path,
        enrich_records,
        "records",
        ["record_id"],
    )


def enrich_scraped(
    scraped: DataFrame, lookups: Lookups, raw_table_path: str, batch_date: datetime.date
) -> list[str]:
    """Add skills to the scrape job's salary-enriched records and load them as the batch for ``batch_date``.

    If several crawl runs fetched the same link, its most recently fetched English posting is loaded.
    A date is reloaded if scraping it again produced different records.
    """

    def enrich_records(pending: DataFrame) -> DataFrame:
        english_postings = lookups.add_skills(
            repartition_by_key(pending, "record_id")
        ).withColumnRenamed("record_id", "row_id")
        return written(get_latest_per_link(english_postings, ["fetched_at", "row_id"]))

    records = scraped.withColumnRenamed("fetch_id", "record_id")
    batch = records.withColumn("batch_date", F.lit(batch_date.isoformat()).cast("date"))
    return load_batches(
        batch, raw_table_path, enrich_records, "scrape", records.columns
    )
