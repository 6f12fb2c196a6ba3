"""First daily job: extract salary-enriched posting records from landed listing and detail pages."""

from __future__ import annotations

from pyspark.sql import SparkSession

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.operators.crawl import extract_listed_postings
from laborlake.plans.handoff import write_records
from laborlake.plans.lookups import Lookups, Pricing
from laborlake.schemas import SCRAPED_RECORDS
from laborlake.session import run_concurrently
from laborlake.sources.landed import read_table
from laborlake.sources.scratch import written


def run_scrape(
    spark: SparkSession,
    landing_dir: str,
    handoff_path: str,
    site: Site = DEFAULT_SITE,
    quota: int | None = None,
    salary_config: Pricing = Pricing(),
) -> None:
    """Extract every posting that a crawl run listed and fetched, add salaries and write the hand-off.

    ``landing_dir`` contains the pages, the taxonomy and the salary and PPP API responses. A rerun overwrites the
    entire hand-off. The daily run uses :mod:`~laborlake.plans.intake` instead, which reads only new pages.
    """
    lookups = Lookups(spark, landing_dir, salary_config)
    page_dfs = (
        read_table(spark, landing_dir, name)
        for name in ("listing_pages", "detail_pages")
    )
    postings_df, _ = run_concurrently(
        spark,
        [
            lambda: written(extract_listed_postings(*page_dfs, site, quota)),
            lambda: lookups.prices,
        ],
    )
    write_records(lookups.add_salaries(postings_df), handoff_path, SCRAPED_RECORDS)
