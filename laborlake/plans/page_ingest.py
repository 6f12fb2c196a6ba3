"""Ingest a folder of landed HTML posting pages into a published postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.operators.extraction import postings_as_delivered
from laborlake.schemas import PAGE_LOG
from laborlake.sources.dataset import Dataset
from laborlake.sources.page_files import read_logged_pages
from laborlake.sources.scratch import scratch_scope

PAGE_POSTINGS_TABLE = "page_postings"


def run_page_ingest(
    spark: SparkSession,
    pages_dir: str,
    log_path: str,
    target: str,
    site: Site = DEFAULT_SITE,
) -> None:
    """Append a posting for every logged file not yet ingested into the table at ``target``.

    ``log_path`` is a Parquet fetch log with the columns ``file`` (relative to ``pages_dir``), ``fetch_id``,
    ``run_id``, ``url`` and ``fetched_at``. Empty and badly encoded files also produce postings; use ``file_bytes``
    and ``valid_utf8`` to identify them. Fetches already in the table are skipped.
    """
    dataset = Dataset(spark, target)
    fetches_df = spark.read.schema(PAGE_LOG).parquet(log_path)
    if PAGE_POSTINGS_TABLE in dataset:
        fetches_df = fetches_df.join(
            dataset.read(PAGE_POSTINGS_TABLE), "fetch_id", "left_anti"
        )
    with scratch_scope(spark):
        postings_df = postings_as_delivered(
            read_logged_pages(fetches_df, pages_dir), site, "file_bytes", "valid_utf8"
        )
        dataset.append(PAGE_POSTINGS_TABLE, postings_df)
    dataset.commit()


def read_page_postings(spark: SparkSession, target: str) -> DataFrame:
    """Read all postings ingested from page files."""
    return Dataset(spark, target).read(PAGE_POSTINGS_TABLE)
