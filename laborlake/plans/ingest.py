"""Archive landed pages by fetch date and quarantine failed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.crawl import union_fetches
from laborlake.operators.joins import broadcast_if_small
from laborlake.operators.ranking import first_per_id
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import read_table
from laborlake.sources.scratch import written

FETCHES_TABLE = "fetches"
STORED = "stored"
QUARANTINED = "set_aside"
_FETCH_KEY = ["kind", "fetch_id"]


def run_ingest(spark: SparkSession, landing_path: str, archive_path: str) -> None:
    """Append landed fetches that aren't already in the archive.

    A single write partitions them into ``shelf=stored`` or ``shelf=set_aside``, and then by fetch date.
    Duplicates are detected from IDs alone. As long as there are few, only the duplicated pages are shuffled.
    """
    tables = (
        read_table(spark, landing_path, name)
        for name in ("listing_pages", "detail_pages")
    )
    fetches = union_fetches(
        *(first_per_id(table, "fetch_id", ["fetched_at"]) for table in tables)
    )
    archive = Dataset(spark, archive_path)
    if FETCHES_TABLE in archive:
        # Limit the duplicate check to partitions on or after the earliest incoming fetch date.
        archived = archive.read(FETCHES_TABLE).where(
            F.col("fetch_date") >= fetches.agg(F.min("fetch_date")).scalar()
        )
        duplicate_keys = written(
            fetches.select(*_FETCH_KEY).join(archived, _FETCH_KEY, "left_semi")
        )
        fetches = fetches.join(
            broadcast_if_small(duplicate_keys), _FETCH_KEY, "left_anti"
        )
        if fetches.isEmpty():
            return
    archive_status = F.when(F.col("outcome") == "ok", STORED).otherwise(QUARANTINED)
    archive.append(
        FETCHES_TABLE,
        fetches.withColumn("shelf", archive_status),
        partition_by=["shelf", "fetch_date"],
    )
    archive.commit()


def read_fetches(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all archived fetches. Filtering on ``shelf`` or ``fetch_date`` enables partition pruning."""
    return Dataset(spark, archive_path).read(FETCHES_TABLE)
