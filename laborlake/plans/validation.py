"""Row-level validation of incoming batches before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.page_fields import FLEXIBILITY_LABELS
from laborlake.operators.quality import (
    accepted_values,
    not_null,
    relationships,
    unique,
    with_failed_checks,
)
from laborlake.sources.dataset import Dataset

BATCHES = "posting_batches"
ACCEPTED = "accepted"
QUARANTINED = "set_aside"

BATCH_CHECKS = (
    *(
        not_null(BATCHES, column)
        for column in ("job_link", "job_title", "company", "job_description")
    ),
    unique(BATCHES, "job_link"),
    accepted_values(BATCHES, "job_flexibility", list(FLEXIBILITY_LABELS)),
    relationships(BATCHES, "mapped_onet_title", "taxonomy", "title"),
)


def run_validation(
    batches_df: DataFrame, taxonomy_df: DataFrame, location: str
) -> None:
    """Validate distinct batch rows and partition them into ``verdict=accepted`` and ``verdict=set_aside`` in one write."""
    reference_tables = {"taxonomy": taxonomy_df.select(F.lower("title").alias("title"))}
    checked_df = with_failed_checks(
        batches_df, BATCH_CHECKS, reference_tables, unique_within=["batch_date"]
    )
    verdict = F.when(F.size("failed_checks") == 0, ACCEPTED).otherwise(QUARANTINED)
    dataset = Dataset(batches_df.sparkSession, location)
    dataset.replace(
        BATCHES, checked_df.withColumn("verdict", verdict), partition_by=["verdict"]
    )
    dataset.commit()


def read_accepted(spark: SparkSession, location: str) -> DataFrame:
    """Read the rows that passed every check and are ready to load."""
    return (
        Dataset(spark, location)
        .read(BATCHES)
        .where(F.col("verdict") == ACCEPTED)
        .drop("verdict", "failed_checks")
    )


def read_quarantined(spark: SparkSession, location: str) -> DataFrame:
    """Read the distinct quarantined rows, with all failure reasons listed in ``failed_checks``."""
    return (
        Dataset(spark, location)
        .read(BATCHES)
        .where(F.col("verdict") == QUARANTINED)
        .drop("verdict")
    )
