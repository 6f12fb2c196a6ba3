"""Rematch all stored titles and recompute salaries after a taxonomy, scorer or threshold change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.plans.lookups import Lookups, Pricing
from laborlake.plans.raw_table import POSTINGS_TABLE
from laborlake.schemas import SALARY_COLUMNS
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import scratch_scope

REMATCH_REPORT = "rematch_report"


def run_rematch(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    salary_config: Pricing = Pricing(),
) -> None:
    """Recompute all seven salary columns of a raw table from the taxonomy and API responses in ``landing_dir``.

    ``salary_config`` sets the threshold and the scorer, which can be any function of two title columns. Each distinct
    title is matched once. All seven columns are null if a row has no title, no match that meets the threshold or no
    current salary data. Other columns and duplicate rows are preserved. The table and the change report are
    committed atomically.
    """
    dataset = Dataset(spark, raw_path)
    existing_df = dataset.read(POSTINGS_TABLE)
    old_occupation = F.col("old_occupation")
    new_occupation = F.col("mapped_onet_title")
    outcome = (
        F.when(old_occupation.eqNullSafe(new_occupation), "same")
        .when(old_occupation.isNull(), "gained")
        .when(new_occupation.isNull(), "lost")
    )
    with scratch_scope(spark):
        rematched_df = Lookups(spark, landing_dir, salary_config).add_salaries(
            existing_df.withColumn("old_occupation", new_occupation)
        )
        report_df = rematched_df.select(
            "row_id",
            "job_title",
            old_occupation,
            outcome.otherwise("changed").alias("outcome"),
            *SALARY_COLUMNS,
        )
        write_tasks = [
            lambda: dataset.rewrite(
                POSTINGS_TABLE, rematched_df.select(*existing_df.columns)
            ),
            lambda: dataset.replace(REMATCH_REPORT, report_df.distinct()),
        ]
        run_concurrently(spark, write_tasks)
    dataset.commit()


def read_report(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the latest rematch report, with each row's result and occupation outcome: same, gained, lost or changed."""
    return Dataset(spark, raw_path).read(REMATCH_REPORT)
