"""Backfill skills for all stored postings after a change to the skill dictionary or extraction rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.postings import all_skill_names, join_names
from laborlake.operators.joins import salted_look_up
from laborlake.plans.lookups import Lookups, SkillRules
from laborlake.plans.raw_table import POSTINGS_TABLE
from laborlake.schemas import SKILL_COLUMNS
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import scratch_scope, written

REPORT_TABLE = "backfill_report"


def run_backfill(
    spark: SparkSession,
    landing_path: str,
    raw_table_path: str,
    rules: SkillRules = SkillRules(),
) -> None:
    """Re-extract the skills of every English row in a raw table, using the dictionary in ``landing_path``.

    Each distinct description is processed once. Other rows and columns are unchanged, and duplicates are kept.
    The table and the change report are published in a single commit.
    """
    dataset = Dataset(spark, raw_table_path)
    stored = dataset.read(POSTINGS_TABLE)
    keyed = stored.withColumn("record_id", F.unhex(F.sha2("job_description", 256)))
    with scratch_scope(spark):
        extracted = Lookups(spark, landing_path, rules=rules).add_skills(
            keyed.select("record_id", "job_description")
        )
        new_skills = written(
            extracted.select("record_id", F.struct(*SKILL_COLUMNS).alias("new"))
        )
        backfilled = salted_look_up(keyed, new_skills, ["record_id"]).withColumns(
            {"old_names": all_skill_names()}
            | {name: F.coalesce(f"new.{name}", name) for name in SKILL_COLUMNS}
        )
        report = backfilled.select(
            "row_id",
            "job_link",
            F.col("new").isNotNull().alias("reextracted"),
            *SKILL_COLUMNS,
            join_names(F.array_except(all_skill_names(), "old_names")).alias("gained"),
            join_names(F.array_except("old_names", all_skill_names())).alias("lost"),
        )
        write_tasks = [
            lambda: dataset.rewrite(POSTINGS_TABLE, backfilled.select(*stored.columns)),
            lambda: dataset.replace(REPORT_TABLE, report.distinct()),
        ]
        run_concurrently(spark, write_tasks)
    dataset.commit()


def read_report(spark: SparkSession, raw_table_path: str) -> DataFrame:
    """Read the latest backfill report: whether each row was ``reextracted``, and the skills it gained and lost."""
    return Dataset(spark, raw_table_path).read(REPORT_TABLE)
