"""Daily pipeline: run the scrape, enrich and build jobs, in order, on pages landed since the previous run."""

from __future__ import annotations

import dataclasses
import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.operators.sieve import KeySet
from laborlake.plans.intake import run_intake
from laborlake.plans.lookups import Lookups, Pricing, SkillRules
from laborlake.plans.page_loads import LOAD_LOG_TABLE, load_handoff
from laborlake.plans.star_schema import FACT, get_published_models, run_build
from laborlake.sources import retention
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import scratch_scope, written


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """Output locations of the daily pipeline."""

    root: str

    @property
    def handoff(self) -> str:
        return f"{self.root}/handoff"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def star(self) -> str:
        return f"{self.root}/star"


def run_daily(
    spark: SparkSession,
    landed: str,
    warehouse: Warehouse,
    run_date: datetime.date,
    site: Site = DEFAULT_SITE,
    quota: int | None = None,
    pricing: Pricing = Pricing(),
    rules: SkillRules = SkillRules(),
    lookup_folder: str | None = None,
) -> list[str]:
    """Incrementally load the pages in ``landed`` into the warehouse and return the names of the jobs that had work.

    Only unprocessed files are read, so the next run picks up late-arriving pages and missed days. The resulting
    raw table matches a full load of all pages so far. Each job commits its progress together with its output:
    a failure stops the run, and the next call resumes from that point. Rerunning the same date is a no-op unless
    new pages have landed or a setting has changed. The taxonomy, response tables and dictionaries are read in
    full, from ``lookup_folder`` if given and otherwise from ``landed``.
    """
    executed_jobs = []
    lookups = Lookups(spark, lookup_folder or landed, pricing, rules)

    def enrich() -> None:
        if load_handoff(spark, warehouse.handoff, warehouse.raw, lookups, run_date):
            executed_jobs.append("enrich")

    with scratch_scope(spark):
        # An interrupted run may have left a handoff that hasn't been loaded yet.
        enrich()
        if run_intake(spark, landed, warehouse.handoff, lookups, site, quota):
            executed_jobs.append("scrape")
            enrich()

    built_from = Dataset(spark, warehouse.star).notes.get("built_from", {})
    current_inputs = (Dataset(spark, warehouse.raw).version, str(run_date))
    if (
        built_from.get("source_version"),
        built_from.get("build_date"),
    ) != current_inputs:
        run_build(spark, warehouse.raw, warehouse.star, run_date)
        executed_jobs.append("build")
    return executed_jobs


def _get_latest_build_for_date(
    spark: SparkSession, star: str, run_date: datetime.date
) -> Dataset:
    latest = Dataset(spark, star)
    for version in range(latest.version, latest.oldest_version() - 1, -1):
        snapshot = Dataset(spark, star, version)
        if snapshot.notes["built_from"]["build_date"] == str(run_date):
            return snapshot
    raise LookupError(f"{star} has no build of {run_date}, or it has expired")


def run_report(
    spark: SparkSession, warehouse: Warehouse, run_date: datetime.date
) -> DataFrame:
    """Report the links whose selected fetch was set or changed on ``run_date``, with the number of rows removed.

    ``in_fact`` indicates whether the link is in that date's fact table. ``fetch_id`` is null if the link's last
    remaining record was removed. A link has two rows if it changed again during a rerun of the same date.
    """
    load_log = (
        Dataset(spark, warehouse.raw)
        .read(LOAD_LOG_TABLE)
        .where(F.col("run_date") == str(run_date))
    )
    fact = get_published_models(
        _get_latest_build_for_date(spark, warehouse.star, run_date)
    )[FACT]
    candidate_links = KeySet(written(load_log.select("job_link").distinct())).likely(
        fact.select(F.col("job_url").alias("job_link"))
    )
    fact_links = candidate_links.groupBy("job_link").agg(F.lit(True).alias("in_fact"))
    fetch_cols = (
        F.col("row_id").alias("fetch_id"),
        "job_title",
        "median_salary_egp",
        "hard_skills",
    )
    report = load_log.join(fact_links, "job_link", "left").fillna(False, "in_fact")
    return report.select("run_date", "job_link", *fetch_cols, "removed_rows", "in_fact")


def expire_history(spark: SparkSession, warehouse: Warehouse, keep: int) -> DataFrame:
    """Expire all but the latest ``keep`` versions of each dataset and return the orphan files that can be deleted.

    Raw table versions referenced by the views of retained builds are also kept.
    """
    locations = [
        path
        for path in (warehouse.star, warehouse.raw, warehouse.handoff)
        if Dataset(spark, path).version
    ]
    if not locations:
        raise LookupError(f"nothing has been published under {warehouse.root}")
    retained_builds = range(
        retention.expire_versions(spark, warehouse.star, keep),
        Dataset(spark, warehouse.star).version + 1,
    )
    referenced_versions = [
        Dataset(spark, warehouse.star, version).notes["built_from"]["source_version"]
        for version in retained_builds
    ]
    retention.expire_versions(
        spark, warehouse.raw, keep, filter(None, referenced_versions)
    )
    retention.expire_versions(spark, warehouse.handoff, keep)
    return reduce(
        DataFrame.union,
        (retention.unneeded_files(spark, location) for location in locations),
    )
