"""Build occupation guides for an application backend, as one nested JSON document per occupation."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.analytics import careers, market, pay
from laborlake.operators.ranking import top_per_key
from laborlake.plans.star_schema import read_staged_source
from laborlake.session import run_concurrently
from laborlake.sources.dataset import Dataset
from laborlake.sources.scratch import scratch_scope, written

GUIDES_TABLE = "occupation_guides"
TOP_EMPLOYER_COUNT = 10


def _collect_entries(
    df: DataFrame, label_col: str, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Collect an ``entries`` array per occupation, sorted by ``order_by`` and then by label."""
    entry = F.struct(
        F.col(label_col).alias("label"), F.col(value_col).cast("double").alias("value")
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*order_by, entry.alias("entry")))
    )
    return df.groupBy("occupation").agg(sorted_entries["entry"].alias("entries"))


def _pay(postings: DataFrame) -> DataFrame:
    return _collect_entries(pay.salary_ranges(postings), "country", "median_pay")


def _build_skills_section(postings: DataFrame) -> DataFrame:
    return _collect_entries(
        careers.core_skills(postings), "skill_name", "share", -F.col("share")
    )


def _build_plan_section(postings: DataFrame) -> DataFrame:
    return _collect_entries(
        careers.learning_plans(postings), "skill_name", "reach_share", "step_no"
    )


def _moves(postings: DataFrame) -> DataFrame:
    transitions = careers.skill_gaps(postings).withColumnRenamed(
        "from_occupation", "occupation"
    )
    return _collect_entries(transitions, "to_occupation", "coverage", "move_rank")


def _build_employers_section(postings: DataFrame) -> DataFrame:
    counts = postings.groupBy("occupation", "company_name").count()
    top_employers = top_per_key(
        counts,
        ["occupation"],
        [F.desc("count"), "company_name"],
        TOP_EMPLOYER_COUNT,
        "rank",
    )
    return _collect_entries(top_employers, "company_name", "count", "rank")


def _build_demand_section(postings: DataFrame) -> DataFrame:
    counts = postings.groupBy(
        "occupation", F.date_format("first_seen", "yyyy-MM").alias("month")
    ).count()
    return _collect_entries(counts, "month", "count")


SECTION_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "pay": _pay,
    "skills": _build_skills_section,
    "plan": _build_plan_section,
    "moves": _moves,
    "employers": _build_employers_section,
    "demand": _build_demand_section,
}


def build_occupation_guides(postings: DataFrame) -> DataFrame:
    """Aggregate market postings to one row per occupation, with six possibly empty ``label``/``value`` arrays.

    The sections are median pay by country, core skills with their shares, a learning plan with the share of
    postings reachable at each step, the most similar occupations with their skill coverage, top employers,
    and new postings by month. Array sizes don't grow with the number of postings. The input is scanned once,
    and the six sections are built concurrently.
    """
    required_cols = (
        "occupation",
        "country",
        "company_name",
        "pay",
        "first_seen",
        "hard_skills",
    )
    postings = written(postings.dropna(subset="occupation").select(*required_cols))
    section_dfs = run_concurrently(
        postings.sparkSession,
        [partial(builder, postings) for builder in SECTION_BUILDERS.values()],
    )
    sections = reduce(
        DataFrame.union,
        (
            df.withColumn("section", F.lit(name))
            for name, df in zip(SECTION_BUILDERS, section_dfs)
        ),
    )

    def collect_section(name: str) -> Column:
        return F.flatten(
            F.collect_list(F.when(F.col("section") == name, F.col("entries")))
        ).alias(name)

    return sections.groupBy("occupation").agg(*map(collect_section, SECTION_BUILDERS))


def run_guides(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Build guides from a raw table snapshot or plain Parquet, and overwrite the published JSON Lines output."""
    source = Dataset(spark, source_path)
    target = Dataset(spark, target_path)
    staged = read_staged_source(
        spark, source.location, source.version, str(datetime.date.today())
    )
    with scratch_scope(spark):
        target.replace(
            GUIDES_TABLE,
            build_occupation_guides(market.market_postings(staged)),
            file_format="json",
        )
    target.commit(source=source.location, source_version=source.version)


def read_entries(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the published guides as one row per entry, numbered from 1 within each ``section``."""
    guides = (
        Dataset(spark, target_path)
        .read(GUIDES_TABLE)
        .unpivot("occupation", list(SECTION_BUILDERS), "section", "entries")
    )
    entries = guides.select(
        "occupation", "section", F.posexplode("entries").alias("position", "entry")
    )
    return entries.select(
        "occupation", "section", (F.col("position") + 1).alias("entry_no"), "entry.*"
    )
