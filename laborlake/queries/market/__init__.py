"""Labor market analytics queries over the stored postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.analytics import (
    careers,
    demand,
    employers,
    experience,
    market,
    pay,
    similar,
    sketches,
    skill_network,
)
from laborlake.functions.postings import join_names
from laborlake.queries.warehouse import stg_job_postings
from laborlake.schemas import SKILL_COLUMNS
from laborlake.sources.dataset import publish_table
from laborlake.sources.scratch import create_scratch_folder


def _read_market_postings(
    spark: SparkSession, folder: str, with_skills: bool = True
) -> DataFrame:
    return market.market_postings(stg_job_postings(spark, folder), with_skills)


def market_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated postings with their names, salaries, dates and skills."""
    return _read_market_postings(spark, sf_dir).withColumns(
        {name: join_names(name) for name in SKILL_COLUMNS}
    )


def top_skills_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most in-demand skills per country, with the salaries of postings that require them."""
    return demand.top_skills_by_country(_read_market_postings(spark, sf_dir))


def skill_demand_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly demand for each skill."""
    return demand.weekly_skill_demand(_read_market_postings(spark, sf_dir))


def emerging_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank occupations by growth in their share of new postings."""
    return demand.emerging_roles(
        _read_market_postings(spark, sf_dir, with_skills=False)
    )


def market_dashboard_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return a table of dashboard totals by month, country, employment type and flexibility."""
    totals = demand.dashboard_cube(
        _read_market_postings(spark, sf_dir, with_skills=False)
    )
    return publish_table(
        create_scratch_folder(spark, "dashboard"), "market_dashboard_cube", totals
    )


def salary_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly salary range per occupation and country."""
    return pay.salary_ranges(_read_market_postings(spark, sf_dir, with_skills=False))


def skill_salary_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the salaries of postings with and without each skill, per country."""
    return pay.skill_premiums(_read_market_postings(spark, sf_dir))


def company_hiring_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each employer's hiring activity."""
    return employers.hiring_profiles(_read_market_postings(spark, sf_dir))


def repost_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hiring episodes of each opening, to identify long-open or repeatedly reposted jobs."""
    return employers.repost_episodes(stg_job_postings(spark, sf_dir))


def employer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group company names that resolve to the same employer."""
    return employers.identity_groups(stg_job_postings(spark, sf_dir))


def occupation_skill_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the core hard skills of each occupation."""
    return careers.core_skills(_read_market_postings(spark, sf_dir))


def career_skill_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each occupation's five nearest neighbors, with the skill gap and salary difference."""
    return careers.skill_gaps(_read_market_postings(spark, sf_dir))


def career_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of feasible job transitions needed to get from each occupation to every other."""
    return careers.career_paths(_read_market_postings(spark, sf_dir))


def skill_learning_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten hard skills per occupation, ordered to maximize posting coverage."""
    return careers.learning_plans(_read_market_postings(spark, sf_dir))


def experience_requirements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share and salary of postings a candidate qualifies for, by occupation and years of experience."""
    return experience.experience_levels(stg_job_postings(spark, sf_dir))


def skill_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return skill_network.skill_pairs(_read_market_postings(spark, sf_dir))


def frequent_skill_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all frequent itemsets of required skills."""
    return skill_network.skill_bundles(_read_market_postings(spark, sf_dir))


def skill_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each skill's centrality in the skill co-occurrence graph."""
    return skill_network.skill_centrality(_read_market_postings(spark, sf_dir))


def similar_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each posting, return up to five postings with similar skills from other employers in the same country."""
    return similar.similar_postings(_read_market_postings(spark, sf_dir))


def approx_skill_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of employers and links for each skill, per month and overall."""
    return sketches.skill_reach(stg_job_postings(spark, sf_dir))


def approx_salary_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate salary percentiles per country and month over the full stored history."""
    return sketches.pay_quantiles(stg_job_postings(spark, sf_dir))
