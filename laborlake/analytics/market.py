"""Denormalized base table for the market analyses: one row per opening, with its pay, dates and skills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions import postings
from laborlake.functions.postings import OPENING_KEY
from laborlake.operators.star import deduplicate_postings
from laborlake.schemas import SKILL_COLUMNS


def filter_valid_postings(staged: DataFrame) -> DataFrame:
    """Keep staged rows that have a title and an employer, and fill missing location fields with empty strings."""
    return staged.where(
        (F.col("job_title") != "") & (F.col("company_name") != "")
    ).withColumns(postings.fill_missing_place())


def _deduplicate_postings(df: DataFrame) -> DataFrame:
    pay = postings.valid_pay_or_null(F.col("median_salary_egp")).alias("pay")
    attributes = F.struct(
        "row_id",
        "employment_type",
        "job_flexibility",
        F.col("mapped_onet_title").alias("occupation"),
        pay,
    )
    # The groupBy adds no shuffle. It tells the optimizer the join key is unique, so an unused join is eliminated.
    return (
        deduplicate_postings(df)
        .groupBy(*OPENING_KEY)
        .agg(F.first(attributes).alias("kept"))
    )


def market_postings(staged: DataFrame, with_skills: bool = True) -> DataFrame:
    """Return one posting per title, employer and location.

    The id, employment terms, ``occupation`` and ``pay`` come from the row retained in the fact table. The dates,
    ``links`` count and sorted ``hard_skills`` and ``soft_skills`` arrays are aggregated over all the opening's rows.

    Descriptions are shuffled once to select the retained row, or not at all if none of its columns is used.
    Skills are exploded and collected into sets, so a posting's size is bounded by the number of distinct
    skill names, regardless of how often it was reposted.
    """
    observations = valid_postings = filter_valid_postings(staged)
    skill_columns = list(SKILL_COLUMNS) if with_skills else []
    if with_skills:
        zipped_skills = F.arrays_zip(
            *(postings.split_names(column).alias(column) for column in skill_columns)
        )
        observations = valid_postings.withColumn(
            "names", F.explode_outer(zipped_skills)
        )
    histories = observations.groupBy(*OPENING_KEY).agg(
        F.min("fetched_at").cast("date").alias("first_seen"),
        F.max("fetched_at").cast("date").alias("last_seen"),
        F.count_distinct("job_url").alias("links"),
        *(
            F.sort_array(F.collect_set(f"names.{column}")).alias(column)
            for column in skill_columns
        ),
    )
    attribute_columns = (
        f"kept.{name}"
        for name in ("employment_type", "job_flexibility", "occupation", "pay")
    )
    joined = histories.join(
        _deduplicate_postings(valid_postings).hint("merge"), list(OPENING_KEY), "left"
    )
    return joined.select(
        "kept.row_id",
        *OPENING_KEY,
        *attribute_columns,
        "first_seen",
        "last_seen",
        "links",
        *skill_columns,
    )


def posting_skills() -> Column:
    """Return the sorted, distinct union of a market posting's hard and soft skills."""
    return F.sort_array(F.array_union("hard_skills", "soft_skills"))
