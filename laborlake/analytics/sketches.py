"""Approximate aggregates over the full stored history, using sketches whose size doesn't depend on the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.analytics.pay import PAY_PERCENTILES
from laborlake.functions.postings import all_skill_names, valid_pay_or_null

# 2^13 registers give a standard error of about 1.1%.
_REGISTER_BITS = 13
# A percentile's rank error is at most 1 / _RANK_ACCURACY of the group's rows.
_RANK_ACCURACY = 1000


def _month_start() -> Column:
    return F.trunc(F.col("fetched_at").cast("date"), "month").alias("month_start")


def skill_reach(staged: DataFrame) -> DataFrame:
    """Estimate the number of distinct employers and links for each skill, per month and overall (period "all").

    The table is scanned once. The overall estimate is the union of the monthly HyperLogLog sketches.
    """
    source_cols = {"companies": "company_name", "links": "job_url"}
    # Hash first so that empty names are counted too; a sketch of strings would skip them.
    hashes = [
        F.when(F.col(column).isNotNull(), F.xxhash64(column)).alias(name)
        for name, column in source_cols.items()
    ]
    hashed = staged.select(_month_start(), *hashes, all_skill_names().alias("skills"))
    monthly_sketches = (
        hashed.withColumn("skill_name", F.explode_outer("skills"))
        .where(F.col("skill_name").isNotNull())
        .groupBy("skill_name", "month_start")
        .agg(
            *(
                F.hll_sketch_agg(name, _REGISTER_BITS).alias(name)
                for name in source_cols
            )
        )
    )
    periods = monthly_sketches.withColumn(
        "period",
        F.explode(F.array(F.date_format("month_start", "yyyy-MM"), F.lit("all"))),
    )
    return periods.groupBy("skill_name", "period").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in source_cols
        )
    )


def pay_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate pay percentiles per country and month. Reposts count separately; duplicate rows count once."""
    pay = valid_pay_or_null(F.col("median_salary_egp")).alias("pay")
    pay_rows = (
        staged.fillna("", ["country"])
        .select("row_id", "country", _month_start(), pay)
        .dropna()
        .distinct()
    )
    monthly_stats = pay_rows.groupBy("country", "month_start").agg(
        F.count("*").alias("priced_rows"),
        F.percentile_approx(
            "pay", list(PAY_PERCENTILES.values()), _RANK_ACCURACY
        ).alias("estimates"),
    )
    estimates = {
        name: F.col("estimates")[position]
        for position, name in enumerate(PAY_PERCENTILES)
    }
    return monthly_stats.withColumns(estimates).drop("estimates")
