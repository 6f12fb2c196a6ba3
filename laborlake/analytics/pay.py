"""Pay statistics by occupation and by skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.analytics.market import posting_skills
from laborlake.functions.arrays import first_where
from laborlake.operators.percentiles import exact_percentiles
from laborlake.sources.scratch import checkpoint_eagerly

PAY_PERCENTILES = {"p10_pay": 0.1, "median_pay": 0.5, "p90_pay": 0.9}


def salary_ranges(postings: DataFrame) -> DataFrame:
    """Return the min, max, mean and exact percentiles of monthly pay per occupation and country."""
    group_cols = ["occupation", "country"]
    postings = checkpoint_eagerly(
        postings.where(F.col("occupation").isNotNull()).select(*group_cols, "pay")
    )
    summary = postings.groupBy(*group_cols).agg(
        F.count("*").alias("postings"),
        F.count("pay").alias("priced_postings"),
        F.min("pay").alias("min_pay"),
        F.max("pay").alias("max_pay"),
        F.avg("pay").alias("mean_pay"),
    )
    ranges = summary.join(
        exact_percentiles(postings, group_cols, "pay", PAY_PERCENTILES),
        group_cols,
        "left",
    )
    return ranges.select(
        *group_cols,
        "postings",
        "priced_postings",
        "min_pay",
        *PAY_PERCENTILES,
        "max_pay",
        "mean_pay",
    )


def skill_premiums(postings: DataFrame, min_postings: int = 5) -> DataFrame:
    """Compare the mean pay of postings with and without each skill, per country."""
    # Append a null sentinel skill to compute country totals. Subtracting a skill's totals gives those without it.
    skills = F.array_append(posting_skills(), F.lit(None).cast("string"))
    exploded_skills = postings.where(F.col("pay").isNotNull()).select(
        "country", "pay", F.explode(skills).alias("skill_name")
    )
    # Sum pay per magnitude band so an extreme outlier can't cause catastrophic cancellation in the subtraction.
    band_totals = exploded_skills.groupBy(
        "country", "skill_name", F.floor(F.log2("pay") / 8).alias("band")
    ).agg(F.count("*").alias("postings"), F.sum("pay").alias("paid"))
    skill_totals = band_totals.groupBy("country", "skill_name").agg(
        F.sum("postings").alias("postings_with"),
        F.sum("paid").alias("paid"),
        F.collect_list(F.struct("band", "postings", "paid")).alias("bands"),
    )

    def add_pay_without_skill(acc: Column, band: Column) -> Column:
        skill_band = first_where(
            "bands", lambda candidate: candidate["band"] == band["band"]
        )
        band_pay_without = band["paid"] - F.zeroifnull(skill_band["paid"])
        return acc + F.when(skill_band["postings"] == band["postings"], 0).otherwise(
            band_pay_without
        )

    country_totals = F.max(
        F.when(F.col("skill_name").isNull(), F.struct("postings_with", "bands"))
    )
    total_pay_without = F.aggregate(
        F.sort_array("whole.bands"), F.lit(0.0), add_pay_without_skill
    )
    return (
        skill_totals.withColumn(
            "whole", country_totals.over(Window.partitionBy("country"))
        )
        .withColumn(
            "postings_without", F.col("whole.postings_with") - F.col("postings_with")
        )
        .where(
            F.col("skill_name").isNotNull()
            & (F.least("postings_with", "postings_without") >= min_postings)
        )
        .withColumn("mean_pay_with", F.col("paid") / F.col("postings_with"))
        .withColumn(
            "mean_pay_without", F.try_divide(total_pay_without, "postings_without")
        )
        .withColumn("premium", F.try_divide("mean_pay_with", "mean_pay_without"))
        .drop("paid", "bands", "whole")
    )
