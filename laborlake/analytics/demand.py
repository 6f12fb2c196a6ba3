"""Demand rankings and trends for skills and occupations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.analytics.market import posting_skills
from laborlake.operators.joins import look_up, repartition_by_key
from laborlake.operators.percentiles import exact_percentiles
from laborlake.operators.ranking import top_per_key
from laborlake.operators.star import explode_skills
from laborlake.sources.scratch import checkpoint_eagerly

_CUBE_DIMENSIONS = ("month_start", "country", "employment_type", "job_flexibility")


def top_skills_by_country(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return each country's most frequent skills, with each skill's share of postings and median pay."""
    postings = checkpoint_eagerly(
        postings.select("country", "pay", "hard_skills", "soft_skills")
    )
    group_cols = ["country", "skill_name", "skill_type"]
    exploded_skills = explode_skills(
        postings, F.col("hard_skills"), F.col("soft_skills"), "country", "pay"
    )
    demand = exploded_skills.groupBy(*group_cols).agg(F.count("*").alias("postings"))
    top_skills = top_per_key(
        demand,
        ["country"],
        [F.desc("postings"), "skill_name", "skill_type"],
        limit,
        "demand_rank",
    )
    median_pay = exact_percentiles(
        look_up(exploded_skills, top_skills, group_cols, "left_semi"),
        group_cols,
        "pay",
        {"median_pay": 0.5},
    )
    share = (F.col("postings") / F.col("count")).alias("share")
    ranked = top_skills.join(postings.groupBy("country").count(), "country").join(
        median_pay, group_cols, "left"
    )
    return ranked.select(
        "country",
        "demand_rank",
        "skill_name",
        "skill_type",
        "postings",
        share,
        "median_pay",
    )


def weekly_skill_demand(postings: DataFrame) -> DataFrame:
    """Count new postings per skill and week, starting from the skill's first week. Missing weeks are zero-filled."""
    # Append a null sentinel skill to every posting to compute weekly totals in the same pass.
    skills = F.array_append(posting_skills(), F.lit(None).cast("string"))
    exploded_skills = postings.select(
        F.trunc("first_seen", "week").alias("week_start"),
        F.explode(skills).alias("skill_name"),
    )
    counts = checkpoint_eagerly(
        exploded_skills.groupBy("skill_name", "week_start").agg(
            F.count("*").alias("postings")
        )
    )
    totals = counts.where(F.col("skill_name").isNull()).select(
        "week_start", F.col("postings").alias("total")
    )

    series = (
        counts.dropna()
        .groupBy("skill_name")
        .agg(
            F.min("week_start").alias("first_week"),
            F.map_from_entries(
                F.collect_list(F.struct("week_start", "postings"))
            ).alias("by_week"),
        )
    )
    weeks = F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    zero_filled = (
        series.withColumn("last_week", totals.agg(F.max("week_start")).scalar())
        .withColumn("week_start", F.explode(weeks))
        .select(
            "skill_name",
            "week_start",
            F.zeroifnull(F.try_element_at("by_week", "week_start")).alias("postings"),
        )
    )
    skill_window = Window.partitionBy("skill_name").orderBy("week_start")
    return zero_filled.join(totals, "week_start", "left").select(
        "skill_name",
        "week_start",
        "postings",
        (F.col("postings") / F.col("total")).alias("share"),
        (F.col("postings") - F.lag("postings").over(skill_window)).alias(
            "weekly_change"
        ),
        F.avg("postings").over(skill_window.rowsBetween(-3, 0)).alias("four_week_mean"),
    )


def emerging_roles(
    postings: DataFrame,
    recent_days: int = 28,
    earlier_days: int = 84,
    min_postings: int = 3,
) -> DataFrame:
    """Rank occupations by period-over-period growth in their share of new postings."""
    with_occupation = postings.where(F.col("occupation").isNotNull())
    posting_dates = checkpoint_eagerly(
        with_occupation.select("occupation", "company_name", "first_seen")
    )
    with_age = posting_dates.withColumn(
        "age",
        F.date_diff(posting_dates.agg(F.max("first_seen")).scalar(), "first_seen"),
    )
    is_recent = F.col("age") < recent_days
    counts = (
        with_age.where(F.col("age") < recent_days + earlier_days)
        .groupBy("occupation")
        .agg(
            F.count_if(is_recent).alias("recent_postings"),
            F.count_if(~is_recent).alias("earlier_postings"),
            F.count_distinct(F.when(is_recent, F.col("company_name"))).alias(
                "recent_companies"
            ),
        )
    )

    # Unpartitioned windows are safe here: there is at most one row per occupation in the taxonomy.
    periods = ("recent_postings", "earlier_postings")
    shares = [
        (F.col(period) + 1) / (F.sum(period).over(Window.partitionBy()) + 1)
        for period in periods
    ]
    # Period totals are constant across occupations, so this decimal ratio of counts gives the exact ordering.
    growth_sort_key = F.expr(
        "CAST(recent_postings + 1 AS DECIMAL(13, 0)) / CAST(earlier_postings + 1 AS DECIMAL(24, 0))"
    )
    return (
        counts.withColumn("growth", shares[0] / shares[1])
        .where(F.col("recent_postings") >= min_postings)
        .withColumn(
            "growth_rank", F.rank().over(Window.orderBy(growth_sort_key.desc()))
        )
    )


def dashboard_cube(postings: DataFrame) -> DataFrame:
    """Aggregate postings over every grouping set of month, country, employment type and flexibility.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with month as the most significant bit.

    Spark's ``cube`` would shuffle 16 copies of its input to count distinct employers. Pre-aggregating and
    repartitioning by employer lets the copies be generated and merged within a single task.
    """

    def sum_measures(
        df: DataFrame, group_cols: list[str], *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(
                F.sum(name).alias(name)
                for name in ("postings", "priced_postings", "pay")
            ),
            *extra_aggs,
        )

    with_measures = postings.withColumns(
        {
            "month_start": F.trunc("first_seen", "month"),
            "postings": F.lit(1),
            "priced_postings": F.col("pay").isNotNull().cast("int"),
        }
    )
    pre_aggregated = repartition_by_key(
        sum_measures(with_measures, [*_CUBE_DIMENSIONS, "company_name"]), "company_name"
    )
    masked_dims = {
        name: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(_CUBE_DIMENSIONS))
    }
    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(_CUBE_DIMENSIONS) - 1))
    cell_key = ["rolled_up", *_CUBE_DIMENSIONS]
    per_company = sum_measures(
        pre_aggregated.withColumn("rolled_up", F.explode(grouping_ids)).withColumns(
            masked_dims
        ),
        [*cell_key, "company_name"],
    )
    cells = sum_measures(per_company, cell_key, F.count("*").alias("companies"))
    mean_pay = F.try_divide("pay", "priced_postings").alias("mean_pay")
    return cells.select(*cell_key, "postings", "companies", "priced_postings", mean_pay)
