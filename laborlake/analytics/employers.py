"""Employer analytics: hiring profiles, repost episodes and entity resolution of company names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.analytics.market import filter_valid_postings
from laborlake.functions.postings import OPENING_KEY
from laborlake.functions.text import null_if_empty
from laborlake.operators.graph import connected_components
from laborlake.operators.joins import look_up
from laborlake.operators.percentiles import exact_percentiles
from laborlake.operators.ranking import first_per_key
from laborlake.sources.scratch import checkpoint_eagerly


def hiring_profiles(postings: DataFrame) -> DataFrame:
    """Summarize each employer's posting volume, occupations, countries, median pay and top hard skill."""
    company_key = ["company_name"]
    postings = checkpoint_eagerly(
        postings.drop(
            "row_id",
            "job_title",
            "city",
            "governorate",
            "employment_type",
            "soft_skills",
        )
    )
    summary = postings.groupBy(*company_key).agg(
        F.count("*").alias("postings"),
        F.count_if(F.col("links") > 1).alias("reposted"),
        F.count_distinct("occupation").alias("occupations"),
        F.count_distinct(null_if_empty("country")).alias("countries"),
        (F.count_if(F.col("job_flexibility") == "Remote") / F.count("*")).alias(
            "remote_share"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    exploded_skills = postings.select(
        *company_key, F.explode("hard_skills").alias("top_hard_skill")
    )
    top_skill = first_per_key(
        exploded_skills.groupBy(*exploded_skills.columns).count(),
        company_key,
        [F.desc("count"), "top_hard_skill"],
    )
    median_pay = exact_percentiles(postings, company_key, "pay", {"median_pay": 0.5})
    profiles = summary.join(median_pay, company_key, "left").join(
        top_skill, company_key, "left"
    )
    return profiles.select(
        *summary.columns[:-2], "median_pay", "first_seen", "last_seen", "top_hard_skill"
    )


def repost_episodes(staged: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each opening's observations into episodes, splitting on gaps longer than ``max_gap_days``.

    Episodes are numbered over an opening's distinct days, so the window partition stays small even for
    an opening with millions of observations.
    """
    day = F.col("fetched_at").cast("date").alias("day")
    daily_counts = (
        filter_valid_postings(staged)
        .groupBy(*OPENING_KEY, day, "job_url")
        .agg(F.count_distinct("row_id").alias("sightings"))
    )
    daily_counts = checkpoint_eagerly(daily_counts)

    opening_window = Window.partitionBy(*OPENING_KEY).orderBy("day")
    episode_days = (
        daily_counts.select(*OPENING_KEY, "day")
        .distinct()
        .withColumn(
            "after_gap",
            F.date_diff("day", F.lag("day").over(opening_window)) > max_gap_days,
        )
        .select(
            *OPENING_KEY,
            "day",
            (F.count_if("after_gap").over(opening_window) + 1)
            .cast("int")
            .alias("episode_no"),
        )
    )
    episodes = look_up(daily_counts, episode_days, [*OPENING_KEY, "day"]).groupBy(
        *OPENING_KEY, "episode_no"
    )
    return episodes.agg(
        F.min("day").alias("started_on"),
        F.max("day").alias("ended_on"),
        (F.date_diff(F.max("day"), F.min("day")) + 1).alias("days_open"),
        F.sum("sightings").alias("sightings"),
        F.count_distinct("job_url").alias("links"),
    )


def identity_groups(staged: DataFrame) -> DataFrame:
    """Cluster employer names that share a company URL or match case-insensitively.

    Names with the same match key are linked to the smallest name instead of pairwise, so a URL
    shared by many names adds only one edge per name.
    """
    with_company = staged.where(F.col("company_name") != "")
    normalized_url = null_if_empty(
        F.rtrim(F.substring_index("company_url", "?", 1), F.lit("/"))
    ).alias("address")
    url_counts = checkpoint_eagerly(
        with_company.groupBy("company_name", normalized_url).agg(
            F.count_distinct("row_id").alias("rows")
        )
    )

    match_keys = F.create_map(
        F.lit("address"), F.col("address"), F.lit("spelling"), F.lower("company_name")
    )
    name_keys = url_counts.select(
        F.col("company_name").alias("source"),
        F.explode(match_keys).alias("trait", "value"),
    ).dropna()
    representatives = name_keys.groupBy("trait", "value").agg(
        F.min("source").alias("target")
    )
    components = connected_components(
        look_up(name_keys, representatives, ["trait", "value"])
    ).toDF("company_name", "component")

    companies = (
        url_counts.groupBy("company_name")
        .agg(F.sum("rows").alias("rows"))
        .join(components, "company_name", "left")
        .withColumn("component", F.coalesce("component", "company_name"))
    )
    companies = checkpoint_eagerly(companies)
    groups = companies.groupBy("component").agg(
        F.min("company_name").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("rows").alias("group_rows"),
    )
    return look_up(companies, groups, ["component"]).drop("rows", "component")
