"""Required years of experience, and the share of each occupation's postings available at each level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.analytics.market import filter_valid_postings
from laborlake.functions.postings import valid_pay_or_null
from laborlake.functions.tokens import sentences, tokens
from laborlake.operators.percentiles import exact_percentiles
from laborlake.operators.star import deduplicate_postings
from laborlake.sources.scratch import written

# Matches a number, or both bounds of a range, followed by "year" or "years" in space-joined tokens.
_YEARS = r"(?<![^ ])((?:[0-9]{1,2}\+? ){1,2})years?(?![^ ])"
_UNSTATED = -1


def years_required(description: Column | str) -> Column:
    """Extract the maximum years required in sentences mentioning experience, or null if none. "3-5 years" yields 3."""

    def parse_lower_bound(range_text: Column) -> Column:
        return F.array_min(
            F.regexp_extract_all(range_text, F.lit("[0-9]+"), 0).cast("array<int>")
        )

    def extract_max_years(words: Column) -> Column:
        return F.array_max(
            F.transform(
                F.regexp_extract_all(F.array_join(words, " "), F.lit(_YEARS), 1),
                parse_lower_bound,
            )
        )

    # Pre-filter by substring to avoid tokenizing most sentences.
    candidates = F.filter(
        sentences(description),
        lambda sentence: F.lower(sentence).contains("experience"),
    )
    tokenized = F.transform(candidates, lambda sentence: tokens(sentence))
    return F.array_max(
        F.transform(
            F.filter(tokenized, lambda words: F.array_contains(words, "experience")),
            extract_max_years,
        )
    )


def experience_levels(staged: DataFrame) -> DataFrame:
    """Return the deduplicated posting count and exact median pay per occupation and ``years_required``.

    ``open_share`` is the cumulative share of the occupation's postings that require at most that many years.
    It includes postings with no stated requirement, which also get their own row with null ``years_required``.
    """
    group_cols = ["occupation", "years_required"]
    years = F.coalesce(years_required("job_description"), F.lit(_UNSTATED))
    deduplicated = deduplicate_postings(filter_valid_postings(staged)).dropna(
        subset="mapped_onet_title"
    )
    pay = valid_pay_or_null(F.col("median_salary_egp"))
    postings = written(
        deduplicated.select("mapped_onet_title", years, pay).toDF(*group_cols, "pay")
    )

    # Window partitions stay small: an occupation has at most 101 experience levels.
    occupation_window = Window.partitionBy("occupation")
    posting_count = F.sum("postings")
    return (
        postings.groupBy(*group_cols)
        .agg(F.count("*").alias("postings"))
        .withColumn(
            "open_share",
            posting_count.over(occupation_window.orderBy("years_required"))
            / posting_count.over(occupation_window),
        )
        .join(
            exact_percentiles(postings, group_cols, "pay", {"median_pay": 0.5}),
            group_cols,
            "left",
        )
        .withColumn("years_required", F.nullif("years_required", F.lit(_UNSTATED)))
    )
