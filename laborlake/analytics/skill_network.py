"""Skill co-occurrence analysis: pairs, frequent itemsets (bundles) and graph centrality."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.analytics.market import posting_skills
from laborlake.operators.graph import symmetrize_edges, page_rank
from laborlake.operators.joins import broadcast_if_small, look_up, repartition_by_key
from laborlake.sources.scratch import checkpoint_eagerly, written

MIN_COOCCURRENCES = 5
# Longer lists are repartitioned so that their pairs are counted across many tasks.
_LONG_LIST_THRESHOLD = 100


def _count_skill_lists(postings: DataFrame) -> DataFrame:
    """Count the ``postings`` for each distinct sorted list of ``skills``."""
    return checkpoint_eagerly(
        postings.groupBy(posting_skills().alias("skills")).agg(
            F.count("*").alias("postings")
        )
    )


def _find_frequent_skills(skill_lists: DataFrame, min_postings: int) -> DataFrame:
    exploded = skill_lists.select(F.explode("skills").alias("skill"), "postings")
    counts = exploded.groupBy("skill").agg(F.sum("postings").alias("postings"))
    return broadcast_if_small(written(counts.where(F.col("postings") >= min_postings)))


def _filter_skill_lists(skill_lists: DataFrame, skills: DataFrame) -> DataFrame:
    """Keep only the given skills in each list."""
    keyed_lists = skill_lists.withColumn(
        "list_id", F.unhex(F.md5(F.array_join("skills", ",")))
    )
    matched_skills = look_up(
        keyed_lists.withColumn("skill", F.explode("skills")),
        skills,
        ["skill"],
        "left_semi",
    )
    filtered_lists = matched_skills.groupBy("list_id", "postings").agg(
        F.sort_array(F.collect_list("skill")).alias("skills")
    )
    return filtered_lists.select("skills", "postings")


def _explode_with_suffixes(skill_lists: DataFrame, output_col: str) -> DataFrame:
    """Explode each list into one row per skill, leaving only the subsequent skills in ``skills``."""
    exploded = skill_lists.select(
        "*", F.posexplode("skills").alias("position", output_col)
    )
    return exploded.withColumn(
        "skills", F.slice("skills", F.col("position") + 2, F.size("skills"))
    ).drop("position")


def skill_pairs(
    postings: DataFrame, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return the skill pairs found in at least ``min_cooccurrences`` postings, with their Jaccard index and lift.

    Identical lists are exploded once, and pair counts are aggregated map-side. Very long lists are first
    pruned of skills too rare to be in any pair, then repartitioned across the cluster.
    """
    skill_lists = _count_skill_lists(postings)
    frequent_skills = _find_frequent_skills(skill_lists, min_cooccurrences)
    is_long = F.size("skills") > _LONG_LIST_THRESHOLD
    long_list_rows = repartition_by_key(
        _explode_with_suffixes(
            _filter_skill_lists(skill_lists.where(is_long), frequent_skills), "skill_a"
        ),
        "skills",
    )
    pairs = (
        _explode_with_suffixes(skill_lists.where(~is_long), "skill_a")
        .unionByName(long_list_rows)
        .select("skill_a", F.explode_outer("skills").alias("skill_b"), "postings")
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("together"))
        .where(F.col("together") >= min_cooccurrences)
        .join(frequent_skills.toDF("skill_a", "postings_a"), "skill_a")
        .join(frequent_skills.toDF("skill_b", "postings_b"), "skill_b")
    )
    pair_count = F.col("together")
    count_a = F.col("postings_a")
    count_b = F.col("postings_b")
    total_postings = skill_lists.agg(F.sum("postings").cast("double")).scalar()
    return pairs.select(
        "skill_a",
        "skill_b",
        pair_count,
        count_a,
        count_b,
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
        (pair_count * total_postings / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def skill_bundles(
    postings: DataFrame,
    min_postings: int = MIN_COOCCURRENCES,
    support_divisor: int = 200,
) -> DataFrame:
    """Find itemsets of two or more skills with at least ``min_postings`` postings and ``1 / support_divisor`` support.

    Uses Apriori (Agrawal and Srikant, 1994): only frequent itemsets are extended, one skill at a time.
    Each itemset size takes one pass over the distinct lists, with counts aggregated before the shuffle.
    """
    skill_lists = _count_skill_lists(postings)
    total_postings = skill_lists.agg(F.zeroifnull(F.sum("postings"))).first()[0]
    min_count = max(min_postings, math.ceil(total_postings / support_divisor))
    filtered_lists = checkpoint_eagerly(
        _filter_skill_lists(
            skill_lists, _find_frequent_skills(skill_lists, min_count)
        ).where(F.size("skills") > 1)
    )

    frontier = _explode_with_suffixes(filtered_lists, "bundle")
    levels = []
    while not levels or not frontier.isEmpty():
        candidates = (
            _explode_with_suffixes(frontier, "skill")
            .withColumn("bundle", F.concat_ws(", ", "bundle", "skill"))
            .drop("skill")
        )
        counts = candidates.groupBy("bundle").agg(
            F.lit(len(levels) + 2).alias("bundle_size"),
            F.sum("postings").alias("postings"),
        )
        levels.append(written(counts.where(F.col("postings") >= min_count)))
        frequent = look_up(
            candidates.where(F.size("skills") > 0),
            broadcast_if_small(levels[-1]),
            ["bundle"],
            "left_semi",
        )
        frontier = written(frequent)
    return reduce(DataFrame.union, levels).withColumn(
        "support", F.try_divide("postings", F.lit(total_postings))
    )


def skill_centrality(postings: DataFrame) -> DataFrame:
    """Compute each skill's weighted PageRank in the :func:`skill_pairs` graph. Transferable skills score high."""
    pairs = skill_pairs(postings).withColumnRenamed("together", "weight")
    ranks = page_rank(symmetrize_edges(pairs, "skill_a", "skill_b", "weight"))
    return ranks.withColumnsRenamed({"node": "skill_name", "rank": "centrality"})
