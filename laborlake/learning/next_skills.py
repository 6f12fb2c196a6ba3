"""Recommending additional skills for a skill set, based on co-occurrence in postings.

Each skill in the set votes for other skills, weighted by the share of its postings that also list them. The model is a
sparse table joined to the skill sets in tiles of bounded size, so it doesn't need to fit in memory. Votes are
aggregated within each tile, which emits only the top candidates for each set.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.analytics.skill_network import skill_pairs
from laborlake.functions import vote_tally
from laborlake.functions.vote_tally import select_top_candidates
from laborlake.operators.joins import broadcast_if_small, look_up, repartition_by_key
from laborlake.operators.tiles import TILE_KEY, tile_for_cross_join
from laborlake.sources.scratch import written

# Pickle the module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(vote_tally)

# Smoothing pseudo-count of postings with no other skill, which shrinks the votes of rare skills.
_PRIOR_POSTINGS = 5
_SETS_PER_TILE = 100_000
_VOTES_PER_TILE = 2_000_000


class SkillModel(NamedTuple):
    """The ``votes`` of each ``skill`` for each ``candidate``, and every candidate's ``popularity`` rank."""

    votes: DataFrame
    popularity: DataFrame


def fit_skill_model(postings: DataFrame, min_cooccurrences: int = 2) -> SkillModel:
    """Fit the model on ``hard_skills``. Pairs in fewer than ``min_cooccurrences`` postings are dropped as noise.

    Votes are integers, so that their sums don't depend on summation order.
    """
    pairs = skill_pairs(
        postings.withColumn("soft_skills", F.col("hard_skills")), min_cooccurrences
    )
    stack_expr = "stack(2, skill_a, skill_b, postings_a, skill_b, skill_a, postings_b) AS (skill, candidate, postings)"
    directed_pairs = pairs.selectExpr(stack_expr, "together")
    vote = F.floor(1e6 * F.col("together") / (F.col("postings") + _PRIOR_POSTINGS))
    # The unpartitioned ranking window only processes one row per skill name.
    counts = (
        postings.select(F.explode("hard_skills").alias("candidate"))
        .groupBy("candidate")
        .count()
    )
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "candidate"))
    votes = directed_pairs.select("skill", "candidate", vote.alias("vote"))
    return SkillModel(
        written(votes),
        broadcast_if_small(written(counts.select("candidate", rank.alias("place")))),
    )


def _with_voter_index(rows: DataFrame, model: SkillModel) -> DataFrame:
    """Add the popularity rank of each ``skill`` as its ``voter`` index; null if the skill isn't in the model."""
    return look_up(
        rows,
        model.popularity.withColumnsRenamed({"candidate": "skill", "place": "voter"}),
        ["skill"],
    )


def _group_votes_by_candidate(model: SkillModel) -> DataFrame:
    """Return one row per candidate, with its popularity rank (``place``), its ``voters`` and their ``votes``."""
    vote = F.when(
        F.col("voter").isNotNull(),
        F.struct("voter", F.col("vote").cast("int").alias("vote")),
    )
    combined = _with_voter_index(model.votes, model).unionByName(
        model.popularity, allowMissingColumns=True
    )
    grouped = combined.groupBy("candidate").agg(
        F.max("place").alias("place"), F.collect_list(vote).alias("got")
    )
    return grouped.selectExpr(
        "candidate", "place", "got.voter AS voters", "got.vote AS votes"
    )


def recommend_skills(rows: DataFrame, model: SkillModel, limit: int = 5) -> DataFrame:
    """Add ``recommended``: the top ``limit`` skill names not among a row's distinct ``skills``, best first.

    The list is padded with the most popular skills, so it is only shorter if the model has no more candidates.
    """
    skill_sets = repartition_by_key(rows.select("skills").dropna().distinct(), "skills")
    indexed = _with_voter_index(
        skill_sets.withColumn("skill", F.explode_outer("skills")), model
    )
    skill_sets = written(
        indexed.groupBy("skills").agg(F.collect_list("voter").alias("voters"))
    )
    candidate_votes = written(_group_votes_by_candidate(model))

    num_blocks = model.votes.count() // _VOTES_PER_TILE + 1
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(
        max(skill_sets.count() / _SETS_PER_TILE, 2 * parallelism / num_blocks)
    )
    set_tiles, vote_tiles = (
        side.groupBy(*TILE_KEY)
        for side in tile_for_cross_join(
            skill_sets, "skills", num_shards, candidate_votes, "candidate", num_blocks
        )
    )
    top_per_tile = set_tiles.cogroup(vote_tiles).applyInArrow(
        lambda shard, block: select_top_candidates(shard, block, limit),
        "skills array<string>, candidates array<string>, merits array<double>",
    )
    sort_keys = F.zip_with(
        "merits", "candidates", lambda score, name: F.struct(-score, name.alias("name"))
    )
    top_names = F.slice(F.sort_array(F.flatten(F.collect_list(sort_keys))), 1, limit)[
        "name"
    ]
    recommended = look_up(
        rows,
        top_per_tile.groupBy("skills").agg(top_names.alias("recommended")),
        ["skills"],
    )
    return recommended.withColumn("recommended", F.coalesce("recommended", F.array()))


def validate_recommendations(
    postings: DataFrame, model: SkillModel, min_skills: int = 3
) -> DataFrame:
    """Hold out one hard skill per posting, chosen by hash, and report whether it is recommended from the rest."""

    def sampling_key(name: Column) -> Column:
        return F.struct(
            F.md5(F.concat_ws(":", "row_id", name)).alias("draw"), name.alias("name")
        )

    held_out_skill = F.array_min(F.transform("hard_skills", sampling_key))["name"]
    cases = postings.where(F.size("hard_skills") >= min_skills).withColumn(
        "hidden_skill", held_out_skill
    )
    cases = cases.select(
        "row_id",
        "hidden_skill",
        F.array_remove("hard_skills", F.col("hidden_skill")).alias("skills"),
    )
    return recommend_skills(cases, model).select(
        "row_id",
        "hidden_skill",
        F.array_join("recommended", ", ").alias("recommended"),
        F.array_contains("recommended", F.col("hidden_skill")).alias("hit"),
    )
