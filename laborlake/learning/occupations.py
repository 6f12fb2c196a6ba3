"""Predicting a posting's occupation from its title and skills, trained on past matches.

Each title word and skill is weighted per occupation by the share of that occupation's postings that contain it, and
a posting is assigned the occupation with the highest total weight over its terms. With about a thousand occupations
a dense model would be huge and almost all zeros, so this one is a sparse table that postings are joined to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.analytics.market import posting_skills
from laborlake.learning.features import prefix_terms, title_stems
from laborlake.operators.joins import broadcast_if_small, repartition_by_key
from laborlake.sources.scratch import checkpoint_eagerly, written

# A skill is less predictive of the occupation than a title word.
_SKILL_WEIGHT = 0.2
# Keep a term if it appears in at least this share of an occupation's postings, with at least this lift over other
# postings. This filters out noise, wrong labels, and words such as "senior" that fit any occupation.
_MIN_SHARE = 0.2
_MIN_LIFT = 3
# Smoothing pseudo-count of postings with no terms, which shrinks the shares of rare occupations.
_PRIOR_POSTINGS = 2
# Constant term added to every posting.
_BIAS_TERM = ""


def _terms() -> Column:
    return F.concat(
        title_stems(),
        prefix_terms(posting_skills(), "skill"),
        F.array(F.lit(_BIAS_TERM)),
    )


def fit_occupation_weights(postings: DataFrame) -> DataFrame:
    """Fit the model on postings that have an occupation, returning a table of ``term``, ``occupation`` and ``weight``.

    Weights are integers, so that their sums don't depend on summation order.
    """
    terms = postings.where(F.col("occupation").isNotNull()).select(
        "occupation", F.explode(_terms()).alias("term")
    )
    counts = checkpoint_eagerly(terms.groupBy("term", "occupation").count())
    class_sizes = counts.where(F.col("term") == _BIAS_TERM).select(
        "occupation", F.col("count").alias("postings")
    )

    importance = F.when(F.col("term").startswith("skill:"), _SKILL_WEIGHT).otherwise(
        1.0
    )
    share = F.col("count") / (F.col("postings") + _PRIOR_POSTINGS)
    out_of_class_count = F.sum("count").over(Window.partitionBy("term")) - F.col(
        "count"
    )
    weights = (
        counts.where(F.col("term") != _BIAS_TERM)
        .withColumn(
            "share_elsewhere",
            out_of_class_count / class_sizes.agg(F.sum("postings")).scalar(),
        )
        .join(class_sizes, "occupation")
        .where(
            share >= F.greatest(F.lit(_MIN_SHARE), _MIN_LIFT * F.col("share_elsewhere"))
        )
        .select("term", "occupation", F.floor(1e6 * importance * share).alias("weight"))
    )
    # Postings with no known terms fall back to the most common occupation.
    majority_class = F.min_by("occupation", F.struct(-F.col("postings"), "occupation"))
    return written(
        weights.union(class_sizes.agg(F.lit(_BIAS_TERM), majority_class, F.lit(0)))
    )


def predict_occupations(
    postings: DataFrame, weights: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each posting's ``row_id``, ``passthrough_cols`` and ``predicted_occupation``."""
    group_cols = ["row_id", *passthrough_cols]
    # Repartition first, so that the many posting-occupation pairs are aggregated within their partition.
    terms = repartition_by_key(postings, "row_id").select(
        *group_cols, F.explode(_terms()).alias("term")
    )
    weighted_terms = terms.join(
        broadcast_if_small(weights.withColumnRenamed("occupation", "candidate")), "term"
    )
    scores = weighted_terms.groupBy(*group_cols, "candidate").agg(
        F.sum("weight").alias("score")
    )
    best_candidate = F.min_by("candidate", F.struct(-F.col("score"), "candidate"))
    return scores.groupBy(*group_cols).agg(best_candidate.alias("predicted_occupation"))
