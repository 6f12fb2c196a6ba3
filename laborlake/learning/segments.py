"""Market segmentation: k-means clustering of postings by hard skills, ignoring titles.

A posting with k skills is a unit vector with 1/sqrt(k) for each. Centroids are stored as a table with a row per skill,
so they don't need to fit in memory. Postings with the same skills are deduplicated and weighted by their count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.operators.joins import broadcast_if_small, look_up
from laborlake.sources.scratch import checkpoint_eagerly, written

MIN_SKILLS = 3


def _array(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _compute_centroids(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Return the coordinate of each ``skill`` in every segment's centroid; null for an empty segment."""

    def segment_sums(column: str) -> list[str]:
        return [
            f"sum(IF(segment = {segment}, {column}, 0))"
            for segment in range(num_segments)
        ]

    entries = assignments.withColumn(
        "mass", F.col("postings") / F.sqrt(F.size("hard_skills"))
    )
    totals = (
        entries.withColumn("skill", F.explode("hard_skills"))
        .groupBy("skill")
        .agg(_array(segment_sums("mass")))
    )
    stats = totals.toDF("skill", "sums").withColumn(
        "sizes", assignments.agg(_array(segment_sums("postings"))).scalar()
    )
    return written(
        stats.select("skill", F.zip_with("sums", "sizes", F.try_divide).alias("centre"))
    )


def _with_centroid_distances(
    skill_sets: DataFrame, centroids: DataFrame, num_segments: int
) -> DataFrame:
    """Add an array of each skill set's squared ``distances`` to the centroids."""
    sq_norms = centroids.agg(
        _array(f"sum(pow(centre[{segment}], 2))" for segment in range(num_segments))
    )
    dot_products = _array(
        f"zeroifnull(sum(centre[{segment}]))" for segment in range(num_segments)
    )
    entries = look_up(
        skill_sets.withColumn("skill", F.explode("hard_skills")),
        broadcast_if_small(centroids),
        ["skill"],
    )
    summed = (
        entries.groupBy(*skill_sets.columns)
        .agg(dot_products.alias("overlaps"))
        .withColumn("lengths", sq_norms.scalar())
    )
    scale = 2 / F.sqrt(F.size("hard_skills"))
    distances = F.zip_with(
        "lengths",
        "overlaps",
        lambda sq_norm, dot_product: 1 + sq_norm - scale * dot_product,
    )
    return summed.select(*skill_sets.columns, distances.alias("distances"))


def segment_postings(
    postings: DataFrame, num_segments: int = 12, min_gain: float = 0.005
) -> DataFrame:
    """Return each posting's ``segment``, the segment size, and its squared ``distance`` to the segment's centroid.

    Initial centroids are the means of the postings that list each of the most frequent skills, which makes the result
    deterministic. Iteration stops when the relative decrease in total distance falls below ``min_gain``.
    """
    eligible = checkpoint_eagerly(
        postings.where(F.size("hard_skills") >= MIN_SKILLS).select(
            "row_id", "hard_skills"
        )
    )
    skill_sets = checkpoint_eagerly(
        eligible.groupBy("hard_skills").agg(F.count("*").alias("postings"))
    )

    exploded = skill_sets.withColumn("skill", F.explode("hard_skills"))
    demand = exploded.groupBy("skill").agg(F.sum("postings").alias("postings"))
    seeds = [
        row.skill
        for row in demand.orderBy(F.desc("postings"), "skill").take(num_segments)
    ]
    assignments = exploded.withColumn(
        "segment", F.array_position(F.lit(seeds), F.col("skill")) - 1
    ).where("segment >= 0")

    cost = float("inf")
    while True:
        distances = _with_centroid_distances(
            skill_sets, _compute_centroids(assignments, num_segments), num_segments
        )
        distances = distances.withColumn("least", F.array_min("distances"))
        nearest = (
            (F.array_position("distances", F.col("least")) - 1)
            .cast("int")
            .alias("segment")
        )
        assignments = checkpoint_eagerly(
            distances.select("hard_skills", "postings", nearest, "least")
        )
        prev_cost = cost
        cost = assignments.agg(
            F.zeroifnull(F.sum(F.col("least") * F.col("postings")))
        ).first()[0]
        if cost <= 0 or cost >= prev_cost * (1 - min_gain):
            break

    final = _with_centroid_distances(
        assignments.drop("least"),
        _compute_centroids(assignments, num_segments),
        num_segments,
    )
    # One row per segment, so it is small enough to broadcast.
    sizes = assignments.groupBy("segment").agg(F.sum("postings").alias("segment_size"))
    return (
        look_up(eligible, final, ["hard_skills"])
        .join(F.broadcast(sizes), "segment")
        .select(
            "row_id",
            F.size("hard_skills").alias("skill_count"),
            "segment",
            "segment_size",
            F.greatest(F.col("distances")[F.col("segment")], F.lit(0.0)).alias(
                "distance"
            ),
        )
    )
