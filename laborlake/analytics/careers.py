"""Career recommendations based on each occupation's required skills.

After the first aggregation, these tables have one row per occupation and skill, or per
occupation pair. Their size is bounded by the taxonomy, regardless of the number of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.postings import join_names
from laborlake.operators.graph import shortest_paths
from laborlake.operators.joins import broadcast_if_small, look_up
from laborlake.operators.percentiles import exact_percentiles
from laborlake.operators.ranking import top_per_key
from laborlake.sources.scratch import checkpoint_eagerly, written

MIN_OCCUPATION_POSTINGS = 5
MIN_SKILL_POSTINGS = 2
# A core skill appears in at least 1 in N of an occupation's postings.
CORE_SKILL_ONE_IN = 5


def core_skills(postings: DataFrame) -> DataFrame:
    """Return each occupation's frequent hard skills, with their share of postings and lift over all occupations."""
    # Append a null sentinel skill to every posting to compute occupation totals in the same pass.
    skills = F.array_append("hard_skills", F.lit(None).cast("string"))
    exploded_skills = postings.dropna(subset=["occupation"]).select(
        "occupation", F.explode(skills).alias("skill_name")
    )
    counts = checkpoint_eagerly(
        exploded_skills.groupBy("occupation", "skill_name").agg(
            F.count("*").alias("skill_postings")
        )
    )
    totals = counts.where(F.col("skill_name").isNull()).selectExpr(
        "occupation", "skill_postings AS occupation_postings"
    )

    skill_postings = F.col("skill_postings")
    occupation_postings = F.col("occupation_postings")
    is_core = (skill_postings >= MIN_SKILL_POSTINGS) & (
        skill_postings * CORE_SKILL_ONE_IN >= occupation_postings
    )
    overall_share = (
        F.col("everywhere") / totals.agg(F.sum(occupation_postings)).scalar()
    )
    return (
        counts.dropna()
        .withColumn(
            "everywhere", F.sum(skill_postings).over(Window.partitionBy("skill_name"))
        )
        .join(totals, "occupation")
        .where((occupation_postings >= MIN_OCCUPATION_POSTINGS) & is_core)
        .withColumn("share", skill_postings / occupation_postings)
        .select(
            "occupation",
            "skill_name",
            occupation_postings,
            skill_postings,
            "share",
            (F.col("share") / overall_share).alias("lift"),
        )
    )


def _find_related_occupations(skills: DataFrame) -> DataFrame:
    """Return ordered occupation pairs that share a core skill, with the target's skill coverage and missing skills."""
    skills = written(skills.select("occupation", "skill_name"))
    required_skills = skills.groupBy(F.col("occupation").alias("to_occupation")).agg(
        F.collect_list("skill_name").alias("needed")
    )
    overlaps = skills.toDF("from_occupation", "skill_name").join(
        skills.toDF("to_occupation", "skill_name"), "skill_name"
    )
    return (
        overlaps.where(F.col("from_occupation") != F.col("to_occupation"))
        .groupBy("from_occupation", "to_occupation")
        .agg(F.collect_list("skill_name").alias("shared"))
        .join(required_skills, "to_occupation")
        .withColumns(
            {
                "coverage": F.size("shared") / F.size("needed"),
                "missing": F.array_except("needed", "shared"),
            }
        )
    )


def skill_gaps(postings: DataFrame, limit: int = 5) -> DataFrame:
    """Return each occupation's top transitions by skill coverage, with the missing skills and median pay ratio."""
    postings = checkpoint_eagerly(
        postings.where(F.col("occupation").isNotNull()).select(
            "occupation", "pay", "hard_skills"
        )
    )
    transitions = _find_related_occupations(core_skills(postings))
    top_transitions = top_per_key(
        transitions,
        ["from_occupation"],
        [F.desc("coverage"), "to_occupation"],
        limit,
        "move_rank",
    )
    median_pay = exact_percentiles(postings, ["occupation"], "pay", {"pay": 0.5})
    return (
        top_transitions.join(
            median_pay.toDF("from_occupation", "from_pay"), "from_occupation", "left"
        )
        .join(median_pay.toDF("to_occupation", "to_pay"), "to_occupation", "left")
        .withColumns(
            {
                "missing_skills": join_names("missing"),
                "pay_ratio": F.col("to_pay") / F.col("from_pay"),
            }
        )
        .select(
            "from_occupation",
            "move_rank",
            "to_occupation",
            "coverage",
            "missing_skills",
            "pay_ratio",
        )
    )


def career_paths(postings: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """Return shortest paths over transitions that meet ``min_coverage``, counting moves and skills to learn."""
    transitions = _find_related_occupations(core_skills(postings)).where(
        F.col("coverage") >= min_coverage
    )
    edges = transitions.select(
        "from_occupation", "to_occupation", F.size("missing")
    ).toDF("source", "target", "cost")
    paths = shortest_paths(edges).select("source", "target", "steps", "cost")
    return paths.toDF("from_occupation", "to_occupation", "moves", "skills_to_learn")


def learning_plans(postings: DataFrame, steps: int = 10) -> DataFrame:
    """Build a learning plan per occupation by greedily adding the hard skill that makes the most postings reachable.

    A posting is reachable once at least half its skills are learned. Ties are broken by highest posting count,
    then by skill name. Each step is one pass over the distinct skill sets of all occupations.
    """
    valid_postings = postings.where(
        F.col("occupation").isNotNull() & (F.size("hard_skills") > 0)
    )
    skill_sets = written(
        valid_postings.groupBy("occupation", "hard_skills").agg(
            F.count("*").alias("postings")
        )
    )
    totals = skill_sets.groupBy("occupation").agg(F.sum("postings").alias("size"))
    empty_plan = F.array().cast(
        "array<struct<skill_name: string, gained_postings: long>>"
    )
    plans = written(
        totals.where(F.col("size") >= MIN_OCCUPATION_POSTINGS).withColumn(
            "plan", empty_plan
        )
    )

    needs_one_more_skill = F.size("missing") == F.floor(F.size("hard_skills") / 2) + 1
    gain = F.when(needs_one_more_skill, F.col("postings")).otherwise(0).alias("gain")
    sort_key = F.struct(-F.col("gained_postings"), -F.col("listed"), "skill_name")
    best_step = F.min_by(
        F.array(F.struct("skill_name", "gained_postings")), sort_key
    ).alias("step")
    for _ in range(steps):
        candidates = (
            look_up(skill_sets, broadcast_if_small(plans), ["occupation"], "inner")
            .withColumn("missing", F.array_except("hard_skills", "plan.skill_name"))
            .select(
                "occupation", "postings", gain, F.explode("missing").alias("skill_name")
            )
            .groupBy("occupation", "skill_name")
            .agg(
                F.sum("gain").alias("gained_postings"),
                F.sum("postings").alias("listed"),
            )
        )
        with_next_step = plans.join(
            candidates.groupBy("occupation").agg(best_step), "occupation", "left"
        )
        plans = written(
            with_next_step.withColumn(
                "plan", F.concat("plan", F.coalesce("step", empty_plan))
            ).drop("step")
        )

    plan_steps = plans.select(
        "occupation", "size", F.posexplode("plan").alias("position", "step")
    )
    cumulative_gain = F.sum("step.gained_postings").over(
        Window.partitionBy("occupation").orderBy("position")
    )
    return plan_steps.select(
        "occupation",
        (F.col("position") + 1).alias("step_no"),
        "step.*",
        cumulative_gain.alias("reached_postings"),
        (cumulative_gain / F.col("size")).alias("reach_share"),
    )
