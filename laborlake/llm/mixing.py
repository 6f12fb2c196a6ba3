"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents a fractional expected copy count, such as 1.4. Rounding these
independently would miss the target by many documents. Instead, each pivotal step randomly transfers mass
(in words) between two fractions, without bias, until one reaches 0 or 1. The other carries over to the next
step of a parallel tree reduction. Steps preserve the total, so only each source's final residual is rounded.

All logic uses DataFrame expressions and hash-based draws, so reruns and task retries are deterministic.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.arrays import first_where, with_value
from laborlake.llm.corpus import (
    join_on_doc_id,
    uniform_draw,
    deduplicate_by_doc_id,
    unwrap_rows,
    words,
    wrap_rows,
)
from laborlake.operators.joins import salted_look_up
from laborlake.sources.scratch import written, materialize_result

FAN_IN = 64
# Masses are fixed-point integers at this scale, so pivotal steps add and subtract exactly.
_MASS_UNITS_PER_WORD = 1 << 30


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Return an expression mapping each source to its weight, or to ``default`` if it is not listed."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([float(weight) for weight in cycle]), position % len(cycle))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_copies: float
) -> DataFrame:
    """Return one row per source with its ``source_size``, ``documents`` count and ``target`` word count."""
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = sources.withColumn(
        "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    cap = F.col("source_size") * float(max_copies)
    # Water-filling: sources reach their caps in this order. Each row computes the words per unit of weight
    # assuming only the preceding sources are capped. The true level is the maximum of these.
    by_headroom = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    preceding = by_headroom.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_headroom.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(all_rows) * float(
        budget
    ) - F.zeroifnull(F.sum(cap).over(preceding))
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(preceding)
    )
    levels = sources.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    target = F.least(cap, F.zeroifnull(F.max("level").over(all_rows)) * F.col("weight"))
    return levels.select("source", "source_size", "documents", target.alias("target"))


def _pivotal_sample(candidates: Column, seed: int) -> Column:
    """Run pivotal sampling over an array of (``full``, ``doc_id``, ``mass``) structs.

    Return the ids that reach their ``full`` mass as ``winners``, and the one fractional ``residual``, if any.
    """

    def pivotal_step(acc: Column, candidate: Column) -> Column:
        pivot = acc["residual"]
        total_mass = pivot["mass"] + candidate["mass"]
        max_mass = F.least(total_mass, pivot["full"])
        min_mass = F.greatest(total_mass - candidate["full"], F.lit(0))
        draw = uniform_draw(F.lit(seed), pivot["doc_id"], candidate["doc_id"])
        pivot_mass = F.when(
            draw * (max_mass - min_mass) < pivot["mass"] - min_mass, max_mass
        ).otherwise(min_mass)
        pair = F.array(
            pivot.withField("mass", pivot_mass),
            candidate.withField("mass", total_mass - pivot_mass),
        )

        def build_state(updated: Column) -> Column:
            selected = F.filter(updated, lambda x: x["mass"] == x["full"])
            residual = first_where(updated, lambda x: x["mass"] % x["full"] != 0)
            return F.struct(
                F.concat(acc["winners"], selected["doc_id"]).alias("winners"),
                residual.alias("residual"),
            )

        return with_value(
            F.when(pivot.isNotNull(), pair).otherwise(F.array(candidate)), build_state
        )

    null_residual = F.lit(None).cast("struct<full: long, doc_id: long, mass: long>")
    initial_state = F.struct(
        F.array().cast("array<long>").alias("winners"), null_residual.alias("residual")
    )
    return F.aggregate(candidates, initial_state, pivotal_step)


def _select_rounded_up_ids(
    fractions: DataFrame, num_nodes: int, seed: int
) -> DataFrame:
    """Return the ids to round up, given rows of ``source``, ``node``, ``full``, ``doc_id`` and ``mass``."""
    # Process large documents first, so the residual tends to be a small one.
    candidates = F.sort_array(
        F.collect_list(F.struct("full", "doc_id", "mass")), asc=False
    )
    selected_dfs = []
    while num_nodes:
        level = written(
            fractions.groupBy("source", "node").agg(
                _pivotal_sample(candidates, seed).alias("outcome")
            )
        )
        selected_dfs.append(level.select(F.explode("outcome.winners").alias("doc_id")))
        parent = F.floor(F.col("node") / FAN_IN).alias("node")
        fractions = level.where("outcome.residual IS NOT NULL").select(
            "source", parent, "outcome.residual.*"
        )
        num_nodes = -(-num_nodes // FAN_IN) if num_nodes > 1 else 0
    return functools.reduce(
        DataFrame.union,
        selected_dfs,
        fractions.where("2 * mass >= full").select("doc_id"),
    )


def _build_plan(
    documents: DataFrame, weight: Column, budget: float, max_copies: float, seed: int
) -> DataFrame:
    word_count = F.size(words("text")).cast("long").alias("size")
    doc_sizes = written(
        documents.select(F.col("doc_id").cast("long"), "source", word_count)
    )
    targets = written(_compute_source_targets(doc_sizes, weight, budget, max_copies))
    num_leaves = F.ceil(F.col("documents") / FAN_IN)
    [max_leaves] = targets.agg(F.zeroifnull(F.max(num_leaves))).first()

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    planned = salted_look_up(
        doc_sizes, targets, ["source"], spread_by=F.xxhash64("doc_id")
    ).withColumn("due", expected_copies)
    fractions = planned.select(
        "source",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), num_leaves).alias("node"),
        (F.col("size") * _MASS_UNITS_PER_WORD).alias("full"),
        "doc_id",
        (
            F.col("size")
            * F.round(F.col("due") % 1 * _MASS_UNITS_PER_WORD).cast("long")
        ).alias("mass"),
    )
    rounded_up = _select_rounded_up_ids(
        fractions.where("mass > 0"), max_leaves, seed
    ).withColumn("extra", F.lit(1))
    copies = (F.floor("due") + F.zeroifnull("extra")).alias("copies")
    return join_on_doc_id(planned, rounded_up, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The result has ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``.

    ``budget`` times the total word count is allocated across sources by ``weight``, an expression evaluated on
    one row per ``source`` with its ``source_size``. Targets are capped at ``max_copies`` times the source size,
    and the excess is redistributed by weight. Each source meets its target to within half of one of its
    documents, because the final residual is rounded half up.

    A null source is treated as its own source. Null or negative weights count as 0, and texts without words get
    no copies. Rows are deduplicated with :func:`~laborlake.llm.corpus.deduplicate_by_doc_id`, other columns are
    ignored, and empty input returns no rows. Documents are never split or truncated.
    """
    deduplicated = deduplicate_by_doc_id(documents.select("doc_id", "text", "source"))
    return materialize_result(
        documents.sparkSession,
        lambda: _build_plan(deduplicated, weight, budget, max_copies, seed),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Deduplicate the documents and replicate each one by its copy count from :func:`plan_mix`.

    Rows with a null id or no plan entry are dropped, as are null texts, which get no copies. All columns pass
    through unchanged regardless of name, and an empty input or plan returns no rows.
    """
    copy_counts = plan.where("copies > 0").select("doc_id", "copies")
    sampled = join_on_doc_id(
        wrap_rows(deduplicate_by_doc_id(documents), "doc_id"), copy_counts
    )
    return unwrap_rows(sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))))
