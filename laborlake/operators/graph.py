"""Iterative graph algorithms on edge tables. Iteration state is checkpointed to the shared scratch directory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.operators.joins import broadcast_if_small, look_up, repartition_by_key
from laborlake.sources.scratch import checkpoint_eagerly, written

# Iterations that run as one plan before the state is checkpointed and tested for convergence.
_SEARCH_STEPS_PER_CHECKPOINT = 3
_RANK_STEPS_PER_CHECKPOINT = 8
_ONE_STEP = 1 << 32


def symmetrize_edges(
    edges: DataFrame, source_column: str, target_column: str, *extra_columns: str
) -> DataFrame:
    """Expand each undirected edge into two directed (``source``, ``target``) rows in one pass over ``edges``."""
    directed_edges = [
        F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
        for source, target in (
            (source_column, target_column),
            (target_column, source_column),
        )
    ]
    return edges.select(F.inline(F.array(*directed_edges)), *extra_columns)


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a two-column mapping from old to new labels."""
    for endpoint in ("source", "target"):
        edges = (
            look_up(edges, labels.toDF(endpoint, "_label"), [endpoint])
            .withColumn(endpoint, F.col("_label"))
            .drop("_label")
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a representative node of its ``component``.

    Edges run from ``source`` to ``target``; self-loops are ignored.

    Each iteration contracts every node into the member of its neighbourhood with the smallest hash, then repeats
    on the contracted graph with a new hash (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Even a long chain takes logarithmically many iterations, each on a smaller graph.
    The first iteration orders by node value, so a star centred on its smallest node needs only one.
    """

    def node_priority(column: str, iteration: int) -> Column:
        node_hash = F.xxhash64(F.lit(iteration), column) if iteration else F.lit(0)
        return F.struct(node_hash.alias("hash"), F.col(column).alias("node"))

    def canonicalize_edges(df: DataFrame) -> DataFrame:
        ordered = df.select(
            F.least("source", "target"), F.greatest("source", "target")
        ).toDF("source", "target")
        return written(ordered.where(F.col("source") != F.col("target")).distinct())

    edges = canonicalize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        min_priority = F.min(
            F.least(
                node_priority("source", len(contractions)),
                node_priority("target", len(contractions)),
            )
        )
        neighbourhoods = symmetrize_edges(edges, "source", "target").groupBy("source")
        leaders = written(neighbourhoods.agg(min_priority["node"].alias("leader")))
        edges = canonicalize_edges(_relabel_edges(edges, leaders))
        contractions.append(leaders)

    components = contractions.pop() if contractions else edges
    for leaders in reversed(contractions):
        resolved = look_up(leaders, components.toDF("leader", "final"), ["leader"])
        components = resolved.select("source", F.coalesce("final", "leader"))
    return components.toDF("node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` from each ``source`` to every other reachable ``target``.

    ``cost`` is the lowest integer cost among the paths with that many steps.

    Runs a breadth-first search from all nodes at once, extending only the frontier. Paths stay partitioned
    by source, so an iteration needs no shuffle as long as the edges are small enough to broadcast.
    """
    edges = checkpoint_eagerly(edges)
    # Numeric IDs are much shorter keys than names. Materialize them so that every reader sees the same IDs.
    nodes = symmetrize_edges(edges, "source", "target").select("source").distinct()
    node_ids = written(nodes.withColumn("number", F.monotonically_increasing_id()))
    indexed_edges = _relabel_edges(edges, node_ids)
    # Pack steps (upper 32 bits) and cost (lower 32 bits) into one long, so that the minimum is the best path.
    one_hop_paths = indexed_edges.select(
        "source", "target", (F.col("cost") + _ONE_STEP).alias("length")
    )
    paths = written(one_hop_paths.union(node_ids.select("number", "number", F.lit(0))))
    next_hops = broadcast_if_small(paths.toDF("via", "next", "further"))

    # Store the frontier's path length in a column so that all iterations reuse the same generated code.
    is_frontier = F.col("length") >= F.col("horizon")
    frontier_node = F.when(is_frontier, F.col("target"))
    paths = paths.withColumn("horizon", F.lit(_ONE_STEP))
    while not paths.where(is_frontier).isEmpty():
        paths = repartition_by_key(paths, "source")
        for _ in range(_SEARCH_STEPS_PER_CHECKPOINT):
            paths = (
                paths.join(next_hops, frontier_node == F.col("via"), "left")
                .groupBy("source", F.coalesce("next", "target").alias("target"))
                .agg(
                    F.min(F.col("length") + F.zeroifnull("further")).alias("length"),
                    (F.max("horizon") + _ONE_STEP).alias("horizon"),
                )
            )
        paths = checkpoint_eagerly(paths)
    unpacked = {
        "steps": F.floor(F.col("length") / _ONE_STEP),
        "cost": F.col("length") % _ONE_STEP,
    }
    named_paths = _relabel_edges(
        paths.where(F.col("source") != F.col("target")),
        node_ids.select("number", "source"),
    )
    return named_paths.select(
        "source",
        "target",
        *(expr.cast("int").alias(name) for name, expr in unpacked.items()),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph. ``edges`` lists each positive-weight edge in both directions.

    Returns ``node``, ``neighbours``, ``strength`` and ``rank``. The L1 error of the ranks is at most
    ``tolerance``. The iteration matrix of an undirected graph has real eigenvalues, so Chebyshev
    acceleration applies (Golub and Varga, 1961) and saves over two thirds of the iterations.
    """
    edges = checkpoint_eagerly(edges.select("source", "target", "weight"))
    nodes = checkpoint_eagerly(
        edges.groupBy(F.col("source").alias("node")).agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    node_count = max(nodes.count(), 1)
    # A zero-weight self-loop passes each node its own state, so an iteration reads the state only once.
    transitions = written(
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("strength")).alias("share"),
        )
        .union(nodes.select("node", "node", F.lit(0.0)))
    )

    def node_state(column: str) -> Column:
        return F.max(F.when(F.col("source") == F.col("target"), F.col(column)))

    unaccelerated_rank = (
        F.sum(F.col("share") * F.col("rank")) + (1 - damping) / node_count
    )
    next_state = [
        (
            node_state("previous")
            + node_state("boost") * (unaccelerated_rank - node_state("previous"))
        ).alias("rank"),
        node_state("rank").alias("previous"),
        (
            1
            / (
                1
                - damping**2
                / 4
                * F.when(node_state("boost") == 1, 2).otherwise(node_state("boost"))
            )
        ).alias("boost"),
        unaccelerated_rank.alias("plain"),
    ]
    # One unaccelerated iteration moves a vector by at least (1 - damping) times its distance from the solution.
    error_bound = (
        F.zeroifnull(F.sum(F.abs(F.col("plain") - F.col("previous"))))
        * damping
        / (1 - damping)
    )

    uniform_rank = F.lit(1 / node_count)
    state = (
        nodes.select("node")
        .toDF("source")
        .withColumns(
            {"rank": uniform_rank, "previous": uniform_rank, "boost": F.lit(1.0)}
        )
    )
    error = math.inf
    while error > tolerance:
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            contributions = transitions.join(state, "source").groupBy("target")
            state = contributions.agg(*next_state).withColumnRenamed("target", "source")
        state = checkpoint_eagerly(state)
        [error] = state.agg(error_bound).first()
    return nodes.join(state.select("source", "plain").toDF("node", "rank"), "node")
