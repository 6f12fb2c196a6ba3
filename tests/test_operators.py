"""Tests comparing the generic operators with brute-force results on random and edge-case inputs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlake import schemas
from laborlake.operators import graph
from laborlake.operators.columns import conform_to_schema
from laborlake.operators.joins import as_of_join
from laborlake.operators.percentiles import exact_percentiles
from tests.support import timestamp_at, collect_dicts, make_df, collect_tuples


def test_conform_to_schema_matches_columns_by_name(spark):
    df = make_df(
        spark, "stray int, `Job Title` string, record_id int", [(1, "Clerk", 7)]
    )
    conformed_df = conform_to_schema(df, schemas.HANDOFF_RECORDS)
    assert conformed_df.schema.simpleString() == schemas.HANDOFF_RECORDS.simpleString()
    assert collect_dicts(conformed_df) == [
        dict.fromkeys(schemas.HANDOFF_RECORDS.names)
        | {"record_id": 7, "job_title": "Clerk"}
    ]


def test_percentiles_are_exact(spark):
    rng = random.Random(8)
    groups = {
        "hot": [rng.lognormvariate(10, 1) for _ in range(3000)],
        "tied": [float(rng.randrange(4)) for _ in range(100)],
        "signed": [rng.uniform(-1e9, 1e9) for _ in range(11)],
        "close": [1000 + i / 1e6 for i in range(50)],
        "pair": [1e-300, 1e150],
        "single": [5.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("empty", None)]
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    actual = collect_tuples(
        exact_percentiles(
            make_df(spark, "key string, value double", rows),
            ["key"],
            "value",
            quantiles,
        )
    )
    assert [key for key, *_ in actual] == sorted(groups)
    for key, *percentiles in actual:
        assert percentiles == pytest.approx(
            np.quantile(groups[key], list(quantiles.values())), rel=1e-12
        )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_event_across_hours(spark, forward):
    rng = random.Random(9)

    def generate_rows(count: int, keys: list) -> list[tuple]:
        return [
            (n, rng.choice(keys), timestamp_at(1, minute=20 * rng.randrange(200)))
            for n in range(count)
        ]

    rows = generate_rows(400, ["a", "a", "b", "c", None])
    events = generate_rows(120, ["a"] * 8 + ["b", None])
    schema = "id int, key string, time timestamp_ntz"
    events_df = make_df(spark, schema, events).withColumn(
        "event", F.struct("time", "id")
    )
    joined_df = as_of_join(
        make_df(spark, schema, rows), events_df, ["key"], "time", "event", forward
    )

    def find_nearest_event_id(key, time):
        key_matches = [
            (event_time, event_id)
            for event_id, event_key, event_time in events
            if key is not None and event_key == key
        ]
        candidates = sorted(
            event
            for event in key_matches
            if (event[0] >= time if forward else event[0] <= time)
        )
        return candidates[0 if forward else -1][1] if candidates else None

    actual = collect_tuples(joined_df.select("id", F.col("event.id").alias("found")))
    assert actual == [
        (row_id, find_nearest_event_id(key, time)) for row_id, key, time in rows
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(2001, 2000), (3000, 3000)]
    )
    members = defaultdict(list)
    for node, component in collect_tuples(
        graph.connected_components(make_df(spark, "source int, target int", edges))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(301)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_shortest_paths_prefer_fewer_hops_to_lower_cost(spark):
    edges = [
        ("a", "b", 0),
        ("b", "c", 1),
        ("a", "c", 9),
        ("c", "a", 2),
        ("c", "d", 1),
        ("b", "d", 5),
    ]
    paths_df = graph.shortest_paths(
        make_df(spark, "source string, target string, cost int", edges)
    )
    assert collect_tuples(paths_df, "source", "target", "steps", "cost") == [
        ("a", "b", 1, 0),
        ("a", "c", 1, 9),
        ("a", "d", 2, 5),
        ("b", "a", 2, 3),
        ("b", "c", 1, 1),
        ("b", "d", 1, 5),
        ("c", "a", 1, 2),
        ("c", "b", 2, 2),
        ("c", "d", 1, 1),
    ]


def test_page_rank_of_disconnected_bipartite_components(spark):
    edges_df = make_df(
        spark,
        "a string, b string, weight bigint",
        [("hub", "x", 1), ("hub", "y", 1), ("p", "q", 7)],
    )
    ranks = dict(
        collect_tuples(
            graph.page_rank(graph.symmetrize_edges(edges_df, "a", "b", "weight")),
            "node",
            "rank",
        )
    )
    hub_rank = 0.03 * (1 + 2 * 0.85) / (1 - 0.85**2)
    assert ranks == pytest.approx(
        {
            "hub": hub_rank,
            "x": (0.6 - hub_rank) / 2,
            "y": (0.6 - hub_rank) / 2,
            "p": 0.2,
            "q": 0.2,
        },
        abs=1e-8,
    )
