from __future__ import annotations

import math
import struct
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from laborlake.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_dicts, read_landed_rows, collect_tuples


def assert_meets_mix_targets(plan: list[dict], documents: list[tuple]) -> None:
    """Assert that the plan meets each source's target, with weights cycling through 1, 2, 3 in source order."""
    plan_by_id = {row["doc_id"]: row for row in plan}
    sizes = defaultdict(dict)
    for doc_id, text, source in documents:
        sizes[source][doc_id] = len(brute_force.split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    totals = {source: sum(sizes[source].values()) for source in sorted_sources}
    targets = brute_force.mix_targets(
        totals, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    assert len(plan) == len(documents)
    for source, target in targets.items():
        sampling_rate = target / max(totals[source], 1)
        for doc_id, size in sizes[source].items():
            row = plan_by_id[doc_id]
            assert (row["size"], row["source_size"], row["target"]) == (
                size,
                totals[source],
                pytest.approx(target),
            )
            assert row["copies"] in (
                (math.floor(sampling_rate), math.ceil(sampling_rate)) if size else (0,)
            )
        sampled_size = sum(
            size * plan_by_id[doc_id]["copies"]
            for doc_id, size in sizes[source].items()
        )
        assert abs(sampled_size - target) <= max(sizes[source].values()) / 2 + 0.01


@pytest.mark.usefixtures("either_join_strategy")
def test_deep_reduction_tree_meets_capped_targets_and_is_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    sources = (
        ["hot"] * 3000
        + ["Z"] * 700
        + ["é"] * 40
        + ["🚀"] * 300
        + ["ｚ"] * 300
        + [None] * 500
    )
    rows = [
        (doc_id, "w\t" * (doc_id % 9), source) for doc_id, source in enumerate(sources)
    ] + [(-1, None, "")]
    weight = mixing.cyclic_weights([1, 2, 3])
    plan_df = mixing.plan_mix(make_corpus_df(spark, [], rows), weight)
    assert_meets_mix_targets(collect_dicts(plan_df), rows)
    assert collect_tuples(
        mixing.plan_mix(make_corpus_df(spark, [], rows[::-1]).repartition(5), weight)
    ) == collect_tuples(plan_df)


def test_pivotal_sampling_matches_python_reference(spark):
    sizes = {doc_id: 1 + doc_id * 7 % 13 for doc_id in range(60)}
    copies, residual = dict.fromkeys(sizes, 1), None
    for size, doc_id in sorted(
        ((size, doc_id) for doc_id, size in sizes.items()), reverse=True
    ):
        masses = {doc_id: size / 4}
        if residual:
            (residual_id, mass), hash_bits = residual, xxhash.xxh64_intdigest(
                struct.pack("<i", 0), seed=42
            )
            for candidate_id in (residual_id, doc_id):
                hash_bits = xxhash.xxh64_intdigest(
                    struct.pack("<q", candidate_id), seed=hash_bits
                )
            total = mass + size / 4
            max_mass = min(total, sizes[residual_id])
            min_mass = max(total - size, 0)
            new_mass = (
                max_mass
                if ((hash_bits >> 12) + 0.5) / 2**52 * (max_mass - min_mass)
                < mass - min_mass
                else min_mass
            )
            masses = {residual_id: new_mass, doc_id: total - new_mass}
        copies |= {
            candidate_id: 2
            for candidate_id, mass in masses.items()
            if mass == sizes[candidate_id]
        }
        residual = next(
            (
                (candidate_id, mass)
                for candidate_id, mass in masses.items()
                if mass % sizes[candidate_id]
            ),
            None,
        )
    if residual and 2 * residual[1] >= sizes[residual[0]]:
        copies[residual[0]] = 2
    plan_df = mixing.plan_mix(
        make_corpus_df(spark, ["w " * size for size in sizes.values()]),
        F.lit(1),
        budget=1.25,
    )
    assert dict(collect_tuples(plan_df, "doc_id", "copies")) == copies


def test_final_residual_of_exactly_half_rounds_up(spark):
    assert collect_tuples(
        mixing.plan_mix(make_corpus_df(spark, ["a b"]), F.lit(1), budget=1.5), "copies"
    ) == [(2,)]


def test_sampling_probability_is_independent_of_document_length(spark):
    documents_df = make_corpus_df(
        spark, ["w " * (1, 5, 40)[doc_id % 3] for doc_id in range(9000)]
    )
    copies = np.array(
        collect_tuples(
            mixing.plan_mix(documents_df, F.lit(1), budget=1.3), "doc_id", "copies"
        )
    )[:, 1]
    assert copies.reshape(-1, 3).mean(axis=0) == pytest.approx([1.3] * 3, abs=0.03)


def test_apply_mix_replicates_and_drops_whole_rows(spark):
    rows = [
        *[(1, "a b", "x")] * 2,
        (2, "w " * 200_000, "y"),
        (3, "c", None),
        (4, None, "x"),
        (None, "d", "x"),
    ]
    documents_df = with_conflicting_columns(make_corpus_df(spark, [], rows))
    plan_df = mixing.plan_mix(
        documents_df, mixing.named_weights({"x": 1, None: 1}), max_copies=2
    )
    mixed_df = mixing.apply_mix(documents_df, plan_df)
    assert collect_tuples(mixed_df, "doc_id", "text") == [
        (1, "a b"),
        (1, "a b"),
        (3, "c"),
        (3, "c"),
    ]
    assert mixed_df.columns == documents_df.columns and preserves_conflicting_columns(
        mixed_df
    )


def test_source_mix_meets_targets(spark, folder):
    plan = collect_dicts(queries.source_mix(spark, folder))
    assert_meets_mix_targets(
        plan,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_landed_rows(folder, "documents")
        ],
    )
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 3 * row["size"] for row in plan
    )
