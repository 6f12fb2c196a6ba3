from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from laborlake.llm import impact_search, queries
from tests.llm import brute_force
from tests.llm.support import evaluate_sql_definition, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

VECTOR_GENERATORS = {
    "dense": lambda rng: [round(rng.gauss(0, 130)) for _ in range(16)],
    "tied": lambda rng: rng.choice([[500, 500, 500], rng.choices([-500, 0, 500], k=3)]),
    "huge": lambda rng: [10**9 + rng.randrange(50) for _ in range(rng.randrange(4))],
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_search_matches_brute_force_across_shards_and_blocks(spark, shape):
    rng = random.Random(2)
    vectors = {vec_id: VECTOR_GENERATORS[shape](rng) for vec_id in range(-200, 2800)}
    vectors_df = make_df(spark, "vec_id long, vector array<long>", vectors.items())
    index = impact_search.build_index(vectors_df, shard_rows=1000)
    results_df = impact_search.search(
        index, vectors_df.where("vec_id % 100 = 0"), block_queries=8
    )
    assert collect_tuples(results_df) == brute_force.top_scores(
        vectors, range(-200, 2800, 100), 10
    )


def test_search_terminates_early_without_reading_low_impact_postings():
    vectors = np.random.default_rng(3).integers(-500, 500, (4000, 32))
    table = pa.table({"vec_id": range(4000), "vector": list(vectors)})
    [row] = impact_search._index_shard([pa.scalar(0)], table).to_pylist()
    shard = impact_search._Shard(
        *(np.array(row[name]) for name in impact_search._Shard._fields)
    )
    # Invalidate the low-impact postings so that reading any of them causes an error.
    shard.postings[
        np.repeat((shard.dimension > 0) & (np.abs(shard.value) < 250), shard.size)
    ] = -1
    query = np.array([5000] + [1] * 31)
    ids, _ = impact_search._search_shard(shard, query, np.arange(4000), 10)
    assert list(ids) == list(np.argsort(-vectors @ query, kind="stable")[:10])


@pytest.mark.parametrize(
    ("query_count", "shards", "copies"),
    [(0, 1, 1), (100, 2, 1), (10_000, 100, 10), (1_000_000, 12_000, 62)],
)
def test_index_is_replicated_only_to_bound_memory_or_increase_parallelism(
    query_count, shards, copies
):
    assert impact_search._block_count(query_count, 16_384, shards, tasks=1000) == copies


def test_handles_invalid_empty_and_duplicate_vectors(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")]]
    rows = [
        *enumerate(invalid_embeddings, 10),
        (None, [1.0]),
        (1, [1.0, -0.0001]),
        (2, []),
        (3, [0.5]),
        (3, [0.25]),
        (3, [0.5]),
    ]
    embeddings_df = make_df(spark, "vec_id int, embedding array<float>", rows)
    vectors_df = impact_search.quantize_embeddings(
        with_conflicting_columns(embeddings_df)
    )
    assert collect_tuples(vectors_df) == [(1, [1024, -1]), (2, []), (3, [512])]
    index = impact_search.build_index(vectors_df, shard_rows=1)
    results_df = impact_search.search(
        index, vectors_df.where("vec_id = 1"), skip_own_id=False
    )
    assert collect_tuples(results_df) == [
        (1, 1, 1, 1024**2 + 1),
        (1, 2, 3, 1024 * 512),
        (1, 3, 2, 0),
    ]


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    def search_and_verify(embeddings: dict[int, list[float]], k: int) -> list[tuple]:
        embeddings_df = make_df(
            spark, "vec_id long, embedding array<double>", embeddings.items()
        )
        vectors_df = impact_search.quantize_embeddings(embeddings_df)
        results = collect_tuples(
            impact_search.search(
                impact_search.build_index(vectors_df),
                vectors_df.where("vec_id % 100 = 0"),
                k,
            )
        )
        quantized = {
            vec_id: [math.floor(1024 * x) for x in vector]
            for vec_id, vector in embeddings.items()
        }
        assert results == brute_force.top_scores(
            quantized, [vec_id for vec_id in sorted(quantized) if vec_id % 100 == 0], k
        )
        return results

    assert (
        len(
            search_and_verify(
                {0: [1.0, 0.0], 1: [3e6, 0.0], 2: [0.5, 0.5], 100: [0.0, 3e6]}, 10
            )
        )
        == 6
    )
    base_embeddings = {
        vec_id: [vec_id % 7 + 1.0, vec_id % 11 + 0.5, 0.0] for vec_id in range(400)
    }
    assert (0, 1, 2, 1024 * 1024 * 99) in search_and_verify(
        base_embeddings | {1: [-1e30, 1.0, 0.0], 2: [99.0, 0.0, 1e200]}, 3
    )
    with pytest.raises(Exception, match="score of 0 against 1 does not fit"):
        search_and_verify({0: [1.0], 1: [1e30]}, 1)


def test_nearest_vectors_match_sql_definition(spark, folder):
    assert_same_rows(
        queries.nearest_vectors(spark, folder),
        evaluate_sql_definition(folder, "nearest_vectors"),
    )
