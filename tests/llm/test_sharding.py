from __future__ import annotations

import math
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from laborlake.llm import queries, sharding
from tests.llm.support import (
    make_corpus_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import read_landed_rows, collect_tuples


@pytest.fixture
def records(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_assignment_follows_weights_and_is_independent_of_partitioning(
    records, settings
):
    assignments = collect_tuples(sharding.assign_shards(records, [1, 0, 3, 4]))
    assert Counter(shard for _, shard, _ in assignments) == pytest.approx(
        {0: 5_000, 2: 15_000, 3: 20_000}, rel=0.04
    )
    assert_contiguous_slots([row[1:] for row in assignments])
    settings({"spark.sql.shuffle.partitions": "37"})
    assert (
        collect_tuples(sharding.assign_shards(records.repartition(5), [1, 0, 3, 4]))
        == assignments
    )


@pytest.mark.parametrize(
    ("weights", "side", "shard", "moved"),
    [
        ([1, 1, 1, 1], "new_shard", 3, 10_000),
        ([1, 2, 1], "new_shard", 1, 6_667),
        ([0, 1, 1], "old_shard", 0, 13_333),
    ],
)
def test_resharding_minimizes_moved_records(records, weights, side, shard, moved):
    moves_df = sharding.find_moved_records(records, [1, 1, 1], weights)
    assert collect_tuples(moves_df.groupBy(side).count()) == [
        (shard, pytest.approx(moved, rel=0.04))
    ]


def test_assigns_all_edge_case_rows_and_colocates_equal_keys(spark):
    documents_df = make_corpus_df(
        spark,
        [None, "", "x" * 10**6, *["same"] * 50],
        [(None, None, None), (1, "", "web")] * 2,
    )
    conflicting_df = with_conflicting_columns(
        documents_df.withColumnRenamed("source", "slot")
    )
    sharded_df = sharding.assign_shards(conflicting_df, [1] * 8, key="text")
    assert_contiguous_slots(collect_tuples(sharded_df, "shard", "slot"))
    assert (
        sharded_df.count(),
        sharded_df.select("text", "shard").distinct().count(),
    ) == (57, 4)
    assert preserves_conflicting_columns(sharded_df)


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        sharding.shard_for_key("doc_id", weights)


def test_shard_files_are_sorted_by_slot(records, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(records, [1, 1]),
        str(tmp_path / "shards"),
        records_per_file=8_000,
    )
    [file] = tmp_path.glob("shards/shard=1/part=1/*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(8_000, 16_000))
    assert pq.read_table(tmp_path / "shards").num_rows == 40_000


def test_assigns_each_document_to_exactly_one_slot(spark, folder):
    contents = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_landed_rows(folder, "documents")
    }
    rows = collect_tuples(queries.document_shards(spark, folder))
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in contents.items()
    )
    assert [row[:4] for row in rows] == expected
    assert_contiguous_slots([row[4:6] for row in rows])
    assert {new_shard for *_, shard, _, new_shard in rows if new_shard != shard} == {8}


@pytest.mark.parametrize("id_type", ["long", "int", "smallint"])
def test_shards_and_slots_match_python_reference_across_integer_id_types(
    spark, id_type
):
    weights, ids = [1, 0, 2.5, 1], range(-200, 800)

    def hash_id(doc_id: int) -> int:
        return xxhash.xxh64_intdigest(struct.pack("<q", doc_id), seed=42)

    def compute_rendezvous_score(doc_id: int, shard: int) -> float:
        hash_bits = (
            xxhash.xxh64_intdigest(struct.pack("<i", shard), seed=hash_id(doc_id)) >> 12
        )
        return -weights[shard] / math.log((hash_bits + 0.5) / 2**52)

    expected, shard_sizes = [], Counter()
    for doc_id in sorted(ids, key=lambda doc_id: hash_id(doc_id) ^ 1 << 63):
        _, shard = max(
            (compute_rendezvous_score(doc_id, shard), shard)
            for shard in range(len(weights))
        )
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    records_df = spark.range(ids.start, ids.stop).selectExpr(
        f"CAST(id AS {id_type}) AS doc_id"
    )
    assert collect_tuples(sharding.assign_shards(records_df, weights)) == sorted(
        expected
    )


def test_moves_and_writes_null_and_duplicate_records(spark, tmp_path):
    documents_df = make_corpus_df(
        spark, [None], [(None, "a", None)] * 2
    ).withColumnRenamed("source", "old_shard")
    moves_df = sharding.find_moved_records(documents_df, [1, 0], [0, 1])
    assert collect_tuples(moves_df) == [
        (None, "a", 0, 1),
        (None, "a", 0, 1),
        (0, None, 0, 1),
    ]
    assert sharding.find_moved_records(documents_df.limit(0), [1], [1, 1]).isEmpty()
    for count in (3, 0):
        sharding.write_shards(
            sharding.assign_shards(documents_df.limit(count), [1, 1]),
            str(tmp_path / str(count)),
        )
        assert pq.read_table(tmp_path / str(count)).num_rows == count
