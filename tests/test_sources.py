from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from laborlake.operators.skills import build_skill_phrases
from laborlake.operators.titles import normalize_taxonomy_titles
from laborlake.session import run_concurrently
from laborlake.sources import files, scratch
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import read_table
from tests.support import make_df, collect_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def test_taxonomy_csv_preserves_special_characters_and_row_order(spark, tmp_path):
    path = tmp_path / "occupation_titles.csv"
    path.write_bytes(
        'Code,Title\r\n1," Clerks,  ""Senior"" "\r\n2,\r\n3,"ÉTUDES\nII"\r\n4,""\r\n5,a\\b\r\n'.encode()
    )
    titles_df = normalize_taxonomy_titles(
        read_table(spark, str(tmp_path), "occupation_titles")
    )
    assert collect_tuples(titles_df) == [
        (1, ' clerks,  "senior" ', None),
        (3, "études\nii", None),
        (5, "a\\b", None),
    ]


def test_skill_dictionary_json_yields_distinct_phrases(spark, tmp_path):
    path = tmp_path / "skill_dictionary.jsonl"
    path.write_text(
        '{"skill_id": "1", "skill_name": "CI", "surface_forms": ["CI/CD", "ci  cd", null, "-"]}\n'
    )
    phrases_df = build_skill_phrases(
        read_table(spark, str(tmp_path), "skill_dictionary")
    )
    assert collect_tuples(phrases_df) == [("1", "ci cd", 2, "CI", None)]


def test_changes_are_visible_only_after_commit_and_old_versions_stay_readable(
    spark, tmp_path
):
    writer = Dataset(spark, str(tmp_path))
    writer.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert "pairs" not in Dataset(spark, str(tmp_path))
    writer.commit(step=1)
    writer.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_tuples(Dataset(spark, str(tmp_path)).read("pairs")) == [("a", 1)]
    writer.commit()
    latest_snapshot = Dataset(spark, str(tmp_path))
    first_snapshot = Dataset(spark, str(tmp_path), version=1)
    assert (collect_tuples(latest_snapshot.read("pairs")), latest_snapshot.notes) == (
        [("b", 2)],
        {"step": 1},
    )
    assert collect_tuples(first_snapshot.read("pairs")) == [("a", 1)]


def test_stale_writer_cannot_commit(spark, tmp_path):
    stale_writer = Dataset(spark, str(tmp_path))
    concurrent_writer = Dataset(spark, str(tmp_path))
    concurrent_writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


@pytest.mark.parametrize("null_keys_match", [False, True])
def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, null_keys_match):
    dataset, expected = Dataset(spark, str(tmp_path)), []
    for step, (keys, deleted_keys) in enumerate(
        [("abc", ""), ("aa", "b"), ("b", "c"), ("", "a"), ("bd", "d")]
    ):
        rows = [(key, step) for key in (*keys, None)]
        deleted_keys_df = make_df(spark, "key string", [(key,) for key in deleted_keys])
        dataset.upsert(
            "pairs",
            make_df(spark, KEY_VALUE_SCHEMA, rows),
            ["key"],
            deleted_keys_df,
            null_keys_match,
        )
        dataset.commit()
        affected_keys = {*keys, *deleted_keys, *([None] if null_keys_match else [])}
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert collect_tuples(
            Dataset(spark, str(tmp_path)).read("pairs")
        ) == collect_tuples(make_df(spark, KEY_VALUE_SCHEMA, expected))
    dataset.compact("pairs")
    assert len(dataset.data_files("pairs")) == 1
    assert collect_tuples(dataset.read("pairs")) == collect_tuples(
        make_df(spark, KEY_VALUE_SCHEMA, expected)
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "a 100% odd name"))
    ten_partition_df = spark.range(0, 1000, numPartitions=10).selectExpr(
        "string(id) AS key", "0 AS value"
    )
    dataset.upsert("pairs", ten_partition_df, ["key"])
    original_files = set(dataset.data_files("pairs"))
    dataset.upsert(
        "pairs",
        make_df(spark, KEY_VALUE_SCHEMA, [("5", 1), ("new", 1)]),
        ["key"],
        make_df(spark, KEY_VALUE_SCHEMA, [("999", 0)]),
    )
    assert len(original_files & set(dataset.data_files("pairs"))) == 8
    assert collect_tuples(dataset.read("pairs").groupBy("value").count()) == [
        (0, 998),
        (1, 2),
    ]


def test_replace_where_overwrites_only_matching_rows_in_partitioned_table(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    dataset.append("pairs", make_df(spark, KEY_VALUE_SCHEMA, []), partition_by=["key"])
    dataset.replace_where(
        "pairs",
        make_df(spark, KEY_VALUE_SCHEMA, [("a/b", 1), ("a/b", 2), (None, None)]),
        F.lit(True),
    )
    dataset.replace_where(
        "pairs", make_df(spark, KEY_VALUE_SCHEMA, [("007", 3)]), F.col("value") == 1
    )
    assert collect_tuples(dataset.read("pairs")) == [
        (None, None),
        ("007", 3),
        ("a/b", 2),
    ]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, []))
    with pytest.raises(ValueError, match="don't fit"):
        dataset.append("pairs", make_df(spark, "key string, value string", []))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in scratch.written(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    before_df = scratch.written(spark.range(3))
    with scratch.scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, [lambda: scratch.written(spark.range(3))])
    after_df = scratch.written(spark.range(3))
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert before_df.count() == after_df.count() == 3


def test_materialized_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dfs = []
    result_df = scratch.materialize_result(
        spark,
        lambda: intermediate_dfs.append(scratch.written(spark.range(3)))
        or intermediate_dfs[0].distinct(),
    )
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
    assert result_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
