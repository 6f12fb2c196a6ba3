"""Tests for bucketing the raw table by link: shuffles and file rewrites during loads, and version expiration."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from laborlake import cli
from laborlake.operators import joins
from laborlake.plans import daily, raw_table, star_merge, star_schema
from laborlake.plans.raw_table import POSTINGS_TABLE
from laborlake.schemas import RAW_JOB_POSTINGS
from laborlake.sources import retention
from laborlake.sources.buckets import BucketSpec
from laborlake.sources.dataset import Dataset
from tests.support import timestamp_at, day, make_df, collect_tuples
from tests.test_plans import NO_SKEW_HANDLING_CONF, find_plan_nodes


def make_stored_postings_df(spark, row_count: int, link_expr: str = "string(id)"):
    fetched_at = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, int(id)) AS fetched_at"
    )
    columns = (
        "id AS row_id",
        f"{link_expr} AS job_link",
        fetched_at,
        "sha2(string(id), 256) AS job_description",
    )
    return spark.range(0, row_count, numPartitions=16).selectExpr(*columns)


def load(spark, location: str, *links: str | None) -> None:
    rows = [
        {
            "row_id": -1,
            "job_link": link,
            "fetched_at": timestamp_at(1),
            "job_description": "new",
        }
        for link in links
    ]
    raw_table.load(Dataset(spark, location), make_df(spark, RAW_JOB_POSTINGS, rows))


def get_data_files(spark, location: str) -> set[str]:
    return set(Dataset(spark, location).data_files(POSTINGS_TABLE))


def size_of(file: str) -> int:
    return Path(file.removeprefix("file:")).stat().st_size


def get_bucket_ids(files: set[str]) -> set[int]:
    return {int(re.search(r"_(\d{5})\.c\d+", file)[1]) for file in files}


@pytest.fixture
def bucketed_writes(monkeypatch):
    """Capture every DataFrame passed to ``BucketSpec.write`` during the test."""
    written_dfs, original_write = [], BucketSpec.write
    monkeypatch.setattr(
        BucketSpec,
        "write",
        lambda self, df, folder: (
            written_dfs.append(df),
            original_write(self, df, folder),
        ),
    )
    return written_dfs


@pytest.mark.parametrize("broadcast_bytes", [0, 300], ids=["merged", "hashed"])
def test_load_does_not_shuffle_stored_rows_or_rewrite_unaffected_files(
    spark, tmp_path, settings, monkeypatch, bucketed_writes, broadcast_bytes
):
    location = str(tmp_path / "a 100% odd's name")
    raw_table.import_postings(
        make_stored_postings_df(spark, 4000),
        location,
        raw_table.link_buckets(16, file_rows=100),
    )
    files_before = get_data_files(spark, location)
    settings(NO_SKEW_HANDLING_CONF | {"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    load(spark, location, "7", "3999", "new", None)

    [rewritten_df] = [
        df
        for df in bucketed_writes
        if find_plan_nodes(df, "(?:SortMerge|ShuffledHash)Join")
    ]
    [shuffle] = find_plan_nodes(rewritten_df, "Exchange")
    assert "job_description" not in shuffle and any(
        "Bucketed: true" in scan for scan in find_plan_nodes(rewritten_df, "Scan")
    )
    assert (
        len(files_before) > 40
        and len(files_before - get_data_files(spark, location)) == 2
    )
    unchanged_rows = [
        (str(row_id), row_id) for row_id in range(4000) if row_id not in (7, 3999)
    ]
    expected = [
        (None, -1),
        *sorted([*unchanged_rows, ("7", -1), ("3999", -1), ("new", -1)]),
    ]
    assert (
        collect_tuples(raw_table.read_postings(spark, location), "job_link", "row_id")
        == expected
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("laborlake")
    ]


def test_upserting_recent_links_does_not_rewrite_files_of_older_rows(spark, tmp_path):
    location = str(tmp_path)
    raw_table.import_postings(
        make_stored_postings_df(spark, 4000),
        location,
        raw_table.link_buckets(4, file_rows=100),
    )
    files_before = get_data_files(spark, location)
    load(spark, location, *map(str, range(3800, 4000, 2)))
    assert len(files_before & get_data_files(spark, location)) >= 0.8 * len(
        files_before
    )


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_hot_key_is_spread_across_files_and_replaced_without_rewrite(
    spark, tmp_path, bucketed_writes, hot
):
    location = str(tmp_path)
    stored_df = make_stored_postings_df(
        spark, 9000, f"if(id % 3 = 0, {hot}, string(id))"
    )
    raw_table.import_postings(stored_df, location, raw_table.link_buckets(16))
    rows_per_file_df = (
        raw_table.read_postings(spark, location).groupBy("_metadata.file_path").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.08 * 9000
    load(spark, location, "hot")
    assert raw_table.read_postings(spark, location).count() == (
        9001 if hot == "NULL" else 6001
    )
    assert (
        sum(
            POSTINGS_TABLE in file for df in bucketed_writes for file in df.inputFiles()
        )
        <= 1
    )


def test_unbucketed_table_can_be_bucketed_and_compacted(spark, tmp_path):
    location = str(tmp_path)
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace(
        POSTINGS_TABLE, make_stored_postings_df(spark, 300).to(raw_table.RAW_TABLE)
    )
    dataset.commit()
    load(spark, location, "1")
    cli.main(["compact", location, "--buckets", "5"])
    load(spark, location, "2", *"abcdefgh")
    dataset = Dataset(spark, location)
    large_files = {
        file for file in get_data_files(spark, location) if size_of(file) >= 8000
    }
    dataset.compact(POSTINGS_TABLE, small_bytes=8000)
    assert (
        set(dataset.data_files(POSTINGS_TABLE)) & get_data_files(spark, location)
        == large_files
        != set()
    )
    cli.main(["compact", location])
    assert len(get_data_files(spark, location)) == 5 and get_bucket_ids(
        get_data_files(spark, location)
    ) == set(range(5))
    assert collect_tuples(
        raw_table.read_postings(spark, location).groupBy(F.col("row_id") < 0).count()
    ) == [(0, 298), (1, 10)]


def test_bucket_profile_matches_data_files(spark, tmp_path):
    location = str(tmp_path)
    raw_table.import_postings(
        make_stored_postings_df(spark, 200, "string(nullif(id % 70, 0))"), location
    )
    load(spark, location, "1", "new", None)

    def compute_bucket_stats(bucket_id: int) -> tuple:
        files = [
            file
            for file in get_data_files(spark, location)
            if get_bucket_ids({file}) == {bucket_id}
        ]
        link_counts = Counter(
            link
            for file in files
            for link in pq.read_table(file[len("file:") :])["job_link"].to_pylist()
        )
        row_count = link_counts.total()
        _ = link_counts.pop(None, 0)
        return (
            bucket_id,
            row_count,
            len(link_counts),
            max(link_counts.values()),
            len(files),
            sum(map(size_of, files)),
        )

    expected = list(
        map(
            compute_bucket_stats,
            sorted(get_bucket_ids(get_data_files(spark, location))),
        )
    )
    assert collect_tuples(raw_table.bucket_profile(spark, location)) == expected


def test_expiration_lists_orphan_files_without_deleting_them(spark, tmp_path):
    location = str(tmp_path / "odd name")

    def list_files_on_disk() -> set[str]:
        return {f"file:{path}" for path in Path(location).rglob("part-*")}

    raw_table.import_postings(make_stored_postings_df(spark, 100), location)
    Dataset(spark, location).replace(
        "stopped", make_stored_postings_df(spark, 2, "'a/b'"), partition_by=["job_link"]
    )
    raw_table.import_postings(make_stored_postings_df(spark, 2), f"{location}/another")
    for link in "123":
        load(spark, location, link)
    files_at_last_commit = {
        path for path in list_files_on_disk() if "/another/" not in path
    }
    Dataset(spark, location).replace("running", spark.range(3))

    assert (
        retention.expire_versions(spark, location, keep=2)
        == retention.expire_versions(spark, location, 9)
        == 3
    )
    referenced_files = {
        file
        for version in (3, 4)
        for file in Dataset(spark, location, version).data_files(POSTINGS_TABLE)
    }
    assert (
        {path for path, _ in collect_tuples(retention.unneeded_files(spark, location))}
        == files_at_last_commit - referenced_files
        != set()
    )
    assert files_at_last_commit < list_files_on_disk()
    with pytest.raises(LookupError, match="expired"):
        Dataset(spark, location, 2)


def test_raw_version_used_by_build_is_retained_and_merge_rebuilds_if_expired(
    spark, tmp_path, capsys
):
    warehouse = daily.Warehouse(str(tmp_path))
    raw_table.import_postings(make_stored_postings_df(spark, 10), warehouse.raw)
    load(spark, warehouse.raw, "1")
    star_schema.run_build(spark, warehouse.raw, warehouse.star, day(20))
    load(spark, warehouse.raw, "new")
    cli.main(["expire", warehouse.root, "--keep", "1"])
    assert capsys.readouterr().out.startswith("unneeded: 1 files")
    assert (
        star_schema.load_models(spark, warehouse.star)[star_schema.STAGING].count()
        == 10
    )

    retention.expire_versions(spark, warehouse.raw, keep=1)
    assert star_merge.run_merge(spark, warehouse.star)
    assert (
        star_schema.load_models(spark, warehouse.star)[star_schema.STAGING].count()
        == 11
    )


def test_large_import_uses_multiple_buckets_per_core(spark, tmp_path, monkeypatch):
    make_stored_postings_df(spark, 1000).write.parquet(str(tmp_path / "100% stored"))
    stored_df = spark.read.parquet(str(tmp_path / "100% stored"))
    cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/part-*"))
    monkeypatch.setattr(raw_table, "_IMPORTED_BUCKET_BYTES", total_bytes / cores / 2.5)
    raw_table.import_postings(stored_df, str(tmp_path / "raw"))
    dataset = Dataset(spark, str(tmp_path / "raw"))
    assert dataset.buckets(POSTINGS_TABLE).number == 3 * cores
    assert collect_tuples(
        dataset.read(POSTINGS_TABLE), *stored_df.columns
    ) == collect_tuples(stored_df)
