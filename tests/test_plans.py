"""Tests for the physical plan properties that keep jobs fast on large and skewed tables."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake import cli
from laborlake.operators import joins
from laborlake.plans import ingest, raw_table
from laborlake.queries import market, text, warehouse
from laborlake.schemas import RAW_JOB_POSTINGS
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import TABLES
from tests.support import timestamp_at, make_df, write_landed_rows, collect_tuples

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}
NO_SKEW_HANDLING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
# Reports whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "check_suite": 21,
    "checks_during_write": 12,
    "build_star_schema": 7,
    "evaluate_title_scorers": 33,
    "publish_sql_warehouse": 222,
}


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def find_plan_nodes(df: DataFrame, operator: str) -> list[str]:
    """Return the description of each physical plan node with the given operator."""
    return re.findall(
        rf"^\(\d+\) {operator}\b.*?\n\n", explain_plan(df), re.MULTILINE | re.DOTALL
    )


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_landed_rows(folder, table, [])
    return str(folder)


@pytest.mark.parametrize("name", cli.QUERIES)
def test_every_query_handles_empty_tables(spark, empty_folder, name):
    df = cli.QUERIES[name](spark, empty_folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain_plan(df)
    )
    assert df.count() == FIXED_ROW_COUNTS.get(name, 0)


def test_status_filter_is_pushed_down_and_html_is_not_shuffled(spark, folder):
    postings_df = cli.QUERIES["extract_postings"](spark, folder)
    [scan], [shuffle] = find_plan_nodes(postings_df, "Scan"), find_plan_nodes(
        postings_df, "Exchange"
    )
    assert "LessThan(status,400)" in scan and "html" not in shuffle
    assert (
        sum(
            "scan_html(html" in node
            for node in find_plan_nodes(postings_df, "ArrowEvalPython")
        )
        == 1
    )


def test_text_cleaning_uses_no_python_udfs(spark, folder):
    assert "Python" not in explain_plan(text.clean_text(spark, folder))


def test_search_pushes_down_time_range_filter(spark, folder):
    assert "GreaterThan(fetched_at" in explain_plan(text.filter_search(spark, folder))


@pytest.mark.parametrize(
    "name", ["skill_full_matches", "skill_partial_matches", "filter_skill_noise"]
)
def test_skill_matching_shuffles_records_once_without_tokens(spark, folder, name):
    [shuffle] = find_plan_nodes(cli.QUERIES[name](spark, folder), "Exchange")
    assert "hashpartitioning(record_id" in shuffle and "token" not in shuffle


def test_language_skills_and_records_reuse_one_exchange(spark, folder, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    enriched_df = cli.QUERIES["extract_skills"](spark, folder)
    assert (
        sum(
            "record_id" in shuffle
            for shuffle in find_plan_nodes(enriched_df, "Exchange")
        )
        == 1
    )
    assert len(find_plan_nodes(enriched_df, "ReusedExchange")) == 2


def test_dimension_scan_prunes_unused_columns(spark, folder):
    [scan] = find_plan_nodes(warehouse.dim_location(spark, folder), "Scan")
    assert "ReadSchema: struct<location:string,job_description:string>" in scan


def test_fact_table_is_partially_deduplicated_before_shuffle(spark, folder):
    fact_df = warehouse.fact_job_postings(spark, folder)
    assert len(find_plan_nodes(fact_df, "Exchange")) == 1
    assert any(
        "Partial" in node for node in find_plan_nodes(fact_df, "WindowGroupLimit")
    )


def test_query_without_pay_columns_does_not_shuffle_descriptions(spark, folder):
    [shuffle] = find_plan_nodes(
        market.market_postings(spark, folder).select("first_seen", "hard_skills"),
        "Exchange",
    )
    assert "job_description" not in shuffle and "Ordering" not in shuffle


def test_market_postings_shuffle_descriptions_once(spark, folder):
    shuffles = find_plan_nodes(market.market_postings(spark, folder), "Exchange")
    assert (
        sum(
            "job_description" in shuffle or "Ordering" in shuffle
            for shuffle in shuffles
        )
        == 1
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    payload = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(0, 60_000, numPartitions=32).withColumns(
        {"key": key, "payload": payload}
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size
        for _, size in collect_tuples(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_aqe_splits_skewed_partition_in_lookup_join(settings, skewed):
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    joined_df = joins.look_up(skewed, skewed.groupBy("key").count(), ["key"])
    joined_df.toArrow()
    assert "skew=true" in explain_plan(joined_df)


def test_salting_balances_hot_key_without_aqe(settings, skewed):
    settings(NO_SKEW_HANDLING_CONF)
    lookup_df = skewed.groupBy("key").count().where("key % 2 = 0")
    unsalted_df, salted_df = (
        join(skewed, lookup_df, ["key"])
        for join in (joins.look_up, joins.salted_look_up)
    )
    assert (
        largest_task_share(unsalted_df) > 1 / 3 and largest_task_share(salted_df) < 0.12
    )
    assert collect_tuples(salted_df) == collect_tuples(unsalted_df)


def test_word_lookup_spreads_hot_key_across_partitions(settings, skewed):
    settings(NO_SKEW_HANDLING_CONF)
    words_df = skewed.select(
        F.col("id").alias("record_id"), F.nullif("key", F.lit(1)).alias("word")
    )
    matched_df = joins.look_up_words(
        words_df, words_df.select("word").distinct(), "word"
    )
    assert largest_task_share(matched_df) < 0.12 and matched_df.count() == 59_999


@pytest.mark.parametrize(
    "name",
    [
        "filter_search",
        "trigger_sentences",
        "extract_skills",
        "unknown_skill_candidates",
    ],
)
def test_results_are_unchanged_when_word_lists_exceed_broadcast_limit(
    spark, folder, settings, monkeypatch, name
):
    expected = collect_tuples(cli.QUERIES[name](spark, folder))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert expected and collect_tuples(cli.QUERIES[name](spark, folder)) == expected


def test_search_never_shuffles_descriptions_by_word(
    spark, folder, settings, monkeypatch
):
    settings(NO_SKEW_HANDLING_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    word_shuffles = [
        node
        for node in find_plan_nodes(text.filter_search(spark, folder), "Exchange")
        if "word#" in node
    ]
    assert word_shuffles and not any("description" in node for node in word_shuffles)


def test_large_upserts_write_balanced_files(
    spark, settings, skewed, tmp_path, monkeypatch
):
    settings(NO_SKEW_HANDLING_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    dataset = Dataset(spark, str(tmp_path))
    dataset.upsert("rows", skewed, ["key"])
    dataset.upsert(
        "rows",
        skewed.where("key % 100 = 1").withColumn("payload", F.lit("new")),
        ["key"],
    )
    df = dataset.read("rows")
    assert (
        max(
            size
            for _, size in collect_tuples(df.groupBy("_metadata.file_path").count())
        )
        < 0.12 * 60_000
    )
    assert collect_tuples(df.groupBy(F.col("payload") == "new").count()) == [
        (False, 59_600),
        (True, 400),
    ]


def test_raw_table_read_is_single_scan_after_many_loads(spark, settings, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    for row_id in range(20):
        raw_table.load(
            dataset,
            make_df(
                spark,
                RAW_JOB_POSTINGS,
                [{"row_id": row_id, "job_link": str(row_id % 15)}],
            ),
        )
    settings(NO_SKEW_HANDLING_CONF)
    df = raw_table.read_postings(spark, str(tmp_path)).where("row_id > 0")
    [scan] = find_plan_nodes(df, "Scan")
    assert "GreaterThan(row_id,0)" in scan and not re.search(
        "Join|Exchange", explain_plan(df)
    )
    assert collect_tuples(df, "row_id") == [(row_id,) for row_id in range(5, 20)]


def test_archive_read_is_single_partition_pruned_scan_after_multiple_ingests(
    spark, tmp_path
):
    write_landed_rows(tmp_path, "listing_pages", [])
    for fetch_id in (1, 2, 3):
        write_landed_rows(
            tmp_path,
            "detail_pages",
            [
                {
                    "fetch_id": fetch_id,
                    "status": 200,
                    "fetched_at": timestamp_at(fetch_id),
                }
            ],
        )
        ingest.run_ingest(spark, str(tmp_path), str(tmp_path / "archive"))
    df = ingest.read_fetches(spark, str(tmp_path / "archive")).where(
        "fetch_date = '2025-10-02'"
    )
    [scan] = find_plan_nodes(df, "Scan")
    assert "PartitionFilters" in scan and collect_tuples(df, "fetch_id") == [(2,)]
