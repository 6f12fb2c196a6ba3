"""Tests that each CLI option takes effect, and tests for the jobs built around those options."""

from __future__ import annotations

import datetime
import re

import pytest

from laborlake import cli
from laborlake.plans import backfill, feeds, raw_table, star_merge, star_schema
from laborlake.plans.lookups import Lookups, Pricing
from laborlake.queries import jobs
from laborlake.schemas import SKILL_COLUMNS
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import TABLES, table_path
from laborlake.streaming import postings
from laborlake.streaming.runner import StreamJob
from tests import brute_force
from tests.expected_jobs import evaluate_sql_definition
from tests.support import (
    assert_same_rows,
    timestamp_at,
    data_folder,
    day,
    read_distinct_rows,
    write_landed_rows,
    read_landed_rows,
    collect_tuples,
)
from tests.test_salaries import answer, make_ppp_response

RECORD = {
    "record_id": 1,
    "batch_date": day(2),
    "fetched_at": timestamp_at(2),
    "location": "Amman, Jordan",
    "job_title": "Analyst Data",
    "job_description": "The background in SQL.",
}
LOOKUP_ROWS = {
    "occupation_titles": [(1, "Data Analysts"), (2, "Analyst Dates")],
    "salary_responses": [(1, "data analysts", timestamp_at(1), answer({1200: 1}))],
    "ppp_responses": [
        (1, "EG", timestamp_at(1), make_ppp_response(("2024", 2))),
        (2, "JO", timestamp_at(1), make_ppp_response(("2024", 3))),
    ],
    "skill_dictionary": [("1", "SQL", "Hard Skill", ["sql"])],
    "word_vectors": [
        ("experience", [1.0] + [0.0] * 63),
        ("background", [0.8, 0.6] + [0.0] * 62),
    ],
    "word_lists": [("stop", "the", "en"), ("search", "sql")],
}


@pytest.fixture
def landed(tmp_path):
    for table, rows in LOOKUP_ROWS.items():
        write_landed_rows(
            tmp_path,
            table,
            [dict(zip(TABLES[table].schema.names, row)) for row in rows],
        )
    write_landed_rows(tmp_path, "posting_records", [RECORD])
    return str(tmp_path)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.mark.parametrize(
    ("options", "pay", "skills"),
    [
        ("", 140, "SQL"),
        ("--country JO --trigger-words duties", 210, ""),
        ("--pay-share 1 --trigger-similarity 0.9", 200, ""),
        ("--match-threshold 97 --blocked-names Sql", None, ""),
        ("--scorer given_order", None, "SQL"),
    ],
)
def test_enrich_job_applies_salary_and_skill_options(
    spark, landed, target, options, pay, skills
):
    cli.main(["enrich", landed, target, *options.split()])
    assert collect_tuples(
        raw_table.read_postings(spark, target), "median_salary_egp", "hard_skills"
    ) == [(pay, skills)]


@pytest.mark.parametrize(
    ("place", "date", "found"),
    [
        ("JORDAN", "2025-10-02", 1),
        ("egypt", "2025-10-02", 0),
        ("jordan", "2025-10-03", 0),
    ],
)
def test_search_filters_by_place_and_date(spark, landed, target, place, date, found):
    cli.main(["search", landed, "--place", place, "--date", date, "--publish", target])
    assert Dataset(spark, target).read("search").count() == found


def make_page(fetch_id: int) -> dict:
    html = "<h1>Data Analyst</h1><main>The SQL.</main>"
    return {
        "fetch_id": fetch_id,
        "url": str(fetch_id),
        "status": 200,
        "fetched_at": timestamp_at(fetch_id),
        "html": html,
    }


def test_stream_processes_backlog_in_micro_batches_with_rocksdb_state_store(
    spark, tmp_path, target
):
    for fetch_id in (1, 2):
        write_landed_rows(tmp_path, "detail_pages", [make_page(fetch_id)])
    cli.main(["stream", "fetch-health", str(tmp_path), target, "--batch-bytes", "1"])
    assert Dataset(spark, target).version == 2
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "target/_progress/offsets/0").read_text()
    )


def test_salary_response_landed_mid_stream_applies_to_next_micro_batch(
    spark, landed, target
):
    write_landed_rows(landed, "detail_pages", [make_page(1)])
    stream = postings.start_page_load(
        spark, StreamJob(landed, target, "1 second"), Lookups(spark, landed)
    )
    try:
        stream.processAllAvailable()
        new_response = {
            "response_id": 2,
            "title": "data analysts",
            "fetched_at": timestamp_at(2),
            "body": answer({2400: 1}),
        }
        write_landed_rows(landed, "salary_responses", [new_response])
        write_landed_rows(landed, "detail_pages", [make_page(2)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_tuples(
        raw_table.read_postings(spark, target), "row_id", "median_salary_egp"
    ) == [(1, 140), (2, 280)]


def test_partial_rerun_preserves_other_feeds(spark, landed, target):
    write_landed_rows(
        landed,
        "posting_records",
        [RECORD | {"record_id": 2, "fetched_at": timestamp_at(2, 0, 1)}],
    )
    cli.main(
        ["feeds", landed, target, "JO,jordan,1,0", "EG,amman,0.5,0", "XX,amman,1,0"]
    )
    feeds.run_feeds(
        spark, landed, target, [feeds.Market("jordan", Pricing("JO", 2))], [day(3)]
    )
    cli.main(["feeds", landed, target, "EG,cairo,1,0", "--days", "2025-10-02"])
    assert collect_tuples(
        feeds.read_feeds(spark, target), "country_code", "feed_date", "median_pay"
    ) == [
        ("EG", day(3), 100),
        ("JO", day(2), 300),
        ("JO", day(3), 600),
        ("XX", day(2), None),
        ("XX", day(3), None),
    ]


def test_feeds_match_brute_force(spark, folder):
    terms = {
        row["term"].lower()
        for row in read_landed_rows(folder, "word_lists")
        if row["list_name"] == "search"
    } - {""}
    term_pattern = re.compile(
        rf"(?<![^\W_])(?:{'|'.join(map(re.escape, terms))})(?![^\W_])"
    )
    ppp_by_country = {
        row["country_code"]: row["ppp_value"]
        for row in evaluate_sql_definition(folder, "latest_ppp_factor")
    }
    latest_response_ids = {
        row["response_id"]
        for row in evaluate_sql_definition(folder, "current_responses")
    }
    stats_by_title = {
        row["title"]: row
        for row in evaluate_sql_definition(folder, "histogram_stats")
        if row["response_id"] in latest_response_ids
    }

    def build_feed_row(record: dict, salary_config: Pricing) -> dict:
        match = (
            brute_force.title_match(folder, record["job_title"])
            if record["job_title"] is not None
            else {}
        )
        stats = stats_by_title.get(match.get("mapped_onet_title"), {})
        factor = ppp_by_country.get(salary_config.country, 0) * salary_config.pay_share
        has_salary = (
            factor
            and stats.get("datapoints")
            and match["onet_score"] >= salary_config.match_threshold
        )
        salary = {
            name: match.get(name) for name in ("mapped_onet_title", "onet_score")
        } | {
            f"{name}_pay": round((stats.get(f"{name}_salary") or 0) / 12 * factor * 100)
            / 100
            for name in ("mean", "median", "p10", "p90")
        }
        salary["salary_datapoints"] = stats.get("datapoints")
        feed_date = (
            record["fetched_at"] + datetime.timedelta(days=1, microseconds=-1)
        ).date()
        posting = {
            name: record[name] for name in ("record_id", "job_link", "job_title")
        }
        feed_key = {"country_code": salary_config.country, "feed_date": feed_date}
        return feed_key | posting | (salary if has_salary else dict.fromkeys(salary))

    expected = [
        build_feed_row(record, market.pricing)
        for record in read_distinct_rows(folder, "posting_records")
        if any(
            term_pattern.search((record[name] or "").lower())
            for name in ("job_title", "job_description")
        )
        for market in jobs.MARKETS
        if market.place in (record["location"] or "").lower()
    ]
    assert_same_rows(jobs.publish_market_feeds(spark, folder), expected)


def test_backfill_updates_only_skill_columns_and_is_idempotent(spark, tmp_path, capsys):
    folder = data_folder("sf0.001")
    raw_path = str(tmp_path / "raw")
    star_path = str(tmp_path / "star")
    stored_rows = read_landed_rows(folder, "raw_job_postings")
    records = [row | {"record_id": row["row_id"]} for row in stored_rows]
    skills_by_id = {
        row["record_id"]: {name: row[name] for name in SKILL_COLUMNS}
        for row in evaluate_sql_definition(
            folder, "extract_skills", posting_records=records
        )
    }

    def get_skill_names(row: dict) -> set[str]:
        return {
            name.strip()
            for column in SKILL_COLUMNS
            for name in (row[column] or "").split(",")
        } - {""}

    def build_report_row(row: dict) -> tuple:
        old = get_skill_names(row)
        new = get_skill_names(row | skills_by_id.get(row["row_id"], {}))
        return (
            row["row_id"],
            row["row_id"] in skills_by_id,
            ", ".join(sorted(new - old)),
            ", ".join(sorted(old - new)),
        )

    cli.main(["import", table_path(folder, "raw_job_postings"), raw_path])
    star_schema.run_build(spark, raw_path, star_path, day(20))
    backfill.run_backfill(spark, folder, raw_path)
    expected = [row | skills_by_id.get(row["row_id"], {}) for row in stored_rows]
    assert_same_rows(
        raw_table.read_postings(spark, raw_path).drop("batch_date", "streamed"),
        expected,
    )
    report = collect_tuples(
        backfill.read_report(spark, raw_path), "row_id", "reextracted", "gained", "lost"
    )
    assert report == sorted(set(map(build_report_row, stored_rows)))

    assert star_merge.run_merge(spark, star_path)
    assert_same_rows(
        Dataset(spark, star_path).read("dim_skills"),
        evaluate_sql_definition(folder, "dim_skills", raw_job_postings=expected),
    )
    cli.main(["backfill", folder, raw_path])
    assert capsys.readouterr().out == "changed rows: 0\n"
