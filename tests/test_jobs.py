"""End-to-end tests for the batch jobs, covering results, failure recovery and reruns."""

from __future__ import annotations

import hashlib
from collections import Counter
from operator import itemgetter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from laborlake import cli, schemas
from laborlake.functions.postings import OPENING_KEY
from laborlake.plans import (
    daily,
    enrich,
    handoff,
    ingest,
    raw_table,
    scrape,
    star_schema,
    validation,
)
from laborlake.plans.lookups import Lookups
from laborlake.queries import jobs
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import TABLES
from tests import brute_force, expected_jobs
from tests.expected_jobs import evaluate_sql_definition
from tests.support import (
    assert_columns_agree,
    assert_same_rows,
    timestamp_at,
    data_folder,
    day,
    collect_dicts,
    read_distinct_rows,
    make_df,
    write_landed_rows,
    read_landed_rows,
    collect_tuples,
)


def make_batches_df(spark, *rows):
    records = [
        dict(zip(("row_id", "batch_date", "job_link"), row), fetched_at=timestamp_at(1))
        for row in rows
    ]
    return make_df(spark, schemas.POSTING_BATCHES, records)


def test_scrape_matches_brute_force(spark, folder):
    expected = expected_jobs.with_salaries(folder, brute_force.listed_postings(folder))
    assert_columns_agree(jobs.scrape_jobs(spark, folder), expected)


def test_scrape_rerun_with_quota_overwrites_handoff(spark, tmp_path):
    folder = data_folder("sf0.001")
    target = str(tmp_path)
    handoff.write_records(make_batches_df(spark, (1, day(1), "old")), target)
    scrape.run_scrape(spark, folder, target, quota=1)
    first_fetch_by_run = {
        link["run_id"]: link["fetch_id"]
        for link in brute_force.first_seen_links(folder)[::-1]
        if link["fetch_id"]
    }
    assert collect_tuples(
        handoff.read_records(spark, target), "run_id", "fetch_id"
    ) == sorted(first_fetch_by_run.items())


@pytest.mark.usefixtures("either_join_strategy")
def test_enrich_matches_sequential_batch_upserts(spark, folder):
    incoming = expected_jobs.enrich_postings(
        folder, read_distinct_rows(folder, "posting_records"), "record_id"
    )
    table = [
        row | {"batch_date": None}
        for row in read_landed_rows(folder, "raw_job_postings")
    ]
    for batch_date in sorted({row["batch_date"] for row in incoming}):
        table = expected_jobs.upserted(
            table, [row for row in incoming if row["batch_date"] == batch_date]
        )
    assert_columns_agree(jobs.enrich_jobs(spark, folder), table)


def test_daily_run_matches_brute_force(spark, folder):
    table = expected_jobs.with_pages_loaded(folder, brute_force.listed_postings(folder))
    bridge_rows = evaluate_sql_definition(
        folder, "fact_job_posting_skill", raw_job_postings=table
    )
    skill_counts = Counter(
        row["posting_id"] for row in bridge_rows if row["posting_id"]
    )
    fact_rows = evaluate_sql_definition(
        folder, "fact_job_postings", raw_job_postings=table
    )
    expected = [
        row | {"skill_count": skill_counts[row["posting_id"]]} for row in fact_rows
    ]
    assert_same_rows(jobs.daily_refresh(spark, folder), expected)


def test_reconciliation_reports_outcome_of_every_listed_link(spark, folder):
    postings_by_fetch_id = {
        posting["fetch_id"]: posting for posting in brute_force.listed_postings(folder)
    }
    english_ids = {
        row["row_id"]
        for row in expected_jobs.enrich_postings(
            folder, list(postings_by_fetch_id.values()), "fetch_id"
        )
    }
    table = expected_jobs.with_pages_loaded(folder, list(postings_by_fetch_id.values()))
    loaded_id_by_link = {
        row["job_link"]: row["row_id"] for row in table if row["streamed"]
    }
    existing_counts = Counter(
        row["job_link"] for row in read_landed_rows(folder, "raw_job_postings")
    )
    get_opening_key = itemgetter(*OPENING_KEY)
    get_row_key = itemgetter("row_id", "fetched_at")
    opening_keys = {
        get_row_key(row): get_opening_key(row)
        for row in evaluate_sql_definition(
            folder, "placed_rows", raw_job_postings=table
        )
    }
    facts = {
        get_opening_key(row): row
        for row in evaluate_sql_definition(
            folder, "surviving_rows", raw_job_postings=table
        )
    }

    def reconcile_link(link: dict) -> dict:
        posting = postings_by_fetch_id.get(link["fetch_id"])
        loaded_id = loaded_id_by_link.get(link["job_link"])
        row = link | {
            "loaded_fetch_id": loaded_id,
            "replaced_rows": None,
            "posting_id": None,
            "published_url": None,
        }
        if not posting or not posting["job_description"]:
            return row | {"fate": "no_description" if posting else "not_fetched"}
        if link["fetch_id"] != loaded_id:
            return row | {
                "fate": (
                    "superseded" if link["fetch_id"] in english_ids else "not_english"
                )
            }
        key = opening_keys[loaded_id, posting["fetched_at"]]
        return row | {
            "fate": (
                "published"
                if get_row_key(facts[key]) == (loaded_id, posting["fetched_at"])
                else "duplicate"
            ),
            "replaced_rows": existing_counts[link["job_link"]],
            "posting_id": (
                None if None in key else hashlib.md5("".join(key).encode()).hexdigest()
            ),
            "published_url": facts[key]["job_url"],
        }

    expected = list(map(reconcile_link, brute_force.first_seen_links(folder)))
    assert_columns_agree(cli.QUERIES["reconcile_daily_run"](spark, folder), expected)


def test_daily_run_stops_on_failure_and_resumes_from_failed_job(
    spark, tmp_path, monkeypatch
):
    folder = data_folder("sf0.001")
    warehouse = daily.Warehouse(str(tmp_path))

    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Lookups, "add_skills", raise_connection_error)
        daily.run_daily(spark, folder, warehouse, day(20))
    assert Dataset(spark, warehouse.star).version == 0
    assert daily.run_daily(spark, folder, warehouse, day(20)) == ["enrich", "build"]
    assert daily.run_daily(spark, folder, warehouse, day(20)) == []


def test_empty_crawl_produces_empty_warehouse(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landed"
    for table in TABLES:
        write_landed_rows(landing_dir, table, [])
    cli.main(["daily", str(landing_dir), str(tmp_path), "--date", "2025-10-20"])
    assert capsys.readouterr().out == "ran: scrape, build\n"
    models = star_schema.load_models(spark, daily.Warehouse(str(tmp_path)).star)
    assert {name: df.count() for name, df in models.items()} == dict.fromkeys(
        star_schema.MODELS, 0
    )


@pytest.mark.usefixtures("either_join_strategy")
def test_upsert_replaces_all_rows_per_link_and_keeps_null_links(spark, tmp_path):
    location = str(tmp_path)
    raw_table.import_postings(
        make_batches_df(
            spark, (1, None, "a"), (2, None, "b"), (3, None, None), (4, None, "")
        ),
        location,
    )
    incoming = [(5, "b"), (6, "b"), (6, "b"), (7, None), (8, ""), (9, "A")]
    raw_table.load_batches(
        make_batches_df(spark, *((row_id, day(1), link) for row_id, link in incoming)),
        location,
    )
    assert [
        row_id
        for row_id, in collect_tuples(
            raw_table.read_postings(spark, location), "row_id"
        )
    ] == [1, 3, 5, 6, 6, 7, 8, 9]


def test_out_of_order_batches_load_once_and_apply_in_date_order(spark, tmp_path):
    location = str(tmp_path)
    first = [(1, day(1), "a"), (2, day(1), None)]
    late = [(3, day(2), "a"), (4, day(2), "b")]
    last = [(5, day(3), "b")]
    assert raw_table.load_batches(make_batches_df(spark, *first), location) == [
        "2025-10-01"
    ]
    assert raw_table.load_batches(make_batches_df(spark, *first, *last), location) == [
        "2025-10-03"
    ]
    assert raw_table.load_batches(
        make_batches_df(spark, *first, *late, *last), location
    ) == ["2025-10-02"]
    assert (
        raw_table.load_batches(make_batches_df(spark, *first, *late, *last), location)
        == []
    )
    assert collect_tuples(
        raw_table.read_postings(spark, location), "row_id", "job_link"
    ) == [(2, None), (3, "a"), (5, "b")]


def test_late_arriving_rows_load_without_duplicating_or_overwriting_newer_rows(
    spark, tmp_path
):
    location = str(tmp_path)
    on_time = [(1, day(1), "a"), (2, day(1), None), (3, day(1), "b"), (4, day(2), "b")]
    late = [(5, day(1), "a"), (6, day(1), None), (7, day(1), "b"), (8, day(1), "c")]
    raw_table.load_batches(make_batches_df(spark, *on_time), location)
    assert raw_table.load_batches(
        make_batches_df(spark, *on_time, *late), location
    ) == ["2025-10-01"]
    assert (
        raw_table.load_batches(make_batches_df(spark, *late, *on_time), location) == []
    )
    assert collect_tuples(raw_table.read_postings(spark, location), "row_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
        (8,),
    ]


def test_full_rescrape_backfills_partially_loaded_date(spark, tmp_path):
    folder = data_folder("sf0.001")
    warehouse = daily.Warehouse(str(tmp_path))
    lookups = Lookups(spark, folder)
    for quota, expected_dates in [
        (1, ["2025-10-20"]),
        (None, ["2025-10-20"]),
        (None, []),
    ]:
        scrape.run_scrape(spark, folder, warehouse.handoff, quota=quota)
        records_df = handoff.read_records(spark, warehouse.handoff)
        assert (
            enrich.enrich_scraped(records_df, lookups, warehouse.raw, day(20))
            == expected_dates
        )
    table = expected_jobs.with_pages_loaded(folder, brute_force.listed_postings(folder))
    expected = [row for row in table if row["streamed"]]
    assert_columns_agree(
        raw_table.read_postings(spark, warehouse.raw).drop("batch_date", "streamed"),
        expected,
    )


def test_batch_columns_are_matched_by_name_and_type(spark, tmp_path):
    location = str(tmp_path)
    batch_df = make_batches_df(spark, (2, day(1), "b"))
    raw_table.import_postings(
        make_df(spark, "job_link string, `job title` string", [("a", "Clerk")]),
        location,
    )
    with pytest.raises(ValueError, match="hard_skills"):
        raw_table.load_batches(batch_df.drop("hard_skills"), location)
    with pytest.raises(AnalysisException, match="onet_score"):
        raw_table.load_batches(
            batch_df.withColumn("onet_score", F.lit("high")), location
        )
    raw_table.load_batches(
        batch_df.select(batch_df.columns[::-1]).withColumn("onet_score", F.lit(7)),
        location,
    )
    loaded_df = raw_table.read_postings(spark, location).where("row_id IS NOT NULL")
    assert collect_tuples(loaded_df, "job_link", "job_title", "onet_score") == [
        ("a", "Clerk", None),
        ("b", None, 7.0),
    ]


def test_different_feeds_can_share_a_batch_date(spark, tmp_path):
    for row_id, feed in enumerate(["agency", "scrape"]):
        raw_table.load_batches(
            make_batches_df(spark, (row_id, day(1), feed)), str(tmp_path), feed=feed
        )
    assert collect_tuples(
        raw_table.read_postings(spark, str(tmp_path)), "job_link"
    ) == [("agency",), ("scrape",)]


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    location = str(tmp_path)
    batch_df = make_batches_df(spark, (2, day(1), "a"))
    raw_table.import_postings(make_batches_df(spark, (1, None, "a")), location)
    with pytest.raises(Exception, match="disk full"):
        raw_table.load_batches(
            batch_df,
            location,
            lambda df: df.withColumn("company", F.raise_error("disk full")),
        )
    assert collect_tuples(raw_table.read_postings(spark, location), "row_id") == [(1,)]
    assert raw_table.load_batches(batch_df, location) == ["2025-10-01"]


def test_fact_changes_match_diff_between_builds(spark, folder):
    def build_fact_snapshot(**table_overrides) -> dict[tuple, dict]:
        key_columns = ("job_title", "company_name", "city", "governorate", "country")
        tracked_columns = (
            "job_url",
            "job_description",
            "employment_type",
            "job_flexibility",
            *schemas.SALARY_COLUMNS,
        )
        rows = evaluate_sql_definition(folder, "surviving_rows", **table_overrides)
        return {
            tuple((name, row[name]) for name in key_columns): {
                name: row[name] for name in tracked_columns
            }
            for row in rows
        }

    before = build_fact_snapshot()
    after = build_fact_snapshot(
        raw_job_postings=evaluate_sql_definition(folder, "upsert_raw_postings")
    )
    expected = []
    for key in before | after:
        old, new = before.get(key, {}), after.get(key, {})
        # Compare as strings so that NaN equals NaN, as it does in Spark.
        if repr(old) != repr(new):
            change = {
                "change_type": (
                    "updated" if old and new else "deleted" if old else "inserted"
                )
            }
            for prefix, row in (("old", old), ("new", new)):
                change |= {
                    f"{prefix}_job_url": row.get("job_url"),
                    f"{prefix}_median_salary": row.get("median_salary_egp"),
                }
            expected.append(dict(key) | change)
    changes_df = jobs.refresh_star_incrementally(spark, folder)
    assert_same_rows(changes_df.drop("posting_id"), expected)
    assert changes_df.where(
        "NOT posting_id <=> md5(job_title || company_name || city || governorate || country)"
    ).isEmpty()


def test_handoff_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " padded\t",
        'a "quote"\\\r\n\x00\x1f' + chr(0x2028),
        "محاسب 🚀",
        "null",
    ]
    scores = [None, 0.1 + 0.2, float("nan"), float("inf"), -0.0, 5e-324]
    rows = [
        {
            "fetch_id": i,
            "fetched_at": timestamp_at(1).replace(microsecond=i),
            "company": text,
            "onet_score": score,
        }
        for i, (text, score) in enumerate(zip(texts, scores))
    ]
    records_df = make_df(spark, schemas.SCRAPED_RECORDS, [*rows, rows[0], {}])
    handoff.write_records(
        records_df.withColumn("stray", F.lit(1)).drop("location"),
        str(tmp_path),
        schemas.SCRAPED_RECORDS,
    )
    reloaded_df = handoff.read_records(spark, str(tmp_path))
    assert reloaded_df.schema == schemas.SCRAPED_RECORDS
    assert_same_rows(reloaded_df, collect_dicts(records_df))


def test_ingest_writes_each_fetch_once_to_one_partition(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    archive_dir = tmp_path / "archive"
    page = {
        "fetch_id": 1,
        "run_id": 1,
        "url": "u",
        "status": 200,
        "fetched_at": timestamp_at(2),
    }
    write_landed_rows(landing_dir, "listing_pages", [page, page])
    write_landed_rows(landing_dir, "detail_pages", [page | {"status": None}])
    ingest.run_ingest(spark, str(landing_dir), str(archive_dir))
    ingest.run_ingest(spark, str(landing_dir), str(archive_dir))
    write_landed_rows(
        landing_dir,
        "detail_pages",
        [page | {"fetch_id": 2, "status": 429, "fetched_at": timestamp_at(1)}],
    )
    ingest.run_ingest(spark, str(landing_dir), str(archive_dir))

    assert collect_tuples(
        ingest.read_fetches(spark, str(archive_dir)),
        "kind",
        "fetch_id",
        "outcome",
        "shelf",
    ) == [
        ("detail", 1, "no_response", "set_aside"),
        ("detail", 2, "http_error", "set_aside"),
        ("listing", 1, "ok", "stored"),
    ]
    assert (
        len(list(archive_dir.glob("fetches/*/shelf=stored/fetch_date=2025-10-02"))) == 1
    )


@pytest.mark.usefixtures("either_join_strategy")
def test_validation_quarantines_each_invalid_row_once_with_all_failed_checks(
    spark, tmp_path
):
    valid_fields = {
        "batch_date": day(1),
        "job_title": "",
        "company": "Acme",
        "job_description": "d",
        "mapped_onet_title": "clerks",
    }
    rows = [
        valid_fields | {"row_id": 1, "job_link": "a"},
        valid_fields | {"row_id": 2, "job_link": "a", "batch_date": day(2)},
        valid_fields
        | {
            "row_id": 3,
            "job_link": "a",
            "batch_date": day(2),
            "job_flexibility": "remote",
        },
        valid_fields | {"row_id": 4, "mapped_onet_title": "Clerks"},
        valid_fields | {"row_id": 5, "mapped_onet_title": None},
    ]
    taxonomy_df = make_df(
        spark,
        schemas.OCCUPATION_TITLES,
        [(1, "Clerks", None), (2, "CLERKS", None), (3, None, None)],
    )
    validation.run_validation(
        make_df(spark, schemas.POSTING_BATCHES, rows), taxonomy_df, str(tmp_path)
    )
    assert collect_tuples(validation.read_accepted(spark, str(tmp_path)), "row_id") == [
        (1,)
    ]
    assert collect_tuples(
        validation.read_quarantined(spark, str(tmp_path)),
        "row_id",
        "failed_checks.check_name",
    ) == [
        (2, ["unique"]),
        (3, ["unique", "accepted_values"]),
        (4, ["not_null", "relationships"]),
        (5, ["not_null"]),
    ]
