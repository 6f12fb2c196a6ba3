"""Test streaming jobs with late, duplicate and replayed data. The job is restarted for each input batch."""

from __future__ import annotations

import dataclasses
import datetime
import threading
import time
from functools import partial
from pathlib import Path

import pytest

from laborlake import schemas
from laborlake.plans import raw_table
from laborlake.plans.lookups import Lookups
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import TABLES
from laborlake.streaming import crawl, gathering, postings
from laborlake.streaming.runner import Pace, StreamJob
from tests.support import timestamp_at, day, make_df, write_landed_rows, collect_tuples
from tests.test_buckets import make_stored_postings_df

LOOKUP_ROWS = {
    "occupation_titles": [(1, "Analysts")],
    "salary_responses": [
        (1, "analysts", timestamp_at(1), '{"histogram": {"60000": 1}}')
    ],
    "ppp_responses": [
        (1, "EG", timestamp_at(1), '[{}, [{"date": "2024", "value": 2}]]')
    ],
    "skill_dictionary": [("1", "SQL", "Hard Skill", ["sql"])],
    "word_vectors": [],
    "word_lists": [("stop", "the", "en"), ("stop", "le", "fr"), ("verb", "build")],
}


@pytest.fixture
def job(tmp_path):
    return StreamJob(str(tmp_path / "landed"), str(tmp_path / "target"))


@pytest.fixture
def deliver(spark, job):
    """Return a helper that lands input rows, runs a job to completion and returns the target dataset."""

    def run(start_query, **tables) -> Dataset:
        for table, rows in tables.items():
            write_landed_rows(job.landed, table, rows)
        start_query(spark, job).awaitTermination()
        return Dataset(spark, job.target)

    return run


@pytest.fixture
def deliver_with_replay(deliver, monkeypatch):
    """Like ``deliver``, but force a replay by failing the job between the commit and the checkpoint."""
    original_commit = Dataset.commit

    def commit_then_fail(self, **metadata):
        original_commit(self, **metadata)
        raise ConnectionError("lost after the commit")

    def run(start_query, **tables) -> Dataset:
        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="lost after the commit"
        ):
            patched.setattr(Dataset, "commit", commit_then_fail)
            deliver(start_query, **tables)
        return deliver(start_query)

    return run


def make_batch_row(row_id, batch_day, link, hour=0, **extra_fields):
    return {
        "row_id": row_id,
        "batch_date": day(batch_day),
        "fetched_at": timestamp_at(1, hour),
        "job_link": link,
        **extra_fields,
    }


def make_listing_row(fetch_id, fetched_at, *hrefs, run_id=1, status=200):
    html = "".join(f'<li><a href="{href}">job</a></li>' for href in hrefs)
    return {
        "fetch_id": fetch_id,
        "run_id": run_id,
        "page_no": 0,
        "status": status,
        "fetched_at": fetched_at,
        "html": html,
    }


def make_fetch_row(
    fetch_id, fetched_at, url="http://a", html="x", run_id=1, status=200
):
    return {
        "fetch_id": fetch_id,
        "run_id": run_id,
        "url": url,
        "status": status,
        "fetched_at": fetched_at,
        "html": html,
    }


def test_batch_upsert_keeps_latest_row_per_link(deliver, deliver_with_replay):
    start_query = postings.start_batch_upsert
    null_link_row = make_batch_row(9, 1, None)
    deliver(
        start_query,
        posting_batches=[
            make_batch_row(1, 2, "a"),
            make_batch_row(2, 1, ""),
            null_link_row,
            null_link_row,
        ],
    )
    late_rows = [
        make_batch_row(3, 1, "a", hour=5),
        make_batch_row(4, 1, ""),
        make_batch_row(5, 1, None),
        null_link_row,
    ]
    dataset = deliver_with_replay(start_query, posting_batches=late_rows)
    assert collect_tuples(
        dataset.read(raw_table.POSTINGS_TABLE), "row_id", "job_link"
    ) == [(1, "a"), (4, ""), (5, None), (9, None)]


def test_buffers_only_rows_newer_than_link_version_in_state(
    spark, job, deliver, deliver_with_replay
):
    raw_table.import_postings(make_stored_postings_df(spark, 1000), job.target)
    start_query = postings.start_batch_upsert
    first_batch = [
        make_batch_row(-1, 2, "1"),
        make_batch_row(-2, 2, "b"),
        make_batch_row(-3, 1, None),
    ]
    deliver(start_query, posting_batches=first_batch)
    dataset = deliver(
        start_query,
        posting_batches=[
            *first_batch,
            make_batch_row(-4, 1, "1"),
            *[make_batch_row(-5, 3, "b")] * 2,
        ],
    )
    assert collect_tuples(dataset.read(gathering.BUFFERED_POSTINGS), "row_id") == [
        (-5,),
        (-3,),
        (-2,),
        (-1,),
    ]

    dataset = deliver_with_replay(
        start_query, posting_batches=[make_batch_row(-6, 1, None)]
    )
    latest_ids = collect_tuples(gathering.read_latest(spark, job.target), "row_id")
    assert latest_ids == [(row_id,) for row_id in (-6, -5, -3, -1, 0, *range(2, 1000))]
    assert dataset.read(raw_table.POSTINGS_TABLE).where("streamed").isEmpty()
    assert gathering.flush_buffer(spark, job) and not gathering.flush_buffer(spark, job)
    assert (
        collect_tuples(raw_table.read_postings(spark, job.target), "row_id")
        == latest_ids
    )


def test_batch_that_fails_before_commit_is_applied_on_replay(deliver, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="division by zero"
    ):
        patched.setattr(Dataset, "commit", lambda _: 1 / 0)
        deliver(
            postings.start_batch_upsert, posting_batches=[make_batch_row(1, 1, "a")]
        )
    assert collect_tuples(
        deliver(postings.start_batch_upsert).read(raw_table.POSTINGS_TABLE), "row_id"
    ) == [(1,)]


def test_small_micro_batches_have_bounded_write_amplification(spark, job):
    def get_stored_bytes() -> int:
        return sum(path.stat().st_size for path in Path(job.target).rglob("*.parquet"))

    raw_table.import_postings(make_stored_postings_df(spark, 30_000), job.target)
    initial_bytes = get_stored_bytes()
    for batch_day in range(1, 21):
        write_landed_rows(
            job.landed,
            "posting_batches",
            [
                make_batch_row(-n, batch_day, str(n))
                for n in range(batch_day, 30_000, 1500)
            ],
        )
    job = dataclasses.replace(job, max_bytes_per_batch=1)
    query = postings.start_batch_upsert(spark, job)
    gathering.run_to_end(spark, job, query)
    assert (
        query.lastProgress["batchId"] == 19
        and query.lastProgress["stateOperators"][0]["numRowsTotal"] == 400
    )
    assert collect_tuples(
        raw_table.read_postings(spark, job.target).groupBy("streamed").count()
    ) == [(0, 29_600), (1, 400)]
    assert get_stored_bytes() < 2.2 * initial_bytes


def test_buffer_is_flushed_after_max_wait_without_new_input(spark, job):
    raw_table.import_postings(make_stored_postings_df(spark, 1000), job.target)
    write_landed_rows(job.landed, "posting_batches", [make_batch_row(-1, 1, "new")])
    job = dataclasses.replace(
        job, interval="1 second", pace=Pace(max_wait=datetime.timedelta(seconds=4))
    )
    query = postings.start_batch_upsert(spark, job)
    runner_thread = threading.Thread(
        target=gathering.run_to_end, args=(spark, job, query, 0.2)
    )
    runner_thread.start()
    try:
        deadline = time.monotonic() + 120
        while raw_table.read_postings(spark, job.target).count() == 1000:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        with job.lock:
            query.stop()
        runner_thread.join()


def test_skill_demand_retracts_counts_of_superseded_versions(
    deliver, deliver_with_replay
):
    start_query = postings.start_skill_demand
    first_batch = [
        make_batch_row(1, 2, "a", hard_skills="SQL, SQL, Go", job_flexibility="Remote"),
        make_batch_row(
            2, 2, "b", hard_skills="SQL", soft_skills="SQL", job_flexibility=" Remote"
        ),
        make_batch_row(3, 2, None, hard_skills="Unlinked"),
    ]
    demand_df = deliver(start_query, posting_batches=first_batch).read(
        postings.SKILL_DEMAND
    )
    assert collect_tuples(demand_df) == [
        ("Go", "Hard", 1, 1),
        ("SQL", "Hard", 2, 1),
        ("SQL", "Soft", 1, 0),
    ]
    second_batch = [
        make_batch_row(4, 3, "a", hard_skills="Rust"),
        make_batch_row(5, 1, "b", hard_skills="Late"),
        first_batch[1],
    ]
    deliver_with_replay(start_query, posting_batches=second_batch)
    demand_df = deliver(
        start_query, posting_batches=[make_batch_row(6, 4, "a", hard_skills="SQL")]
    ).read(postings.SKILL_DEMAND)
    assert collect_tuples(demand_df) == [("SQL", "Hard", 2, 0), ("SQL", "Soft", 1, 0)]


def test_page_load_upserts_latest_english_posting(
    spark, job, deliver, deliver_with_replay
):
    existing_rows = [
        {"row_id": n, "fetched_at": timestamp_at(30), "job_link": link}
        for n, link in enumerate(["a", "a", "b", None])
    ]
    raw_table.import_postings(
        make_df(spark, schemas.RAW_JOB_POSTINGS, existing_rows), job.target
    )
    for table, rows in LOOKUP_ROWS.items():
        write_landed_rows(
            job.landed,
            table,
            [dict(zip(TABLES[table].schema.names, row)) for row in rows],
        )
    start_query = partial(postings.start_page_load, lookups=Lookups(spark, job.landed))
    english_html = "<h1>Analyst</h1><main>Build the SQL.</main>"
    french_html = "<main>Le SQL.</main>"
    deliver(
        start_query,
        detail_pages=[
            make_fetch_row(11, timestamp_at(2), "a", english_html),
            make_fetch_row(12, timestamp_at(3), "a", french_html),
            make_fetch_row(13, timestamp_at(3), "b", french_html),
        ],
    )
    late_fetches = [
        make_fetch_row(14, timestamp_at(1), "a", english_html),
        make_fetch_row(15, timestamp_at(1), "c", english_html),
        make_fetch_row(16, timestamp_at(9), "c", english_html, status=500),
    ]
    rows = deliver_with_replay(start_query, detail_pages=late_fetches * 2).read(
        raw_table.POSTINGS_TABLE
    )
    assert collect_tuples(
        rows, "row_id", "streamed", "job_link", "hard_skills", "median_salary_egp"
    ) == [
        (2, False, "b", None, None),
        (3, False, None, None, None),
        (11, True, "a", "SQL", 7000),
        (15, True, "c", "SQL", 7000),
    ]


def test_link_register_updates_first_seen_from_late_page(deliver, deliver_with_replay):
    start_query = crawl.start_link_register
    page = make_listing_row(2, timestamp_at(5), "http://a", "http://a", "mailto:x")
    deliver(
        start_query,
        listing_pages=[
            page,
            page,
            make_listing_row(3, timestamp_at(1), "http://a", status=503),
        ],
    )
    dataset = deliver_with_replay(
        start_query,
        listing_pages=[
            page,
            make_listing_row(4, timestamp_at(2), "http://a", "http://b", run_id=7),
        ],
    )
    expected = [
        ("http://a", timestamp_at(2), timestamp_at(5), 7, 3),
        ("http://b", timestamp_at(2), timestamp_at(2), 7, 1),
    ]
    assert collect_tuples(dataset.read(crawl.LINK_REGISTER)) == expected


def test_fetch_health_counts_late_rows_in_their_event_time_window(
    settings, deliver, deliver_with_replay
):
    # Daylight saving skips the 02:00 hour on 5 October in this time zone; stored timestamps are still UTC.
    settings({"spark.sql.session.timeZone": "Australia/Sydney"})
    start_query = crawl.start_fetch_health
    deliver(
        start_query,
        detail_pages=[
            make_fetch_row(1, timestamp_at(5, 2), html=""),
            make_fetch_row(2, timestamp_at(20), status=None),
        ],
    )
    late_fetches = [
        make_fetch_row(1, timestamp_at(5, 2), html=""),
        make_fetch_row(3, timestamp_at(5, 2, 59), html=None, status=429),
    ]
    hourly_df = deliver_with_replay(start_query, detail_pages=late_fetches).read(
        crawl.FETCH_HEALTH
    )
    assert collect_tuples(hourly_df) == [
        (timestamp_at(5, 2), 2, 1, 1, 0, 1, 0.5),
        (timestamp_at(20), 1, 1, 0, 1, 0, 1.0),
    ]


def test_joins_links_to_fetches_regardless_of_arrival_order(
    deliver, deliver_with_replay
):
    start_query = crawl.start_link_fetch_match
    page = make_listing_row(
        1, timestamp_at(1, 12), "http://a", "http://a", "http://b", "http://c"
    )
    early_fetches = [
        make_fetch_row(10, timestamp_at(1, 12, 5)),
        make_fetch_row(11, timestamp_at(2, 0, 30), "http://d"),
    ]
    joined_df = deliver(
        start_query, listing_pages=[page], detail_pages=early_fetches
    ).read(crawl.LINK_FETCHES)
    assert collect_tuples(joined_df, "job_link", "detail_fetch_id") == [
        ("http://a", 10),
        ("http://b", None),
        ("http://c", None),
    ]
    late_fetches = [
        make_fetch_row(12, timestamp_at(1, 11, 30)),
        make_fetch_row(13, timestamp_at(1, 11, 29)),
        make_fetch_row(14, timestamp_at(1, 12, 31), "http://b"),
        make_fetch_row(15, timestamp_at(1, 12), "http://c", run_id=2),
        make_fetch_row(16, timestamp_at(1, 12), "http://c", status=404),
    ]
    dataset = deliver_with_replay(
        start_query,
        listing_pages=[page, make_listing_row(2, timestamp_at(2), "http://d")],
        detail_pages=late_fetches,
    )
    expected = [
        ("http://a", 12),
        ("http://b", None),
        ("http://c", None),
        ("http://d", 11),
    ]
    assert (
        collect_tuples(dataset.read(crawl.LINK_FETCHES), "job_link", "detail_fetch_id")
        == expected
    )
