"""Multi-day tests for the daily pipeline, using minimal synthetic pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laborlake import schemas
from laborlake.functions.page_fields import Site
from laborlake.plans import daily, intake, raw_table, star_schema
from laborlake.plans.lookups import Pricing, SkillRules
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import TABLES
from tests.support import timestamp_at, day, make_df, write_landed_rows, collect_tuples
from tests.test_plans import find_plan_nodes
from tests.test_streaming import LOOKUP_ROWS, make_fetch_row, make_listing_row

ENGLISH = "<h1>Analyst {}</h1><main>Build the SQL.</main>"
FRENCH = "<main>Le SQL.</main>"


def make_detail_page(
    fetch_id: int, day_number: int, host: str, run_id: int = 1, html: str = ENGLISH
) -> dict:
    return make_fetch_row(
        fetch_id, timestamp_at(day_number), f"http://{host}", html.format(host), run_id
    )


def make_results_page(
    fetch_id: int, hosts: str, run_id: int = 1, page_no: int = 0
) -> dict:
    return make_listing_row(
        fetch_id, timestamp_at(1), *(f"http://{host}" for host in hosts), run_id=run_id
    ) | {"page_no": page_no}


class DailyRunHarness:
    """Test harness with a landing folder and a warehouse seeded with two rows for link ``a``."""

    def __init__(self, spark, root):
        self.spark = spark
        self.landed = str(root / "landed")
        self.warehouse = daily.Warehouse(str(root))
        for table, rows in LOOKUP_ROWS.items():
            write_landed_rows(
                self.landed,
                table,
                [dict(zip(TABLES[table].schema.names, row)) for row in rows],
            )
        seed_rows = [
            {"row_id": -i, "fetched_at": timestamp_at(30), "job_link": "http://a"}
            for i in (1, 2)
        ]
        raw_table.import_postings(
            make_df(spark, schemas.RAW_JOB_POSTINGS, seed_rows), self.warehouse.raw
        )

    def run(
        self, day_number: int, listings=None, details=None, **settings
    ) -> list[str]:
        for table, rows in (("listing_pages", listings), ("detail_pages", details)):
            if rows is not None:
                write_landed_rows(self.landed, table, rows)
        return daily.run_daily(
            self.spark, self.landed, self.warehouse, day(day_number), **settings
        )

    def held(self, *columns: str) -> list[tuple]:
        postings_df = raw_table.read_postings(self.spark, self.warehouse.raw)
        return collect_tuples(
            postings_df.withColumn("job_link", F.right("job_link", F.lit(1))),
            "job_link",
            *columns or ["row_id"],
        )

    def report(self, day_number: int) -> list[tuple]:
        report_df = daily.run_report(self.spark, self.warehouse, day(day_number))
        return collect_tuples(
            report_df, "job_link", "fetch_id", "removed_rows", "in_fact"
        )


@pytest.fixture
def days(spark, tmp_path):
    return DailyRunHarness(spark, tmp_path)


@pytest.fixture
def without_builds(monkeypatch):
    monkeypatch.setattr(daily, "run_build", lambda *_: None)


@pytest.fixture
def extracted(monkeypatch):
    """Record the fetch IDs of the posting pages extracted in each run."""
    fetch_ids_per_run = []
    original_extract = intake.postings_as_delivered

    def extract_spy(pages_df, site):
        fetch_ids_per_run.append(
            [fetch_id for fetch_id, in collect_tuples(pages_df, "fetch_id")]
        )
        return original_extract(pages_df, site)

    monkeypatch.setattr(intake, "postings_as_delivered", extract_spy)
    return fetch_ids_per_run


def test_extracts_incrementally_and_joins_late_arriving_listing_and_detail_pages(
    spark, days, extracted
):
    first_batch = [
        make_detail_page(10, 2, "a", run_id=2),
        make_detail_page(11, 1, "a"),
        make_detail_page(12, 1, "b"),
        make_detail_page(13, 1, "d", run_id=2),
    ]
    assert days.run(2, [make_results_page(1, "acd", run_id=2)], first_batch) == [
        "scrape",
        "enrich",
        "build",
    ]
    assert days.run(2) == []

    second_batch = [
        make_detail_page(14, 3, "c", run_id=2),
        make_detail_page(15, 4, "d", run_id=3),
        first_batch[0],
    ]
    assert days.run(
        5,
        [make_results_page(2, "ab"), make_results_page(3, "d", run_id=3)],
        second_batch,
    ) == ["scrape", "enrich", "build"]
    assert extracted == [[10, 11, 12, 13], [14, 15]]
    assert days.held() == [("a", 10), ("b", 12), ("c", 14), ("d", 15)]
    assert days.report(2) == [("http://a", 10, 2, True), ("http://d", 13, 0, True)]
    assert days.report(5) == [
        ("http://b", 12, 0, True),
        ("http://c", 14, 0, True),
        ("http://d", 15, 1, True),
    ]
    assert collect_tuples(
        star_schema.load_models(spark, days.warehouse.star)["dim_date"], "date_id"
    ) == [(day(5),)]


@pytest.mark.usefixtures("without_builds", "either_join_strategy")
def test_late_arriving_earlier_fetch_retracts_record_from_same_run(days):
    on_time_pages = [
        make_detail_page(10, 5, "a"),
        make_detail_page(11, 5, "b"),
        make_detail_page(12, 2, "b", run_id=0),
        make_detail_page(13, 5, "c"),
    ]
    days.run(
        5,
        [make_results_page(1, "abc"), make_results_page(2, "b", run_id=0)],
        on_time_pages,
    )
    assert days.held() == [("a", 10), ("b", 11), ("c", 13)]
    days.run(
        6,
        details=[
            make_detail_page(14, 4, "a", html=FRENCH),
            make_detail_page(15, 4, "b", html=FRENCH),
            make_detail_page(16, 4, "c"),
        ],
    )
    assert days.held() == [("a", -2), ("a", -1), ("b", 12), ("c", 16)]


@pytest.mark.usefixtures("without_builds")
def test_changed_settings_take_effect_and_only_site_change_reextracts_pages(
    days, extracted
):
    days.run(
        1,
        [make_results_page(1, "ab", page_no=1)],
        [
            make_detail_page(10, 1, "a"),
            make_detail_page(11, 1, "b"),
            make_detail_page(12, 1, "c"),
        ],
        quota=2,
    )
    days.run(1, [make_results_page(2, "c")], quota=2)
    assert days.held("hard_skills", "median_salary_egp") == [
        ("a", "SQL", 7000),
        ("c", "SQL", 7000),
    ]

    settings = {
        "pricing": Pricing(scorer=lambda *_: F.lit(12.5)),
        "rules": SkillRules(blocked_names=["sql"]),
    }
    days.run(1, **settings)
    assert days.held("hard_skills", "onet_score") == [
        (host, "", 12.5) for host in "abc"
    ]
    assert "scrape" not in days.run(1, **settings)
    days.run(1, site=Site(title_class="other"))
    assert extracted == [[10, 11, 12], [], [], [10, 11, 12]] and days.held() == [
        ("a", 10),
        ("b", 11),
        ("c", 12),
    ]


@pytest.mark.usefixtures("without_builds")
def test_failure_before_either_commit_causes_no_data_loss_or_duplicates(
    days, monkeypatch
):
    original_commit = Dataset.commit

    def run_with_commit_failure(
        location_suffix: str, listings: list, details: list
    ) -> None:
        def failing_commit(self, **metadata):
            if self.location.endswith(location_suffix):
                raise ConnectionError("the cluster went away")
            original_commit(self, **metadata)

        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(Dataset, "commit", failing_commit)
            days.run(1, listings, details)

    run_with_commit_failure(
        "/handoff", [make_results_page(1, "abc")], [make_detail_page(10, 1, "a")]
    )
    run_with_commit_failure("/raw", [], [make_detail_page(11, 1, "b")])
    assert days.held() == [("a", -2), ("a", -1)]
    assert days.run(2, details=[make_detail_page(12, 2, "c")]) == [
        "enrich",
        "scrape",
        "enrich",
        "build",
    ]
    assert days.held() == [("a", 10), ("b", 11), ("c", 12)]


def test_report_filters_fact_table_with_broadcast_semi_join(spark, days):
    days.run(1, [make_results_page(1, "a")], [make_detail_page(10, 1, "a")])
    joins = find_plan_nodes(
        daily.run_report(spark, days.warehouse, day(1)), "BroadcastHashJoin"
    )
    assert any("LeftSemi" in join for join in joins)
    assert days.report(1) == [("http://a", 10, 2, True)]
