"""Tests that page scans keep memory usage low. The pages are synthetic test data."""

from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from laborlake import schemas
from laborlake.functions import markup
from laborlake.functions.markup_scan import scan
from laborlake.operators import crawl, extraction
from tests.support import timestamp_at, make_df, collect_tuples
from tests.test_plans import explain_plan

FETCH = {
    "fetch_id": 1,
    "run_id": 1,
    "url": "http://1",
    "status": 200,
    "fetched_at": timestamp_at(1),
}


def make_detail_pages_df(spark) -> DataFrame:
    return make_df(
        spark,
        schemas.DETAIL_PAGES,
        [FETCH | {"html": "<main>&lt;p&gt;Work&lt;/p&gt;</main>"}] * 2,
    )


def make_listing_pages_df(spark) -> DataFrame:
    return make_df(
        spark,
        schemas.LISTING_PAGES,
        [FETCH | {"page_no": 0, "html": '<li><a href="http://1">x</a></li>'}],
    )


def has_two_scans_in_a_task(df: DataFrame) -> bool:
    plan_nodes = re.findall(
        r"(ArrowEvalPython|Exchange|Scan)[^\n]*\(\d+\)",
        explain_plan(df).partition("\n\n")[0],
    )
    assert "ArrowEvalPython" in plan_nodes
    return "ArrowEvalPython ArrowEvalPython" in " ".join(plan_nodes)


def test_large_page_batch_is_not_materialized_as_python_objects():
    pages = pa.array(
        [None, *(f"<p>{i}</p>" + f"<p>{'word ' * 80}</p>" * 10 for i in range(3000))]
    )
    scanner = markup.make_page_scanner(
        lambda page: scan(page)[0], ArrayType(StringType())
    )
    tracemalloc.start()
    try:
        fragments = scanner(pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < pages.nbytes / 10
    assert fragments.to_pylist() == [scan(page or "")[0] for page in pages.to_pylist()]


def test_description_extraction_uses_one_python_worker_per_task(spark):
    descriptions_df = extraction.extract_descriptions(make_detail_pages_df(spark))
    assert not has_two_scans_in_a_task(descriptions_df)
    assert collect_tuples(descriptions_df) == [(1, 4, "Work")]


def test_listed_posting_extraction_uses_one_python_worker_per_task(spark):
    postings_df = crawl.extract_listed_postings(
        make_listing_pages_df(spark), make_detail_pages_df(spark)
    )
    assert not has_two_scans_in_a_task(postings_df)
    assert collect_tuples(postings_df, "job_link", "job_description") == [
        ("http://1", "Work")
    ]


def test_posting_extraction_uses_one_python_worker_per_task(spark):
    postings_df = extraction.postings(make_detail_pages_df(spark))
    assert not has_two_scans_in_a_task(postings_df)
    assert collect_tuples(postings_df, "fetch_id", "job_description") == [(1, "Work")]


def test_yield_report_uses_one_python_worker_per_task(spark):
    report_df = crawl.build_yield_report(
        make_listing_pages_df(spark), make_detail_pages_df(spark)
    )
    assert not has_two_scans_in_a_task(report_df)
    assert collect_tuples(
        report_df, "fetched_links", "with_title", "with_description"
    ) == [(1, 0, 1)]
