"""Tests for ingesting pages from HTML files. The corrupt bytes are synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from laborlake import cli, schemas
from laborlake.plans import handoff, intake, page_ingest
from laborlake.plans.lookups import Lookups
from laborlake.queries import jobs
from laborlake.sources.landed import TABLES, read_table, table_path
from tests import brute_force, expected_jobs
from tests.support import (
    assert_columns_agree,
    timestamp_at,
    data_folder,
    write_landed_rows,
    read_landed_rows,
    collect_tuples,
)
from tests.test_streaming import make_fetch_row, make_listing_row


def write_page_files(
    folder: Path, table: str, subfolder: str, pages: list[dict]
) -> None:
    """Write each page's ``html`` (text or bytes) to a separate file and append one Parquet file to the page log."""
    log_dir = folder / f"{table}.log.parquet"
    html_dir = folder / f"{table}.html"
    for directory in (log_dir, html_dir / subfolder):
        directory.mkdir(parents=True, exist_ok=True)
    entries = [
        page | {"file": str(Path(subfolder, f"{page['fetch_id']} é%20.html"))}
        for page in pages
    ]
    for entry in entries:
        content = entry["html"] or b""
        (html_dir / entry["file"]).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    part_name = f"part-{len(list(log_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(entries, to_arrow_schema(schemas.PAGE_LOG)),
        log_dir / part_name,
    )


@pytest.mark.usefixtures("either_join_strategy")
def test_arbitrary_bytes_decode_with_standard_unicode_replacement(spark, tmp_path):
    rng = random.Random(2)
    edge_case_bytes = (
        b"A\r\n\x80\x8f\x90\x9f\xa0\xbb\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    )
    contents = [
        b"",
        b"\xef\xbb\xbfa\r\n",
        *(bytes(rng.choices(edge_case_bytes, k=60)) for _ in range(60)),
    ]
    pages = [
        make_fetch_row(fetch_id, timestamp_at(1), html=content, status=None)
        for fetch_id, content in enumerate(contents)
    ]
    write_page_files(tmp_path, "detail_pages", "", pages[:30])
    write_page_files(tmp_path, "detail_pages", "day [2]", pages[29:])
    expected = [
        (fetch_id, 200, content.decode(errors="replace"))
        for fetch_id, content in enumerate(contents)
    ]
    assert (
        collect_tuples(
            read_table(spark, str(tmp_path), "detail_pages"),
            "fetch_id",
            "status",
            "html",
        )
        == expected
    )


def test_page_ingest_yields_one_posting_per_logged_file_across_reruns(spark, tmp_path):
    command = [
        "pages",
        *(
            str(tmp_path / name)
            for name in ("detail_pages.html", "detail_pages.log.parquet", "out")
        ),
    ]
    first_batch = [
        make_fetch_row(1, timestamp_at(1), html=None),
        make_fetch_row(2, timestamp_at(1), html=b"<h1>Caf\xe9</h1>"),
        make_fetch_row(3, timestamp_at(1), status=503),
    ]
    write_page_files(tmp_path, "detail_pages", "1", first_batch)
    cli.main(command)
    cli.main(command)
    write_page_files(
        tmp_path,
        "detail_pages",
        "2",
        [make_fetch_row(4, timestamp_at(2), html="<h1>Café</h1>"), first_batch[1]],
    )
    (tmp_path / "detail_pages.html/2/not logged yet.html").write_text("<h1>Later</h1>")
    cli.main(command)
    postings_df = page_ingest.read_page_postings(spark, command[-1])
    assert collect_tuples(
        postings_df,
        "fetch_id",
        "file_bytes",
        "valid_utf8",
        "job_title",
        "job_description",
    ) == [
        (1, 0, True, None, ""),
        (2, 13, False, "Caf�", ""),
        (4, 14, True, "Café", ""),
    ]


def test_scrape_from_page_files_matches_brute_force(spark, tmp_path):
    folder = data_folder("sf0.001")
    for table in TABLES:
        if table.endswith("_pages"):
            write_page_files(
                tmp_path,
                table,
                "all",
                [page for page in read_landed_rows(folder, table) if page["status"]],
            )
        else:
            Path(table_path(str(tmp_path), table)).symlink_to(table_path(folder, table))
    expected = expected_jobs.with_salaries(folder, brute_force.listed_postings(folder))
    assert_columns_agree(jobs.scrape_jobs(spark, str(tmp_path)), expected)


def test_daily_scrape_incrementally_ingests_logged_page_files_alongside_parquet(
    spark, tmp_path
):
    target = str(tmp_path / "handoff")
    lookups = Lookups(spark, data_folder("sf0.001"))
    write_page_files(
        tmp_path,
        "listing_pages",
        "1",
        [make_listing_row(1, timestamp_at(1), "http://1")],
    )
    write_landed_rows(
        tmp_path, "listing_pages", [make_listing_row(2, timestamp_at(1), "http://2")]
    )
    for fetch_id in (1, 2):
        write_page_files(
            tmp_path,
            "detail_pages",
            str(fetch_id),
            [make_fetch_row(fetch_id, timestamp_at(fetch_id), f"http://{fetch_id}")],
        )
        assert intake.run_intake(spark, str(tmp_path), target, lookups)
        assert collect_tuples(handoff.read_records(spark, target), "fetch_id") == [
            (fetch_id,)
        ]
    assert not intake.run_intake(spark, str(tmp_path), target, lookups)


def test_small_page_files_are_compacted_into_few_output_files(spark, tmp_path):
    write_page_files(
        tmp_path,
        "detail_pages",
        "1",
        [
            make_fetch_row(fetch_id, timestamp_at(1), html="<h1>A</h1>")
            for fetch_id in range(1500)
        ],
    )
    html_dir, log_dir, target = (
        str(tmp_path / name)
        for name in ("detail_pages.html", "detail_pages.log.parquet", "out")
    )
    page_ingest.run_page_ingest(spark, html_dir, log_dir, target)
    postings_df = page_ingest.read_page_postings(spark, target)
    assert collect_tuples(postings_df, "fetch_id", "job_title") == [
        (fetch_id, "A") for fetch_id in range(1500)
    ]
    assert len(postings_df.inputFiles()) <= 10
