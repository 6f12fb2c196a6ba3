"""Expected end-to-end job outputs, built from the Python reference implementations and the SQL definitions."""

from __future__ import annotations

import datetime
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from laborlake.queries.definitions import sql_definition
from laborlake.schemas import SALARY_COLUMNS
from laborlake.sources.landed import TABLES, table_path
from tests import brute_force
from tests.support import read_landed_rows


def evaluate_sql_definition(
    folder: str, name: str, **overrides: list[dict]
) -> list[dict]:
    """Run a SQL definition in DuckDB over the landed tables, replacing those in ``overrides`` with the given rows."""
    with duckdb.connect() as connection:
        for table, (schema, _) in TABLES.items():
            if table in overrides:
                connection.register(
                    table,
                    pa.Table.from_pylist(overrides[table], to_arrow_schema(schema)),
                )
            else:
                connection.register(table, pq.read_table(table_path(folder, table)))
        return connection.sql(sql_definition(name)).to_arrow_table().to_pylist()


def with_salaries(folder: str, postings: list[dict]) -> list[dict]:
    salaries = {
        row["title"]: row
        for row in evaluate_sql_definition(folder, "salary_to_local_monthly")
    }

    def get_salary_columns(title: str | None) -> dict:
        match = brute_force.title_match(folder, title) if title is not None else {}
        fields = (
            match | salaries[match["mapped_onet_title"]]
            if match.get("mapped_onet_title") in salaries
            else {}
        )
        return {name: fields.get(name) for name in SALARY_COLUMNS}

    return [posting | get_salary_columns(posting["job_title"]) for posting in postings]


def enrich_postings(folder: str, postings: list[dict], id_column: str) -> list[dict]:
    records = {
        posting[id_column]: posting | {"record_id": posting[id_column]}
        for posting in with_salaries(folder, postings)
    }
    english_skill_rows = evaluate_sql_definition(
        folder, "extract_skills", posting_records=list(records.values())
    )
    return [
        records[skills["record_id"]] | skills | {"row_id": skills["record_id"]}
        for skills in english_skill_rows
    ]


def upserted(existing_rows: list[dict], batch: list[dict]) -> list[dict]:
    links = {row["job_link"] for row in batch} - {None}
    return [row for row in existing_rows if row["job_link"] not in links] + batch


def with_pages_loaded(folder: str, postings: list[dict]) -> list[dict]:
    oldest_first = sorted(
        enrich_postings(folder, postings, "fetch_id"),
        key=lambda row: (row["fetched_at"], row["row_id"]),
    )
    latest_by_link = {row["job_link"]: row | {"streamed": True} for row in oldest_first}
    return upserted(
        [
            row | {"streamed": False}
            for row in read_landed_rows(folder, "raw_job_postings")
        ],
        [*latest_by_link.values()],
    )


def link_register(folder: str) -> list[dict]:
    sightings_by_link = defaultdict(list)
    for link in sorted(
        brute_force.listing_links(folder),
        key=lambda link: (link["fetched_at"], link["fetch_id"]),
    ):
        sightings_by_link[link["job_link"]].append(link)
    return [
        {
            "job_link": job_link,
            "first_seen": sightings[0]["fetched_at"],
            "last_seen": sightings[-1]["fetched_at"],
            "first_run_id": sightings[0]["run_id"],
            "sightings": len(sightings),
        }
        for job_link, sightings in sightings_by_link.items()
        if job_link
    ]


def link_fetches(folder: str) -> list[dict]:
    fetches = defaultdict(list)
    for page in brute_force.postings(folder):
        fetches[page["run_id"], page["url"]].append(
            (page["fetched_at"], page["fetch_id"])
        )

    def match_detail_fetch(link: dict) -> dict:
        candidates = fetches[link["run_id"], link["job_link"]]
        in_window = [
            fetch
            for fetch in candidates
            if abs(fetch[0] - link["fetched_at"]) <= datetime.timedelta(minutes=30)
        ]
        values = (
            link["fetch_id"],
            link["job_link"],
            link["run_id"],
            link["fetched_at"],
            *min(in_window, default=[None] * 2),
        )
        return dict(
            zip(
                (
                    "listing_fetch_id",
                    "job_link",
                    "run_id",
                    "listed_at",
                    "fetched_at",
                    "detail_fetch_id",
                ),
                values,
            )
        )

    links = {
        (link["fetch_id"], link["job_link"]): link
        for link in brute_force.listing_links(folder)
        if link["job_link"]
    }
    return [match_detail_fetch(link) for link in links.values()]
