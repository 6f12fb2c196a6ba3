from __future__ import annotations

import pytest

from laborlake import cli
from laborlake.plans import ingest, raw_table, star_merge, validation
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import table_path
from laborlake.streaming.crawl import LINK_REGISTER
from tests.support import data_folder


def test_jobs_can_be_run_individually(spark, tmp_path, capsys):
    landed_path = data_folder("sf0.001")
    records_path, raw_path, star_path = (
        str(tmp_path / name) for name in ("records", "raw", "star")
    )
    cli.main(["import", table_path(landed_path, "raw_job_postings"), raw_path])
    imported_count = raw_table.read_postings(spark, raw_path).count()
    cli.main(["build", raw_path, star_path, "--date", "2025-10-20"])
    cli.main(["scrape", landed_path, records_path, "--quota", "5"])
    cli.main(
        [
            "enrich",
            landed_path,
            raw_path,
            "--records",
            records_path,
            "--date",
            "2025-10-21",
        ]
    )
    cli.main(["merge", star_path])
    assert capsys.readouterr().out.endswith("loaded batches: 2025-10-21\nmerged\n")
    assert raw_table.read_postings(spark, raw_path).count() > imported_count
    assert not star_merge.read_fact_changes(spark, star_path).isEmpty()


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load {landed} {target}", raw_table.POSTINGS_TABLE),
        ("ingest {landed} {target}", ingest.FETCHES_TABLE),
        ("validate {landed} {target}", validation.BATCHES),
        (
            "stream new-links {landed} {target} --site https://other.example",
            LINK_REGISTER,
        ),
        ("query dim_date {landed} --publish {target}", "dim_date"),
    ],
)
def test_command_publishes_its_table(spark, tmp_path, command, table):
    cli.main(
        [
            arg.format(landed=data_folder("sf0.001"), target=tmp_path)
            for arg in command.split()
        ]
    )
    assert not Dataset(spark, str(tmp_path)).read(table).isEmpty()


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "everything", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
