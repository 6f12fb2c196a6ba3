from __future__ import annotations

import json
from collections import Counter, defaultdict
from pathlib import Path

from laborlake import cli, schemas
from laborlake.analytics.experience import years_required
from laborlake.plans import guides, raw_table
from laborlake.queries import jobs, market
from laborlake.sources.dataset import Dataset
from tests.expected_jobs import evaluate_sql_definition
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    evaluate_expression,
    make_df,
)


def test_guides_match_individual_analyses(spark, folder):
    postings = [
        row
        for row in evaluate_sql_definition(folder, "market_postings")
        if row["occupation"] is not None
    ]
    sections = defaultdict(list)
    for row in evaluate_sql_definition(folder, "salary_ranges"):
        sections[row["occupation"], "pay"].append(
            (0, row["country"], row["median_pay"])
        )
    for row in evaluate_sql_definition(folder, "occupation_skill_profile"):
        sections[row["occupation"], "skills"].append(
            (-row["share"], row["skill_name"], row["share"])
        )
    for row in collect_dicts(market.skill_learning_plan(spark, folder)):
        sections[row["occupation"], "plan"].append(
            (row["step_no"], row["skill_name"], row["reach_share"])
        )
    for row in evaluate_sql_definition(folder, "career_skill_gaps"):
        sections[row["from_occupation"], "moves"].append(
            (row["move_rank"], row["to_occupation"], row["coverage"])
        )
    for (occupation, employer), count in Counter(
        (row["occupation"], row["company_name"]) for row in postings
    ).items():
        sections[occupation, "employers"].append((-count, employer, float(count)))
    for (occupation, month), count in Counter(
        (p["occupation"], f"{p['first_seen']:%Y-%m}") for p in postings
    ).items():
        sections[occupation, "demand"].append((0, month, float(count)))

    expected = [
        {
            "occupation": occupation,
            "section": section,
            "entry_no": entry_no,
            "label": label,
            "value": value,
        }
        for (occupation, section), entries in sections.items()
        for entry_no, (_, label, value) in enumerate(
            sorted(entries)[: 10 if section == "employers" else None], 1
        )
    ]
    assert_same_rows(jobs.publish_occupation_guides(spark, folder), expected)


def test_guide_preserves_empty_arrays_and_nulls_and_overwrites_previous_output(
    spark, tmp_path
):
    raw_path = str(tmp_path / "raw")
    target = Dataset(spark, str(tmp_path / "guides"))
    target.replace(guides.GUIDES_TABLE, spark.range(3), file_format="json")
    target.commit()
    posting = {
        "row_id": 1,
        "fetched_at": timestamp_at(1),
        "company": "Acme",
        "job_title": "Clerk",
        "job_description": "d",
    }
    raw_table.import_postings(
        make_df(
            spark, schemas.RAW_JOB_POSTINGS, [posting | {"mapped_onet_title": "clerks"}]
        ),
        raw_path,
    )
    cli.main(["guides", raw_path, target.location])
    paths = Dataset(spark, target.location).data_files(guides.GUIDES_TABLE)
    [line] = "".join(
        Path(path.removeprefix("file:")).read_text() for path in paths
    ).splitlines()
    assert json.loads(line) == {
        "occupation": "clerks",
        "pay": [{"label": "", "value": None}],
        "skills": [],
        "plan": [],
        "moves": [],
        "employers": [{"label": "Acme", "value": 1}],
        "demand": [{"label": "2025-10", "value": 1}],
    }


def test_years_are_extracted_only_from_sentences_about_experience(spark):
    cases = {
        "3-5 Years of EXPERIENCE": 3,
        "Experience: 10+ years, or 7 2 year": 10,
        "1 9 4 years experience. 2 years experience": 4,
        "0 years experience": 0,
        "5 years. Experience is a plus\n6 years": None,
        "100 years, 1.5 years, 3++ years, x3 years or ٣ years of experience": None,
        "Experienced for 4 years": None,
        "experience of 2 yearly audits": None,
        None: None,
    }
    assert evaluate_expression(spark, years_required, list(cases)) == list(
        cases.values()
    )
