"""Test the analyses and reports on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from laborlake import cli
from laborlake.sources.landed import TABLES
from tests.support import timestamp_at, day, write_landed_rows, collect_tuples
from tests.test_salaries import answer, make_ppp_response

_COLUMN_ALIASES = {
    "hard": "hard_skills",
    "soft": "soft_skills",
    "pay": "median_salary_egp",
    "occupation": "mapped_onet_title",
}


@pytest.fixture
def check(spark, tmp_path):
    """Write rows (dicts, or tuples in column order) to the landed tables and assert a query's sorted result."""

    def assert_query_result(query: str, expected: list[tuple], **tables) -> None:
        for table, (schema, _) in TABLES.items():
            rows = tables.get(table, [])
            write_landed_rows(
                tmp_path,
                table,
                [
                    row if isinstance(row, dict) else dict(zip(schema.names, row))
                    for row in rows
                ],
            )
        approx_rows = [
            tuple(
                pytest.approx(value) if type(value) is float else value for value in row
            )
            for row in expected
        ]
        assert collect_tuples(cli.QUERIES[query](spark, str(tmp_path))) == approx_rows

    return assert_query_result


def make_stored_postings(*rows: dict) -> list[dict]:
    """Build stored postings, each a distinct job opening by default, and append a duplicate of the first."""
    defaults = {
        "company": "Acme",
        "location": "Egypt",
        "job_description": "d",
        "fetched_at": timestamp_at(1),
    }
    postings = [
        defaults
        | {"row_id": row_id, "job_title": f"job {row_id}", "job_link": f"link {row_id}"}
        | {_COLUMN_ALIASES.get(name, name): value for name, value in row.items()}
        for row_id, row in enumerate(rows)
    ]
    return postings + postings[:1]


def test_top_skills_by_country(check):
    rows = make_stored_postings(
        {"hard": "SQL, SQL, b", "soft": "b", "pay": 100.0},
        {"hard": "SQL, Z", "pay": 300.0},
        {"hard": "SQL", "pay": 0.0},
        {},
        {"hard": ",".join("kjihgfedcba"), "location": None},
    )
    expected = [
        *(
            ("", rank, skill, "Hard", 1, 1.0, None)
            for rank, skill in enumerate("abcdefghij", 1)
        ),
        ("Egypt", 1, "SQL", "Hard", 3, 0.75, 200.0),
        ("Egypt", 2, "Z", "Hard", 1, 0.25, 300.0),
        ("Egypt", 3, "b", "Hard", 1, 0.25, 100.0),
        ("Egypt", 4, "b", "Soft", 1, 0.25, 100.0),
    ]
    check("top_skills_by_country", expected, raw_job_postings=rows)


def test_weekly_demand_includes_empty_weeks(check):
    rows = make_stored_postings(
        {"hard": "SQL", "soft": "SQL", "fetched_at": timestamp_at(6)},
        {"hard": "SQL", "fetched_at": timestamp_at(12, 23)},
        {"fetched_at": timestamp_at(20)},
        {"hard": "SQL, Go", "fetched_at": timestamp_at(34)},
        {"fetched_at": timestamp_at(35)},
    )
    expected = [
        ("Go", day(34), 1, 0.5, None, 1.0),
        ("SQL", day(6), 2, 1.0, None, 2.0),
        ("SQL", day(13), 0, None, -2, 1.0),
        ("SQL", day(20), 0, 0.0, 0, 2 / 3),
        ("SQL", day(27), 0, None, 0, 0.5),
        ("SQL", day(34), 1, 0.5, 1, 0.25),
    ]
    check("skill_demand_weekly", expected, raw_job_postings=rows)


def test_emerging_roles_handles_rank_ties_and_period_boundaries(check):
    days = {
        "a": [100, 73, 73],
        "b": [100] * 7 + [72],
        "c": [90] * 3 + [-11, -11, -12],
        "d": [100, 100],
        None: [200],
    }
    rows = make_stored_postings(
        *(
            {"occupation": name, "fetched_at": timestamp_at(day_number)}
            for name in days
            for day_number in days[name]
        )
    )
    expected = [
        ("a", 3, 0, 1, 1.0, 1),
        ("b", 7, 1, 1, 1.0, 1),
        ("c", 3, 2, 1, 1 / 3, 3),
    ]
    check("emerging_roles", expected, raw_job_postings=rows)


def test_cube_distinguishes_source_nulls_from_subtotal_nulls(check):
    def build_expected_rows(grouping_id: int) -> list[tuple]:
        by_type = (
            [(None, 2, 1, 1, 10.0)]
            if grouping_id & 2
            else [(None, 1, 1, 1, 10.0), ("Contract", 1, 1, 0, None)]
        )
        month, country, flexibility = (
            None if grouping_id & bit else value
            for bit, value in ((8, day(1)), (4, "Egypt"), (1, "Not Specified"))
        )
        return [
            (grouping_id, month, country, employment_type, flexibility, *metrics)
            for employment_type, *metrics in by_type
        ]

    rows = make_stored_postings(
        {"pay": 10.0}, {"employment_type": "Contract", "fetched_at": timestamp_at(31)}
    )
    check(
        "market_dashboard_cube",
        [row for grouping_id in range(16) for row in build_expected_rows(grouping_id)],
        raw_job_postings=rows,
    )


def test_salary_ranges_interpolate_percentiles(check):
    salary_rows = [
        {"occupation": "a", "pay": salary} for salary in (10.0, 20.0, 60.0, -1.0)
    ]
    rows = make_stored_postings(*salary_rows, {"occupation": "b"}, {"pay": 5.0})
    expected = [
        ("a", "Egypt", 4, 3, 10.0, 12.0, 20.0, 52.0, 60.0, 30.0),
        ("b", "Egypt", 1, 0, *[None] * 6),
    ]
    check("salary_ranges", expected, raw_job_postings=rows)


def test_salary_outlier_does_not_affect_premium_baseline(check):
    with_skill = [
        {"hard": "SQL", "pay": 1e20},
        *[{"soft": "SQL, Rare", "pay": 2000.0}] * 4,
    ]
    rows = make_stored_postings(*with_skill, *[{"pay": 1000.0}] * 5, {"hard": "Rare"})
    check(
        "skill_salary_premium",
        [("Egypt", "SQL", 5, 5, 2e19, 1000.0, 2e16)],
        raw_job_postings=rows,
    )


def test_company_hiring_profile(check):
    rows = make_stored_postings(
        {
            "job_title": "Clerk",
            "hard": "b",
            "pay": 10.0,
            "occupation": "x",
            "job_flexibility": "Remote",
        },
        {"job_title": "Clerk", "hard": "b", "pay": 99.0, "fetched_at": timestamp_at(9)},
        {
            "hard": "a",
            "pay": 30.0,
            "occupation": "x",
            "location": None,
            "job_flexibility": "remote",
        },
        {"company": "acme", "soft": "c"},
    )
    expected = [
        ("Acme", 2, 1, 1, 1, 0.5, 20.0, day(1), day(9), "a"),
        ("acme", 1, 0, 0, 1, 0.0, None, day(1), day(1), None),
    ]
    check("company_hiring_profile", expected, raw_job_postings=rows)


def test_gap_of_exactly_30_days_continues_repost_episode(check):
    fetches = [
        (timestamp_at(1), "a"),
        (timestamp_at(31, 23), "a"),
        (timestamp_at(62), None),
    ]
    rows = make_stored_postings(
        *(
            {"job_title": "Clerk", "fetched_at": fetched_at, "job_link": link}
            for fetched_at, link in fetches
        )
    )
    opening_key = ("Clerk", "Acme", "", "", "Egypt")
    expected = [
        (*opening_key, 1, day(1), day(31), 31, 2, 1),
        (*opening_key, 2, day(62), day(62), 1, 1, 0),
    ]
    check("repost_episodes", expected, raw_job_postings=rows)


def test_employers_are_grouped_transitively_by_url_and_case_insensitive_name(check):
    companies = [
        ("b", "u/?x"),
        ("C", "u//"),
        ("c", "v"),
        ("D", "v"),
        ("D", None),
        ("E", "/"),
        ("F", "?"),
        ("", "u"),
    ]
    rows = make_stored_postings(
        *({"company": name, "company_url": url} for name, url in companies)
    )
    grouped = [(name, "C", 4, 5) for name in "CDbc"]
    check(
        "employer_identity_groups",
        sorted([*grouped, ("E", "E", 1, 1), ("F", "F", 1, 1)]),
        raw_job_postings=rows,
    )


def make_occupation_rows(
    occupation: str, skill_lists: list[str], salary: float | None = None
) -> list[dict]:
    return [
        {"occupation": occupation, "hard": skills, "pay": salary}
        for skills in skill_lists
    ]


def test_skill_in_exactly_20_percent_of_postings_is_core(check):
    rows = make_stored_postings(
        *make_occupation_rows("a", ["x", "x, y", *[""] * 8]),
        *make_occupation_rows("b", ["x"] * 4),
        *make_occupation_rows("c", ["z", "z", *[""] * 9]),
    )
    check(
        "occupation_skill_profile",
        [("a", "x", 10, 2, 0.2, 0.2 / (6 / 25))],
        raw_job_postings=rows,
    )


def test_skill_gaps_are_asymmetric(check):
    rows = make_stored_postings(
        *make_occupation_rows("a", ["x"] * 5, 10.0),
        *make_occupation_rows("b", ["x, z, y"] * 5, 25.0),
        *make_occupation_rows("c", ["y"] * 5),
        *make_occupation_rows("d", ["w"] * 5),
    )
    expected = [
        ("a", 1, "b", 1 / 3, "y, z", 2.5),
        ("b", 1, "a", 1.0, "", 0.4),
        ("b", 2, "c", 1.0, "", None),
        ("c", 1, "b", 1 / 3, "x, z", None),
    ]
    check("career_skill_gaps", expected, raw_job_postings=rows)


def test_learning_plan_is_greedy_and_falls_back_to_name_order(check):
    rows = make_stored_postings(
        *make_occupation_rows(
            "a", ["z", "z, y", "p, q, r", "p, q, s", "p, t, u, v", ""]
        ),
        *make_occupation_rows("b", ["x"] * 4),
    )
    steps = [
        ("z", 2, 2),
        ("p", 0, 2),
        ("q", 2, 4),
        ("t", 1, 5),
        *((skill, 0, 5) for skill in "rsuvy"),
    ]
    expected = [
        ("a", step_number, *step, step[2] / 5)
        for step_number, step in enumerate(steps, 1)
    ]
    check("skill_learning_plan", expected, raw_job_postings=rows)


def test_family_benchmarks_merge_latest_histograms(check):
    taxonomy = [
        (1, "A", "f"),
        (2, "a", "f"),
        (3, "b", "f"),
        (4, "b", "g"),
        (5, "c", "h"),
        (6, "a", None),
    ]
    responses = [
        (1, "a", timestamp_at(1), answer({999: 1})),
        (2, "a", timestamp_at(1), answer({10: 3})),
        (3, "b", timestamp_at(1), answer({50: 1})),
        (4, "c", timestamp_at(1), answer({70: 1})),
        (5, "c", timestamp_at(2), None),
    ]
    expected = [
        ("f", 2, 4, 20.0, 10.0, 10.0, 38.0),
        ("g", 1, 1, 50.0, 50.0, 50.0, 50.0),
    ]
    check(
        "family_salary_benchmarks",
        expected,
        occupation_titles=taxonomy,
        salary_responses=responses * 2,
    )


def test_drift_skips_empty_months_and_zero_divisors(check):
    histograms = [(1, {40: 1}), (1, {20: 1}), (2, {}), (3, {0: 1}), (6, {30: 1})]
    responses = [
        (response_id, "a", datetime(2025, month, 9), answer(histogram))
        for response_id, (month, histogram) in enumerate(histograms)
    ]
    expected = [
        ("a", date(2025, 1, 1), 2, 20.0, None, None, 1.0),
        ("a", date(2025, 3, 1), 1, 0.0, date(2025, 1, 1), 0.0, 0.0),
        ("a", date(2025, 6, 1), 1, 30.0, date(2025, 3, 1), None, 1.5),
    ]
    check("salary_benchmark_drift", expected, salary_responses=responses * 2)


def test_repricing_uses_salary_response_as_of_fetch_time(check):
    responses = [
        (1, "a", timestamp_at(2), answer({120: 1})),
        (2, "a", timestamp_at(3), None),
        (3, "a", timestamp_at(5), answer({999: 1})),
    ]
    postings = [(timestamp_at(1), 5.0), (timestamp_at(2), 14.0), (timestamp_at(4), 0.0)]
    check(
        "reprice_stored_postings",
        [
            (0, "a", None, 5.0, None, None),
            (1, "a", 1, 14.0, 70.0, 5.0),
            (2, "a", 1, 0.0, 70.0, None),
        ],
        raw_job_postings=make_stored_postings(
            *(
                {"occupation": "a", "fetched_at": fetched_at, "pay": salary}
                for fetched_at, salary in postings
            ),
            {},
        ),
        salary_responses=responses,
        ppp_responses=[(1, "EG", timestamp_at(9), make_ppp_response(("2024", 10)))],
    )


def test_unknown_skill_candidates_require_two_english_records(check):
    texts = [
        "Build the zig zig sql k8 3ds calm. The nim.",
        "Build the zig sql k8 3ds calm nim",
        "Build le la zig",
    ]
    records = [
        {
            "record_id": record_id,
            "batch_date": day(3 - record_id),
            "company": company,
            "job_description": text,
        }
        for record_id, (company, text) in enumerate(zip([None, "Acme", "Other"], texts))
    ]
    check(
        "unknown_skill_candidates",
        [("zig", 2, 3, 1, day(2))],
        posting_records=records * 2,
        skill_dictionary=[("1", "SQL", None, ["plain SQL"])],
        word_vectors=[("calm", None)],
        word_lists=[
            ("stop", "The", "en"),
            ("stop", "le", "fr"),
            ("stop", "la", "fr"),
            ("verb", "build"),
        ],
    )


def make_batch_rows(*rows: tuple) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "batch_date": day(day_number),
            "fetched_at": timestamp_at(1),
            "job_link": link,
            "job_title": title,
        }
        for row_id, (day_number, link, title) in enumerate(rows)
    ]


def test_upsert_batch_log_accounts_for_duplicates_and_earlier_batches(check):
    check(
        "upsert_batch_log",
        [(day(1), 4, 1, 1, 1, 2, 5), (day(2), 2, 0, 1, 1, 2, 5)],
        raw_job_postings=make_stored_postings({"job_link": "a"}, {"job_link": None}),
        posting_batches=make_batch_rows(
            *((1, link, "t") for link in ("a", "", "", None)),
            (2, "", "t"),
            (2, "A", "t"),
        ),
    )


def test_reverting_to_earlier_content_creates_new_version(check):
    rows = make_batch_rows(
        (1, "a", None),
        (2, "a", "lost"),
        (2, "a", None),
        (4, "a", "x"),
        (5, "a", None),
        (5, None, "x"),
    )
    expected = [
        ("a", 1, 0, day(1), day(4), 2, False),
        ("a", 2, 3, day(4), day(5), 1, False),
        ("a", 3, 4, day(5), None, 1, True),
    ]
    check("posting_version_history", expected, posting_batches=rows * 2)


def test_check_failures_reports_failing_values(check):
    rows = make_stored_postings(
        {"job_title": "a", "company": "bc", "location": None},
        {"job_title": "ab", "company": "c", "location": None},
        {"company": None, "hard": "x, y"},
    )
    expected = [
        ("fact_job_posting_skill", "posting_id", "not_null", None, 2),
        ("fact_job_postings", "company_id", "not_null", None, 1),
        ("fact_job_postings", "posting_id", "not_null", None, 1),
        (
            "fact_job_postings",
            "posting_id",
            "unique",
            "900150983cd24fb0d6963f7d28e17f72",
            2,
        ),
    ]
    check("check_failures", expected, raw_job_postings=rows)


def test_scorers_are_compared_at_every_threshold(check):
    # "cook head" scores 100, 44.4 and 100 against "head cook"; "cooks" scores 57.1, 57.1 and 57.1; "x" scores 0.
    rows = make_stored_postings(
        {"job_title": "Cook  HEAD", "occupation": "head cook"},
        {"job_title": "cooks", "occupation": "other"},
        {"job_title": "x", "occupation": "head cook"},
        {"job_title": "head cook"},
    )

    def get_expected_counts(scorer: str, threshold: int) -> tuple[int, int]:
        cook_head_matches = threshold <= (40 if scorer == "given_order" else 100)
        cooks_matches = threshold <= 50
        x_matches = threshold == 0
        return (
            cook_head_matches + cooks_matches + x_matches,
            cook_head_matches + x_matches,
        )

    expected = [
        (
            scorer,
            threshold,
            3,
            matched,
            agreeing,
            matched / 3,
            agreeing / matched if matched else None,
        )
        for scorer in ("given_order", "sorted_words", "trigrams")
        for threshold in range(0, 101, 10)
        for matched, agreeing in [get_expected_counts(scorer, threshold)]
    ]
    check(
        "evaluate_title_scorers",
        expected,
        raw_job_postings=rows,
        occupation_titles=[(2, "zz"), (1, "Head Cook")],
    )
