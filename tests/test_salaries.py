"""Tests for salary histograms and purchasing power parity (PPP). The malformed API responses are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np
import pytest

from laborlake import schemas
from laborlake.operators import salaries
from laborlake.queries import salaries as queries
from tests import brute_force, expected_jobs
from tests.support import (
    assert_columns_agree,
    timestamp_at,
    generate_corrupted_json,
    read_distinct_rows,
    make_df,
    collect_tuples,
)

EXAMPLE_HISTOGRAM = {20000: 1, 40000: 2, 60000: 3, 80000: 0, 100000: 4}
SALARY_STAT_COLUMNS = (
    "datapoints",
    "mean_salary",
    "p10_salary",
    "median_salary",
    "p90_salary",
)


def answer(histogram: dict) -> str:
    return json.dumps({"histogram": histogram})


def make_responses_df(spark, bodies):
    return make_df(
        spark,
        schemas.SALARY_RESPONSES,
        [
            (response_id, "t", timestamp_at(1), body)
            for response_id, body in enumerate(bodies)
        ],
    )


def make_ppp_response(*records: tuple) -> str:
    return json.dumps([{}, [{"date": date, "value": value} for date, value in records]])


def test_buckets_require_digit_only_salaries_and_positive_integer_counts(spark):
    entries = {
        "007": 1,
        "1": "2",
        "2": 2.0,
        "3": None,
        "4": -1,
        "5": True,
        "6+": 1,
        "7\n": 1,
        "٨": 1,
        "9" * 16: 1,
    }
    malformed_bodies = [
        answer({1: 1})[:-1],
        answer({1: 1}) + "}",
        f"[{answer({1: 1})}]",
        "{'histogram': {'1': 1}}",
    ]
    invalid_schema_bodies = [
        '{"histogram": [1]}',
        json.dumps({"histogram": '{"1": 1}'}),
        '{"histogram": {"1": 1}, "x": no}',
        "",
        None,
    ]
    bodies = [
        answer(entries | {"10": 5_000_000_000}),
        *malformed_bodies,
        *invalid_schema_bodies,
    ]
    assert collect_tuples(
        salaries.parse_salary_buckets(make_responses_df(spark, bodies))
    ) == [(0, 7, "t", 1), (0, 10, "t", 5_000_000_000)]


def test_corrupted_response_handling_matches_strict_parser(spark):
    def parse_expected_buckets(body: str) -> list[tuple]:
        try:
            entries = json.loads(body)["histogram"].items()
        except (ValueError, LookupError, TypeError, AttributeError):
            return []
        return sorted(
            (int(key), job_count)
            for key, job_count in entries
            if key.isdigit() and type(job_count) is int and job_count > 0
        )

    bodies = generate_corrupted_json(
        '{"a": [1], "histogram": {"111": 20, "2345": 7, "x": [3]}, "b": {"c": "d"}}',
        6000,
    )
    buckets_by_body = {body: [] for body in bodies}
    for response_id, salary, _, job_count in collect_tuples(
        salaries.parse_salary_buckets(make_responses_df(spark, buckets_by_body))
    ):
        buckets_by_body[list(buckets_by_body)[response_id]].append((salary, job_count))
    assert {
        body: buckets
        for body, buckets in buckets_by_body.items()
        if buckets != parse_expected_buckets(body)
    } == {}


def test_histogram_stats_for_example_and_edge_cases(spark):
    histograms = [
        EXAMPLE_HISTOGRAM,
        {0: 4 * 10**9, 10**14: 4 * 10**9},
        {5: 1},
        {5: 0},
        {1: 2**63 - 1, 2: 2**63 - 1},
    ]
    stats_df = salaries.with_histogram_stats(
        make_responses_df(spark, map(answer, histograms))
    )
    assert [
        row[1:] for row in collect_tuples(stats_df, "response_id", *SALARY_STAT_COLUMNS)
    ] == [
        (10, 68000, 38000, 60000, 100000),
        (8 * 10**9, pytest.approx(5e13, rel=1e-15), 0, 5e13, 1e14),
        (1, 5, 5, 5, 5),
        (None,) * 5,
        (None,) * 5,
    ]


def test_histogram_stats_match_numpy_on_expanded_values(spark):
    rng = random.Random(3)
    histograms = [
        {rng.randrange(10**6): rng.randrange(1, 9) for _ in range(rng.randrange(1, 9))}
        for _ in range(300)
    ]
    stats_df = salaries.with_histogram_stats(
        make_responses_df(spark, map(answer, histograms))
    )
    for response_id, *stats in collect_tuples(
        stats_df, "response_id", *SALARY_STAT_COLUMNS
    ):
        values = np.repeat(
            list(histograms[response_id]), list(histograms[response_id].values())
        )
        assert stats == pytest.approx(
            [len(values), values.mean(), *np.percentile(values, [10, 50, 90])],
            rel=1e-12,
        )


def test_ppp_factor_falls_back_to_latest_valid_value(spark):
    rows = [
        (1, "EG", timestamp_at(1), make_ppp_response(("2023", 5.0), ("2024", 5.5))),
        (
            2,
            "EG",
            timestamp_at(2),
            make_ppp_response(
                ("2025", None),
                ("2024", 6),
                ("2024", 7),
                (2026, 1),
                ("2027", "1"),
                ("20280", 1),
            ),
        ),
        (3, "EG", timestamp_at(3), make_ppp_response(("2029", 9))[:-1]),
        (
            4,
            "EG",
            timestamp_at(4),
            json.dumps([{}, [None, 3, {"date": "2020", "value": 1}]]),
        ),
        (5, "JO", timestamp_at(1), json.dumps([{}, {"date": "2024", "value": 1}])),
        (6, "JO", timestamp_at(1), None),
    ]
    factors_df = salaries.get_latest_ppp_factors(
        make_df(spark, schemas.PPP_RESPONSES, rows)
    )
    assert collect_tuples(factors_df) == [("EG", 2024, 6.0, 2, 6 * 0.7)]


def test_salary_columns_are_all_populated_or_all_null(spark):
    responses = [
        (1, "analysts", timestamp_at(2), answer(EXAMPLE_HISTOGRAM)),
        (2, "analysts", timestamp_at(1), answer({1: 1})),
        (3, "testers", timestamp_at(1), answer(EXAMPLE_HISTOGRAM)),
        (4, "testers", timestamp_at(1), answer({})),
    ]
    responses = make_df(spark, schemas.SALARY_RESPONSES, responses * 2)
    ppp_df = make_df(
        spark,
        schemas.PPP_RESPONSES,
        [(1, "EG", timestamp_at(1), make_ppp_response(("2024", 6.0)))],
    )
    taxonomy_df = make_df(
        spark, schemas.OCCUPATION_TITLES, [(1, "Analysts", None), (2, "Testers", None)]
    )
    postings_df = make_df(
        spark, "job_title string", [("Analysts",), ("Tester",), (None,)]
    )
    assert collect_tuples(
        salaries.with_salaries(
            postings_df, taxonomy_df, salaries.build_salary_lookup(responses, ppp_df)
        )
    ) == [
        (None, *[None] * 7),
        ("Analysts", "analysts", 100, 23800, 21000, 13300, 35000, 10),
        ("Tester", *[None] * 7),
    ]
    assert salaries.build_salary_lookup(responses, ppp_df, country="JO").isEmpty()


def test_enriched_records_match_brute_force(spark, folder):
    expected = expected_jobs.with_salaries(
        folder, read_distinct_rows(folder, "posting_records")
    )
    assert_columns_agree(queries.enrich_salaries(spark, folder), expected)


def test_pending_lookups_return_one_row_per_occupation_with_reason(spark):
    occupations = ["analysts", "bakers", "clerks", "drillers", "editors"]
    taxonomy_df = make_df(
        spark,
        schemas.OCCUPATION_TITLES,
        [(title_pos, name, None) for title_pos, name in enumerate(occupations)],
    )
    responses = [
        (1, "bakers", timestamp_at(1), answer({})),
        (2, "clerks", timestamp_at(1), answer({1: 1})),
        (3, "drillers", timestamp_at(2), answer({1: 1})),
    ]
    titles = ["Analyst", "Analyst", "Senior Analyst", "Baker", "Clerk", "Driller", None]
    postings_df = make_df(
        spark,
        "job_title string, fetched_at timestamp_ntz",
        [(title, timestamp_at(32)) for title in titles],
    )
    pending_df = salaries.find_pending_lookups(
        postings_df, taxonomy_df, make_df(spark, schemas.SALARY_RESPONSES, responses)
    )
    expected = [
        ("analysts", 3, "never_asked"),
        ("bakers", 1, "unusable"),
        ("clerks", 1, "stale"),
    ]
    assert collect_tuples(pending_df, "title", "postings", "reason") == expected


def test_pending_lookups_cover_all_records_with_title_but_no_salary(spark, folder):
    records = expected_jobs.with_salaries(
        folder, read_distinct_rows(folder, "posting_records")
    )
    titles_without_salary = [
        row["job_title"]
        for row in records
        if row["job_title"] is not None and row["onet_score"] is None
    ]
    expected = Counter(
        brute_force.title_match(folder, title)["mapped_onet_title"]
        for title in titles_without_salary
    )
    pending_df = queries.pending_salary_lookups(spark, folder).where(
        "reason <> 'stale'"
    )
    assert dict(collect_tuples(pending_df, "title", "postings")) == expected


def test_parsers_reject_trailing_content_and_ignore_unused_fields(spark):
    invalid_bodies = [
        '{"histogram":{"1":1}},null]',
        '{"histogram":{"1":1}},{}] junk',
        '{"histogram":{"1":1},"x":NaN}',
    ]
    bodies = [
        '{"histogram":{"1":1,"x":{"a":1,"a":2},"2":1e2,"3":"\\"","$4":1}}',
        *invalid_bodies,
    ]
    assert collect_tuples(
        salaries.parse_salary_buckets(make_responses_df(spark, bodies))
    ) == [(0, 1, "t", 1)]
    rows = [
        (
            1,
            "EG",
            timestamp_at(1),
            '[{"a":1,"a":2},[{"date":"2024","value":5,"b":{"a":1,"a":2}}]]',
        ),
        (2, "JO", timestamp_at(1), '[{},[{"date":"2024","value":5}]],null]'),
        (3, "SA", timestamp_at(1), json.dumps([{}, '[{"date":"2024","value":5}]'])),
        (
            4,
            "DE",
            timestamp_at(1),
            '[{},[[{"date":"2024","value":5}],{"date":"2023","value":NaN}]]',
        ),
    ]
    assert collect_tuples(
        salaries.get_latest_ppp_factors(make_df(spark, schemas.PPP_RESPONSES, rows))
    ) == [("EG", 2024, 5, 1, 3.5)]
