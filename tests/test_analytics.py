"""Brute-force checks for market analytics not expressible in SQL, and edge cases for those that are."""

from __future__ import annotations

import heapq
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from laborlake import schemas
from laborlake.analytics import market, similar, skill_network
from laborlake.operators.star import stage_postings
from laborlake.queries import market as queries
from tests.expected_jobs import evaluate_sql_definition
from tests.support import timestamp_at, day, collect_dicts, make_df, collect_tuples

POSTINGS_SCHEMA = "row_id bigint, company_name string, country string, hard_skills array<string>, soft_skills array<string>"


def make_postings_df(spark, skill_lists):
    return make_df(
        spark,
        POSTINGS_SCHEMA,
        [
            (row_id, "Acme", "", sorted(skills), [])
            for row_id, skills in enumerate(skill_lists)
        ],
    )


def test_deduplication_breaks_ties_by_lowest_link_then_lowest_id(spark):
    link_groups = [
        ["ab", "a", None],
        [None, "é", "z"],
        ["🚀", "ｚ"],
        [None, None],
        ["a", "a\x00"],
    ]
    rows = [
        {
            "row_id": 10 * n - position,
            "job_title": str(n),
            "company": "Acme",
            "job_description": "d",
            "job_link": link,
        }
        for n, links in enumerate(link_groups)
        for position, link in enumerate(links)
    ]
    staged_df = stage_postings(
        make_df(
            spark,
            schemas.RAW_JOB_POSTINGS,
            [row | {"fetched_at": timestamp_at(1)} for row in rows],
        ),
        day(20),
    )
    assert collect_tuples(market.market_postings(staged_df), "row_id", "links") == [
        (-1, 2),
        (8, 2),
        (19, 2),
        (29, 0),
        (40, 2),
    ]


def test_skill_pairs_does_not_truncate_long_skill_lists(spark):
    shared_skills = [f"s{i:03d}" for i in range(130)]
    skill_lists = [
        [*shared_skills, *(f"rare {n} {i}" for i in range(500))] for n in range(4)
    ] + [shared_skills[:110], shared_skills[-2:]]
    pairs = collect_tuples(
        skill_network.skill_pairs(make_postings_df(spark, skill_lists)),
        "skill_a",
        "skill_b",
        "together",
    )
    assert pairs == [
        (*pair, 5)
        for pair in (
            *itertools.combinations(shared_skills[:110], 2),
            shared_skills[-2:],
        )
    ]


def bundles_by_brute_force(skill_lists: list[list[str]]) -> list[tuple]:
    postings_by_skill = defaultdict(set)
    for row_id, skills in enumerate(skill_lists):
        for skill in skills:
            postings_by_skill[skill].add(row_id)
    min_support_count = max(5, len(skill_lists) / 200)

    def extend_bundle(
        bundle: list[str], posting_ids: set[int], remaining_skills: list[str]
    ):
        for position, skill in enumerate(remaining_skills):
            if (
                len(matching_ids := posting_ids & postings_by_skill[skill])
                >= min_support_count
            ):
                if bundle:
                    yield ", ".join([*bundle, skill]), len(bundle) + 1, len(
                        matching_ids
                    ), len(matching_ids) / len(skill_lists)
                yield from extend_bundle(
                    [*bundle, skill], matching_ids, remaining_skills[position + 1 :]
                )

    return sorted(
        extend_bundle([], set(range(len(skill_lists))), sorted(postings_by_skill))
    )


def test_skill_bundles_match_brute_force(spark, folder):
    skill_lists = [row["skills"] for row in evaluate_sql_definition(folder, "openings")]
    assert collect_tuples(
        queries.frequent_skill_bundles(spark, folder)
    ) == bundles_by_brute_force(skill_lists)


def test_skill_bundles_have_no_size_limit(spark):
    skill_lists = [list("abcdefgh")] * 5 + [[], ["a"], ["a", "z"]]
    assert collect_tuples(
        skill_network.skill_bundles(make_postings_df(spark, skill_lists))
    ) == bundles_by_brute_force(skill_lists)


def test_skill_centrality_matches_exact_pagerank(spark, folder):
    pairs = evaluate_sql_definition(folder, "skill_cooccurrence")
    names = sorted(
        {pair[column] for pair in pairs for column in ("skill_a", "skill_b")}
    )
    index = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for pair in pairs:
        weights[index[pair["skill_a"]], index[pair["skill_b"]]] = pair["together"]
    weights += weights.T
    exact_ranks = np.linalg.solve(
        np.eye(len(names)) - 0.85 * weights / weights.sum(0),
        np.full(len(names), 0.15 / len(names)),
    )

    rows = collect_tuples(queries.skill_centrality(spark, folder))
    assert [row[:3] for row in rows] == list(
        zip(names, (weights > 0).sum(0), weights.sum(0))
    )
    assert np.abs(np.array([row[3] for row in rows]) - exact_ranks).sum() <= 1e-8


def test_career_paths_match_dijkstra(spark, folder):
    transitions = defaultdict(list)
    for pair in evaluate_sql_definition(folder, "occupation_pairs"):
        if pair["coverage"] >= 0.5:
            transitions[pair["from_occupation"]].append(
                (pair["to_occupation"], len(pair["missing"]))
            )
    expected = []
    for origin in list(transitions):
        visited, queue = {}, [(0, 0, origin)]
        while queue:
            steps, cost, occupation = heapq.heappop(queue)
            if occupation not in visited:
                visited[occupation] = (steps, cost)
                for target, edge_cost in transitions[occupation]:
                    heapq.heappush(queue, (steps + 1, cost + edge_cost, target))
        expected += [
            (origin, target, *distance)
            for target, distance in visited.items()
            if target != origin
        ]
    assert collect_tuples(queries.career_paths(spark, folder)) == sorted(expected)


def top_similarity_ratio(recommendations_df, postings: list[tuple]) -> float:
    """Return total recommended similarity as a fraction of the exact top-5 total, asserting that every pair is valid."""
    eligible_postings = {
        row_id: (company, country, set(skills))
        for row_id, company, country, skills in postings
        if len(skills) >= 3
    }
    inverted_index = defaultdict(list)
    for row_id, (_, country, skills) in eligible_postings.items():
        for skill in skills:
            inverted_index[country, skill].append(row_id)
    recommendations = defaultdict(list)
    for row_id, other_id, similarity in collect_tuples(recommendations_df):
        recommendations[row_id].append((other_id, similarity))
    assert set(recommendations) <= set(eligible_postings)
    top_scores = []
    for row_id, (company, country, skills) in eligible_postings.items():
        overlaps = Counter(
            other_id
            for skill in skills
            for other_id in inverted_index[country, skill]
            if eligible_postings[other_id][0] != company
        )
        scores = {
            other_id: overlap
            / (len(skills) + len(eligible_postings[other_id][2]) - overlap)
            for other_id, overlap in overlaps.items()
        }
        assert len(dict(recommendations[row_id])) == len(recommendations[row_id]) <= 5
        assert all(
            scores[other_id] == similarity >= 0.5
            for other_id, similarity in recommendations[row_id]
        )
        top_scores += heapq.nlargest(
            5, (score for score in scores.values() if score >= 0.5)
        )
    return math.fsum(
        similarity for pairs in recommendations.values() for _, similarity in pairs
    ) / math.fsum(top_scores)


def test_similar_postings_approximate_exact_top_matches(spark, folder):
    rows = [
        (row["row_id"], row["company_name"], row["country"], row["hard_names"])
        for row in evaluate_sql_definition(folder, "openings")
    ]
    assert top_similarity_ratio(queries.similar_postings(spark, folder), rows) >= 0.97


@pytest.mark.parametrize(("longest_short", "share"), [(3, 0.9), (8, 0.9), (12, 1)])
def test_similar_postings_handles_employer_and_profile_skew(
    spark, longest_short, share
):
    rng = random.Random(6)
    rows = [
        (
            row_id,
            rng.choice("AAAAAABCD"),
            rng.choice(["Egypt", "Egypt", ""]),
            (
                sorted(rng.sample("abcdefghijklmnopqr", rng.randint(2, 12)))
                if row_id % 3
                else list("abcd")
            ),
        )
        for row_id in range(450)
    ]
    postings_df = make_df(spark, POSTINGS_SCHEMA, [(*row, []) for row in rows])
    assert (
        top_similarity_ratio(
            similar.similar_postings(postings_df, longest_short=longest_short), rows
        )
        >= share
    )


@pytest.mark.parametrize("most_subsets", [1500, 10**6])
def test_short_profiles_get_exact_top_matches_with_batching_and_subset_limit(
    spark, monkeypatch, most_subsets
):
    monkeypatch.setattr(similar, "_SUBSETS_PER_BATCH", 1000)
    monkeypatch.setattr(similar, "_MOST_SUBSETS", most_subsets)
    rng = random.Random(10)
    skill_lists = [
        sorted(rng.sample("abcdefghijklmn", rng.randint(3, 9))) for _ in range(700)
    ]
    rows = [
        (
            row_id,
            rng.choice("AAAABCD"),
            rng.choice(["Egypt", ""]),
            rng.choice(skill_lists[: row_id + 1]),
        )
        for row_id in range(1000)
    ]
    assert (
        top_similarity_ratio(
            similar.similar_postings(
                make_df(spark, POSTINGS_SCHEMA, [(*row, []) for row in rows])
            ),
            rows,
        )
        == 1
    )


def test_neighbour_candidates_cover_dense_cluster_and_scale_linearly(spark):
    def collect_candidates(profile_count: int) -> list[tuple]:
        skills_expr = "concat(split('abcdefghij', ''), array(string(id), string(-id - 1))) AS hard_skills"
        profiles_df = spark.range(profile_count).selectExpr(
            "id AS profile", "'' AS country", "12 AS size", skills_expr
        )
        return collect_tuples(
            similar.find_neighbour_candidates(profiles_df, 8).where("profile != other"),
            "profile",
            "other",
        )

    small_cluster_pairs = collect_candidates(300)
    large_cluster_pairs = collect_candidates(3000)
    assert len(large_cluster_pairs) < 15 * len(small_cluster_pairs)
    assert set(itertools.chain(*large_cluster_pairs)) == set(range(3000))


def test_dominant_employer_postings_match_postings_from_rare_employers(spark):
    rows = [
        (
            i,
            "Acme" if i < 3000 else f"Other {i}",
            "",
            [*"abcdefghij", f"x{i}", f"y{i}"],
            [],
        )
        for i in range(3006)
    ]
    matches = collect_tuples(
        similar.similar_postings(make_df(spark, POSTINGS_SCHEMA, rows))
    )
    assert len(matches) == len(set(matches)) == 5 * len(rows)
    assert all(
        max(row_id, other_id) >= 3000 and similarity == 10 / 14
        for row_id, other_id, similarity in matches
    )


def test_long_profiles_get_exact_top_matches(spark):
    rng = random.Random(7)
    skill_lists = [
        sorted(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(5, 16)))
        for _ in range(1200)
    ]
    rows = [
        (row_id, rng.choice("AAAAAABCD"), "", rng.choice(skill_lists))
        for row_id in range(1500)
    ]
    postings_df = make_df(spark, POSTINGS_SCHEMA, [(*row, []) for row in rows])
    assert top_similarity_ratio(similar.similar_postings(postings_df), rows) == 1


@pytest.mark.parametrize(
    ("employer", "bar"), [("'Acme'", "0D"), ("string(id)", "10 / 14")]
)
def test_candidate_pairs_exclude_same_employer_and_threshold_ties(spark, employer, bar):
    skills_expr = "concat(split('abcdefghij', ''), array(string(id), string(-id - 1))) AS hard_skills"
    columns = [
        "id AS profile",
        "'' AS country",
        "12 AS size",
        skills_expr,
        f"{employer} AS employer",
        f"{bar} AS bar",
    ]
    assert similar.find_candidate_pairs(
        spark.range(3000).selectExpr(*columns), 8
    ).isEmpty()


def make_profiles_df(
    spark, skill_lists: list[list[str]], thresholds: tuple[float, ...] = (0.0,)
):
    schema = "profile long, country string, size int, hard_skills array<string>, employer string, bar double"
    indexed_profiles = enumerate(zip(skill_lists, itertools.cycle(thresholds)))
    return make_df(
        spark,
        schema,
        [
            (i, "", len(skills), skills, str(i), threshold)
            for i, (skills, threshold) in indexed_profiles
        ],
    )


def test_prefix_join_scales_near_linearly_with_fixed_vocabulary(spark):
    def count_joined_rows(profile_count: int) -> int:
        rng = random.Random(8)
        skill_lists = [
            list(map(str, rng.sample(range(60), 10))) for _ in range(profile_count)
        ]
        return similar.join_profiles_on_prefix(
            make_profiles_df(spark, skill_lists), 8
        ).count()

    assert count_joined_rows(8000) < 7 * count_joined_rows(2000)


def test_splitting_every_prefix_group_preserves_all_candidates(spark, monkeypatch):
    monkeypatch.setattr(similar, "_PAIRS_PER_ROW", 0)
    rng = random.Random(9)
    thresholds = (0.0, 0.5, 0.6)
    skill_lists = [
        rng.sample("abcdefghijklmnopqr", rng.randint(4, 12)) for _ in range(300)
    ]
    expected = {
        (profile_id, other_id)
        for (profile_id, skills), (other_id, other_skills) in itertools.permutations(
            enumerate(map(set, skill_lists)), 2
        )
        if max(len(skills), len(other_skills)) > 8
        and 0.5
        <= len(skills & other_skills) / len(skills | other_skills)
        > thresholds[profile_id % 3]
    }
    actual = collect_tuples(
        similar.find_candidate_pairs(
            make_profiles_df(spark, skill_lists, thresholds), 8
        ),
        "profile",
        "other",
    )
    assert expected and expected <= set(actual)


def test_approx_skill_reach_is_close_to_exact_distinct_counts(spark, folder):
    distinct_values = defaultdict(lambda: {"companies": set(), "links": set()})
    for row in evaluate_sql_definition(folder, "placed_rows"):
        for key in itertools.product(
            row["hard"] + row["soft"], ["all", f"{row['fetched_at']:%Y-%m}"]
        ):
            distinct_values[key]["companies"].add(row["company_name"])
            distinct_values[key]["links"].add(row["job_url"])
    estimates = collect_dicts(queries.approx_skill_reach(spark, folder))
    assert sorted((row["skill_name"], row["period"]) for row in estimates) == sorted(
        distinct_values
    )
    for column in ("companies", "links"):
        exact_counts = np.array(
            [
                len(distinct_values[row["skill_name"], row["period"]][column] - {None})
                for row in estimates
            ]
        )
        errors = np.abs(np.array([row[column] for row in estimates]) - exact_counts)
        assert (errors <= np.maximum(0.05 * exact_counts, 2)).mean() >= 0.95
        assert (errors <= np.maximum(0.2 * exact_counts, 3)).all()


def test_approx_salary_quantiles_have_at_most_one_percent_rank_error(spark, folder):
    groups = defaultdict(dict)
    for row in evaluate_sql_definition(folder, "placed_rows"):
        if 0 < (row["median_salary_egp"] or 0) < float("inf"):
            groups[row["country"], row["fetched_at"].date().replace(day=1)][
                row["row_id"]
            ] = row["median_salary_egp"]
    rows = collect_tuples(queries.approx_salary_quantiles(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(salaries)) for key, salaries in groups.items()
    )
    for country, month, _, *estimates in rows:
        salaries = np.array(list(groups[country, month].values()))
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in salaries
            assert (salaries <= estimate).mean() >= quantile - 0.01 and (
                salaries < estimate
            ).mean() <= quantile + 0.01
