from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from laborlake import schemas
from laborlake.functions.title_similarity import TitleIndex
from laborlake.operators import titles
from laborlake.queries import salaries as queries
from laborlake.sources.landed import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_folder,
    collect_dicts,
    make_df,
    read_landed_rows,
    collect_tuples,
)

TAXONOMY = [
    (7, "Engineer Data", "b"),
    (2, "Data Engineer", "a"),
    (3, "Accountants", ""),
    (0, None, "a"),
    (1, "", "a"),
]
TEXTS = st.text("ab é🚀", max_size=80)


def make_job_titles_df(spark, *job_titles):
    return make_df(spark, "job_title string", [(title,) for title in job_titles])


def best_by_brute_force(folder: str) -> list[dict]:
    job_titles = {
        row["job_title"] for row in read_landed_rows(folder, "posting_records")
    } - {None}
    return [brute_force.title_match(folder, title) for title in job_titles]


@given(TEXTS, st.lists(TEXTS, min_size=1, max_size=40))
@hypothesis_settings(max_examples=300, database=None, deadline=None)
def test_pruned_search_returns_first_candidate_with_highest_lcs_score(
    title, candidates
):
    expected_scores = brute_force.lcs_similarities(title, candidates)
    [best_index], [score] = TitleIndex(candidates).best_matches([title])
    assert (best_index, score) == (expected_scores.argmax(), expected_scores.max())


def test_index_agrees_with_brute_force_on_large_alphabet():
    rng = random.Random(10)
    texts = [
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(30))
        for _ in range(300)
    ]
    best_indices, _ = TitleIndex(texts[100:]).best_matches(texts[:100])
    assert list(best_indices) == [
        brute_force.lcs_similarities(title, texts[100:]).argmax()
        for title in texts[:100]
    ]


@pytest.mark.parametrize(
    "occupations_per_task", [titles.OCCUPATIONS_PER_TASK, 1], ids=["broadcast", "tiled"]
)
def test_example_titles_match_expected_occupations(spark, occupations_per_task):
    postings_df = make_job_titles_df(
        spark,
        "ENGINEER\xa0 data",
        "Senior Data Engineer",
        "Junior Accountant",
        "zzz",
        "zzz",
        " ",
        None,
    )
    taxonomy_df = make_df(spark, schemas.OCCUPATION_TITLES, TAXONOMY)
    assert collect_tuples(
        titles.match_titles(
            postings_df, taxonomy_df, occupations_per_task=occupations_per_task
        )
    ) == [
        (" ", 2, "data engineer", 0.0),
        ("ENGINEER\xa0 data", 2, "data engineer", 100.0),
        ("Junior Accountant", 3, "accountants", 71.43),
        ("Senior Data Engineer", 2, "data engineer", 78.79),
        ("zzz", 2, "data engineer", 0.0),
    ]


def test_titles_under_the_threshold_stay_unmatched(spark):
    matches_df = titles.match_titles(
        make_job_titles_df(spark, "zzz"),
        make_df(spark, schemas.OCCUPATION_TITLES, TAXONOMY),
        threshold=1,
    )
    assert collect_tuples(matches_df) == [("zzz", None, None, None)]


@pytest.mark.parametrize(
    "match", [titles.match_titles, titles.match_titles_approximately]
)
def test_titles_without_candidates_stay_unmatched(spark, match):
    taxonomy_df = make_df(spark, schemas.OCCUPATION_TITLES, TAXONOMY[-2:])
    assert collect_tuples(match(make_job_titles_df(spark, "Clerk"), taxonomy_df)) == [
        ("Clerk", None, None, None)
    ]


def test_exact_match_agrees_with_brute_force(spark, folder):
    assert_same_rows(
        queries.fuzzy_title_match(spark, folder), best_by_brute_force(folder)
    )


def test_taxonomy_too_large_to_broadcast_gives_same_matches(spark, folder):
    records_df, taxonomy_df = (
        read_table(spark, folder, name)
        for name in ("posting_records", "occupation_titles")
    )
    assert_same_rows(
        titles.match_titles(records_df, taxonomy_df, occupations_per_task=150),
        best_by_brute_force(folder),
    )


def test_approximate_match_reports_exact_score_within_tolerance_of_best(spark, folder):
    best_scores = {
        row["job_title"]: row["onet_score"] for row in best_by_brute_force(folder)
    }
    taxonomy = {
        row["title_pos"]: row["title"]
        for row in read_landed_rows(folder, "occupation_titles")
    }
    matches = collect_dicts(queries.approx_title_match(spark, folder))
    assert sorted(row["job_title"] for row in matches) == sorted(best_scores)
    title_pos_by_tokens = {}
    for row in matches:
        sorted_tokens = brute_force.sorted_words(row["job_title"])
        occupation = taxonomy[row["title_pos"]]
        assert row["mapped_onet_title"] == occupation.lower()
        assert row["onet_score"] == brute_force.lcs_similarities(
            sorted_tokens, [brute_force.sorted_words(occupation)]
        )[0].round(2)
        assert (
            title_pos_by_tokens.setdefault(sorted_tokens, row["title_pos"])
            == row["title_pos"]
        )
    assert all(
        row["onet_score"] >= best_scores[row["job_title"]] - 5 for row in matches
    )


def test_batch_scoring_is_exact_for_similar_candidates_of_mixed_lengths():
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("ab\0", k=rng.choice([0, 5, 40, 63, 64, 65, 90])))
        for _ in range(1500)
    ]
    expected = [brute_force.lcs_similarities(title, texts[60:]) for title in texts[:60]]
    best_indices, scores = TitleIndex(texts[60:]).best_matches(texts[:60])
    assert list(zip(best_indices, scores)) == [
        (title_scores.argmax(), title_scores.max()) for title_scores in expected
    ]


@pytest.fixture(scope="module")
def large_search():
    """Return the sample taxonomy padded with random combinations of its words, and each sampled title's best match."""
    folder = data_folder("sf0.01")
    rng = random.Random(12)
    taxonomy_titles = list(brute_force.taxonomy(folder)[2])
    vocabulary = sorted({word for title in taxonomy_titles for word in title.split()})
    synthetic_titles = [
        " ".join(sorted(rng.sample(vocabulary, rng.randint(2, 4))))
        for _ in range(40_000 - len(taxonomy_titles))
    ]
    job_titles = sorted(
        {row["job_title"] or "" for row in read_landed_rows(folder, "posting_records")}
    )

    def find_best_match(title: str) -> tuple[int, float]:
        scores = np.hstack(
            [
                brute_force.lcs_similarities(
                    brute_force.sorted_words(title), candidates
                )
                for candidates in (taxonomy_titles, synthetic_titles)
            ]
        )
        return scores.argmax(), scores.max()

    return taxonomy_titles + synthetic_titles, {
        title: find_best_match(title) for title in rng.sample(job_titles, 40)
    }


def test_index_finds_best_of_40_000_occupations_while_pruning_most_pairs(large_search):
    occupations, best_matches = large_search
    index = TitleIndex(occupations)
    pair_count = len(occupations) * len(best_matches)
    exact, approximate = (
        [
            index.best(brute_force.sorted_words(title), tolerance)
            for title in best_matches
        ]
        for tolerance in (0, 5)
    )
    assert [match[:2] for match in exact] == list(best_matches.values())
    assert (
        sum(match.bounded for match in approximate)
        < sum(match.bounded for match in exact)
        < 0.5 * pair_count
    )
    assert (
        sum(match.scored for match in approximate)
        < sum(match.scored for match in exact)
        < 0.1 * pair_count
    )


def test_every_approximate_match_among_40_000_occupations_is_within_five_points(
    spark, large_search
):
    occupations, best_matches = large_search
    taxonomy_df = make_df(
        spark,
        schemas.OCCUPATION_TITLES,
        [(*row, None) for row in enumerate(occupations)],
    )
    matches_df = titles.match_titles_approximately(
        make_job_titles_df(spark, *best_matches),
        taxonomy_df,
        occupations_per_task=15_000,
    )
    score_gaps = [
        best_matches[title][1] - score
        for title, score in collect_tuples(matches_df, "job_title", "onet_score")
    ]
    assert (
        len(score_gaps) == len(best_matches)
        and -0.01 < min(score_gaps)
        and max(score_gaps) <= 5
    )
