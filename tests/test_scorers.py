"""Tests for built-in and custom column-expression scorers, and the jobs that accept them."""

from __future__ import annotations

import functools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlake import cli, schemas
from laborlake.functions.title_scorers import lcs_score, scorer_name
from laborlake.operators import titles
from laborlake.plans import raw_table, rematch
from laborlake.queries import jobs, salaries
from laborlake.schemas import SALARY_COLUMNS
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import table_path
from tests import brute_force, expected_jobs
from tests.support import (
    assert_same_rows,
    data_folder,
    read_distinct_rows,
    make_df,
    read_landed_rows,
    collect_tuples,
)
from tests.test_plans import explain_plan
from tests.test_titles import TAXONOMY, make_job_titles_df


def same_initial(title: Column, occupation: Column) -> Column:
    return F.when(F.left(title, F.lit(1)) == F.left(occupation, F.lit(1)), 50)


def levenshtein_scores(
    title: str, code_points: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the Levenshtein similarity of ``title`` to each row of ``code_points`` with vectorized Wagner-Fischer."""
    offsets = np.arange(code_points.shape[1] + 1, dtype=np.int16)
    distances = np.tile(offsets, (len(code_points), 1))
    for i, char in enumerate(title, 1):
        distances[:, 1:], distances[:, 0] = (
            np.minimum(
                distances[:, 1:] + 1, distances[:, :-1] + (code_points != ord(char))
            ),
            i,
        )
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
    max_lengths = np.maximum(lengths, len(title))
    return np.where(
        max_lengths == 0,
        100,
        100
        * (max_lengths - distances[np.arange(len(distances)), lengths])
        / np.maximum(max_lengths, 1),
    )


def test_lcs_score_matches_brute_force_at_any_length_without_python_udfs(spark):
    rng = random.Random(4)
    lengths = [0, 1, 2, 7, 30, 61, 62, 63, 64, 124, 125, 200]

    def generate_text(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    pairs = [
        (generate_text(alphabet), generate_text(alphabet))
        for alphabet in ["a", "ab", "ab é🚀", "a.$|()[]{}^?*+\\\n-"] * 150
    ]
    pairs_df = make_df(
        spark,
        "number int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    scored_df = pairs_df.repartition(2).select(
        "number", lcs_score(F.col("one"), F.col("other")).alias("score")
    )
    assert collect_tuples(scored_df) == [
        (n, brute_force.lcs_similarities(left, [right])[0])
        for n, (left, right) in enumerate(pairs)
    ]
    assert "Python" not in explain_plan(scored_df)
    null_pairs_df = make_df(
        spark, "one string, other string", [(None, ""), ("a", None)]
    )
    assert collect_tuples(
        null_pairs_df.select(lcs_score(F.col("one"), F.col("other")).alias("score"))
    ) == [(None,), (None,)]


@pytest.mark.parametrize("occupations_per_task", [titles.OCCUPATIONS_PER_TASK, 1])
def test_lcs_scorer_returns_same_matches_as_index(spark, occupations_per_task):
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
    matches_df = titles.match_titles(
        postings_df, taxonomy_df, 0, lcs_score, occupations_per_task
    )
    assert collect_tuples(matches_df) == collect_tuples(
        titles.match_titles(postings_df, taxonomy_df)
    )
    assert not any(
        operator in explain_plan(matches_df)
        for operator in ("Python", "CartesianProduct", "NestedLoopJoin")
    )


def test_custom_scorer_changes_matches_and_can_exclude_pairs(spark):
    @F.pandas_udf("double")
    def same_initial_udf(title: pd.Series, occupation: pd.Series) -> pd.Series:
        return (title.str[:1] == occupation.str[:1]).map({True: 50.0, False: np.nan})

    postings_df = make_job_titles_df(spark, "A Data Engineer", "d", "x")
    taxonomy_df = make_df(spark, schemas.OCCUPATION_TITLES, TAXONOMY)
    expected = [
        ("A Data Engineer", 3, "accountants", 50),
        ("d", 2, "data engineer", 50),
        ("x", None, None, None),
    ]
    for scorer, threshold in [(same_initial, 0), (same_initial_udf, 50)]:
        assert (
            collect_tuples(
                titles.match_titles(postings_df, taxonomy_df, threshold, scorer)
            )
            == expected
        )
    assert (
        collect_tuples(
            titles.match_titles(postings_df, taxonomy_df.limit(0), 0, same_initial),
            "title_pos",
        )
        == [(None,)] * 3
    )


@pytest.mark.usefixtures("spark")
def test_scorer_name_is_stable_and_derived_from_expression():
    assert (
        scorer_name(lcs_score)
        == scorer_name(lcs_score)
        != scorer_name(lambda *cols: lcs_score(*cols) / 2)
    )


def test_rematch_by_edit_distance_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    salaries_by_occupation = {
        row["title"]: row
        for row in expected_jobs.evaluate_sql_definition(
            folder, "salary_to_local_monthly"
        )
    }
    _, occupations, normalized_occupations = brute_force.taxonomy(folder)

    @functools.cache
    def get_salary_columns(title: str | None) -> dict:
        scores = levenshtein_scores(
            brute_force.sorted_words(title or ""),
            *brute_force.padded(normalized_occupations),
        )
        occupation = occupations[scores.argmax()]
        if (
            title is None
            or scores.max() < 60
            or occupation not in salaries_by_occupation
        ):
            return dict.fromkeys(SALARY_COLUMNS)
        salary_row = salaries_by_occupation[occupation] | {
            "mapped_onet_title": occupation,
            "onet_score": float(scores.max().round(2)),
        }
        return {column: salary_row[column] for column in SALARY_COLUMNS}

    def build_report_row(row: dict) -> dict:
        old = row["mapped_onet_title"]
        new = get_salary_columns(row["job_title"])["mapped_onet_title"]
        outcome = (
            "same"
            if old == new
            else "gained" if old is None else "lost" if new is None else "changed"
        )
        stored_fields = {
            "row_id": row["row_id"],
            "job_title": row["job_title"],
            "old_occupation": old,
        }
        return (
            stored_fields | {"outcome": outcome} | get_salary_columns(row["job_title"])
        )

    expected = list(
        map(build_report_row, read_distinct_rows(folder, "raw_job_postings"))
    )
    assert_same_rows(jobs.rematch_stored_titles(spark, folder), expected)


def test_rematch_preserves_other_columns_and_commits_nothing_on_failure(
    spark, tmp_path
):
    folder = data_folder("sf0.001")
    raw_path = str(tmp_path)
    cli.main(
        ["import", table_path(folder, "raw_job_postings"), raw_path, "--buckets", "3"]
    )
    with pytest.raises(Exception, match="broken scorer"):
        rematch.run_rematch(
            spark,
            folder,
            raw_path,
            rematch.Pricing(scorer=lambda *_: F.raise_error("broken scorer")),
        )
    assert Dataset(spark, raw_path).version == 1

    cli.main(["rematch", folder, raw_path, "--scorer", f"{__name__}:same_initial"])
    assert {
        score
        for score, in collect_tuples(
            raw_table.read_postings(spark, raw_path), "onet_score"
        )
    } == {None, 50}
    cli.main(["rematch", folder, raw_path])
    expected = expected_jobs.with_salaries(
        folder, read_landed_rows(folder, "raw_job_postings")
    )
    assert_same_rows(
        raw_table.read_postings(spark, raw_path).drop("batch_date", "streamed"),
        expected,
    )
    assert raw_table.get_bucket_spec(
        Dataset(spark, raw_path)
    ) == raw_table.link_buckets(3)


def test_stored_match_audit_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    _, occupations, normalized_occupations = brute_force.taxonomy(folder)
    match_counts = Counter(
        (row["job_title"], row["mapped_onet_title"])
        for row in read_distinct_rows(folder, "raw_job_postings")
    )

    def build_audit_row(title: str, occupation: str) -> tuple:
        scores = brute_force.lcs_similarities(
            brute_force.sorted_words(title), normalized_occupations
        )
        [match_score] = brute_force.lcs_similarities(
            brute_force.sorted_words(title), [brute_force.sorted_words(occupation)]
        )
        return (
            title,
            occupation,
            match_counts[title, occupation],
            match_score,
            occupations[scores.argmax()],
            max(scores),
            max(scores) - match_score,
        )

    expected = sorted(
        build_audit_row(*pair) for pair in match_counts if None not in pair
    )
    assert collect_tuples(salaries.audit_stored_matches(spark, folder)) == expected


@pytest.mark.parametrize("occupations_per_task", [7, 1000])
def test_trigram_scorer_finds_first_best_occupation_without_join(
    spark, occupations_per_task
):
    rng = random.Random(11)
    texts = [
        "x" + "".join(rng.choices("abé😀 ", k=rng.randrange(14))) for _ in range(150)
    ]
    taxonomy_df = make_df(
        spark, "title_pos long, title string", enumerate(texts[:30])
    ).withColumn("job_family", F.lit(""))

    def extract_trigrams(text: str) -> set[str]:
        return {
            word[start : start + 3]
            for word in text.split()
            for start in range(len(word) - 2)
        }

    def find_best_match(title: str) -> tuple:
        title_trigrams, *occupation_trigrams = map(
            extract_trigrams, [title, *texts[:30]]
        )
        scores = [
            200
            * len(title_trigrams & candidate)
            / (len(title_trigrams) + len(candidate) or 1)
            for candidate in occupation_trigrams
        ]
        return title, scores.index(max(scores)), max(scores)

    postings_df = make_df(spark, "job_title string", zip(texts))
    matches_df = titles.find_best_occupations(
        postings_df, taxonomy_df, titles.TRIGRAMS, occupations_per_task
    )
    assert "Join" not in explain_plan(matches_df)
    assert collect_tuples(matches_df, "job_title", "title_pos", "score") == sorted(
        map(find_best_match, set(texts))
    )


def test_bounded_levenshtein_score_is_null_below_threshold_and_exact_otherwise(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choices("aaaéش😀", k=rng.randrange(16))) for _ in range(6000)]
    pairs_df = make_df(spark, "one string, other string", zip(texts, texts[1:]))
    cols = (F.col("one"), F.col("other"))
    scores = collect_tuples(
        pairs_df.select(
            jobs._levenshtein_score(*cols).alias("full"),
            jobs._bounded_levenshtein_score(*cols).alias("close"),
        )
    )
    assert (60, 60) in scores
    assert all(
        bounded == (exact if exact >= jobs.REMATCH_THRESHOLD else None)
        for exact, bounded in scores
    )
