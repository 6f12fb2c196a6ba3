"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import datetime
import hashlib
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from laborlake.learning import (
    features,
    language,
    next_skills,
    occupations,
    pay,
    segments,
    tasks,
    word_vectors,
)
from laborlake.operators.sentences import build_trigger_vocabulary
from laborlake.queries import models
from laborlake.queries.models import TRAINING_CUTOFF_DATE
from tests.expected_jobs import evaluate_sql_definition
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_distinct_rows,
    make_df,
    write_landed_rows,
    read_landed_rows,
    collect_tuples,
)


def split_postings(folder: str, label: str) -> tuple[list[dict], list[dict]]:
    splits = {True: [], False: []}
    for row in evaluate_sql_definition(folder, "openings"):
        splits[
            row[label] is not None and row["first_seen"] < TRAINING_CUTOFF_DATE
        ].append(row)
    return splits[True], splits[False]


def assert_only_the_label_differs(original, changed, label: str) -> None:
    original, changed = collect_dicts(original), collect_dicts(changed)
    assert Counter(row.pop(label) for row in original) != Counter(
        row.pop(label) for row in changed
    )
    assert_same_rows(changed, original)


def test_language_detector_matches_clear_stop_word_majority(spark, folder):
    predictions = {
        row["record_id"]: row
        for row in collect_dicts(models.learn_language_detector(spark, folder))
    }
    records = read_distinct_rows(folder, "posting_records")
    assert len(predictions) == len(records)
    for record in records:
        row, has_letter = predictions[record["record_id"]], any(
            map(str.isalpha, record["job_description"] or "")
        )
        assert (
            (row["lang"] is not None) == (row["confidence"] is not None) == has_letter
        )
        assert 0 <= (row["confidence"] or 0) <= 1

    langs_by_stop_word = defaultdict(set)
    votes_by_record = defaultdict(Counter)
    for word in read_landed_rows(folder, "word_lists"):
        if word["list_name"] == "stop" and word["category"]:
            langs_by_stop_word[word["term"].lower()].add(word["category"])
    for row in evaluate_sql_definition(folder, "record_tokens"):
        votes_by_record[row["record_id"]].update(langs_by_stop_word[row["token"]])
    matches = {True: [], False: []}
    for record_id, votes in votes_by_record.items():
        (top_lang, top_count), (_, second_count) = (
            votes.most_common(2) + [(None, 0)] * 2
        )[:2]
        if top_count >= max(5, 3 * second_count):
            matches[top_lang == "en"].append(predictions[record_id]["lang"] == top_lang)
    assert np.mean(matches[True]) >= 0.9 and np.mean(matches[False]) >= 0.8


def test_task_sentences_are_recognised_in_held_out_postings(spark, folder):
    labels = {
        row["sentence_id"]: row["is_task"]
        for row in evaluate_sql_definition(folder, "task_sentences")
    }
    held_out_ids = [
        row["sentence_id"]
        for row in read_landed_rows(folder, "tagged_sentences")
        if row["lang"] == "en"
        and row["tokens"]
        and hashlib.md5(row["job_link"].encode()).hexdigest()[0] in "0123"
    ]
    rows = collect_tuples(models.learn_task_sentences(spark, folder))
    assert [row[:2] for row in rows] == [
        (sentence_id, labels[sentence_id]) for sentence_id in sorted(held_out_ids)
    ]
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in rows
    )
    assert np.mean([is_task == predicted for _, is_task, _, predicted in rows]) >= 0.85


def test_occupations_are_predicted_for_held_out_postings(spark, folder):
    train_rows, held_out_rows = split_postings(folder, "occupation")
    class_counts = Counter(row["occupation"] for row in train_rows)
    rows = collect_tuples(models.learn_occupation_classifier(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (row["row_id"], row["occupation"]) for row in held_out_rows
    )
    assert {predicted for *_, predicted in rows} <= set(class_counts)
    assert (
        np.mean(
            [
                actual == predicted
                for _, actual, predicted in rows
                if class_counts[actual] >= 5
            ]
        )
        >= 0.75
    )


def test_out_of_vocabulary_posting_falls_back_to_most_frequent_occupation(spark):
    schema = "row_id bigint, job_title string, occupation string, hard_skills array<string>, soft_skills array<string>"
    train_rows = [
        (1, "Nurse", "nurses", [], []),
        (2, "Nurse", "nurses", [], []),
        (3, "Baker", "bakers", ["Dough"], []),
    ]
    weights = occupations.fit_occupation_weights(make_df(spark, schema, train_rows))
    held_out_df = make_df(
        spark, schema, [(4, "🚀", None, [], []), (5, "Helper", None, ["Dough"], [])]
    )
    assert collect_tuples(occupations.predict_occupations(held_out_df, weights)) == [
        (4, "nurses"),
        (5, "bakers"),
    ]


def test_pay_model_outperforms_median_baseline(spark, folder):
    train_rows, held_out_rows = split_postings(folder, "pay")
    median = statistics.median(row["pay"] for row in train_rows)
    rows = collect_tuples(models.predict_missing_salaries(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (row["row_id"], row["pay"]) for row in held_out_rows
    )
    assert all(0 < predicted < float("inf") for *_, predicted in rows)
    errors = np.array(
        [
            (abs(actual - predicted), abs(actual - median))
            for _, actual, predicted in rows
            if actual
        ]
    )
    assert errors[:, 0].mean() <= 0.75 * errors[:, 1].mean()


def test_forecast_outperforms_naive_last_week_baseline(spark, folder):
    weekly_demand = evaluate_sql_definition(folder, "skill_demand_weekly")
    last_week = max(row["week_start"] for row in weekly_demand)
    series = defaultdict(Counter)
    for row in weekly_demand:
        series[row["skill_name"]][4 - (last_week - row["week_start"]).days // 7] = row[
            "postings"
        ]
    expected = [
        (skill, horizon, counts[horizon], counts[0])
        for skill, counts in series.items()
        if sum(count for week_offset, count in counts.items() if week_offset <= 0) >= 20
        for horizon in (1, 2, 3, 4)
    ]
    rows = collect_tuples(
        models.forecast_skill_demand(spark, folder).drop("week_start")
    )
    assert [row[:4] for row in rows] == sorted(expected)
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert (forecast >= 0).all() and np.abs(forecast - actual).sum() < np.abs(
        baseline - actual
    ).sum()


def test_segments_have_exact_metrics_and_lower_inertia_than_single_cluster(
    spark, folder
):
    skills = {
        row["row_id"]: row["hard_names"]
        for row in evaluate_sql_definition(folder, "openings")
        if len(row["hard_names"]) >= 3
    }

    def compute_squared_distances(members: list[int]) -> dict[int, float]:
        centroid = Counter()
        for row_id in members:
            centroid.update(
                dict.fromkeys(
                    skills[row_id], len(skills[row_id]) ** -0.5 / len(members)
                )
            )
        squared_norm = sum(value**2 for value in centroid.values())
        return {
            n: 1
            + squared_norm
            - 2 * sum(map(centroid.get, skills[n])) / len(skills[n]) ** 0.5
            for n in members
        }

    rows = collect_tuples(models.cluster_role_segments(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (row_id, len(names)) for row_id, names in skills.items()
    )
    members_by_segment = defaultdict(list)
    segment_by_skills = {}
    for row_id, _, segment, *_ in rows:
        members_by_segment[segment].append(row_id)
        assert segment_by_skills.setdefault(tuple(skills[row_id]), segment) == segment
    assert set(members_by_segment) <= set(range(12))
    expected = {
        row_id: distance
        for members in members_by_segment.values()
        for row_id, distance in compute_squared_distances(members).items()
    }
    for row_id, _, segment, size, distance in rows:
        assert size == len(members_by_segment[segment]) and distance == pytest.approx(
            expected[row_id], abs=1e-9
        )
    assert sum(expected.values()) <= 0.92 * sum(
        compute_squared_distances(list(skills)).values()
    )


def test_words_in_similar_contexts_get_similar_vectors(spark):
    rng = random.Random(7)
    templates = [
        ["solid proven deep", "experience grounding", "of", "sql python java rust"],
        ["our", "office kitchen garden", "is", "calm bright large"],
        ["we", "bake cook serve", "bread soup cake", "daily"],
    ]

    def generate_sentence() -> str:
        return " ".join(rng.choice(slot.split()) for slot in rng.choice(templates))

    texts = [
        (". ".join(generate_sentence() for _ in range(4)),) for _ in range(400)
    ] + [(None,), ("",), ("once only",)]
    vectors_df = word_vectors.learn_word_vectors(
        make_df(spark, "job_description string", texts)
    )
    suggested_df = word_vectors.with_trigger_suggestions(vectors_df).where("suggested")
    assert collect_tuples(suggested_df, "token", "trigger_word") == [
        ("grounding", "experience")
    ]
    assert collect_tuples(build_trigger_vocabulary(vectors_df), "token") == [
        ("experience",),
        ("grounding",),
    ]


def test_action_verbs_cluster_in_embedding_space(spark, folder):
    vectors = {
        token: np.array(vector)
        for token, vector in collect_tuples(
            models.learn_word_vectors(spark, folder), "token", "vector"
        )
    }
    assert all(
        vector.shape == (64,) and np.isfinite(vector).all() and vector.any()
        for vector in vectors.values()
    )
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    verbs = {
        word["term"]
        for word in read_landed_rows(folder, "word_lists")
        if word["list_name"] == "verb"
    }
    is_verb = np.array([token in verbs for token in vectors])
    nearest_neighbours = np.argsort(-unit_vectors[is_verb] @ unit_vectors.T)[:, 1]
    assert is_verb[nearest_neighbours].mean() >= 0.5 > 10 * is_verb.mean()


def test_rare_word_affects_prediction_when_vocabulary_exceeds_feature_count(spark):
    def make_sentences_df(df, lang, words_expr):
        return df.selectExpr(
            f"'{lang}' AS lang",
            f"transform({words_expr}, word -> named_struct('text', word)) AS tokens",
        )

    common_words_expr = "transform(sequence(0, 999), n -> translate(string(id div 2 * 1000 + n), '0123456789', 'abcdefghij'))"
    common_df = make_sentences_df(
        spark.range(2 * (features.FEATURES // 1000 + 1)), "en", common_words_expr
    )
    detector = language.fit_language_detector(
        common_df.union(make_sentences_df(spark.range(1), "xx", "array('zyx')"))
    )
    records_df = make_df(
        spark,
        "record_id int, job_description string",
        [(1, "zyx " * 20), (2, "bcd " * 20)],
    )
    assert collect_tuples(
        language.detect_languages(records_df, detector), "record_id", "lang"
    ) == [(1, "xx"), (2, "en")]


def test_pay_clipping_can_be_disabled(spark):
    schema = "job_title string, country string, hard_skills array<string>, soft_skills array<string>, pay double"
    clerks = [("Clerk", "", [], [], 90.0 + i % 20) for i in range(200)]
    postings_df = make_df(spark, schema, [*clerks, ("Star", "", [], [], 1e9)])
    clipped, unclipped = (
        pay.predict_pay(
            postings_df.where("pay = 1e9"),
            pay.fit_pay_model(postings_df, clip_fraction),
        )
        .first()
        .predicted_pay
        for clip_fraction in (0.01, 0)
    )
    assert clipped < 110 and unclipped > 1000


def test_pay_and_task_regressions_converge_to_tolerance(spark, monkeypatch):
    monkeypatch.setattr(features, "FEATURES", 1024)
    rng = random.Random(6)
    # Long skill lists make the pay model slow to converge.
    skill_lists = [
        [f"s{int(rng.paretovariate(0.5))}" for _ in range(30)] for _ in range(300)
    ]
    rows = [
        (
            "Clerk",
            "Egypt",
            skills,
            [],
            rng.uniform(1, 99),
            skills[:4],
            rng.random() < 0.5,
        )
        for skills in skill_lists
    ]
    schema = "job_title string, country string, hard_skills array<string>, soft_skills array<string>, pay double"
    train_df = make_df(
        spark, f"{schema}, words array<string>, is_task boolean", rows
    ).coalesce(1)
    for fit in (pay.fit_pay_model, tasks.fit_task_recogniser):
        losses = fit(train_df, tolerance=1e-9).stages[-1].summary.objectiveHistory
        assert len(losses) > 31 and losses[-2] - losses[-1] <= 1e-9 * losses[0]


def test_clustering_terminates_when_all_postings_equal_their_centroids(spark):
    postings_df = make_df(
        spark,
        "row_id long, hard_skills array<string>",
        enumerate(map(list, ["abc", "abc", "defg"])),
    )
    assert (
        collect_tuples(segments.segment_postings(postings_df), "distance")
        == [(pytest.approx(0),)] * 3
    )


@pytest.mark.parametrize(
    ("query", "label", "changes"),
    [
        (
            models.learn_occupation_classifier,
            "occupation",
            {"mapped_onet_title": "other"},
        ),
        (models.predict_missing_salaries, "pay", {"median_salary_egp": 1.0}),
        (
            models.forecast_skill_demand,
            "actual",
            {"hard_skills": "SQL", "soft_skills": None},
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, folder, tmp_path, query, label, changes
):
    openings = evaluate_sql_definition(folder, "openings")
    window_start = max(row["first_seen"] for row in openings) - datetime.timedelta(
        weeks=3
    )
    held_out_ids = {
        row["row_id"]
        for row in openings
        if row["first_seen"] >= max(window_start, TRAINING_CUTOFF_DATE)
    }
    raw_rows = read_landed_rows(folder, "raw_job_postings")
    write_landed_rows(
        tmp_path,
        "raw_job_postings",
        [row | changes if row["row_id"] in held_out_ids else row for row in raw_rows],
    )
    assert_only_the_label_differs(
        query(spark, folder), query(spark, str(tmp_path)), label
    )


def test_held_out_tags_do_not_leak_into_predictions(spark, folder, tmp_path):
    def strip_held_out_tags(row: dict) -> dict:
        is_held_out = hashlib.md5(row["job_link"].encode()).hexdigest() < "4"
        return (
            row | {"tokens": [{"text": token["text"]} for token in row["tokens"] or []]}
            if is_held_out
            else row
        )

    write_landed_rows(
        tmp_path,
        "tagged_sentences",
        list(map(strip_held_out_tags, read_landed_rows(folder, "tagged_sentences"))),
    )
    results = (
        models.learn_task_sentences(spark, source) for source in (folder, str(tmp_path))
    )
    assert_only_the_label_differs(*results, "is_task")


def test_recommender_meets_minimum_hit_rate_on_masked_skills(spark, folder):
    train_rows, held_out_rows = split_postings(folder, "row_id")
    known_skills = {name for row in train_rows for name in row["hard_names"]}
    cases = {
        row["row_id"]: row["hard_names"]
        for row in held_out_rows
        if len(row["hard_names"]) >= 3
    }
    rows = collect_tuples(models.recommend_next_skills(spark, folder))
    recommendations_by_input = {}
    assert [row[0] for row in rows] == sorted(cases)
    for row_id, masked_skill, recommended, hit in rows:
        assert masked_skill == min(
            cases[row_id],
            key=lambda name: hashlib.md5(f"{row_id}:{name}".encode()).hexdigest(),
        )
        top_skills = set(recommended.split(", "))
        input_skills = frozenset(cases[row_id]) - {masked_skill}
        assert (
            len(top_skills) == 5
            and top_skills <= known_skills - input_skills
            and hit == (masked_skill in top_skills)
        )
        assert (
            recommendations_by_input.setdefault(input_skills, recommended)
            == recommended
        )
    assert np.mean([hit for *_, hit in rows]) >= 0.3


def test_recommendations_fall_back_to_popular_skills(spark):
    train_df = make_df(
        spark,
        "hard_skills array<string>",
        [(list(names),) for names in ("ab", "ab", "c", "c", "c", "d")],
    )
    skill_sets_df = make_df(
        spark, "skills array<string>", [(["a"],), (list("abcd"),), (["unseen"],)]
    )
    recommendations_df = next_skills.recommend_skills(
        skill_sets_df, next_skills.fit_skill_model(train_df)
    )
    assert ["".join(names) for _, names in collect_tuples(recommendations_df)] == [
        "bcd",
        "",
        "cabd",
    ]


@pytest.mark.parametrize("votes_per_tile", [40, 1_000_000])
def test_recommendations_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, votes_per_tile
):
    monkeypatch.setattr(next_skills, "_VOTES_PER_TILE", votes_per_tile)
    rng = random.Random(3)
    names = [*"zyxwvutsrqponmlkjihg", "é", "Z"]
    votes = {
        (skill, candidate): rng.randrange(3)
        for skill in names
        for candidate in rng.sample(names[:-1], 9)
    }
    model = next_skills.SkillModel(
        make_df(
            spark,
            "skill string, candidate string, vote long",
            [(*pair, vote) for pair, vote in votes.items()],
        ),
        make_df(spark, "place int, candidate string", enumerate(names, 1)),
    )

    def get_expected_recommendations(skills: list[str]) -> list[str]:
        scores = Counter()
        popular = names[: len(skills) + 5]
        for (skill, candidate), vote in votes.items():
            scores.update({candidate: vote} if skill in skills else {})
        ranks = {
            name: popular.index(name) if name in popular else len(names)
            for name in {*scores, *popular}
        }
        return sorted(
            ranks.keys() - skills,
            key=lambda name: (-scores.get(name, -1), ranks[name], name),
        )[:5]

    skill_sets = [rng.sample([*names, "unseen"], rng.randrange(7)) for _ in range(200)]
    recommendations_df = next_skills.recommend_skills(
        make_df(spark, "skills array<string>", zip(skill_sets)), model
    )
    assert collect_tuples(recommendations_df) == sorted(
        (skills, get_expected_recommendations(skills)) for skills in skill_sets
    )
