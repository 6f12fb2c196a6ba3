from __future__ import annotations

import itertools
import random

import pytest

from laborlake import schemas
from laborlake.operators import sentences, skills
from tests.support import make_df, collect_tuples

DICTIONARY = [
    ("1", "SQL", "Hard Skill", ["SQL", " sql", None, "--"]),
    ("2", "SQL", "Hard Skill", ["sql"]),
    ("3", "Extract, Transform, Load", "Hard Skill", ["extract-transform-load"]),
    ("4", "Teamwork", "Soft Skill", ["team work"]),
    ("5", " R ", "Hard Skill", ["r"]),
    ("6", "C", "Hard Skill", ["c"]),
    ("7", "Go", "Hard Skill", ["go"]),
    ("8", "Workflows", None, ["workflows"]),
    ("9", "First Aid", "Certification", ["first aid"]),
    ("10", "Unnamed", "Hard Skill", None),
]
WORD_LISTS = [("stop", "and", "en"), ("stop", "et", "fr"), ("verb", "Build", None)]


def make_vector(*leading):
    return [*leading, *[0.0] * (sentences.VECTOR_SIZE - len(leading))]


VECTORS = [
    ("experience", make_vector(1.0)),
    ("expertise", make_vector(3.0)),
    ("role", make_vector()),
    ("background", make_vector(40.0, 30.0)),
    ("history", make_vector(0.7, 0.7)),
    ("Past", make_vector(1.0)),
    ("short", [1.0]),
    ("broken", make_vector(1.0, float("nan"))),
    ("endless", make_vector(float("inf"))),
    ("gappy", make_vector(1.0, None)),
    ("absent", None),
]


def records(spark, *descriptions):
    return make_df(
        spark, "record_id bigint, job_description string", enumerate(descriptions)
    )


def prepare_lookups(spark, dictionary):
    tables = (
        (schemas.SKILL_DICTIONARY, dictionary),
        (schemas.WORD_VECTORS, VECTORS),
        (schemas.WORD_LISTS, WORD_LISTS),
    )
    return skills.SkillLookups.prepare(*(make_df(spark, *table) for table in tables))


@pytest.fixture(scope="module")
def lookups(spark):
    return prepare_lookups(spark, DICTIONARY)


def test_requirement_sentences_need_a_valid_vector_similar_to_a_trigger(spark):
    records_df = records(
        spark,
        "A history. Background and experience, background",
        "role past short broken endless gappy absent",
    )
    requirements_df = sentences.extract_requirement_sentences(
        records_df, make_df(spark, schemas.WORD_VECTORS, VECTORS)
    )
    assert collect_tuples(requirements_df) == [
        (0, 1, "background", "experience", 0.8, 3)
    ]


def test_detects_task_verbs_only_in_first_two_tokens(spark):
    def make_token(text, pos, dep=None, tag=None):
        return {"text": text, "pos": pos, "dep": dep, "tag": tag}

    root_verb = make_token("Build", "VERB", "ROOT")
    token_lists = [
        [root_verb, root_verb],
        [None, make_token("Making", "VERB", tag="VBG")],
        [None, None, root_verb],
        [make_token("Be", "AUX", "ROOT")],
        [],
        None,
    ]
    tagged_df = make_df(
        spark,
        schemas.TAGGED_SENTENCES,
        [{"sentence_id": n, "tokens": tokens} for n, tokens in enumerate(token_lists)],
    )
    actual = collect_tuples(
        sentences.with_task_verb(tagged_df),
        "sentence_id",
        "is_task",
        "verb",
        "verb_position",
    )
    assert [row[1:] for row in actual] == [
        (True, "Build", 0),
        (True, "Making", 1),
        *[(False, None, None)] * 4,
    ]


def test_noise_rules_apply_in_order(spark, lookups):
    records_df = records(
        spark,
        "Build R, C, Go, workflows and first aid.\nWe like our programming",
        "Build R and C. C++ helps",
    )
    assert collect_tuples(
        skills.classify_matched_skills(records_df, lookups),
        "record_id",
        "skill_id",
        "verdict",
    ) == [
        (0, "5", "kept"),
        (0, "6", "no_context"),
        (0, "7", "too_short"),
        (0, "8", "blocked"),
        (0, "9", "other_type"),
        (1, "5", "no_context"),
        (1, "6", "kept"),
    ]


def test_extracts_skills_only_from_candidate_sentences_in_english_records(
    spark, lookups
):
    records_df = records(
        spark,
        "Experience in SQL and sql. You build and load what we extract. Work in a team needs experience",
        "We do not build SQL and team work",
        "Experience et SQL",
        None,
    )
    assert collect_tuples(
        skills.enrich_english_records(records_df, lookups),
        "record_id",
        "hard_skills",
        "soft_skills",
    ) == [
        (0, "Extract, Transform, Load, SQL, SQL", "Teamwork"),
        (1, "", ""),
    ]


def test_phrase_index_agrees_with_brute_force(spark):
    rng = random.Random(4)

    def generate_words(max_words: int) -> list[str]:
        return rng.choices(
            "abcdefghij", weights=range(10, 0, -1), k=rng.randint(1, max_words)
        )

    surface_forms = {
        str(skill_id): [generate_words(7), generate_words(3)] for skill_id in range(40)
    }
    texts = [["build", *generate_words(9)] for _ in range(150)]
    expected_full, expected_partial = [], []
    for (record_id, text), (skill_id, phrases) in itertools.product(
        enumerate(texts), surface_forms.items()
    ):
        starts = {
            pos
            for phrase in phrases
            for pos in range(len(text))
            if text[pos : pos + len(phrase)] == phrase
        }
        score = max(len({*phrase} & {*text}) / len({*phrase}) for phrase in phrases)
        expected_full += (
            [(record_id, 0, skill_id, "name", min(starts), len(starts))]
            if starts
            else []
        )
        expected_partial += (
            [(record_id, 0, skill_id, score, bool(starts))] if score >= 0.6 else []
        )

    skill_lookups = prepare_lookups(
        spark,
        [
            (skill_id, "name", None, [*map(" ".join, phrases)])
            for skill_id, phrases in surface_forms.items()
        ],
    )
    records_df = records(spark, *map(" ".join, texts))
    assert collect_tuples(
        skills.find_full_matches(records_df, skill_lookups)
    ) == sorted(expected_full)
    assert collect_tuples(
        skills.find_partial_matches(records_df, skill_lookups)
    ) == sorted(expected_partial)
