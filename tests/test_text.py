"""Test text cleaning, tokenization, language detection and search. All mojibake samples here are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from laborlake import schemas
from laborlake.functions import markup, text, tokens
from laborlake.operators.language import detect_languages
from laborlake.operators.search import search_postings
from laborlake.queries import text as queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_distinct_rows,
    evaluate_expression,
    make_df,
    collect_tuples,
)


def assert_maps(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_clean_text(spark):
    cases = {
        "  Itâ€™s\ta  cafÃ© ": "It's a café",
        "â€¢ SQL": '"¢ SQL',
        "ﬁ Ａ…": "fi A...",
        "a\n \n\nb \n c": "a\n\nb \n c",
        "\x1c\xa0it’s\x85": "it’s",
        "voilÃ  tout": "voilà tout",
        " \t": "",
        "": "",
        None: None,
    }
    assert_maps(spark, text.clean_text, cases)


def test_longest_first_repairs_mojibake_shadowed_by_shorter_patterns(spark):
    cases = {
        "â€¢ a â€“ bâ€¦": "• a – b…",
        "aâ€‹bâ€Šc": "ab c",
        "â€œxâ€": '"x"',
        None: None,
    }
    assert_maps(
        spark, lambda value: text.repair_mojibake(value, longest_first=True), cases
    )


def test_clean_description(spark):
    cases = {
        "<p>R&amp;D</p><li>SQL</li>": "R&D\nSQL",
        "&lt;b&gt;bold&lt;/b&gt;": "<b>bold</b>",
        "1 < 2 and cafÃ©": "1 < 2 and cafÃ©",
        "a<!-- hidden -->b<script>x = '</p>'</script>": "a\nb",
        "pay <b 5000 and more": "pay <b 5000 and more",
        "&amp;&#" + "9" * 5000 + ";": "&\N{REPLACEMENT CHARACTER}",
        "<br>": "",
        None: "",
    }
    assert_maps(spark, markup.clean_description, cases)


def test_clean_text_matches_python_reference_on_random_input(spark):
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0aé",
        chr(0x2028),
        chr(0x3000),
        chr(0x301),
        *"â€ ™ œ ¢ Â Ã © ﬁ ¨ 🚀".split(),
    ]
    rng = random.Random(1)
    values = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    assert evaluate_expression(spark, text.clean_text, values) == [
        brute_force.clean_text(value) for value in values
    ]


def test_tokens(spark):
    cases = {
        "Node.js, C++/.NET e-shop.": ["node.js", "c++", "net", "e", "shop"],
        "a..b 3.5 C# مصر": ["a", "b", "3.5", "c#", "مصر"],
        "a." * 50_000 + "a": ["a." * 50_000 + "a"],
        "...": [],
    }
    assert_maps(spark, tokens.tokens, cases)


def test_sentences(spark):
    cases = {
        "One, e.g. two!\xa0Three?Four \n\n five.\r\nSix. ": [
            "One, e.g.",
            "two!",
            "Three?Four",
            "five.",
            "Six.",
        ],
        " \n ": [],
        "a." * 50_000: ["a." * 50_000],
        None: None,
    }
    assert_maps(
        spark, lambda value: F.transform(tokens.sentences(value), text.strip), cases
    )


def test_language_detection_breaks_ties_alphabetically_by_code(spark):
    stop_words = [
        ("The", "en"),
        ("the", "en"),
        ("in", "en"),
        ("in", "de"),
        ("le", "fr"),
        ("x", None),
    ]
    word_lists_df = make_df(
        spark,
        schemas.WORD_LISTS,
        [("stop", *word) for word in stop_words] + [("verb", "x", "base")],
    )
    records_df = make_df(
        spark,
        "record_id bigint, job_description string",
        enumerate(["THE the le", "in", "x", "", None]),
    )
    assert collect_tuples(detect_languages(records_df, word_lists_df)) == [
        (0, "en", 2, True),
        (1, "de", 1, False),
        (2, None, 0, False),
        (3, None, 0, False),
        (4, None, 0, False),
    ]


def test_search_matches_literal_terms_at_word_boundaries(spark):
    terms_df = make_df(
        spark,
        "term string",
        [(term,) for term in ("C++", "c", ".net", "data engineer", "++", r"a\E", "")],
    )
    rows = [
        (1, timestamp_at(20), "Cairo, EGYPT", "C++ / .NET", None),
        (1, timestamp_at(20), "Cairo, EGYPT", "C++ / .NET", None),
        (2, timestamp_at(19, 1), "Egypt", "Data", r"Engineer at asp.net, c++11 ++ a\e"),
        (3, timestamp_at(19), "Egypt", "c", "too early"),
        (4, timestamp_at(20), None, "c", "nowhere"),
        (5, timestamp_at(20), "Egypt", "data engineers", "éc"),
    ]
    schema = "record_id bigint, fetched_at timestamp_ntz, location string, job_title string, job_description string"
    matches_df = search_postings(
        make_df(spark, schema, rows).withColumn("job_link", F.lit("u")),
        terms_df,
        "egypt",
        timestamp_at(20),
    )
    assert collect_tuples(matches_df, "record_id", "term_count", "matched_terms") == [
        (1, 3, ".net, c, c++"),
        (2, 3, r"++, a\e, c"),
    ]


def test_queries_match_python_reference(spark, folder):
    records = read_distinct_rows(folder, "posting_records")

    def build_expected_repairs(description: str | None) -> dict:
        standard = description and brute_force.repair_mojibake(description)
        longest_first = description and brute_force.repair_mojibake(
            description, longest_first=True
        )
        return {
            "repaired": standard,
            "repaired_longest_first": longest_first,
            "changed": standard != description,
        }

    cleaned_columns = ("job_title", "company", "job_description")
    reference_by_query = {
        queries.repair_mojibake: lambda row: build_expected_repairs(
            row["job_description"]
        ),
        queries.clean_text: lambda row: {
            name: brute_force.clean_text(row[name]) for name in cleaned_columns
        },
        queries.clean_description: lambda row: {
            "job_description": brute_force.plain_description(row["job_description"])
        },
    }
    for query, reference_fn in reference_by_query.items():
        assert_same_rows(
            query(spark, folder),
            [{"record_id": row["record_id"]} | reference_fn(row) for row in records],
        )
