from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborlake.llm import periodic_runs, suffix_classes
from laborlake.llm.periodic_runs import RunRule
from laborlake.llm.queries import digests
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples
from tests.test_plans import explain_plan, find_plan_nodes

PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=3),
    lambda inner: st.builds(
        lambda parts, n: sum(parts, []) * n,
        st.lists(inner, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=6,
)


def detect_runs(
    sequence: list[int], min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    runs = suffix_classes.find_runs(np.array([*sequence, -1]), min_length, min_repeats)
    return [(start, length, period) for start, period, length in runs]


def expected_digests(doc_id: int | None, text: str | None) -> tuple:
    runs = brute_force.find_periodic_runs(brute_force.split_words(text))
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=[None] * 3
    )
    contents = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        brute_force.words_outside_runs(text)
    )
    hashes = (hashlib.sha256(content.encode()).hexdigest() for content in contents)
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        1000 * length // period if runs else None,
        *hashes,
    )


@given(st.lists(PERIODIC_SEQUENCES, max_size=4), st.integers(1, 9), st.integers(2, 5))
@settings(max_examples=400, database=None, deadline=None)
def test_finds_nested_and_overlapping_runs_exactly_once(
    segments, min_length, min_repeats
):
    sequence = sum(segments, [])[:600]
    assert detect_runs(
        sequence, min_length, min_repeats
    ) == brute_force.find_periodic_runs(sequence, min_length, min_repeats)


def test_fibonacci_word_runs_match_brute_force_with_multi_block_position_sets(
    monkeypatch,
):
    monkeypatch.setattr(suffix_classes, "_BLOCK", 2)
    previous_word, word = [0], [0, 1]
    while len(word) < 1500:
        previous_word, word = word, word + previous_word
    assert (
        detect_runs(word, 2, 2) == brute_force.find_periodic_runs(word, 2, 2)
        and len(detect_runs(word, 2, 2)) > 1000
    )


def test_digests_match_brute_force_on_edge_cases(spark):
    texts = [
        *(
            None,
            "",
            " \t\n",
            "a a a a a",
            "a a\ta\na\x0ba\x0ca\r",
            "a A a A a A a",
            "x\xa0x " * 6,
        ),
        "b " * 6 + "c " + "d " * 6,
        "a a a a a a b " * 4 + "a",
        "p q " * 4 + "r q " * 4,
        *(
            f"{generate_text(seed, 40)} {(generate_text(-seed, seed) + ' ') * (seed % 7)}{generate_text(seed, 9)}"
            for seed in range(1, 30)
        ),
    ]
    extra_rows = [(4, texts[4], "web"), (None, "é " * 7, None)]
    expected = [
        expected_digests(doc_id, text)
        for doc_id, text, *_ in [*enumerate(texts), *extra_rows]
    ]
    assert sorted(
        map(
            repr,
            collect_tuples(
                digests.compute_run_digests(make_corpus_df(spark, texts, extra_rows))
            ),
        )
    ) == sorted(map(repr, expected))


def test_runs_do_not_cross_document_boundaries(spark):
    marked_df = periodic_runs.mark_runs(
        make_corpus_df(spark, ["a a a a"] * 50).coalesce(1)
    )
    assert collect_tuples(marked_df, "runs", "collapsed") == [([], "a a a a")] * 50


def test_collapse_runs_preserves_other_bytes_and_columns(spark):
    texts = [
        None,
        " one\n\ntwo ",
        "\tBuy: now! now! now! now! now! now!\n\nBye.\n",
        "go on go on go on",
    ]
    documents_df = with_conflicting_columns(make_corpus_df(spark, texts)).withColumns(
        {"runs": F.lit(1), "found": F.lit(2)}
    )
    collapsed_df = periodic_runs.collapse_runs(documents_df)
    assert collapsed_df.dtypes == documents_df.dtypes and preserves_conflicting_columns(
        collapsed_df
    )
    assert collect_tuples(collapsed_df, "doc_id", "text") == list(
        enumerate([*texts[:2], "\tBuy: now!\n\nBye.\n", texts[3]])
    )
    assert (3, "go on") in collect_tuples(
        periodic_runs.collapse_runs(documents_df, RunRule(min_repeats=3)),
        "doc_id",
        "text",
    )
    assert periodic_runs.mark_runs(documents_df).columns == [
        *documents_df.columns,
        "collapsed",
    ]


def test_very_long_texts_are_not_truncated(spark):
    long_run = "a " * 150_000
    texts = [
        f"{long_run}b {long_run}",
        " ".join(map(str, range(200_000))) + " x y" * 4,
        " " * 1_000_000 + "z " * 6,
    ]
    marked_rows = collect_dicts(
        periodic_runs.mark_runs(make_corpus_df(spark, texts)).orderBy("doc_id")
    )
    assert [[tuple(run.values()) for run in row["runs"]] for row in marked_rows] == [
        [(0, 150_000, 1), (150_001, 150_000, 1)],
        [(200_000, 8, 2)],
        [(0, 6, 1)],
    ]
    assert marked_rows[0]["collapsed"] == "a b a "


def test_plan_evaluates_udf_once_without_shuffle(spark):
    digests_df = digests.compute_run_digests(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    ).where("n_runs > 0")
    assert len(find_plan_nodes(digests_df, "ArrowEvalPython")) == 1 and not re.search(
        "Exchange", explain_plan(digests_df)
    )
    assert digests_df.count() == 0


def test_run_rule_rejects_fewer_than_two_repeats():
    with pytest.raises(ValueError, match="two repeats"):
        RunRule(min_repeats=1)
