from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laborlake.llm import divergence, queries
from tests.llm import brute_force
from tests.llm.support import (
    evaluate_sql_definition,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

TEXTS_SCHEMA = "lang string, source string, text string"
EDGE_CASE_ROWS = [
    *[
        (None, None, None),
        ("", "", "Ab aB-ab ÉTÉ été"),
        (None, "x", "ab été"),
        (None, "x", "ab été"),
    ],
    *[("mute", "a", "123 ..."), ("mute", "b", ""), ("mute", "c", "once")],
    *[("alone", "a", "word")] * 3,
    *(
        ("tied", source, "same \U0001f680 Ａ words")
        for source in ("\U0001f680", "Ａ", "z")
    ),
    ("tied", "other", "same words same words"),
    ("tied", "silent", None),
]


@pytest.mark.parametrize(("block_terms", "band_sources"), [(4096, 128), (16, 2)])
def test_matches_brute_force_across_block_and_band_sizes(
    spark, block_terms, band_sources
):
    rows = [
        (f"l{seed % 2}", f"s{seed % 7 if seed % 3 else 0}", generate_text(seed, seed))
        for seed in range(90)
    ] + EDGE_CASE_ROWS
    profiles = divergence.term_profiles(
        with_conflicting_columns(make_df(spark, TEXTS_SCHEMA, rows).repartition(3)),
        3,
        block_terms,
    )
    expected_pairs, expected_terms = brute_force.divergences(rows, 3)
    assert (
        collect_tuples(divergence.pair_divergences(profiles, band_sources))
        == expected_pairs
    )
    assert collect_tuples(divergence.distinctive_terms(profiles)) == expected_terms


@pytest.mark.usefixtures("either_join_strategy")
def test_source_divergence_matches_sql_definition(spark, folder):
    assert_same_rows(
        queries.source_divergence(spark, folder),
        evaluate_sql_definition(folder, "source_divergence"),
    )


def test_term_reordering_groups_equal_counts_into_few_runs(spark):
    terms = sorted(set(generate_text(1, 3000).split()))
    rows = [("en", f"s{i}", " ".join(terms[i::4])) for i in range(4)]
    encoded_df = divergence.run_length_encode_profiles(
        divergence.term_profiles(make_df(spark, TEXTS_SCHEMA, rows), min_documents=1)
    )
    assert [
        (len(ends), ends[-1])
        for _, ends in collect_tuples(encoded_df, "source", "ends")
    ] == [(run_count, len(terms)) for run_count in (2, 3, 3, 2)]


def test_very_long_text_is_not_truncated(spark):
    rows = [("en", "long", "ab cd " * 1_600_000 + "last"), ("en", "short", "last ab")]
    profiles = divergence.term_profiles(
        make_df(spark, TEXTS_SCHEMA, rows).coalesce(1), min_documents=2
    )
    assert (
        collect_tuples(divergence.pair_divergences(profiles))
        == brute_force.divergences(rows, 2)[0]
    )


def test_relative_frequencies_are_exact_for_trillions_of_terms(spark):
    profiles = divergence.term_profiles(
        make_df(spark, TEXTS_SCHEMA, [("en", "a", "x"), ("en", "b", "y")]),
        min_documents=1,
    )
    count = 30_000_000_000_001
    usage = F.transform("usage", lambda entry: entry.withField("count", F.lit(count)))
    scaled_profiles = divergence.TermProfiles(
        profiles.terms.withColumn("usage", usage),
        profiles.groups.withColumn("mass", F.lit(count + 4)),
    )
    p = 1 + 10**9 * (count + 2) // (count + 4)
    assert (
        collect_tuples(divergence.pair_divergences(scaled_profiles), "value")
        == [(2 * ((p - 1) ** 2 // (p + 1)),)] * 2
    )
