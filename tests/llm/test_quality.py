from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from laborlake.llm import quality, queries
from tests.llm import brute_force
from tests.llm.support import make_corpus_df, generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    read_landed_rows,
    collect_tuples,
)


def expected_row(doc_id: int | None, text: str | None) -> dict:
    stats = brute_force.text_statistics(text)
    return {
        "doc_id": doc_id,
        **stats,
        "base_failed": stats["n_words"] < 50
        or 2 * stats["n_repeat_words"] > stats["n_words"],
    }


def test_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(5)
    numbers = [str(number) for number in range(50)]
    texts = [
        "".join(rng.choices("aaab🚀#|   \n\n\r\x0b\xa0", k=rng.randrange(250)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        generate_text(1, 150_000),
        "a " * 150_000,
    ]
    texts += [
        " ".join(words)
        for words in (numbers, numbers[1:], numbers + ["x"] * 50, numbers + ["x"] * 51)
    ]
    extra_rows = [(None, "no id", None), (0, texts[0], None)]
    zero_ratios_df = make_df(spark, "bucket long, log_ratio double", [(0, 0.0)])
    scored_df = quality.evaluate_quality(
        with_conflicting_columns(make_corpus_df(spark, texts, extra_rows)),
        zero_ratios_df,
    )
    expected = [expected_row(*row[:2]) for row in (*enumerate(texts), *extra_rows)]
    assert_same_rows(
        scored_df,
        [row | {"kept": not row["base_failed"], "score": 0.0} for row in expected],
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    documents_df = make_corpus_df(spark, ["a b", "a c", "a c"])
    ratios_df = quality.fit_log_ratios(
        documents_df, documents_df.where("doc_id = 0"), buckets=1000, prior=0.001
    )

    def log_ratio(trusted_count: int, corpus_count: int) -> float:
        # Smoothing over 1,000 buckets adds a total pseudocount of one to the four trusted n-grams.
        return math.log(
            (0.8 * trusted_count / 4 + 0.2 / 1000)
            / (0.8 * corpus_count / 12 + 0.2 / 1000)
        )

    scored_df = quality.evaluate_quality(
        documents_df, ratios_df, quality.QualityRules(min_words=1, min_score=0)
    )
    assert collect_tuples(scored_df, "doc_id", "score", "kept")[:2] == [
        (0, pytest.approx((log_ratio(1, 3) + 3 * log_ratio(1, 1)) / 4, abs=1e-4), True),
        (
            1,
            pytest.approx((log_ratio(1, 3) + 3 * log_ratio(0, 2)) / 4, abs=1e-4),
            False,
        ),
    ]


def test_scores_match_python_reference_that_counts_duplicate_rows(spark):
    texts = [
        *(generate_text(seed, 20 * seed) for seed in range(12)),
        None,
        generate_text(3, 60),
    ]
    vocabulary_df = make_df(
        spark,
        "word string",
        {(word,) for text in texts for word in brute_force.split_words(text)},
    )
    word_hashes = dict(
        collect_tuples(vocabulary_df.selectExpr("word", "hash(word) AS hash"))
    )

    def hash_ngrams(text: str | None) -> list[int]:
        unigram_hashes = [word_hashes[word] for word in brute_force.split_words(text)]
        bigram_hashes = [
            first * 402_653_189 + second >> 8
            for first, second in zip(unigram_hashes, [*unigram_hashes[1:], 0])
        ]
        return [value % 512 for value in unigram_hashes + bigram_hashes]

    corpus_counts, trusted_counts = (
        Counter(bucket for text in subset for bucket in hash_ngrams(text))
        for subset in (texts, texts[:3])
    )

    def compute_score(text: str | None) -> float:
        ratios = [
            (trusted_counts[bucket] + 2)
            / (
                corpus_counts[bucket] * trusted_counts.total() / corpus_counts.total()
                + 2
            )
            for bucket in hash_ngrams(text)
        ]
        return sum(round(math.log(ratio), 4) for ratio in ratios) / max(len(ratios), 1)

    documents_df = make_corpus_df(spark, texts[:-1], [(3, texts[3], "web")])
    scored_df = quality.evaluate_quality(
        documents_df,
        quality.fit_log_ratios(documents_df, documents_df.where("doc_id < 3"), 512, 2),
    )
    assert dict(collect_tuples(scored_df, "doc_id", "score")) == pytest.approx(
        dict(enumerate(map(compute_score, texts[:-1])))
    )


def test_log_ratios_are_zero_without_trusted_documents(spark):
    documents_df = make_corpus_df(spark, [generate_text(1, 60), None])
    ratios_df = quality.fit_log_ratios(documents_df, documents_df.limit(0), buckets=64)
    assert collect_tuples(ratios_df) == [(bucket, 0) for bucket in range(64)]


def test_reloaded_ratios_give_same_results_regardless_of_row_order(spark, tmp_path):
    documents_df = make_corpus_df(spark, [generate_text(seed, 60) for seed in range(6)])
    ratios_df = quality.fit_log_ratios(
        documents_df, documents_df.where("doc_id < 2"), buckets=256, prior=0.1
    )
    ratios_df.repartition(3).write.parquet(str(tmp_path / "ratios"))
    reloaded_df = spark.read.parquet(str(tmp_path / "ratios"))
    assert collect_tuples(
        quality.evaluate_quality(documents_df, reloaded_df)
    ) == collect_tuples(quality.evaluate_quality(documents_df, ratios_df))


def test_quality_verdicts_agree_with_held_out_labels(spark, folder):
    rows = collect_dicts(queries.quality_verdicts(spark, folder))
    expected = [
        expected_row(row["doc_id"], row["text"])
        for row in read_landed_rows(folder, "documents")
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_landed_rows(folder, "labels")
    }
    held_out = [
        row
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and not row["base_failed"]
    ]
    false_positive_rate, recall = (
        np.mean([row["kept"] for row in held_out if labels.get(row["doc_id"]) == label])
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.1 and recall >= 0.95
