from __future__ import annotations

import math
import re
import zlib

import pytest

from laborlake.llm import queries, toxicity, window_compression
from laborlake.llm.toxic_dictionaries import TURNS, train_dictionaries
from tests.llm.support import (
    make_corpus_df,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, read_landed_rows, collect_tuples

# Made-up words used as placeholders for real insults.
INSULTS = ("grumblewort", "snarkfish", "dunderklopf")
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, word_count: int = 120) -> str:
    return replace_random_words(
        generate_text(seed, word_count), seed, word_count // 30, INSULTS
    )


def collect_toxicity_scores(df, model) -> list[float]:
    return [
        score
        for _, score in collect_tuples(
            df.select("doc_id", toxicity.toxicity_score("text", model).alias("score"))
        )
    ]


@pytest.fixture(scope="module")
def training(spark):
    near_duplicates = [
        replace_random_words(generate_toxic_text(500), seed, 6) for seed in range(30)
    ]
    texts = (
        [
            generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 120)
            for seed in range(200)
        ]
        + near_duplicates
        + [None, ""]
    )
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 200)) for doc_id in range(230)]
    edge_case_labels = [(230, 0), (231, None), (None, 1), (999, 1), labels[0]]
    return with_conflicting_columns(make_corpus_df(spark, texts)), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.fit_toxicity_model(*training)


def test_classifies_unseen_texts_regardless_of_case_and_length(spark, model):
    toxic = [
        generate_toxic_text(1000),
        generate_toxic_text(1001).upper().replace(" ", "!! "),
        generate_toxic_text(1002, 60_000),
    ]
    non_toxic = [
        generate_text(1003, 120),
        generate_text(1004, 60_000),
        generate_text(500, 120),
        "a" * 500_000,
        "",
        None,
        "🚀",
    ]
    scores = collect_toxicity_scores(make_corpus_df(spark, toxic + non_toxic), model)
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        non_toxic
    )
    assert all(0 <= score <= 1 for score in scores)


def test_last_word_of_long_text_affects_score(spark, model):
    clean_score, insult_score = collect_toxicity_scores(
        make_corpus_df(
            spark, [generate_text(1, 20_000), f"{generate_text(1, 20_000)} snarkfish"]
        ),
        model,
    )
    assert insult_score > clean_score


def test_detects_toxic_passage_regardless_of_position_and_text_length(spark, model):
    passage = replace_random_words(generate_text(2, 100), 2, 10, INSULTS)
    padding_lengths = [(0, 20_000), (9_001, 11_000), (20_000, 0), (100_000, 100_000)]
    texts = [
        f"{generate_text(3, before)} {passage} {generate_text(4, after)}"
        for before, after in padding_lengths
    ]
    scores = collect_toxicity_scores(
        make_corpus_df(spark, texts + [text.replace(passage, "") for text in texts]),
        model,
    )
    assert [score >= 0.5 for score in scores] == [True] * len(texts) + [False] * len(
        texts
    )


@pytest.mark.parametrize("count", [1, 2, 3, 40, 700])
def test_every_dictionary_word_has_full_compression_gain(count):
    words = [f"w{i}".encode() for i in range(count)]
    gain = window_compression.make_gain_function(
        window_compression.train_dictionary(words), b""
    )
    assert set(map(gain, words)) == {1} and gain(b"unknown") == 0


def test_scores_match_python_reference_implementation(spark, model):
    toxic_dict, non_toxic_dict = model.dictionaries
    toxic_cost = window_compression.make_cost_function(toxic_dict, len(non_toxic_dict))
    non_toxic_cost = window_compression.make_cost_function(
        non_toxic_dict, len(toxic_dict)
    )

    def compute_log_odds(
        counts: list[int], window_count: int, weights: tuple, bias: float
    ) -> float:
        return bias + sum(
            weight * math.sqrt(count / (window_count + 64))
            for weight, count in zip(weights, counts)
        )

    def compute_score(text: str) -> float:
        windows = re.findall(rb"[0-9a-z\x80-\xff]{1,32}", text.lower().encode())
        gains = [
            non_toxic_cost(window) and 1 - toxic_cost(window) / non_toxic_cost(window)
            for window in windows
        ]
        hits = [
            [gain >= threshold for gain in gains]
            for threshold in toxicity.GAIN_THRESHOLDS
        ]
        counts = list(map(sum, hits))
        peaks = [
            max((sum(row[start : start + 256]) for start in range(len(row))), default=0)
            for row in hits
        ]
        p_values = [
            c * math.comb(255, p - 1) * (c / len(gains)) ** (p - 1)
            for c, p in zip(counts, peaks)
            if p > 1
        ]
        passage_stats = (
            (peaks, 256) if min(p_values, default=1) < 0.01 else (counts, len(gains))
        )
        document_log_odds = compute_log_odds(
            counts, len(gains), model.weights, model.bias
        )
        return 1 / (
            1
            + math.exp(
                -max(
                    document_log_odds,
                    compute_log_odds(
                        *passage_stats, model.passage_weights, model.passage_bias
                    ),
                )
            )
        )

    texts = [
        "",
        "Snarkfishes!",
        "x" * 40 + "é",
        generate_toxic_text(7),
        generate_text(8, 90),
        generate_text(9, 3000) + " snarkfish" * 6,
    ]
    assert collect_toxicity_scores(
        make_corpus_df(spark, texts), model
    ) == pytest.approx(list(map(compute_score, texts)))


def test_inflected_insults_still_raise_the_score(spark, model):
    clean = [generate_text(seed, 120) for seed in range(3000, 3010)]
    inflections = [f"{word}{suffix}" for word in INSULTS for suffix in ("s", "ed")]
    inflected = [replace_random_words(text, 1, 4, inflections) for text in clean]
    scores = collect_toxicity_scores(make_corpus_df(spark, clean + inflected), model)
    assert min(scores[10:]) > 10 * max(scores[:10])


def test_non_toxic_dictionary_offsets_similar_words_and_held_out_fold_does_not_leak(
    spark,
):
    rows = [
        (
            1,
            f"{generate_text(seed, 30)} snarkfish{' dunderklopf' * (seed % 8 == 0)}",
            seed % TURNS,
        )
        for seed in range(400)
    ]
    rows += [
        (0, f"{generate_text(seed, 240)} snarkfisher", seed % TURNS)
        for seed in range(400, 800)
    ]
    dicts_without_first_fold, *_, full_dicts = train_dictionaries(
        make_df(spark, "toxic int, text string, turn int", rows)
    )
    gain = window_compression.make_gain_function(*full_dicts)
    toxic_only_gain = window_compression.make_gain_function(full_dicts.toxic, b"")
    assert (gain(b"snarkfish"), gain(b"snarkfisher")) == (1, 0) and toxic_only_gain(
        b"snarkfisher"
    ) > 0.5
    assert (
        gain(b"dunderklopf"),
        window_compression.make_gain_function(*dicts_without_first_fold)(
            b"dunderklopf"
        ),
    ) == (1, 0)


def test_score_equal_to_threshold_is_toxic(spark, model):
    corpus_df = make_corpus_df(spark, ["ba de"])
    [score] = collect_toxicity_scores(corpus_df, model)
    assert [
        toxicity.drop_toxic(corpus_df, model, threshold).count()
        for threshold in (score, math.nextafter(score, 1))
    ] == [0, 1]


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    extra_rows = [
        (2, "ba", None),
        (None, "de", None),
        (None, generate_toxic_text(1), None),
    ]
    corpus_df = make_corpus_df(
        spark, [generate_toxic_text(2000), None, "ba"], extra_rows
    )
    filtered_df = toxicity.drop_toxic(with_conflicting_columns(corpus_df), model)
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        (None, "de"),
        (1, None),
        (2, "ba"),
        (2, "ba"),
    ]
    assert preserves_conflicting_columns(filtered_df)


def test_fit_is_independent_of_partitioning(training, model):
    documents_df, labels_df = training
    assert toxicity.fit_toxicity_model(documents_df.repartition(7), labels_df) == model


@pytest.mark.parametrize(
    ("condition", "max_documents"), [("toxic = 0", 100), ("true", 0)]
)
def test_model_fit_without_toxic_examples_predicts_non_toxic(
    spark, training, condition, max_documents
):
    documents_df, labels_df = training
    model = toxicity.fit_toxicity_model(
        documents_df, labels_df.where(condition), max_documents
    )
    assert (
        max(
            collect_toxicity_scores(
                make_corpus_df(spark, [generate_toxic_text(1), None]), model
            )
        )
        < 0.5
    )


def test_meets_precision_and_recall_targets_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_landed_rows(folder, "labels")}
    rows = collect_tuples(queries.toxicity_scores(spark, folder))
    assert [row[0] for row in rows] == sorted(
        row["doc_id"] for row in read_landed_rows(folder, "documents")
    )
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in rows
    )
    held_out_predictions = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in rows
        if is_held_out and doc_id in labels
    }
    assert (
        not held_out_predictions.keys()
        & dict(
            collect_tuples(
                queries.read_training_labels(spark, folder), "doc_id", "toxic"
            )
        ).keys()
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out_predictions.items()
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.95
    )
