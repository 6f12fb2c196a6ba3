"""Toxicity scoring based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary text. Every window of a document
is compressed with both, and its gain is the fraction of the ordinary compressed length that the toxic dictionary
saves. A window similar to a toxic one, such as its plural, gets a partial gain. The fractions of windows that
reach each gain threshold are calibrated into a probability on held-out documents. Both the full text and its
most toxic passage are scored, and the higher score is used so that clean text does not dilute a highly toxic
passage.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left
from collections.abc import Sequence
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm.corpus import sample_labelled_documents, null_to_empty, words
from laborlake.llm.toxic_dictionaries import TURNS, Dictionaries, train_dictionaries
from laborlake.llm.window_compression import (
    make_gain_function,
    normalize_bytes,
    split_windows,
)
from laborlake.operators.ranking import first_per_key
from laborlake.session import changed_settings
from laborlake.sources.scratch import scratch_scope, written

PASSAGE_WINDOWS = 256
GAIN_THRESHOLDS = (0.4, 0.7, 1.0)
# Pseudocount of zero-gain windows, so that a single chance match does not flag a short text.
SMOOTHING_WINDOWS = 64
# Number of MinHashes over word trigrams. Training documents that match on any of them are near-duplicates.
_FAMILY_HASHES = 3
# L2 penalties on the weights and on their differences, which would be noisy because partial gains are rare.
_RIDGE, _EVENNESS = 1e-3, 0.05
# A passage is significant if an equally dense one would occur by chance in less than this fraction of texts.
_SIGNIFICANCE_LEVEL = 0.01
# Keep Arrow batches small: splitting texts into windows multiplies their memory use in the Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


class ToxicityModel(NamedTuple):
    """The dictionary pair, one weight per entry in ``GAIN_THRESHOLDS``, and the bias (log-odds at zero gain).

    The most toxic passage has its own weights and bias. If fitted jointly with the full-text weights on examples
    that are toxic throughout, they would be too small to flag a text on their own.
    """

    dictionaries: Dictionaries
    weights: tuple[float, ...]
    bias: float
    passage_weights: tuple[float, ...]
    passage_bias: float


def _max_passage_count(positions: Sequence[int]) -> int:
    """Return the maximum number of ``positions`` (sorted ascending) within any span of ``PASSAGE_WINDOWS``."""
    return max(
        (
            bisect_left(positions, start + PASSAGE_WINDOWS) - i
            for i, start in enumerate(positions)
        ),
        default=0,
    )


def _is_significant_peak(peak: int, num_hits: int, num_windows: int) -> bool:
    """Check whether ``peak`` hits in one passage are unlikely given ``num_hits`` randomly distributed hits."""
    return (
        peak > 1
        and num_hits
        * math.comb(PASSAGE_WINDOWS - 1, peak - 1)
        * (num_hits / num_windows) ** (peak - 1)
        < _SIGNIFICANCE_LEVEL
    )


def _compute_profiles(gains: np.ndarray) -> list[list[float]]:
    """Compute gain profiles: the square root of the fraction of windows that reach each threshold.

    The square root stabilizes the variance. The first profile covers the full text, and the second is the maximum
    over all passages. Any sufficiently long text has clusters of chance matches, so the second profile falls back
    to the first unless a passage is statistically significant.
    """
    hits_per_threshold = [
        np.flatnonzero(gains >= threshold).tolist() for threshold in GAIN_THRESHOLDS
    ]
    peaks = [_max_passage_count(hits) for hits in hits_per_threshold]
    text_profile = [
        (len(hits) / (len(gains) + SMOOTHING_WINDOWS)) ** 0.5
        for hits in hits_per_threshold
    ]
    if not any(
        _is_significant_peak(peak, len(hits), len(gains))
        for peak, hits in zip(peaks, hits_per_threshold)
    ):
        return [text_profile, text_profile]
    return [
        text_profile,
        [(peak / (PASSAGE_WINDOWS + SMOOTHING_WINDOWS)) ** 0.5 for peak in peaks],
    ]


def _gain_profiles(
    text: Column, dictionary_pairs: Sequence[Dictionaries], pair_index: Column
) -> Column:
    """Apply :func:`_compute_profiles` to each text's gains under the dictionary pair at ``pair_index``."""

    def compress_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache only one pair: its compressors take tens of megabytes, and a task rarely needs a second pair.
        get_gain_fn = functools.lru_cache(maxsize=1)(
            lambda index: make_gain_function(*dictionary_pairs[index])
        )

        def compute_row_profiles(
            content: pa.Scalar, index: pa.Scalar
        ) -> list[list[float]]:
            return _compute_profiles(
                np.fromiter(
                    map(get_gain_fn(index.as_py()), split_windows(content.as_py())),
                    float,
                )
            )

        for batch in batches:
            yield pa.array(
                map(compute_row_profiles, *batch.flatten()),
                pa.list_(pa.list_(pa.float64())),
            )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    compress_udf = F.arrow_udf(
        compress_windows, "array<array<double>>"
    ).asNondeterministic()
    return compress_udf(F.struct(text.alias("text"), pair_index.alias("pair_no")))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pa.array([normalize_bytes(text.as_py()) for text in texts], pa.string())


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled documents and remove most near-duplicates.

    Returns ``toxic``, ``text`` and ``turn``, a cross-validation split assigned by hash.
    """
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    normalized_text = F.arrow_udf(_normalize_texts, "string")(null_to_empty("text"))
    sample_df = sample_labelled_documents(
        documents, doc_labels_df, max_documents
    ).withColumn("text", normalized_text)

    def hash_trigram(word: Column, position: Column) -> Column:
        return F.xxhash64(
            word, F.get("words", position + 1), F.get("words", position + 2)
        )

    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform(
                "triples", lambda trigram_hash: F.xxhash64(trigram_hash, F.lit(seed))
            )
        )

    # Deduplicate, or every word of a frequently duplicated toxic document would look typical of the class.
    min_hash_cols = {f"family{seed}": min_hash(seed) for seed in range(_FAMILY_HASHES)}
    trigrams_df = sample_df.withColumn("words", words("text")).withColumn(
        "triples", F.transform("words", hash_trigram)
    )
    deduped_df = trigrams_df.withColumns(min_hash_cols).drop("words", "triples")
    for col_name in min_hash_cols:
        deduped_df = first_per_key(deduped_df, ["toxic", col_name], ["doc_id", "text"])
    split_id = F.pmod(F.xxhash64("doc_id"), F.lit(TURNS)).cast("int")
    return written(
        deduped_df.select("toxic", "text", split_id.alias("turn")).repartitionById(
            TURNS, "turn"
        )
    )


def _fit_logistic_regression(
    examples: Sequence[tuple[list[float], int]],
) -> list[float]:
    """Fit logistic regression weights and bias with Newton's method, adding one all-zero negative example."""
    examples = sorted([*examples, ([0.0] * len(GAIN_THRESHOLDS), 0)])
    features = np.array([[*profile, 1.0] for profile, _ in examples])
    labels = np.array([label for _, label in examples])
    diff_matrix = np.diff(np.eye(features.shape[1])[:-1], axis=0)
    penalty = (
        _RIDGE * np.eye(features.shape[1]) + _EVENNESS * diff_matrix.T @ diff_matrix
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum()
            + candidate @ penalty @ candidate / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-9:
            return weights.tolist()
        weights = next_weights


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents with a ``toxic`` label of 0 or 1. Exclude evaluation data from ``labels``.

    At most ``max_documents`` are sampled by id hash, and all of their windows are used. Texts are not collected
    to the driver. Duplicate rows and texts are deduplicated, null texts are treated as empty, and null labels are
    ignored. Conflicting labels resolve to toxic. If either class has no examples, every window has zero gain.
    """
    with scratch_scope(documents.sparkSession), changed_settings(
        documents.sparkSession, _SMALL_BATCH_CONF
    ):
        sample_df = _sample_training_data(documents, labels, max_documents)
        *cv_dictionaries, dictionaries = train_dictionaries(sample_df)
        examples = sample_df.select(
            _gain_profiles(F.col("text"), cv_dictionaries, F.col("turn")), "toxic"
        ).collect()
    *weights, bias = _fit_logistic_regression(
        [(text_profile, label) for (text_profile, _), label in examples]
    )
    *passage_weights, passage_bias = _fit_logistic_regression(
        [(passage_profile, label) for (_, passage_profile), label in examples]
    )
    return ToxicityModel(
        dictionaries, tuple(weights), bias, tuple(passage_weights), passage_bias
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, either overall or in a single passage.

    Long texts are not truncated. Null and empty texts get the zero-gain score, and scoring is deterministic.
    """

    def log_odds(profile: Column, weights: Column) -> Column:
        terms = F.zip_with(
            F.array_append(profile, 1.0),
            weights,
            lambda feature, weight: feature * weight,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    profiles = _gain_profiles(null_to_empty(text), [model.dictionaries], F.lit(0))
    coefficients = F.lit(
        [[*model.weights, model.bias], [*model.passage_weights, model.passage_bias]]
    )
    return 1 / (1 + F.exp(-F.array_max(F.zip_with(profiles, coefficients, log_odds))))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows with a toxicity score at or above ``threshold``, preserving all columns.

    Duplicate rows and null ids are scored normally, and empty input returns no rows.
    """
    return documents.where(toxicity_score("text", model) < threshold)
