"""Train toxic and ordinary (non-toxic) Zstandard dictionaries on windows of labelled text.

Nearly every window in a toxic document is harmless, so dictionaries trained directly on the two classes differ
mostly by noise. Training therefore has two stages. First, each class is split into folds of roughly equal size,
and each fold's text is used as a dictionary. A toxic window has a *gain* if the other toxic folds together encode
it in significantly fewer bits than the ordinary folds do. Second, the toxic dictionary is trained on the windows
with a gain, and the ordinary dictionary on hard negatives: ordinary windows that those would also compress.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.llm.window_compression import (
    make_cost_function,
    framed,
    make_gain_function,
    train_dictionary,
    split_windows,
)
from laborlake.sources.scratch import written

# Number of folds for the minority class, and number of cross-validation splits (the ``turn`` column).
_FOLDS, TURNS = 32, 8
# Minimums for a window to have a gain: folds containing it, bits saved per occurrence, and total bits saved.
_MIN_FOLDS, _MIN_BITS, _MIN_TOTAL_BITS = 3, 3, 15


class Dictionaries(NamedTuple):
    """One Zstandard dictionary per class."""

    toxic: bytes = b""
    ordinary: bytes = b""


def _distinct_windows(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(set(split_windows(text.as_py()))) for text in texts],
        pa.list_(pa.binary()),
    )


def _compute_likelihoods(folds_df: DataFrame, candidates: list[bytes]) -> np.ndarray:
    """Sum the probabilities implied by code lengths over folds, indexed by class, split and candidate."""
    broadcast_candidates = folds_df.sparkSession.sparkContext.broadcast(candidates)

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            total = np.zeros(len(broadcast_candidates.value))
            for _, fold_rows in groupby(partition_rows, itemgetter(1)):
                cost_fn = make_cost_function(
                    b"".join(framed(window) for *_, window in fold_rows)
                )
                total += 256.0 ** -np.fromiter(
                    map(cost_fn, broadcast_candidates.value), float
                )
            yield pa.record_batch({"part": [partition_id], "total": [total]})

    keyed_df = folds_df.select(
        (F.col("toxic") * TURNS + F.col("turn")).alias("part"), "fold", "window"
    )
    sorted_df = keyed_df.repartitionById(2 * TURNS, "part").sortWithinPartitions(
        *keyed_df.columns
    )
    likelihoods = np.zeros((2 * TURNS, len(candidates)))
    for partition_id, total in sorted_df.mapInArrow(
        score_candidates, "part long, total array<double>"
    ).collect():
        likelihoods[partition_id] = total
    return likelihoods.reshape(2, TURNS, len(candidates))


def _has_gain(likelihoods: np.ndarray, fold_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates with a gain, given summed likelihoods and fold counts per class."""
    (ordinary_likelihood, toxic_likelihood), (ordinary_folds, toxic_folds) = (
        likelihoods,
        fold_counts,
    )
    # Windows are deduplicated per fold, so the logarithms recover the occurrence rate. A window's own fold is excluded.
    toxic_rate = -np.log1p(-np.maximum(toxic_likelihood - 1, 1e-9) / toxic_folds)
    ordinary_rate = -np.log1p(-(ordinary_likelihood + 0.5) / (ordinary_folds + 1))
    bits_saved = np.log2(toxic_rate / ordinary_rate)
    return (bits_saved >= _MIN_BITS) & (
        bits_saved * toxic_likelihood >= _MIN_TOTAL_BITS
    )


def _lookalikes(
    folds_df: DataFrame, toxic_windows: set[bytes]
) -> list[tuple[bytes, list[int]]]:
    """Return the ordinary windows that ``toxic_windows`` would help compress, each with the splits it occurs in."""
    toxic_dictionary = b"".join(map(framed, sorted(toxic_windows)))

    def is_compressible(windows: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                map(make_gain_function(toxic_dictionary, b""), windows.to_pylist()),
                float,
            )
            > 0
        )

    ordinary_df = (
        folds_df.where("toxic = 0").groupBy("window").agg(F.collect_set("turn"))
    )
    return sorted(
        ordinary_df.where(
            F.arrow_udf(is_compressible, "boolean").asNondeterministic()("window")
        ).collect()
    )


def train_dictionaries(sample_df: DataFrame) -> list[Dictionaries]:
    """Train one dictionary pair per held-out split, followed by one pair on all splits.

    ``sample_df`` is a bounded sample with ``text``, ``toxic`` and ``turn`` columns. Texts stay on the executors;
    only recurring toxic windows and their hard negatives are collected to the driver.
    If either class has no words, all dictionaries are empty.
    """
    windows_col = F.arrow_udf(_distinct_windows, "array<binary>")("text")
    windows_df = written(
        sample_df.select(
            "toxic",
            "turn",
            F.xxhash64("turn", "text").alias("draw"),
            windows_col.alias("windows"),
        )
    )
    window_counts = dict(
        windows_df.groupBy("toxic").agg(F.sum(F.size("windows"))).collect()
    )
    if not (window_counts.get(0) and window_counts.get(1)):
        return [Dictionaries()] * (TURNS + 1)

    folds_per_split = [
        round(_FOLDS / TURNS * window_counts[label] / min(window_counts.values()))
        for label in (0, 1)
    ]
    fold_col = F.pmod("draw", F.lit(folds_per_split)[F.col("toxic")]).alias("fold")
    folds_df = written(
        windows_df.select(
            "toxic", "turn", fold_col, F.explode("windows").alias("window")
        ).distinct()
    )
    recurring_df = (
        folds_df.where("toxic = 1")
        .groupBy("window")
        .count()
        .where(F.col("count") >= _MIN_FOLDS)
    )
    candidates = sorted(bytes(window) for window, _ in recurring_df.collect())
    likelihoods = _compute_likelihoods(folds_df, candidates)

    train_splits = [
        sorted({*range(TURNS)} - {held_out}) for held_out in range(TURNS + 1)
    ]
    gain_masks = (
        _has_gain(
            likelihoods[:, splits].sum(axis=1), np.array(folds_per_split) * len(splits)
        )
        for splits in train_splits
    )
    selected_windows = [
        {candidates[index] for index in np.flatnonzero(mask)} for mask in gain_masks
    ]
    hard_negatives = [
        (bytes(window), {*seen_in})
        for window, seen_in in _lookalikes(folds_df, set().union(*selected_windows))
    ]

    def train_pair(splits: list[int], toxic_windows: set[bytes]) -> Dictionaries:
        ordinary_windows = [
            window
            for window, seen_in in hard_negatives
            if window not in toxic_windows and not seen_in.isdisjoint(splits)
        ]
        return Dictionaries(
            train_dictionary(sorted(toxic_windows)), train_dictionary(ordinary_windows)
        )

    return list(map(train_pair, train_splits, selected_windows))
