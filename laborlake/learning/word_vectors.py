"""Word vectors trained on descriptions, to replace supplied ones and to suggest additional trigger words.

The vectors are the leading components of the positive pointwise mutual information (PPMI) matrix of
co-occurring words (Levy and Goldberg, 2014), found by subspace iteration (Halko, Martinsson and Tropp,
2011). The text is scanned once, to count co-occurrences. Unlike gradient descent, counting gives the same vectors
on any number of partitions, and all later steps work on tables bounded by the number of vocabulary word pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.tokens import sentences, tokens
from laborlake.operators.graph import symmetrize_edges
from laborlake.operators.joins import look_up
from laborlake.operators.sentences import (
    TRIGGER_SIMILARITY,
    TRIGGER_WORDS,
    VECTOR_SIZE,
    find_nearest_triggers,
)
from laborlake.sources.scratch import checkpoint_eagerly, written

# Components with less than this fraction of the largest variance are treated as numerical noise.
_NEGLIGIBLE_VARIANCE = 1e-12


def _count_cooccurrences(postings: DataFrame, window: int) -> DataFrame:
    """Count each ``neighbour`` within ``window`` words after a ``token``. A null neighbour counts the token itself."""
    descriptions = postings.select("job_description").distinct()
    sentence_rows = descriptions.select(
        F.explode(sentences("job_description")).alias("sentence")
    )
    tokenised = sentence_rows.select(tokens("sentence").alias("words"))
    exploded = tokenised.select(
        "words", F.posexplode_outer("words").alias("position", "token")
    )
    context = F.array_append(
        F.slice("words", F.col("position") + 2, window), F.lit(None).cast("string")
    )
    return (
        exploded.select("token", F.explode(context).alias("neighbour"))
        .groupBy("token", "neighbour")
        .count()
    )


def _build_association_matrix(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build the symmetric PPMI matrix, as rows of ``token``, ``neighbour`` and positive ``strength``."""
    in_vocab = counts.join(vocabulary, "token", "left_semi").join(
        vocabulary.toDF("neighbour"), "neighbour", "left_semi"
    )
    symmetric = symmetrize_edges(in_vocab, "token", "neighbour", "count").toDF(
        "token", "neighbour", "count"
    )
    pairs = checkpoint_eagerly(
        symmetric.groupBy("token", "neighbour").agg(
            F.sum("count").cast("double").alias("together")
        )
    )
    marginals = pairs.groupBy("token").agg(F.sum("together"))
    expected_count = (
        F.col("of_token")
        * F.col("of_neighbour")
        / pairs.agg(F.sum("together")).scalar()
    )
    return (
        pairs.join(marginals.toDF("token", "of_token"), "token")
        .join(marginals.toDF("neighbour", "of_neighbour"), "neighbour")
        .select(
            "token",
            "neighbour",
            F.log(F.col("together") / expected_count).alias("strength"),
        )
        .where(F.col("strength") > 0)
    )


def _weighted_sums(df: DataFrame, key: str) -> DataFrame:
    """Sum ``strength`` times ``vector`` for each key."""
    sums = ", ".join(f"sum(strength * vector[{axis}])" for axis in range(VECTOR_SIZE))
    return df.groupBy(key).agg(F.expr(f"array({sums})").alias("vector"))


def _multiply_by_associations(associations: DataFrame, vectors: DataFrame) -> DataFrame:
    """Sum the vectors of each word's neighbours, weighted by association strength."""
    weighted = look_up(associations, vectors.toDF("neighbour", "vector"), ["neighbour"])
    return written(_weighted_sums(weighted, "token"))


def _rescale_principal_components(vectors: DataFrame, power: float) -> DataFrame:
    """Project the vectors onto their principal components, scaling each by its variance raised to ``power``."""
    entries = vectors.select("*", F.posexplode("vector").alias("axis", "strength"))
    gram = np.zeros((VECTOR_SIZE, VECTOR_SIZE))
    for axis, products in _weighted_sums(entries, "axis").collect():
        gram[axis] = products
    variances, components = np.linalg.eigh(gram)
    is_signal = variances > variances.max() * _NEGLIGIBLE_VARIANCE
    # An eigenvector's sign is arbitrary. Fixing it makes the vectors deterministic.
    transform = components * np.copysign(
        np.where(is_signal, variances, 1) ** power * is_signal, components.sum(axis=0)
    )
    projection = vectors.sparkSession.createDataFrame(
        pa.table({"axis": range(VECTOR_SIZE), "vector": list(transform)})
    )
    return _weighted_sums(
        entries.drop("vector").join(F.broadcast(projection), "axis"), "token"
    )


def learn_word_vectors(
    postings: DataFrame,
    window: int = 2,
    min_occurrences: int = 5,
    num_iterations: int = 2,
) -> DataFrame:
    """Return a ``vector`` and ``occurrences`` count for each frequent ``token``, after deduplicating descriptions."""
    counts = written(_count_cooccurrences(postings, window))
    frequent = counts.where(
        F.col("neighbour").isNull() & (F.col("count") >= min_occurrences)
    )
    vocabulary = frequent.select("token", F.col("count").alias("occurrences"))
    associations = checkpoint_eagerly(
        _build_association_matrix(counts, vocabulary.select("token"))
    )

    axes = F.sequence(F.lit(1), F.lit(VECTOR_SIZE))
    initial_vectors = vocabulary.select(
        "token", F.transform(axes, lambda axis: F.hash("token", axis) / 2.0**31)
    )
    vectors = _multiply_by_associations(associations, initial_vectors)
    for _ in range(num_iterations):
        vectors = _multiply_by_associations(
            associations, _rescale_principal_components(vectors, -0.5)
        )
    # Weighting components by the square root of their singular value is known to work best for word similarity.
    rescaled = _rescale_principal_components(vectors, -0.25).withColumn(
        "vector", F.col("vector").cast("array<float>")
    )
    return written(rescaled.join(vocabulary, "token"))


def with_trigger_suggestions(word_vectors: DataFrame) -> DataFrame:
    """Add each word's nearest ``trigger_word``, their ``similarity``, and whether it is ``suggested`` as a new one."""
    is_new_trigger = (F.zeroifnull("similarity") >= TRIGGER_SIMILARITY) & ~F.col(
        "token"
    ).isin(*TRIGGER_WORDS)
    return word_vectors.join(
        find_nearest_triggers(word_vectors), "token", "left"
    ).withColumn("suggested", is_new_trigger)
