"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage processes
the full text, treats null text as an empty string, and returns no rows for empty input.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm import (
    mixing,
    near_duplicates,
    packing,
    queries,
    repeats,
    tokenization,
    toxicity,
)
from laborlake.sources.scratch import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags.

    Duplicate rows and rows with a null id are also classified. Nothing is dropped if there are no toxic labels.
    """
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(docs, queries.read_training_labels(spark, sf_dir)),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    All blank texts form one cluster. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence, and recompute ``n_chars`` if present.

    Rows are deduplicated by id. Documents that end up empty and rows with a null id are dropped.
    """
    deduplicated = repeats.remove_repeats(docs)
    return (
        deduplicated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Copies keep their id.

    Null is a separate source. Rows with no words or a null id are dropped; rows with the same id count once.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into one row per training sequence.

    Duplicates and rows with a null id are included. Empty text yields one end token; long text is split into chunks.
    """
    sequence_length = queries.SEQUENCE_TOKENS
    chunks = tokenization.tokenize_documents(
        docs, queries.default_tokenizer(), queries.END_OF_DOCUMENT, sequence_length
    )
    return packing.pack_sequences(chunks, sequence_length)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from ``documents`` in ``sf_dir``, materializing each stage to the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, functools.partial(stage, spark, docs, sf_dir))
    return docs
