"""Stop-word-based language detection for job descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.tokens import tokens
from laborlake.operators.joins import look_up_words

ENGLISH = "en"


def get_word_list(word_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the lowercased ``term`` and the ``category`` of each entry in the named list."""
    return word_lists.where(F.col("list_name") == list_name).select(
        F.lower("term").alias("term"), "category"
    )


def detect_languages(records: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Return the language with the most stop-word ``hits`` per record, breaking ties by ascending language code.

    The language is null for a description with no hits. ``record_id`` must be unique.
    """
    stop_words = get_word_list(word_lists, "stop").dropna().distinct()
    words = records.select(
        "record_id", F.explode_outer(tokens("job_description")).alias("term")
    )
    matches = look_up_words(words, stop_words, "term", "left")
    hits = matches.groupBy("record_id", "category").agg(
        F.count("category").alias("hits")
    )
    top_language = F.min(
        F.struct(-F.col("hits"), F.col("category").alias("lang"), "hits")
    )
    languages = (
        hits.groupBy("record_id")
        .agg(top_language.alias("winner"))
        .select("record_id", "winner.lang", "winner.hits")
    )
    return languages.withColumn("is_english", F.col("lang").eqNullSafe(ENGLISH))


def filter_english(records: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Return the records whose description is in English."""
    return records.join(
        detect_languages(records, word_lists).where("is_english"),
        "record_id",
        "left_semi",
    )
