"""Search scraped postings by term, location and time range."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.postings import join_names
from laborlake.operators.joins import is_broadcastable, look_up_words

_WORD_CHARACTER = r"[\p{L}\p{N}]"


def _words(text: Column | str) -> Column:
    """Return the distinct alphanumeric tokens in ``text``, followed by an empty string."""
    return F.array_union(
        F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0), F.array(F.lit(""))
    )


def _timestamp_literal(timestamp: datetime.datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _with_candidate_terms(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each text to the ``term`` and ``pattern`` of every term whose first word it contains."""
    words = texts.withColumn(
        "word", F.explode(_words(F.concat_ws(" ", "title", "description")))
    )
    if is_broadcastable(patterns):
        return words.join(F.broadcast(patterns), "word")
    # Drop the text columns before the word join so each text is shuffled once rather than once per word.
    word_matches = look_up_words(words.select("record_id", "word"), patterns, "word")
    candidates = word_matches.groupBy("record_id").agg(
        F.collect_set(F.struct("term", "pattern")).alias("candidates")
    )
    return (
        texts.distinct()
        .join(candidates, "record_id")
        .select(*texts.columns, F.inline("candidates"))
    )


def with_matched_terms(
    records: DataFrame, terms: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``record_id``, ``passthrough_cols`` and the matched ``terms`` for each record with a match.

    A term matches if it appears literally in the title or description, ignoring case, with no adjacent
    letter or digit. Its first word must therefore be a whole word in the text, so an equi-join on words
    narrows any number of terms to a few candidates for the regex check. Duplicate records count once.
    """
    escaped_term = F.regexp_replace("term", r"(\p{Punct})", r"\\$1")
    patterns = (
        terms.select(F.lower("term").alias("term"))
        .where(F.col("term") != "")
        .distinct()
        .withColumn("word", _words("term")[0])
        .withColumn(
            "pattern",
            F.concat(
                F.lit(f"(?<!{_WORD_CHARACTER})"),
                escaped_term,
                F.lit(f"(?!{_WORD_CHARACTER})"),
            ),
        )
    )

    lowercase_cols = F.lower("job_title").alias("title"), F.lower(
        "job_description"
    ).alias("description")
    candidates = _with_candidate_terms(
        records.select("record_id", *passthrough_cols, *lowercase_cols), patterns
    )
    matches = candidates.where(
        F.rlike("title", "pattern") | F.rlike("description", "pattern")
    )
    return matches.groupBy("record_id", *passthrough_cols).agg(
        F.collect_set("term").alias("terms")
    )


def matches_location(location: str) -> Column:
    """Return whether a record's location contains the given string, ignoring case."""
    return F.lower("location").contains(location.lower())


def search_postings(
    records: DataFrame,
    terms: DataFrame,
    location: str,
    end_time: datetime.datetime,
    lookback: datetime.timedelta = datetime.timedelta(hours=24),
) -> DataFrame:
    """Return records matching ``location`` and any ``term``, fetched in the ``lookback`` period up to ``end_time``."""
    in_time_range = (F.col("fetched_at") > _timestamp_literal(end_time - lookback)) & (
        F.col("fetched_at") <= _timestamp_literal(end_time)
    )
    matches = with_matched_terms(
        records.where(in_time_range & matches_location(location)),
        terms,
        "job_link",
        "job_title",
    )
    return matches.withColumns(
        {"term_count": F.size("terms"), "matched_terms": join_names("terms")}
    ).drop("terms")
