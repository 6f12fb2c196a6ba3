"""Match dictionary skills against the requirement and task sentences of job descriptions.

Text is joined to the dictionary only through equi-joins on single words, and every grouping key starts
with ``record_id``. Records partitioned by it are therefore never reshuffled, as long as the dictionary
is small enough to broadcast. Otherwise, frequent words are distributed across all tasks to avoid skew.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.postings import join_names
from laborlake.functions.text import strip
from laborlake.functions.tokens import tokens
from laborlake.operators.joins import look_up_words
from laborlake.operators.language import filter_english
from laborlake.operators.ranking import deduplicate_by_id
from laborlake.operators.sentences import (
    SENTENCE_KEY,
    TRIGGER_SIMILARITY,
    TRIGGER_WORDS,
    extract_candidate_sentences,
    build_sentence_cues,
    build_trigger_vocabulary,
)
from laborlake.session import run_concurrently
from laborlake.sources.scratch import written

# Minimum fraction of a phrase's distinct tokens that a sentence must contain.
PARTIAL_MATCH_SCORE = 0.6

# Skill names that mostly produce false positives on ordinary prose.
BLOCKED_NAMES = (
    "e (programming language)",
    "library for www in perl",
    "component object model (com)",
    "hostile work environment",
    "sage safe x3",
    "inquiry",
    "workflows",
    "flooring",
    "target 3001!",
)
# A single-letter skill name is accepted only if the description contains one of its context phrases.
CONTEXT_PHRASES = {
    "r": ("r programming", "rstudio"),
    "c": ("c programming", "embedded c", "c++"),
}
MIN_NAME_LENGTH = 3
# Maps each skill list column to its skill type in the dictionary.
SKILL_TYPE_BY_COLUMN = {"hard_skills": "Hard Skill", "soft_skills": "Soft Skill"}

_SKILL_COLUMNS = ["skill_id", "skill_name", "skill_type"]


def build_skill_phrases(dictionary: DataFrame) -> DataFrame:
    """Return one row per skill and distinct ``phrase`` (the space-joined tokens of a surface form)."""
    forms = dictionary.select(
        *_SKILL_COLUMNS, F.explode("surface_forms").alias("form")
    ).withColumn("words", tokens("form"))
    phrases = forms.where(F.size("words") > 0).select(
        "skill_id",
        F.array_join("words", " ").alias("phrase"),
        F.size("words").alias("token_count"),
        *_SKILL_COLUMNS[1:],
    )
    return phrases.distinct()


def build_phrase_index(
    dictionary: DataFrame, min_score: float = PARTIAL_MATCH_SCORE
) -> DataFrame:
    """Build an inverted index of phrases, keyed by the fewest ``anchor`` words needed to find every match.

    Uses prefix filtering: a match missing at most n of a phrase's words must contain one of any n + 1.
    The rarest words are chosen, so common ones like "and" or "management" produce few or no candidates.
    """
    phrases = build_skill_phrases(dictionary).select(
        *_SKILL_COLUMNS, F.split("phrase", " ").alias("phrase")
    )
    entries = phrases.withColumn(
        "anchor", F.explode(F.array_distinct("phrase"))
    ).withColumns(
        {
            "phrase_words": F.size(F.array_distinct("phrase")),
            "uses": F.count("*").over(Window.partitionBy("anchor")),
        }
    )
    rarer_word_count = (
        F.row_number().over(
            Window.partitionBy("skill_id", "phrase").orderBy("uses", "anchor")
        )
        - 1
    )
    max_remaining_score = (F.col("phrase_words") - rarer_word_count) / F.col(
        "phrase_words"
    )
    return (
        entries.withColumn("needed", max_remaining_score >= min_score)
        .where("needed")
        .drop("uses", "needed")
    )


@dataclasses.dataclass(frozen=True)
class SkillLookups:
    """Lookup tables for skill matching, built once and reused across batches."""

    word_lists: DataFrame
    cues: DataFrame
    index: DataFrame
    blocked_names: Sequence[str]

    @classmethod
    def prepare(
        cls,
        dictionary: DataFrame,
        word_vectors: DataFrame,
        word_lists: DataFrame,
        trigger_words: Sequence[str] = TRIGGER_WORDS,
        trigger_similarity: float = TRIGGER_SIMILARITY,
        blocked_names: Sequence[str] = BLOCKED_NAMES,
    ) -> SkillLookups:
        """Build and materialize the lookup tables so their size can be checked before broadcasting."""
        triggers = build_trigger_vocabulary(
            word_vectors, trigger_words, trigger_similarity
        )
        tables = (
            build_sentence_cues(triggers, word_lists),
            build_phrase_index(dictionary),
        )
        materialized = run_concurrently(
            dictionary.sparkSession, [partial(written, table) for table in tables]
        )
        return cls(
            word_lists, *materialized, [name.lower().strip() for name in blocked_names]
        )


def _candidates(
    records: DataFrame, lookups: SkillLookups, *passthrough_cols: str
) -> DataFrame:
    """Join candidate sentences to the phrase index on anchor words, adding the ``start`` offset of full matches."""
    sentences = extract_candidate_sentences(
        records, lookups.cues, *passthrough_cols
    ).withColumn("words", F.array_distinct("tokens"))
    exploded = sentences.select(
        "*", F.posexplode_outer("tokens").alias("position", "anchor")
    )
    start = (F.col("position") + 1 - F.array_position("phrase", F.col("anchor"))).cast(
        "int"
    )
    is_full_match = F.slice(
        "tokens", F.greatest(start + 1, F.lit(1)), F.size("phrase")
    ) == F.col("phrase")
    candidates = look_up_words(exploded, lookups.index, "anchor")
    return candidates.withColumn("start", F.when((start >= 0) & is_full_match, start))


def _score_matches(
    records: DataFrame, lookups: SkillLookups, *passthrough_cols: str
) -> DataFrame:
    """Return the candidates whose ``score``, the fraction of phrase words in the sentence, meets the threshold."""
    overlap_ratio = F.size(F.array_intersect("phrase", "words")) / F.col("phrase_words")
    # The overlap is the same for every occurrence of an anchor, so compute it only for the first.
    is_first_occurrence = (
        F.array_position("tokens", F.col("anchor")) == F.col("position") + 1
    )
    score = F.when(F.col("start").isNotNull(), 1.0).when(
        is_first_occurrence, overlap_ratio
    )
    scored = _candidates(records, lookups, *passthrough_cols).withColumn("score", score)
    return scored.where(F.col("score") >= PARTIAL_MATCH_SCORE)


def find_full_matches(records: DataFrame, lookups: SkillLookups) -> DataFrame:
    """Return the first offset and occurrence count of full phrase matches per candidate sentence and skill."""
    full_matches = _candidates(records, lookups).where(F.col("start").isNotNull())
    return full_matches.groupBy(*SENTENCE_KEY, "skill_id", "skill_name").agg(
        F.min("start").alias("first_token"),
        F.count_distinct("start").cast("int").alias("occurrences"),
    )


def find_partial_matches(records: DataFrame, lookups: SkillLookups) -> DataFrame:
    """Return the best overlap score per candidate sentence and skill, and whether any phrase matches in full."""
    matches = _score_matches(records, lookups).groupBy(*SENTENCE_KEY, "skill_id")
    return matches.agg(
        F.max("score").alias("score"), (F.count("start") > 0).alias("is_full")
    )


def names_in_context(lowercase_description: Column) -> Column:
    """Return the single-letter skill names that have a context phrase in a lowercase description."""
    context_pairs = [
        (name, phrase)
        for name, phrases in CONTEXT_PHRASES.items()
        for phrase in phrases
    ]
    matched_names = [
        F.when(lowercase_description.contains(phrase), name).otherwise("")
        for name, phrase in context_pairs
    ]
    return F.array_remove(F.array(*matched_names), "")


def classify_skill_noise(
    skill_name: Column,
    skill_type: Column,
    in_context: Column,
    blocked_names: Sequence[str],
) -> Column:
    """Return the first noise rule that rejects a matched skill, or "kept" if none applies."""
    name = strip(F.lower(skill_name))
    needs_context = name.isin(*CONTEXT_PHRASES)
    return (
        F.when(name.isin(list(blocked_names)), "blocked")
        .when(needs_context & ~F.array_contains(in_context, name), "no_context")
        .when(~needs_context & (F.length(name) < MIN_NAME_LENGTH), "too_short")
        .when(skill_type.isin(*SKILL_TYPE_BY_COLUMN.values()), "kept")
        .otherwise("other_type")
    )


def classify_matched_skills(records: DataFrame, lookups: SkillLookups) -> DataFrame:
    """Return each record's fully or partially matched skills, with the noise classification in ``verdict``."""
    lowercased = records.withColumn("lowered", F.lower("job_description"))
    with_context = lowercased.withColumn(
        "in_context", names_in_context(F.col("lowered"))
    )
    matches = (
        _score_matches(with_context, lookups, "in_context")
        .select("record_id", *_SKILL_COLUMNS, "in_context")
        .distinct()
    )
    verdict = classify_skill_noise(
        F.col("skill_name"),
        F.col("skill_type"),
        F.col("in_context"),
        lookups.blocked_names,
    )
    return matches.select("record_id", *_SKILL_COLUMNS, verdict.alias("verdict"))


def enrich_english_records(records: DataFrame, lookups: SkillLookups) -> DataFrame:
    """Return deduplicated English records with sorted hard and soft skill lists, empty if no skills match."""
    records = deduplicate_by_id(records.drop(*SKILL_TYPE_BY_COLUMN), "record_id")
    valid_skills = classify_matched_skills(records, lookups).where(
        F.col("verdict") == "kept"
    )
    skill_lists = valid_skills.groupBy("record_id").agg(
        *(
            join_names(
                F.collect_list(
                    F.when(F.col("skill_type") == skill_type, F.col("skill_name"))
                )
            ).alias(column)
            for column, skill_type in SKILL_TYPE_BY_COLUMN.items()
        )
    )
    english_records = filter_english(records, lookups.word_lists)
    return english_records.join(skill_lists, "record_id", "left").fillna(
        "", subset=list(SKILL_TYPE_BY_COLUMN)
    )


def find_unknown_words(
    records: DataFrame,
    dictionary: DataFrame,
    word_vectors: DataFrame,
    word_lists: DataFrame,
    min_records: int = 2,
) -> DataFrame:
    """Find words in English records' candidate sentences that are absent from the dictionary, vectors and word lists."""
    vocabulary = (
        dictionary.select(F.explode("surface_forms").alias("form"))
        .select(F.explode(tokens("form")).alias("token"))
        .union(word_vectors.select("token"))
        .union(word_lists.select(F.lower("term")))
    )
    cues = written(
        build_sentence_cues(build_trigger_vocabulary(word_vectors), word_lists)
    )
    records = deduplicate_by_id(
        records.select("record_id", "job_description", "company", "batch_date"),
        "record_id",
    )
    sentences = extract_candidate_sentences(
        filter_english(records, word_lists), cues, "company", "batch_date"
    )
    words = sentences.select(
        "record_id", "company", "batch_date", F.explode_outer("tokens").alias("token")
    )
    is_word_like = (F.length("token") >= MIN_NAME_LENGTH) & F.col("token").rlike(
        r"^\p{L}"
    )
    unknown_words = look_up_words(
        words, written(vocabulary.distinct()), "token", "left_anti"
    ).where(is_word_like)
    counts_per_record = unknown_words.groupBy(*words.columns).count()
    return (
        counts_per_record.groupBy("token")
        .agg(
            F.count("*").alias("records"),
            F.sum("count").alias("occurrences"),
            F.count_distinct("company").alias("companies"),
            F.min("batch_date").alias("first_batch"),
        )
        .where(F.col("records") >= min_records)
    )
