"""Queries that split job descriptions into sentences and extract skills from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import sentences, skills
from laborlake.plans.lookups import Lookups
from laborlake.sources.landed import read_distinct, read_table


def _read_posting_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_distinct(spark, folder, "posting_records")


def split_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each description into numbered sentences with lowercase tokens."""
    df = sentences.tokenize_sentences(_read_posting_records(spark, sf_dir))
    return df.withColumn("token_count", F.size("tokens")).withColumn(
        "tokens", F.array_join("tokens", " ")
    )


def trigger_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return requirement sentences: those containing a word semantically similar to a trigger word."""
    return sentences.extract_requirement_sentences(
        _read_posting_records(spark, sf_dir), read_table(spark, sf_dir, "word_vectors")
    )


def task_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each tagged sentence describes a task and identify its task verb."""
    labeled_df = sentences.with_task_verb(read_table(spark, sf_dir, "tagged_sentences"))
    return labeled_df.select("sentence_id", "is_task", "verb", "verb_position")


def skill_full_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find full matches of skill dictionary phrases in each description's requirement and task sentences."""
    return skills.find_full_matches(
        _read_posting_records(spark, sf_dir), Lookups(spark, sf_dir).skills
    )


def skill_partial_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find and score full, partial and reordered dictionary phrase matches in requirement and task sentences."""
    return skills.find_partial_matches(
        _read_posting_records(spark, sf_dir), Lookups(spark, sf_dir).skills
    )


def filter_skill_noise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each skill matched in a posting as kept, or with the noise rule that filters it out."""
    return skills.classify_matched_skills(
        _read_posting_records(spark, sf_dir), Lookups(spark, sf_dir).skills
    )


def extract_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the hard and soft skill lists for each English posting."""
    records = _read_posting_records(spark, sf_dir).select(
        "record_id", "job_link", "job_description"
    )
    return Lookups(spark, sf_dir).add_skills(records).drop("job_description")


def unknown_skill_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requirement words missing from the skill dictionary, as candidates for new entries."""
    lookup_tables = (
        read_table(spark, sf_dir, name)
        for name in ("skill_dictionary", "word_vectors", "word_lists")
    )
    return skills.find_unknown_words(
        _read_posting_records(spark, sf_dir), *lookup_tables
    )
