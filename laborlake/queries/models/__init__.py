"""Queries that fit a model and return its predictions on held-out rows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.analytics.market import market_postings
from laborlake.learning import (
    forecast,
    language,
    next_skills,
    occupations,
    pay,
    segments,
    tasks,
    word_vectors,
)
from laborlake.operators.sentences import with_task_verb
from laborlake.queries.market import skill_demand_weekly
from laborlake.queries.warehouse import stg_job_postings
from laborlake.sources.landed import read_distinct, read_table
from laborlake.sources.scratch import checkpoint_eagerly

TRAINING_CUTOFF_DATE = datetime.date(2025, 9, 1)


def _train_test_split(
    spark: SparkSession, folder: str, label: str
) -> tuple[DataFrame, DataFrame]:
    is_training = F.col(label).isNotNull() & (
        F.col("first_seen") < TRAINING_CUTOFF_DATE.isoformat()
    )
    columns = (
        "row_id",
        "job_title",
        "country",
        "hard_skills",
        "soft_skills",
        "first_seen",
        label,
    )
    postings = checkpoint_eagerly(
        market_postings(stg_job_postings(spark, folder)).select(*columns)
    )
    return postings.where(is_training), postings.where(~is_training)


def learn_language_detector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language detector on labeled sentences and predict the language of every scraped description."""
    detector = language.fit_language_detector(
        read_table(spark, sf_dir, "tagged_sentences")
    )
    return language.detect_languages(
        read_distinct(spark, sf_dir, "posting_records"), detector
    )


def learn_task_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a task sentence classifier on words alone and return labels and predictions for held-out postings."""
    tagged = read_table(spark, sf_dir, "tagged_sentences").where(
        (F.col("lang") == "en") & (F.size("tokens") > 0)
    )
    sentences = with_task_verb(tagged).select(
        "sentence_id", "job_link", F.col("tokens.text").alias("words"), "is_task"
    )
    is_held_out = tasks.is_held_out("job_link")
    classifier = tasks.fit_task_recogniser(sentences.where(~is_held_out))
    return tasks.recognise_tasks(sentences.where(is_held_out), classifier).drop(
        "job_link", "words"
    )


def learn_word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train word vectors on all stored descriptions and return them with suggested new trigger words."""
    vectors = word_vectors.learn_word_vectors(
        read_table(spark, sf_dir, "raw_job_postings")
    )
    return word_vectors.with_trigger_suggestions(vectors)


def learn_occupation_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on matched postings before the cutoff and predict occupations for later or unmatched postings."""
    train_df, test_df = _train_test_split(spark, sf_dir, "occupation")
    return occupations.predict_occupations(
        test_df, occupations.fit_occupation_weights(train_df), "occupation"
    )


def predict_missing_salaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on salaries before the cutoff and predict monthly pay for later postings or those missing a salary."""
    train_df, test_df = _train_test_split(spark, sf_dir, "pay")
    return pay.predict_pay(test_df, pay.fit_pay_model(train_df)).select(
        "row_id", "pay", "predicted_pay"
    )


def forecast_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each skill's demand forecast against actuals, holding out the last four weeks."""
    return forecast.backtest_demand(skill_demand_weekly(spark, sf_dir))


def cluster_role_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster postings into 12 market segments by their required hard skills."""
    return segments.segment_postings(market_postings(stg_job_postings(spark, sf_dir)))


def recommend_next_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on postings before the cutoff and recommend five skills per later posting, with one skill held out."""
    columns = ("row_id", "first_seen", "hard_skills")
    postings = checkpoint_eagerly(
        market_postings(stg_job_postings(spark, sf_dir)).select(*columns)
    )
    is_training = F.col("first_seen") < TRAINING_CUTOFF_DATE.isoformat()
    model = next_skills.fit_skill_model(postings.where(is_training))
    return next_skills.validate_recommendations(postings.where(~is_training), model)
