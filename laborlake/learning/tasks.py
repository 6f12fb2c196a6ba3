"""Classifying task sentences from their words alone, so that untagged text needs no part-of-speech tagger."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.learning.features import UNLIMITED, fit_on_terms
from laborlake.sources.scratch import checkpoint_eagerly

# A task sentence has a verb in its first two positions. The third word helps to disambiguate the second.
_POSITIONAL_WORDS = 3


def _with_terms(sentences: DataFrame) -> DataFrame:
    leading_words = [
        F.coalesce(F.lower(F.get("words", position)), F.lit(""))
        for position in range(_POSITIONAL_WORDS)
    ]

    def make_term(prefix: str, *parts: Column) -> Column:
        return F.concat_ws(":", F.lit(prefix), *parts)

    positional = [
        make_term(f"word{position}", word)
        for position, word in enumerate(leading_words)
    ]
    suffixes = [
        make_term(f"ending{position}", F.right(word, F.lit(3)))
        for position, word in enumerate(leading_words)
    ]
    return sentences.withColumn(
        "terms", F.concat(F.array(*positional, *suffixes), F.array_compact("words"))
    )


def fit_task_recogniser(
    sentences: DataFrame, tolerance: float = 1e-4
) -> PipelineModel | None:
    """Fit a logistic regression to sentences given as an array of ``words`` and the label ``is_task``.

    Training stops only when an iteration improves the fit by less than ``tolerance``.
    """
    examples = checkpoint_eagerly(
        _with_terms(sentences).select(
            "terms", F.col("is_task").cast("double").alias("label")
        )
    )
    regression = LogisticRegression(
        regParam=1e-4, standardization=False, maxIter=UNLIMITED, tol=tolerance
    )
    return fit_on_terms(examples, regression)


def recognise_tasks(sentences: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``probability`` that a sentence's ``words`` describe a task, and the boolean ``predicted`` label."""
    if model is None:
        predictions = sentences.withColumn("probability", F.lit(0.0))
    else:
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        predictions = model.transform(_with_terms(sentences)).select(
            *sentences.columns, probability
        )
    return predictions.withColumn("predicted", F.col("probability") >= 0.5)


def is_held_out(job_link: Column | str) -> Column:
    """Flag a deterministic 25% of postings as the test set. Splitting by posting avoids leakage between sentences."""
    return F.md5(job_link) < "4"
