"""A language detector trained on labelled sentences, for languages that have no stop word list."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.learning.features import fit_on_terms
from laborlake.sources.scratch import checkpoint_eagerly


def _words_and_suffixes(text: Column | str) -> Column:
    """Extract words and their two-letter suffixes, which help identify the language of out-of-vocabulary words."""
    patterns = (r"\p{L}++", r"\p{L}{2}(?!\p{L})")
    return F.concat(
        *(
            F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
            for pattern in patterns
        )
    )


def fit_language_detector(tagged_sentences: DataFrame) -> PipelineModel | None:
    """Fit multinomial naive Bayes to the token texts and ``lang`` labels of tagged sentences.

    Training only requires counting and is robust to a small amount of label noise.
    """
    labelled = tagged_sentences.where(
        F.col("lang").isNotNull() & (F.size("tokens") > 0)
    )
    terms = _words_and_suffixes(F.array_join("tokens.text", " ")).alias("terms")
    examples = checkpoint_eagerly(labelled.select("lang", terms))
    label_indexer = StringIndexer(
        inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"
    )
    return fit_on_terms(examples, label_indexer, NaiveBayes(smoothing=0.1))


def detect_languages(records: DataFrame, detector: PipelineModel | None) -> DataFrame:
    """Predict each record's ``lang`` with a ``confidence``; both are null if the description has no letters."""
    if detector is None:
        return records.selectExpr(
            "record_id", "string(NULL) AS lang", "double(NULL) AS confidence"
        )
    terms = _words_and_suffixes(F.coalesce("job_description", F.lit(""))).alias("terms")
    predictions = detector.transform(records.select("record_id", terms))
    _, label_indexer, _ = detector.stages
    has_letters = F.size("terms") > 0
    return predictions.select(
        "record_id",
        F.when(
            has_letters, F.lit(label_indexer.labels)[F.col("prediction").cast("int")]
        ).alias("lang"),
        F.when(has_letters, F.array_max(vector_to_array(F.col("probability")))).alias(
            "confidence"
        ),
    )
