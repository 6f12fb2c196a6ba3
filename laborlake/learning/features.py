"""Feature extraction shared by the models."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms are hashed into this many features, which bounds the size of the model broadcast to the executors.
FEATURES = 1 << 18
# An effectively unlimited iteration count, so that only the convergence tolerance stops training.
UNLIMITED = (1 << 31) - 1


def fit_on_terms(examples: DataFrame, *stages: Estimator) -> PipelineModel | None:
    """Fit pipeline stages on the hashed counts of each example's ``terms``. Return None if no example has any.

    There is no minimum frequency or vocabulary limit; terms whose hashes collide share a feature.
    """
    if examples.where(F.size("terms") > 0).isEmpty():
        return None
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES)
    return Pipeline(stages=[hashing_tf, *stages]).fit(examples)


def title_stems(title: Column | str = "job_title") -> Column:
    """Return the distinct lower-case prefixes of a title's words, so that "Engineer" and "engineering" match."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(title), F.lit(r"(?<!\p{L})\p{L}{1,6}"), 0)
    )


def prefix_terms(terms: Column, mark: str) -> Column:
    """Prefix each term with ``mark`` to distinguish it from identical terms of another feature type."""
    return F.transform(terms, lambda term: F.concat(F.lit(f"{mark}:"), term))
