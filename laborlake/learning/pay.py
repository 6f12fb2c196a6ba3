"""Estimating monthly pay for postings with no salary."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.analytics.market import posting_skills
from laborlake.learning.features import (
    UNLIMITED,
    fit_on_terms,
    prefix_terms,
    title_stems,
)
from laborlake.sources.scratch import checkpoint_eagerly

# Ridge penalty strength, as a pseudo-count of postings in which a term has no effect.
_PRIOR_POSTINGS = 2


def _with_terms(postings: DataFrame) -> DataFrame:
    country = prefix_terms(F.array("country"), "country")
    return postings.withColumn(
        "terms",
        F.concat(title_stems(), prefix_terms(posting_skills(), "skill"), country),
    )


def fit_pay_model(
    postings: DataFrame, clipped_share: float = 0.01, tolerance: float = 1e-4
) -> PipelineModel | None:
    """Fit a ridge regression of log ``pay`` on title words, skills and country.

    A few stored amounts are outliers, so the lowest and highest ``clipped_share`` of values are winsorised
    (clipped to the nearest remaining value). Use 0 to disable clipping. Training stops only when an iteration
    improves the fit by less than ``tolerance``.
    """
    labelled = _with_terms(postings.where(F.col("pay").isNotNull()))
    examples = checkpoint_eagerly(labelled.select("terms", F.log("pay").alias("label")))
    percentiles = F.percentile_approx(
        "label", [float(clipped_share), 1.0 - clipped_share]
    )
    count, bounds = examples.agg(F.count("*"), percentiles).first()
    if not count:
        return None
    low, high = map(F.lit, bounds)
    clipped = examples.withColumn("label", F.least(F.greatest("label", low), high))
    regression = LinearRegression(
        regParam=_PRIOR_POSTINGS / count,
        standardization=False,
        solver="l-bfgs",
        maxIter=UNLIMITED,
        tol=tolerance,
    )
    return fit_on_terms(clipped, regression)


def predict_pay(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_pay``, which is positive even for a posting with no known terms, or null without a model."""
    if model is None:
        return postings.withColumn("predicted_pay", F.lit(None).cast("double"))
    return model.transform(_with_terms(postings)).select(
        *postings.columns, F.exp("prediction").alias("predicted_pay")
    )
