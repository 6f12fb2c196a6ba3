"""Forecasting the weekly demand for each skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.75


def backtest_demand(
    weekly_demand: DataFrame, horizon: int = 4, min_postings: int = 20
) -> DataFrame:
    """Hold out the last ``horizon`` weeks, forecast them from earlier weeks, and return forecasts with actuals.

    ``weekly_demand`` is the gap-free output of ``weekly_skill_demand``. Counts this small are mostly noise
    around a slowly moving level, so the forecast is their exponentially weighted mean. ``baseline``
    is the naive forecast to beat: the last count before the held-out weeks.
    """
    skill_window = Window.partitionBy("skill_name")
    weeks_to_end = F.date_diff(F.max("week_start").over(skill_window), "week_start") / 7
    weeks_ahead = F.col("weeks_ahead")
    postings = F.col("postings")
    weight = F.when(weeks_ahead <= 0, F.pow(F.lit(WEEKLY_DECAY), -weeks_ahead))
    return (
        weekly_demand.withColumn("weeks_ahead", (horizon - weeks_to_end).cast("int"))
        .select(
            "skill_name",
            "week_start",
            "weeks_ahead",
            postings.alias("actual"),
            F.max(F.when(weeks_ahead == 0, postings))
            .over(skill_window)
            .alias("baseline"),
            F.try_divide(
                F.sum(weight * postings).over(skill_window),
                F.sum(weight).over(skill_window),
            ).alias("forecast"),
            F.sum(F.when(weeks_ahead <= 0, postings))
            .over(skill_window)
            .alias("trained_on"),
        )
        .where((weeks_ahead > 0) & (F.col("trained_on") >= min_postings))
        .drop("trained_on")
    )
