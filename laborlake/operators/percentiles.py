"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale buckets per factor of e. At 64, the values in a bucket differ by less than 1.6%.
_BAND_RESOLUTION = 64


def exact_percentiles(
    df: DataFrame, key: Sequence[str], value_column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles per key: one column per quantile ``q``, interpolated at position ``q * (n - 1)``.

    Null values are ignored, and keys with only null values are omitted. Keys must not be null.

    Spark's ``percentile`` collects all of a group's values in one task's memory. This instead counts each
    value and sums the counts into narrow histogram buckets. The cumulative counts identify the buckets
    that contain the target positions, and only those are sorted.
    """
    bucket = F.floor(F.asinh(value_column) * _BAND_RESOLUTION).alias("_band")
    value_counts = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*key, bucket, value_column)
        .agg(F.count("*").alias("_count"))
    )

    def position(q: float) -> Column:
        return (F.col("_total") - 1) * q

    def contains_index(index: Column) -> Column:
        return index.between(F.col("_end") - F.col("_count"), F.col("_end") - 1)

    target_indices = F.array(
        *(
            round_fn(position(q))
            for q in quantiles.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    key_window = Window.partitionBy(*key)
    target_buckets = (
        value_counts.groupBy(*key, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_end", F.sum("_count").over(key_window.orderBy("_band")))
        .withColumn("_total", F.sum("_count").over(key_window))
        .where(F.exists(target_indices, contains_index))
        .select(
            *key, "_band", "_total", (F.col("_end") - F.col("_count")).alias("_before")
        )
    )
    bucket_window = Window.partitionBy(*key, "_band").orderBy(value_column)
    ranked = value_counts.join(target_buckets, [*key, "_band"]).withColumn(
        "_end", F.col("_before") + F.sum("_count").over(bucket_window)
    )

    def interpolate(q: float) -> Column:
        lower, upper = (
            F.max(F.when(contains_index(round_fn(position(q))), F.col(value_column)))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position(q) % 1)

    return ranked.groupBy(*key).agg(
        *(interpolate(q).alias(name) for name, q in quantiles.items())
    )
