"""Top-N selection, deduplication and row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.operators.joins import broadcast_if_small
from laborlake.sources.scratch import written


def hash_prefixed_key(key: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the key to speed up sorting without changing the grouping.

    Sorting is much faster for strings with common prefixes, such as URLs and titles.
    """
    return [F.xxhash64(*key), *key]


def top_per_key(
    df: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    For limits up to 1,000, Spark applies the limit in every task before the shuffle, so even a
    heavily skewed key shuffles only a few rows per task.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Null keys are treated as equal."""
    return top_per_key(df, key, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate and partition by ID in a single shuffle that multiple branches of a plan can reuse.

    With ``dropDuplicates``, column pruning would give each branch its own scan and shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name != id_column))
    grouped = df.where(F.col(id_column).isNotNull()).groupBy(id_column)
    return (
        grouped.agg(F.first(payload).alias("_row"))
        .select(id_column, "_row.*")
        .select(*df.columns)
    )


def first_per_id(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`first_per_key`, optimized for wide rows with few duplicate IDs. Rows with a null ID are dropped.

    Duplicate IDs are found from the ID column alone. If they are few enough to broadcast, only their rows are shuffled.
    """
    df = df.where(F.col(id_column).isNotNull())
    duplicate_ids = df.groupBy(id_column).count().where("count > 1").select(id_column)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(written(duplicate_ids))
    deduplicated = first_per_key(
        df.join(duplicate_ids, id_column, "left_semi"), [id_column], order_by
    )
    return (
        df.join(duplicate_ids, id_column, "left_anti")
        .union(deduplicated)
        .select(*df.columns)
    )


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    coarse_order: Sequence[str],
    fine_order: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Number the rows of each key from 1, without sorting all of a key's rows in one task.

    Rows with the same ``coarse_order`` values form a bucket. Each bucket is numbered independently and
    offset by the row count of the preceding buckets. Ordering columns must not be null.
    """
    bucket_key = [*key, *coarse_order]
    preceding_buckets = (
        Window.partitionBy(*key)
        .orderBy(*coarse_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, F.sum("count").over(preceding_buckets).alias("_offset"))
    )
    numbered = df.withColumn(
        output_column,
        F.row_number().over(Window.partitionBy(*bucket_key).orderBy(*fine_order)),
    )
    row_number = F.col(output_column) + F.coalesce("_offset", F.lit(0))
    return (
        numbered.join(offsets, bucket_key)
        .withColumn(output_column, row_number)
        .drop("_offset")
    )
