"""Partition a cross join into tiles that each fit in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.operators.joins import repartition_by_key

TILE_KEY = ["shard", "block"]


def tile_for_cross_join(
    left: DataFrame,
    left_key: str,
    num_shards: int,
    right: DataFrame,
    right_key: str,
    num_blocks: int,
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition and replicate both sides so that each left-right row pair shares exactly one ``TILE_KEY``."""

    def bucket_and_replicate(
        df: DataFrame,
        key: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
        )
        return repartition_by_key(
            bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            ),
            *TILE_KEY,
        )

    return (
        bucket_and_replicate(left, left_key, "shard", num_shards, "block", num_blocks),
        bucket_and_replicate(
            right, right_key, "block", num_blocks, "shard", num_shards
        ),
    )
