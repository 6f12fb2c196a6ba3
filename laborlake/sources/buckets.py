"""Hash-bucketed tables that use Spark's native bucketing to avoid a shuffle when joining on the bucket key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborlake.operators.columns import quote_identifier
from laborlake.operators.joins import is_broadcastable
from laborlake.sources import catalog
from laborlake.sources.formats import PARQUET_OPTIONS

_SLICES = 16


class BucketSpec(NamedTuple):
    """A layout of ``number`` buckets on ``key``. Each write sorts a bucket's rows by ``order`` and splits them into files.

    Upserts rewrite whole files. Sorting by time keeps recent rows, which are the most likely to be replaced,
    separate from older rows.
    """

    key: str
    number: int
    order: str
    file_rows: int = 250_000

    @property
    def clause(self) -> str:
        """The bucketing clause for ``CREATE TABLE``."""
        return f"CLUSTERED BY ({quote_identifier(self.key)}) INTO {self.number} BUCKETS"

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket to limit the number of output files. Eagerly scans the key column.

        A hot key (including null) with more rows than the average bucket stays distributed across all partitions.
        Its rows therefore go to separate files, which an upsert either keeps or drops without rewriting.
        """
        key_hash = F.hash(self.key)
        # A hot key also skews its sub-bucket, and counting by sub-bucket is much cheaper than counting by key.
        has_skew = self._overfull(df, F.pmod(key_hash, F.lit(self.number * _SLICES)))
        is_hot_key = key_hash.isin(self._overfull(df, key_hash) if has_skew else [])
        partition_key = F.when(is_hot_key, F.spark_partition_id()).otherwise(key_hash)
        assigned_df = df.withColumn("_task", F.pmod(partition_key, F.lit(self.number)))
        return assigned_df.repartitionById(self.number, "_task").drop("_task")

    def _overfull(self, df: DataFrame, hash_col: Column) -> list[int]:
        """Return the hash values whose row count exceeds the average bucket size by more than one."""
        counts = dict(
            df.rollup(hash_col.alias("hash"))
            .count()
            .orderBy(F.desc("count"), "hash")
            .take(self.number)
        )
        total = counts.pop(None, 0)
        return [
            value
            for value, count in counts.items()
            if (count - 1) * self.number > total
        ]

    def write(self, df: DataFrame, folder: str) -> None:
        """Write Parquet files that each contain rows from a single bucket, regardless of the input partitioning."""
        with catalog.passing_name(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.number, self.key).sortBy(self.order)
            writer.saveAsTable(
                table_name,
                "parquet",
                path=folder,
                maxRecordsPerFile=self.file_rows,
                **PARQUET_OPTIONS,
            )

    def scan(self, spark: SparkSession, schema: StructType, location: str) -> DataFrame:
        """Read the files produced by :meth:`write` as a bucketed table."""
        with catalog.passing_table(spark, schema, location, self.clause) as table_name:
            return spark.table(table_name)

    def join(self, bucketed_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Join a :meth:`scan` result to a materialized table with one row per key, without shuffling the bucketed side.

        Uses a broadcast, per-bucket shuffle hash or sort-merge join, depending on the size of ``keys``.
        """
        strategy = (
            "broadcast"
            if is_broadcastable(keys)
            else "shuffle_hash" if is_broadcastable(keys, self.number) else "merge"
        )
        return bucketed_df.join(keys.hint(strategy), self.key, how)
