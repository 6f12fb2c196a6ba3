"""Read landed files as a stream and apply each micro-batch to a published dataset."""

from __future__ import annotations

import dataclasses
import datetime
import threading
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laborlake.session import changed_settings
from laborlake.sources.dataset import Dataset
from laborlake.sources.landed import TABLES, table_path
from laborlake.sources.scratch import scratch_scope

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream of narrow rows on ``key_cols``, however late the duplicates arrive.

    Streaming deduplication shuffles all copies of a row to one task. Deduplicating within each
    Arrow batch first keeps a heavily duplicated row from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(list(key_cols))


@dataclasses.dataclass(frozen=True)
class Pace:
    """Thresholds for merging a postings stream's buffered rows into the raw table.

    A merge is due once the buffer reaches ``share`` of the table's row count, or its oldest row has waited for
    ``max_wait``. A merge can rewrite most of the table, so ``share`` bounds write amplification.
    """

    share: float = 0.1
    max_wait: datetime.timedelta = datetime.timedelta(hours=1)


MERGE_EVERY_BATCH = Pace(share=0)


@dataclasses.dataclass(frozen=True)
class StreamJob:
    """The source, target, trigger and merge policy of a streaming job.

    Files land anywhere under ``<landed>/<table>.parquet``. The checkpoint is stored alongside the tables under
    ``target``, so restarting the same job resumes it. Without a trigger ``interval`` such as
    "5 minutes", the job processes all available files and then stops.
    """

    landed: str
    target: str
    interval: str | None = None
    max_bytes_per_batch: int | None = None
    pace: Pace = Pace()
    # Serializes writes to the target, which supports only one writer at a time.
    lock: threading.Lock = dataclasses.field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a landed table as a stream, using its declared schema."""
        reader = spark.readStream.schema(TABLES[table].schema).option(
            "recursiveFileLookup", "true"
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(table_path(self.landed, table))

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Dataset], None],
        prepare: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and the target, after ``prepare``, whose scratch tables are kept.

        A micro-batch is replayed if the job stops before it is checkpointed, so ``process_batch``
        must be idempotent. Streaming state is unbounded, so it is stored on disk in RocksDB
        unless the session configures a state store provider.
        """
        spark = stream.sparkSession

        def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
            prepare()
            with self.lock, scratch_scope(spark):
                process_batch(batch_df, Dataset(spark, self.target))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(apply_batch)
            .trigger(**trigger)
        )
        with changed_settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in _ROCKSDB_STATE_CONF.items()
            },
        ):
            return writer.start(checkpointLocation=f"{self.target}/_progress")

    def keep_table(
        self, aggregated_df: DataFrame, name: str, key_cols: Sequence[str]
    ) -> StreamingQuery:
        """Materialize a streaming aggregation as a table, upserting only the groups that change."""

        def upsert_batch(updates_df: DataFrame, dataset: Dataset) -> None:
            dataset.upsert(name, updates_df, key_cols)
            dataset.commit()

        return self.start(aggregated_df, upsert_batch)
