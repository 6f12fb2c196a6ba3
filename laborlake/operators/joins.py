"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.session import get_shuffle_partitions
from laborlake.sources import files
from laborlake.sources.scratch import checkpoint_eagerly

MAX_BROADCAST_BYTES = 16 << 20


def is_broadcastable(lookup: DataFrame, num_chunks: int = 1) -> bool:
    """Return whether the lookup's input file size, divided by ``num_chunks``, is small enough to broadcast."""
    total_bytes = 0
    for path in lookup.inputFiles():
        total_bytes += files.get_disk_usage(
            lookup.sparkSession, unquote(path)
        ).size_bytes
        if total_bytes > MAX_BROADCAST_BYTES * num_chunks:
            return False
    return total_bytes > 0


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's input files are small; a larger lookup is shuffled as usual.

    Spark's size estimates ignore the fan-out of ``explode``, so without a hint it may broadcast the
    exploded tokens of a text table rather than the dictionary. ``lookup`` must not be much larger than
    its input files: materialize a derived table first.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by an evenly distributed key before work that is expensive relative to the input size.

    Adaptive query execution (AQE) sizes shuffle partitions by bytes and would coalesce these into too few
    tasks. Downstream joins and aggregations on the key reuse the partitioning.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Join to a lookup with few rows per key in a way that lets Spark split a skewed key.

    ``also`` holds additional join conditions.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
    A lookup that was just aggregated by the key doesn't, because the join would reuse its partitioning.
    Null-safe equality gives the join its own partitioning. As a result, null keys match each other;
    filter them out of the lookup if they shouldn't.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    key_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(
        lookup.withColumnsRenamed(aliases), [*key_conditions, *also], how
    ).drop(*aliases.values())


def salted_look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    also: Sequence[Column] = (),
    spread_by: Column | None = None,
) -> DataFrame:
    """Run a salted :func:`look_up` that balances wide, heavily skewed rows regardless of session configuration.

    A small lookup is broadcast, as in :func:`broadcast_if_small`. Otherwise a scan of the key columns finds
    the hot keys: those with more rows than the average task. Their rows are salted across all tasks by
    ``spread_by``, and their lookup rows are replicated for each salt. The default, the row's partition ID,
    also spreads exact duplicates and is safe under task retries.
    """
    if is_broadcastable(lookup):
        return look_up(rows, F.broadcast(lookup), key, how, also)

    key_hash = F.xxhash64(*key)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(key_hash.alias("hash")).count()
    hot_keys = key_counts.where(
        F.col("count") * num_partitions > key_counts.agg(F.sum("count")).scalar()
    )
    num_salts = F.when(
        F.array_contains(hot_keys.agg(F.collect_list("hash")).scalar(), key_hash),
        num_partitions,
    ).otherwise(1)
    salt_source = F.spark_partition_id() if spread_by is None else spread_by
    replicated = lookup.withColumn("_salts", num_salts).withColumn(
        "_salt", F.explode(F.sequence(F.lit(1), "_salts"))
    )
    salted = rows.withColumn("_salt", F.pmod(salt_source, num_salts) + 1)
    return look_up(salted, replicated.drop("_salts"), [*key, "_salt"], how, also).drop(
        "_salt"
    )


def look_up_words(
    words: DataFrame,
    lookup: DataFrame,
    word_column: str,
    how: str = "inner",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Run :func:`salted_look_up` on tokenized records, where the most frequent words occur in nearly every record.

    A null word, which represents a record with no words, never matches.
    """
    return salted_look_up(
        words,
        lookup.dropna(subset=word_column),
        [word_column],
        how,
        also,
        F.xxhash64("record_id"),
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    event_column: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event for its key at or before its ``time``, or null if there is none.

    With ``forward``, use the earliest event at or after it. ``event_column`` is a struct column of ``events``
    whose first field is the event's ``time`` and whose remaining fields break ties.

    To avoid pairing each row with every event of its key, both sides are reduced to distinct timestamps
    and bucketed by hour. Events are filled within each bucket, starting from the event carried over from the
    preceding buckets. Each window therefore sorts only one key's timestamps in one hour, or one key's hours.
    """
    nearest_agg, sort_order = (F.min, F.desc) if forward else (F.max, F.asc)
    hour_bucket = F.unix_date(F.col(time).cast("date")) * 24 + F.hour(time)
    timeline = checkpoint_eagerly(
        rows.select(*key, time, F.lit(True).alias("_asked"))
        .unionByName(events.select(*key, time, event_column), allowMissingColumns=True)
        .dropna(subset=[*key, time])
        .groupBy(*key, time)
        .agg(
            nearest_agg(event_column).alias(event_column),
            F.max("_asked").alias("_asked"),
        )
        .withColumn("_hour", hour_bucket)
    )

    preceding_hours = (
        Window.partitionBy(*key)
        .orderBy(sort_order("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_events = (
        timeline.groupBy(*key, "_hour")
        .agg(
            nearest_agg(event_column).alias(event_column),
            F.max("_asked").alias("_asked"),
        )
        .withColumn("_carried", nearest_agg(event_column).over(preceding_hours))
        .where("_asked")
        .select(*key, "_hour", "_carried")
    )
    hour_window = Window.partitionBy(*key, "_hour").orderBy(sort_order(time))
    matched_events = (
        timeline.withColumn(event_column, nearest_agg(event_column).over(hour_window))
        .where("_asked")
        .join(carryover_events, [*key, "_hour"])
        .select(*key, time, F.coalesce(event_column, "_carried").alias(event_column))
    )
    return look_up(rows, matched_events, [*key, time])
