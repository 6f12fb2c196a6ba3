"""Upsert postings by job link and report the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.operators.joins import salted_look_up
from laborlake.operators.ranking import first_per_key, hash_prefixed_key

# A change in any of these columns creates a new version of a posting.
VERSIONED_COLUMNS = (
    "company",
    "location",
    "job_title",
    "job_description",
    "employment_type",
    "job_flexibility",
)
# Composite key that identifies a stored posting.
IDENTITY_COLUMNS = ("job_link", "_unlinked_id")


def keep_last_load(
    df: DataFrame, loads: DataFrame, key_cols: Sequence[str], load_col: str
) -> DataFrame:
    """Drop rows whose key appears in a later load. A null in ``load_col`` sorts before all other values.

    ``loads`` is first aggregated to one row per key, so a single anti-join handles any number of loads.
    """
    latest_loads = (
        loads.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.max(load_col).alias("_last"))
    )
    is_earlier = F.col(load_col).isNull() | (F.col(load_col) < F.col("_last"))
    return salted_look_up(df, latest_loads, key_cols, "left_anti", [is_earlier])


def merge_batches(batches: DataFrame) -> DataFrame:
    """Keep all rows from each link's latest batch, which is equivalent to applying the batches in date order."""
    return keep_last_load(batches, batches, ["job_link"], "batch_date")


def with_identity(df: DataFrame) -> DataFrame:
    """Add ``_unlinked_id`` for ``IDENTITY_COLUMNS``: the ``row_id`` where ``job_link`` is null, otherwise null."""
    return df.withColumn(
        "_unlinked_id", F.when(F.col("job_link").isNull(), F.col("row_id"))
    )


def get_latest_per_link(df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per link by ``version_cols``. Rows with a null link are deduplicated by ``row_id``."""
    newest_first = [F.desc(name) for name in version_cols]
    return first_per_key(
        with_identity(df), hash_prefixed_key(IDENTITY_COLUMNS), newest_first
    ).drop("_unlinked_id")


def filter_newer_than_stored(
    df: DataFrame, stored: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Return rows that are newer, by ``version_cols``, than every stored row with the same link.

    Rows with a null link are matched on ``row_id`` instead. ``version_cols`` must not contain nulls.
    """
    join_key = F.struct(
        "job_link",
        F.when(F.col("job_link").isNull(), F.col("row_id")).alias("unlinked_id"),
    )
    latest_stored = stored.groupBy(join_key.alias("_held")).agg(
        F.max(F.struct(*version_cols)).alias("_held_version")
    )
    return df.join(
        latest_stored,
        [join_key == F.col("_held"), F.struct(*version_cols) <= F.col("_held_version")],
        "left_anti",
    )


def find_rows_to_upsert(
    latest: DataFrame,
    stored: DataFrame,
    version_cols: Sequence[str],
    incoming: DataFrame,
) -> DataFrame:
    """Apply :func:`filter_newer_than_stored` to the ``latest`` rows of an ``incoming`` batch, against a large table.

    Stored rows that predate the entire batch can't supersede any of its rows. Filtering them out enables
    file skipping, which prunes nearly the whole table when batches arrive in order.
    """
    min_version = incoming.agg(F.min(version_cols[0]).cast("string")).first()[0]
    recent_stored = stored.where(
        F.col(version_cols[0])
        >= F.lit(min_version).cast(stored.schema[version_cols[0]].dataType)
    )
    return filter_newer_than_stored(latest, recent_stored, version_cols)


def build_batch_log(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute upsert metrics for each batch from per-link row counts, without applying the batches.

    For each of its links, a batch removes exactly the rows from the previous load that contained that link.
    """
    loads = stored.select("job_link").unionByName(
        batches.select("job_link", "batch_date"), allowMissingColumns=True
    )
    has_link = F.col("job_link").isNotNull()
    # The window runs after aggregation, so it sees one row per link and load regardless of duplicates.
    link_window = Window.partitionBy("job_link").orderBy("batch_date")
    link_counts = loads.groupBy("job_link", "batch_date").agg(
        F.count("*").alias("added")
    )
    link_counts = link_counts.withColumn(
        "removed", F.when(has_link, F.lag("added").over(link_window))
    )
    load_metrics = link_counts.groupBy("batch_date").agg(
        F.sum("added").alias("incoming_rows"),
        F.sum(F.when(has_link, 0).otherwise(F.col("added"))).alias("null_link_rows"),
        F.count_if(has_link & F.col("removed").isNull()).alias("new_links"),
        F.count("removed").alias("replaced_links"),
        F.coalesce(F.sum("removed"), F.lit(0)).alias("removed_rows"),
    )
    # The unpartitioned window for the running total sees only one row per date.
    table_rows = F.sum(F.col("incoming_rows") - F.col("removed_rows")).over(
        Window.orderBy("batch_date")
    )
    return load_metrics.withColumn("table_rows", table_rows).where(
        F.col("batch_date").isNotNull()
    )


def build_version_history(batches: DataFrame) -> DataFrame:
    """Build the SCD Type 2 version history of each link. ``valid_to`` is exclusive.

    Changes are detected by SHA-256 content hash, so descriptions are never shuffled. Rows are deduplicated
    to one snapshot per link and day before being sorted by date.
    """
    content_hash = F.sha2(F.to_json(F.struct(*VERSIONED_COLUMNS)), 256).alias("content")
    hashed = batches.dropna(subset=["job_link"]).select(
        "job_link", "batch_date", "fetched_at", "row_id", content_hash
    )
    daily_snapshots = first_per_key(
        hashed, ["job_link", "batch_date"], [F.desc("fetched_at"), F.desc("row_id")]
    )

    link_window = Window.partitionBy("job_link").orderBy("batch_date")
    versions = (
        daily_snapshots.withColumn(
            "changed", ~F.col("content").eqNullSafe(F.lag("content").over(link_window))
        )
        .withColumn("version_no", F.count_if("changed").over(link_window).cast("int"))
        .groupBy("job_link", "version_no")
        .agg(
            F.min_by("row_id", "batch_date").alias("row_id"),
            F.min("batch_date").alias("valid_from"),
            F.count("*").alias("batches"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("job_link").orderBy("version_no")
            ),
        )
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return versions.select(
        "job_link",
        "version_no",
        "row_id",
        "valid_from",
        "valid_to",
        "batches",
        is_current,
    )
