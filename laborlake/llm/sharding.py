"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair is hashed to a score, and the record is assigned to the highest-scoring shard. A shard's
score is independent of the other shards. Adding a shard or increasing its weight therefore only moves records to
that shard, in proportion to the added weight, and draining a shard only moves that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm.corpus import (
    with_shuffled_row_number,
    uniform_draw,
    unwrap_rows,
    wrap_rows,
)

_NARROW_INTEGERS = ("tinyint", "smallint", "int")


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the key's shard as an index into ``weights``. A shard with weight 0 receives no keys.

    Integer keys map to the same shard regardless of their type's width.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    key = F.col(key) if isinstance(key, str) else key
    is_narrow = F.typeof(key).isin(*_NARROW_INTEGERS)
    long_key = key.cast("string").try_cast("long")

    def score_shard(weight: Column, shard: Column) -> Column:
        draw = F.when(is_narrow, uniform_draw(long_key, shard)).otherwise(
            uniform_draw(key, shard)
        )
        return F.struct((-weight / F.ln(draw)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    id_col: str = "doc_id",
    key: Column | str | None = None,
) -> DataFrame:
    """Assign each record a ``shard`` and a ``slot``, its contiguous zero-based index within the shard.

    ``key`` is the shard key and defaults to ``id_col``; pass the text column to colocate identical texts.
    Slots follow a deterministic shuffle of the shard's records. Null is a valid key, and duplicate rows get
    adjacent slots. Existing ``shard`` and ``slot`` columns are replaced, and all others pass through
    regardless of size. Empty input returns no rows.
    """
    shard = shard_for_key(id_col if key is None else key, weights)
    [(_, id_type)] = records.select(id_col).dtypes
    normalized_id = (
        F.col(id_col).cast("long") if id_type in _NARROW_INTEGERS else F.col(id_col)
    )
    sharded = wrap_rows(records, normalized_id.alias("id"), shard.alias("shard"))
    numbered = with_shuffled_row_number(
        sharded, "shard", "id", "slot", ties=[F.xxhash64(F.to_json("row"))]
    )
    return unwrap_rows(numbered, shard=F.col("shard"), slot=F.col("slot"))


def find_moved_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: Column | str = "doc_id",
) -> DataFrame:
    """Return the records that change shard under the new weights, with their ``old_shard`` and ``new_shard``.

    Existing columns with those names are replaced, and all others pass through. Null is a valid key,
    duplicate rows move together, and empty input returns no rows.
    """
    shards = {
        "old_shard": shard_for_key(key, old_weights),
        "new_shard": shard_for_key(key, new_weights),
    }
    return records.withColumns(shards).where("old_shard != new_shard")


def write_shards(
    sharded: DataFrame, path: str, records_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned as ``shard=S/part=P`` and sorted by slot.

    ``path`` must not exist. An existing ``part`` column is replaced. Null values and duplicate rows are
    preserved, and empty input produces a directory with no data files.
    """
    parts = sharded.withColumn(
        "part", F.floor(F.col("slot") / records_per_file)
    ).repartition("shard", "part")
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
