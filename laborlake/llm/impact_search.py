"""Exact top-k inner product search, evaluated score-at-a-time on an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards of bounded size. Within a shard, rows with the same quantized value
in a dimension form a segment of postings. A query adds whole segments to per-row accumulators in descending
order of impact. It terminates early once an upper bound on the remaining impacts prunes all but a few
candidates, which are then rescored exactly. Each (query block, shard) pair is processed in a separate task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.operators.joins import repartition_by_key
from laborlake.operators.ranking import top_per_key
from laborlake.session import get_shuffle_partitions
from laborlake.sources.scratch import written

_LEVELS = 32
# Number of pruning rounds over the postings, and the candidate count at which to stop early and rescore exactly.
_ATTEMPTS, _MAX_RESCORED = 8, 256
# With fewer queries per block, copying a shard to another task costs more time than it saves.
_MIN_BLOCK_QUERIES = 256
# Integer dot products below this bound are exact in double precision.
_MAX_EXACT_DOUBLE = 2.0**53
_SCORE_RANGE = np.iinfo(np.int64)
_SHARD_SCHEMA = (
    "ids array<long>, components array<double>, error array<double>, "
    "dimension array<long>, value array<double>, size array<long>, postings array<int>"
)


class _Shard(NamedTuple):
    """Vectors sorted by id, quantization ``error`` per dimension, and ``dimension``, ``value``, ``size`` per segment."""

    ids: np.ndarray
    components: np.ndarray
    error: np.ndarray
    dimension: np.ndarray
    value: np.ndarray
    size: np.ndarray
    postings: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: float = 1024.0) -> DataFrame:
    """Quantize each ``embedding`` component x to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    The resulting integers are stored as doubles, which represent them exactly at any magnitude. Rows with a null
    id, a null embedding, or a null or non-finite component are dropped. For duplicate ids, the lexicographically
    greatest vector is kept.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < _MAX_EXACT_DOUBLE, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_embeddings = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    vectors = valid_embeddings.select(
        F.col("vec_id").cast("long"), F.transform("embedding", quantize).alias("vector")
    )
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    rows = vectors.to_numpy()
    matrix = np.zeros((len(rows), width or max(1, *map(len, rows))))
    for target, row in zip(matrix, rows):
        target[: len(row)] = row[: len(target)]
    return matrix


def _index_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"])
    step = np.abs(vectors).max(axis=0) // _LEVELS + 1
    levels = ((vectors + step // 2) // step).astype(np.int64)
    row_indices, dimension = np.nonzero(levels)
    segment_keys = (
        dimension * (2 * _LEVELS + 1) + levels[row_indices, dimension] + _LEVELS
    )
    unique_keys, size = np.unique(segment_keys, return_counts=True)
    dimension, level = np.divmod(unique_keys, 2 * _LEVELS + 1)
    postings = row_indices[np.argsort(segment_keys, kind="stable")].astype(np.int32)
    value = (level - _LEVELS) * step[dimension]
    shard = _Shard(
        rows["vec_id"].to_numpy(),
        vectors.ravel(),
        step // 2,
        dimension,
        value,
        size,
        postings,
    )
    return pa.table(
        {
            "shard": [key[0].as_py()],
            **{name: [array] for name, array in shard._asdict().items()},
        }
    )


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products as int64, falling back to arbitrary-precision integers if doubles could round."""
    if (np.abs(vectors) @ np.abs(query) < _MAX_EXACT_DOUBLE).all():
        return (vectors @ query).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(vectors) @ to_python_int(query)


def _search_shard(
    shard: _Shard, query: np.ndarray, eligible_rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact scores of the top ``k`` eligible rows in a shard."""
    vectors = shard.components.reshape(len(shard.ids), -1)
    impacts = query[shard.dimension] * shard.value
    order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
    impacts = impacts[order]
    dimension = shard.dimension[order]
    size = shard.size[order]
    starts = (np.cumsum(shard.size) - shard.size)[order]
    offsets = np.append(0, np.cumsum(size))
    # Allow for the worst-case quantization error, plus a conservative margin for floating-point rounding.
    max_error = np.abs(query) @ shard.error
    tolerance = max_error + (max_error + np.abs(impacts).sum()) * 2.0**-40

    accumulators = np.zeros(len(shard.ids))
    candidates = eligible_rows
    boundaries = np.searchsorted(offsets, np.linspace(0, offsets[-1], _ATTEMPTS + 1))
    for start, stop in zip(boundaries, boundaries[1:]):
        if len(candidates) <= max(k, _MAX_RESCORED) or not np.isfinite(tolerance):
            break
        batch = slice(start, stop)
        postings = shard.postings[
            np.repeat(starts[batch] - offsets[batch], size[batch])
            + np.arange(offsets[start], offsets[stop])
        ]
        accumulators += np.bincount(
            postings, np.repeat(impacts[batch], size[batch]), len(accumulators)
        )
        # A row is in at most one segment per dimension, so each dimension's largest remaining impact bounds its gain.
        max_gains = np.zeros(len(query))
        np.maximum.at(max_gains, dimension[stop:], impacts[stop:])
        current_top_k = candidates[np.argpartition(accumulators[candidates], -k)[-k:]]
        threshold = (vectors[current_top_k] @ query).min()
        candidates = candidates[
            accumulators[candidates] + max_gains.sum() + tolerance >= threshold
        ]
    scores = _exact_scores(vectors[candidates], query)
    top_k = np.argsort(-scores, kind="stable")[:k]
    return shard.ids[candidates[top_k]], scores[top_k]


def _partition_id(num_partitions: int) -> Column:
    """Assign each vector to one of ``num_partitions`` partitions by hashing ``vec_id``."""
    return F.pmod(F.xxhash64("vec_id"), num_partitions)


def _partition_count(rows: int, rows_per_partition: int) -> int:
    return max(-(-rows // rows_per_partition), 1)


def _block_count(
    num_queries: int, block_queries: int, num_shards: int, tasks: int
) -> int:
    """Return the number of query blocks.

    The index is replicated for each block, so blocks are kept full unless that would leave tasks idle.
    """
    return max(
        _partition_count(num_queries, block_queries),
        min(tasks // num_shards, num_queries // _MIN_BLOCK_QUERIES),
    )


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """Build a persistable index from :func:`quantize_embeddings` output, with one row per shard.

    Each shard holds about ``shard_rows`` vectors and takes 12 bytes per component, so lower ``shard_rows`` for
    vectors with thousands of dimensions.
    """
    shard_id = _partition_id(_partition_count(vectors.count(), shard_rows))
    shards = vectors.select("vec_id", "vector", shard_id.alias("shard")).groupBy(
        "shard"
    )
    return shards.applyInArrow(_index_shard, f"shard long, {_SHARD_SCHEMA}")


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` must also come from :func:`quantize_embeddings`. Ranks start at 1, with ties broken by ascending id.
    An index with fewer than ``k`` eligible vectors returns all of them. Vectors of different lengths are zero-padded.
    Other columns are ignored, and the result is empty if either input is empty. Each task holds one shard and
    up to about ``block_queries`` queries at a time. Scores are exact for components of any magnitude; an error is
    raised only if a returned score overflows 64 bits.
    """

    def search_block(shards: pa.Table, block: pa.Table) -> pa.Table:
        def iter_top_k() -> Iterator[np.ndarray]:
            shard = _Shard(
                *(shards[name][0].values.to_numpy() for name in _Shard._fields)
            )
            for query_id, query in zip(
                block["vec_id"].to_numpy(),
                _to_matrix(block["vector"], len(shard.error)),
            ):
                eligible_rows = np.flatnonzero(
                    (shard.ids != query_id) | (not skip_own_id)
                )
                ids, scores = _search_shard(shard, query, eligible_rows, k)
                clipped = np.clip(scores, _SCORE_RANGE.min, _SCORE_RANGE.max)
                yield np.stack(
                    [np.full(len(ids), query_id), ids, clipped, clipped != scores]
                ).astype(np.int64)

        matches = (
            np.hstack(list(iter_top_k()))
            if len(shards) and len(block)
            else np.empty((4, 0), np.int64)
        )
        return pa.table(list(matches), ["query_id", "vec_id", "score", "overflow"])

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    index, queries = written(index), written(queries.select("vec_id", "vector"))
    [max_shard_id] = index.agg(F.zeroifnull(F.max("shard"))).first()
    num_blocks = _block_count(
        queries.count(),
        block_queries,
        max_shard_id + 1,
        get_shuffle_partitions(index.sparkSession),
    )
    shards, blocks = (
        repartition_by_key(df, "shard", "block").groupBy("shard", "block")
        for df in (
            index.withColumn("block", explode_range(num_blocks)),
            queries.withColumn("block", _partition_id(num_blocks)).withColumn(
                "shard", explode_range(max_shard_id + 1)
            ),
        )
    )
    matches = shards.cogroup(blocks).applyInArrow(
        search_block, "query_id long, vec_id long, score long, overflow long"
    )
    ranked = top_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    error_message = F.format_string(
        "the score of %d against %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))
