"""Filter rows by key sets too large to broadcast, using a Bloom filter to avoid shuffling most non-matching rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.operators.joins import is_broadcastable, look_up
from laborlake.sources.scratch import written

# Maximum Bloom filter size in 64-bit words. Gives a 3% false positive rate with one million keys.
_WORDS = 1 << 19


def _word_and_bit(*key: Column | str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftrightunsigned(key_hash, 6) % _WORDS, bit_mask


class BloomFilter:
    """A single-hash Bloom filter over the rows of ``keys``. Its size is bounded, so it can always be broadcast."""

    def __init__(self, keys: DataFrame):
        word_index, bit_mask = _word_and_bit(*keys.columns)
        self._words = written(
            keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )

    def split(self, rows: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. ``key`` must have the filter's key types."""
        word_index, bit_mask = _word_and_bit(*key)
        hashed = rows.withColumns({"_word": word_index, "_bit": bit_mask})
        joined = hashed.join(F.broadcast(self._words), "_word", "left")
        might_contain = F.zeroifnull("_bits").bitwiseAND(F.col("_bit")) != 0
        return joined.where(might_contain).select(*rows.columns), joined.where(
            ~might_contain
        ).select(*rows.columns)


class KeySet:
    """A materialized ``table`` of distinct keys: broadcast if small, otherwise joined after Bloom filter pruning.

    Key comparison is null-safe. ``join`` is :func:`~laborlake.operators.joins.look_up` or a variant of it.
    """

    def __init__(self, table: DataFrame, join: Callable[..., DataFrame] = look_up):
        self.table = table
        self._join = join
        self._is_small = is_broadcastable(table)

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self.table)

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        if rows.select(*self.table.columns).dtypes != self.table.dtypes:
            return rows, rows.limit(0)
        return self._sieve.split(rows, *self.table.columns)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return self._join(
            rows,
            F.broadcast(self.table) if self._is_small else self.table,
            self.table.columns,
            how,
        )

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, plus possible false positives, without a shuffle."""
        return (
            self._joined(rows, "left_semi") if self._is_small else self._split(rows)[0]
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        return self._joined(rows if self._is_small else self.likely(rows), "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join). The input may be scanned twice."""
        if self._is_small:
            return self._joined(rows, "left_anti")
        candidates, non_matches = self._split(rows)
        return non_matches.unionByName(self._joined(candidates, "left_anti"))
