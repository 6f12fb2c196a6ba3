"""Measure term distribution divergence between the sources of a language, and find their distinctive terms.

A *group* is a (language, source) pair. It assigns each term in the language's vocabulary a *share* ``p``: its
relative frequency in parts per billion, smoothed to be nonzero. The distance between two shares is
``(p - q)**2 // (p + q)``. Summed over the vocabulary, this gives the divergence of two groups, known as
triangular discrimination (Topsøe, 2000). All arithmetic uses integers.

The vocabulary is partitioned into blocks of bounded size. Within a block, terms are sorted by their per-source
counts to make equal counts adjacent (Lemire and Kaser, 2011), and each group's column of shares is run-length
encoded. Columns are compared only at run boundaries, so the cost per pair scales with the number of runs rather
than the vocabulary size. No language or source is collected into a single task: each task processes one block for
two bands of sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.corpus import null_to_empty
from laborlake.llm.word_arrays import iter_batch_slices, split_words
from laborlake.operators.joins import repartition_by_key, salted_look_up
from laborlake.operators.ranking import top_per_key
from laborlake.sources.scratch import written, materialize_result

SCALE = 1_000_000_000
# Additive smoothing: the pseudocount added to every term count.
SMOOTHING = 2

_GROUP_KEY = ["lang", "source"]
_GROUP_BLOCK_KEY = [*_GROUP_KEY, "block"]
_SLICE_BYTES = 8 << 20
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


class TermProfiles(NamedTuple):
    """The two materialized tables returned by :func:`term_profiles`.

    ``terms`` has one row per language and term, with its ``block``, ``position`` in the block, ``lang_share`` and
    ``usage`` (the count in each source that contains it). ``groups`` has one row per group, with its smoothed
    total count (``mass``) and the number of ``blocks`` and ``sources`` in its language.
    """

    terms: DataFrame
    groups: DataFrame


def _count_slice(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies for a slice with a single sort by group, term and document."""
    terms = split_words(
        pa.array(
            [text.translate(_TERM_BYTES) for text in documents["text"].to_pylist()]
        )
    )
    lang_ids, source_ids = (
        documents[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEY
    )
    _, first_rows, doc_groups = np.unique(
        lang_ids * len(documents) + source_ids, return_index=True, return_inverse=True
    )
    occurrences = np.sort(
        (doc_groups[terms.owners] * len(terms.vocabulary) + terms.ids) * len(documents)
        + terms.owners
    )
    run_starts = np.flatnonzero(np.diff(occurrences // len(documents), prepend=-1))
    group_ids, term_ids = np.divmod(
        occurrences[run_starts] // len(documents), len(terms.vocabulary)
    )
    term_stats = {
        "term": terms.vocabulary.take(term_ids).cast(documents["text"].type),
        "count": np.diff(run_starts, append=len(occurrences)),
        "documents": np.add.reduceat(
            np.diff(occurrences, prepend=-1) > 0, run_starts, dtype=np.int64
        ),
    }
    return pa.record_batch(
        {name: documents[name].take(first_rows[group_ids]) for name in _GROUP_KEY}
        | term_stats
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
            yield _count_slice(batch[row_slice])


def _build_vocabulary(texts: DataFrame, min_documents: int) -> DataFrame:
    counts = texts.mapInArrow(
        _count_terms,
        "lang string, source string, term binary, count long, documents long",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("count", "documents")]
    return (
        counts.groupBy(*_GROUP_KEY, F.col("term").cast("string").alias("term"))
        .agg(*sum_exprs)
        .groupBy("lang", "term")
        .agg(
            *sum_exprs,
            F.sort_array(F.collect_list(F.struct("source", "count"))).alias("usage"),
        )
        .where(F.col("documents") >= min_documents)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _smoothed_share(count: Column, total_count: Column) -> Column:
    # Cast to decimal because a count of ten billion would overflow 64 bits once scaled.
    return 1 + _integer_divide(
        (count + SMOOTHING).cast("decimal(20)") * SCALE, total_count
    )


def term_profiles(
    documents: DataFrame, min_documents: int = 10, terms_per_block: int = 4096
) -> TermProfiles:
    """Count terms by ``lang`` and ``source`` in a single pass over the full ``text`` column.

    A term is a sequence of lowercased ASCII letters and non-ASCII characters. Each language keeps the terms that
    occur in at least ``min_documents`` of its rows. Nulls are treated as empty strings, so null and empty sources
    are merged. Groups with no terms are kept, duplicate rows are counted each time, and other columns are ignored.
    """
    key_cols = [null_to_empty(name).alias(name) for name in _GROUP_KEY]
    texts = documents.select(
        *key_cols, null_to_empty("text").cast("binary").alias("text")
    )
    vocabulary = materialize_result(
        documents.sparkSession, lambda: _build_vocabulary(texts, min_documents)
    )

    term_counts = vocabulary.select("lang", F.inline("usage"))
    zero_counts = documents.select(*key_cols, F.lit(0).alias("count"))
    group_totals = written(
        zero_counts.union(term_counts)
        .groupBy(*_GROUP_KEY)
        .agg(F.sum("count").alias("count"))
    )
    lang_stats = written(
        group_totals.groupBy("lang")
        .agg(F.count("*").alias("sources"), F.sum("count").alias("lang_count"))
        .join(
            vocabulary.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left"
        )
        .fillna(0, "terms")
        .withColumn(
            "blocks", _integer_divide(F.col("terms"), F.lit(terms_per_block)) + 1
        )
    )
    total_pseudocount = SMOOTHING * F.col("terms")

    usage_window = Window.partitionBy("lang", "block").orderBy("usage", "term")
    terms = (
        salted_look_up(
            vocabulary, lang_stats, ["lang"], "inner", spread_by=F.xxhash64("term")
        )
        .withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
        .withColumn("position", F.row_number().over(usage_window) - 1)
        .withColumn(
            "lang_share",
            _smoothed_share(F.col("count"), F.col("lang_count") + total_pseudocount),
        )
    )
    groups = salted_look_up(group_totals, lang_stats, ["lang"], "inner").withColumn(
        "mass", F.col("count") + total_pseudocount
    )
    return TermProfiles(
        written(
            terms.select("lang", "term", "block", "position", "lang_share", "usage")
        ),
        written(groups.select(*_GROUP_KEY, "mass", "blocks", "sources")),
    )


def _group_blocks(profiles: TermProfiles) -> DataFrame:
    """Return one row per group and block. Adding the block to the join key spreads a large group across tasks."""
    return profiles.groups.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )


def run_length_encode_profiles(profiles: TermProfiles) -> DataFrame:
    """Run-length encode the term counts of each group and block as ascending run ``ends`` and their ``shares``.

    Terms missing from a group are never materialized; their runs are inferred from gaps between the other runs.
    """
    position = F.col("position")
    count = F.col("count")

    def make_run(end: Column, run_count: Column) -> Column:
        return F.struct(
            end.cast("int").alias("end"), run_count.cast("long").alias("count")
        )

    window = Window.partitionBy(*_GROUP_BLOCK_KEY).orderBy("position")
    follows_gap = F.lag(position, 1, -1).over(window) < position - 1
    run_continues = (F.lead(position).over(window) == position + 1) & (
        F.lead(count).over(window) == count
    )
    gap_run = make_run(position, F.lit(0))
    current_run = make_run(position + 1, count)
    completed_runs = F.array(
        F.when(follows_gap, gap_run),
        F.when(~run_continues.eqNullSafe(True), current_run),
    )
    block_runs = (
        profiles.terms.select("lang", "block", "position", F.inline("usage"))
        .select(*_GROUP_BLOCK_KEY, F.array_compact(completed_runs).alias("ending"))
        .groupBy(*_GROUP_BLOCK_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("ending"))).alias("runs"))
    )

    block_sizes = profiles.terms.groupBy("lang", "block").agg(
        F.count("*").alias("size")
    )
    group_blocks = _group_blocks(profiles).join(
        block_sizes.hint("shuffle_hash"), ["lang", "block"], "left"
    )
    group_blocks = group_blocks.join(block_runs.hint("merge"), _GROUP_BLOCK_KEY, "left")
    runs = F.coalesce("runs", F.array())
    has_trailing_gap = F.zeroifnull(F.array_max("runs.end")) < F.col("size")
    padded_runs = F.when(
        has_trailing_gap, F.array_append(runs, make_run(F.col("size"), F.lit(0)))
    ).otherwise(runs)
    shares = F.transform(
        "runs", lambda run: _smoothed_share(run["count"], F.col("mass"))
    )
    return group_blocks.withColumn("runs", padded_runs).select(
        *_GROUP_BLOCK_KEY,
        "sources",
        F.col("runs.end").alias("ends"),
        shares.alias("shares"),
    )


def _distance(
    ends: np.ndarray,
    shares: np.ndarray,
    other_ends: np.ndarray,
    other_shares: np.ndarray,
) -> int:
    """Compute the divergence of two run-length encoded columns. Both are constant between their merged boundaries."""
    boundaries = np.sort(np.concatenate([ends, other_ends]))
    p = shares[np.searchsorted(ends, boundaries)]
    q = other_shares[np.searchsorted(other_ends, boundaries)]
    return int(((p - q) ** 2 // (p + q)) @ np.diff(boundaries, prepend=0))


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute one block's divergences for the source pairs within a band or across two bands."""
    columns = list(zip(tile["ends"].to_numpy(), tile["shares"].to_numpy()))
    bands = tile["band"].to_pylist()
    partner_bands = tile["partner"].to_pylist()
    pairs = [
        (i, j)
        for i, j in combinations(range(len(tile)), 2)
        if partner_bands[i] == bands[j]
    ]
    distances = np.array(
        [_distance(*columns[i], *columns[j]) for i, j in pairs], np.int64
    )
    left_indices, right_indices = np.array(pairs, np.int64).reshape(-1, 2).T
    sources = [
        tile["source"].take(indices) for indices in (left_indices, right_indices)
    ]
    return pa.table(
        [tile["lang"].take(left_indices), *sources, distances],
        ["lang", "source", "other", "value"],
    )


def pair_divergences(profiles: TermProfiles, sources_per_band: int = 128) -> DataFrame:
    """Compute each group's divergence (``value``) from every ``other`` source in the same language.

    ``rank`` starts at 1 for the most divergent source, with ties broken by name. All values are 0 if the
    vocabulary is empty, and a language with a single source produces no rows.
    """
    num_bands = F.ceil(F.col("sources") / sources_per_band)
    tile_key = ["lang", "block", "low_band", "high_band"]
    tiles = (
        run_length_encode_profiles(profiles)
        .withColumn("band", F.pmod(F.xxhash64("source"), num_bands))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .withColumns(
            {
                "low_band": F.least("band", "partner"),
                "high_band": F.greatest("band", "partner"),
            }
        )
    )
    schema = "lang string, source string, other string, value long"
    block_distances = (
        repartition_by_key(tiles, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_compare_tile, schema)
    )
    pair_key = F.sort_array(F.array("source", "other")).alias("pair")
    both_directions = F.explode(F.map_from_arrays("pair", F.reverse("pair"))).alias(
        "source", "other"
    )
    pairs = (
        block_distances.groupBy("lang", pair_key)
        .agg(F.sum("value").alias("value"))
        .select("lang", both_directions, "value")
    )
    return pairs.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "other")
        ),
    )


def distinctive_terms(profiles: TermProfiles, limit: int = 10) -> DataFrame:
    """Return the terms present in each group that are most overrepresented relative to the whole language.

    ``value`` is the distance between the two shares. ``rank`` runs from 1 to at most ``limit``, with ties broken
    by term.
    """
    term_counts = profiles.terms.select(
        "lang", "block", "term", "lang_share", F.inline("usage")
    )
    term_counts = term_counts.join(
        _group_blocks(profiles).hint("shuffle_hash"), _GROUP_BLOCK_KEY
    )
    p, q = F.col("share"), F.col("lang_share")
    overrepresented = term_counts.withColumn(
        "share", _smoothed_share(F.col("count"), F.col("mass"))
    ).where(p > q)
    scored = overrepresented.select(
        *_GROUP_KEY, "term", _integer_divide((p - q) * (p - q), p + q).alias("value")
    )
    return top_per_key(scored, _GROUP_KEY, [F.desc("value"), "term"], limit, "rank")
