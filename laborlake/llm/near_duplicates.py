"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

1. Exact duplicates are removed. BagMinHash signatures are split into LSH bands, and each band hash is a bucket key.
2. Each bucket's members are compared with a small sample of them, the hubs. A pair's exact multiset overlap is
   verified at most once, and only if its parity sketches (Sandes, Teodoro and Melo, "Bitmap filter", 2020)
   can't rule it out. Similar pairs are merged into clusters, and a bucket is resolved once all its remaining
   members are in one cluster.
3. Unresolved buckets hold documents that overlap but fall below the threshold, often thousands that share a
   passage. Prefix filtering re-buckets them by their rarest shingles, one of which any similar pair must share
   (Xiao, Wang, Lin and Yu, 2008). Step 2 is repeated on the pairs that also share a band, with four times as
   many hubs each iteration, until every bucket is resolved.

No bucket is capped, so no link between two of its members is lost. To handle skew, buckets are only aggregated,
joined so that adaptive query execution can split them, or divided into tiles of bounded size. Texts generated from
one template with few variations have no rare shingles, so the number of sketch comparisons among them is quadratic.
Their bags are compared only if they are close to the threshold or too long for a sketch (about 2,000 words or more).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.bag_minhash import bag_signatures
from laborlake.llm.corpus import (
    join_on_doc_id,
    null_to_empty,
    uniform_draw,
    deduplicate_by_doc_id,
    unwrap_rows,
    words,
    wrap_rows,
)
from laborlake.llm.hashing import GOLDEN_GAMMA, mix64
from laborlake.operators.graph import connected_components
from laborlake.operators.joins import look_up, repartition_by_key, salted_look_up
from laborlake.operators.ranking import first_per_key
from laborlake.sources.scratch import written, materialize_result

_WORDS_PER_CHUNK = 1 << 16
_BAND_HUBS, _FIRST_SHINGLE_HUBS = 2, 8
# Approximate maximum number of a bucket's members, and likewise of its hubs, in one tile.
_TILE_SIDE = 1024
_TILE_KEY = ["bucket", "member_block", "hub_block"]
_SKETCH_COLUMNS = [f"parity_{i}" for i in range(16)]


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A similar pair is guaranteed to be found if it matches in ``min_bands`` bands. With the defaults, that
    fails for 1 in 80,000 pairs exactly at the threshold, and for 1 in 10**11 at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    min_bands: int = 3


class _ClusteringState(NamedTuple):
    """The ``class_id`` of each matched ``doc_id``, and the (``low``, ``high``) pairs verified so far."""

    classes: DataFrame
    verified: DataFrame


def _word_hashes(text_col: str) -> Column:
    return F.transform(words(F.lower(text_col)), lambda word: F.xxhash64(word))


def _shingle_bags(
    word_hashes: pa.ListArray, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingles and their counts. A text shorter than a shingle counts as one."""
    hashes = word_hashes.values.to_numpy().view(np.uint64)
    offsets = word_hashes.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        width = min(shingle_words, end - start)
        shingles = np.zeros(end - start - width + 1, np.uint64)
        for offset in range(start, start + width):
            shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
        yield np.unique(mix64(shingles), return_counts=True)


def _band_hashes(text_col: str, config: SimilarityConfig) -> Column:
    def compute_band_hashes(word_hashes: pa.Array) -> pa.Array:
        chunk_bounds = np.flatnonzero(
            np.diff(
                word_hashes.offsets.to_numpy()[:-1] // _WORDS_PER_CHUNK,
                prepend=-1,
                append=-1,
            )
        )
        signatures = [
            bag_signatures(
                list(_shingle_bags(word_hashes[start:end], config.shingle_words)),
                config.bands * config.band_size,
            )
            for start, end in zip(chunk_bounds, chunk_bounds[1:])
        ]
        bands = np.arange(config.bands, dtype=np.uint64)
        for components in np.hsplit(np.vstack(signatures), config.band_size):
            bands = mix64(bands * GOLDEN_GAMMA + components)
        return pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))

    return F.arrow_udf(compute_band_hashes, "array<long>")(_word_hashes(text_col))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each element flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * len(_SKETCH_COLUMNS)
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def _shingle_set(text_col: str, shingle_words: int) -> Column:
    """Return a text's ``shingles`` as a set with one distinct element per occurrence, plus its parity ``sketch``."""

    def expand_occurrences(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.repeat(
            shingles.view(np.int64) - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())

    def list_shingles(word_hashes: pa.Array) -> pa.Array:
        sets = [
            expand_occurrences(*bag)
            for bag in _shingle_bags(word_hashes, shingle_words)
        ]
        fields = [
            pa.array(values, pa.list_(pa.int64()))
            for values in (sets, list(map(parity_sketch, sets)))
        ]
        return pa.StructArray.from_arrays(fields, ["shingles", "sketch"])

    return F.arrow_udf(list_shingles, "shingles array<long>, sketch array<long>")(
        _word_hashes(text_col)
    )


def _meets_jaccard_threshold(
    overlap: Column, other_size: Column, threshold: float
) -> Column:
    return overlap / (F.col("size") + other_size - overlap) >= threshold


def _filter_unresolved_members(members: DataFrame, threshold: float) -> DataFrame:
    """Keep the members that could still match another cluster in their bucket.

    Each member has a ``bucket``, ``doc_id``, ``class_id``, bag ``size`` and ``reach``: an upper bound on the
    overlap that needs to be checked for it in this bucket.
    """
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("class_id") != F.max("class_id")).alias("is_mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    max_overlap = F.least("reach", "most_reach")
    can_match = _meets_jaccard_threshold(
        max_overlap, F.greatest("least_size", max_overlap), threshold
    )
    return look_up(
        members, bucket_stats.where("is_mixed"), ["bucket"], "left_semi", [can_match]
    )


def _get_docs_with_min_bands(members: DataFrame, min_bands: int) -> DataFrame:
    return (
        members.groupBy("doc_id")
        .count()
        .where(F.col("count") >= min_bands)
        .select("doc_id")
    )


def _with_cluster_ids(members: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = members.drop("class_id").join(clusters, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters along ``edges``, returning each matched ``doc_id`` and its cluster's minimum id as ``class_id``."""
    if edges.isEmpty():
        return clusters
    components = written(
        connected_components(clusters.union(edges).toDF("source", "target"))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return written(
        look_up(components, min_ids, ["component"]).select(
            F.col("node").alias("doc_id"), "class_id"
        )
    )


def _with_hubs(members: DataFrame, hub_count: int) -> DataFrame:
    """Flag about ``hub_count`` members per bucket with ``is_hub``, and add the member and hub block counts.

    Hubs are sampled from outside the bucket's largest cluster, whose members need no comparison with each other.
    """
    draw = uniform_draw("doc_id", F.lit(hub_count))
    # The member with the fewest rare shingles is the most likely to be similar to the others.
    sort_key = F.col("size") - F.col("reach") + draw
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("count"), F.min(sort_key).alias("first")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.min("first").alias("first"),
        F.max_by("class_id", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.ceil(F.sum("count") / _TILE_SIDE).alias("member_blocks"),
    )
    is_sampled = (F.col("class_id") != F.col("largest")) & (
        draw * F.col("outsiders") < hub_count
    )
    return look_up(
        members, bucket_stats.where("outsiders > 0"), ["bucket"], "inner"
    ).select(
        *members.columns,
        (is_sampled | (sort_key == F.col("first"))).alias("is_hub"),
        "member_blocks",
        F.ceil(F.least("outsiders", F.lit(hub_count)) / _TILE_SIDE).alias("hub_blocks"),
    )


def _assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row to one block of ``side``, replicate it across the blocks of ``other_side``, and repartition."""
    salted = df.withColumn(
        f"{side}_block", F.pmod(F.xxhash64("doc_id"), f"{side}_blocks") + 1
    )
    replicated = salted.withColumn(
        f"{other_side}_block", F.explode(F.sequence(F.lit(1), f"{other_side}_blocks"))
    )
    return repartition_by_key(replicated, *_TILE_KEY)


def _generate_hub_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return candidate member-hub pairs as (``low``, ``high``), with ``hub_id`` identifying the hub.

    ``members`` must include the sketch columns and, unless the buckets are LSH bands, ``bands``.
    """
    hub_aliases = {name: f"hub_{name}" for name in members.columns if name != "bucket"}
    hubs = _assign_tiles(members.where("is_hub"), "hub", "member").withColumnsRenamed(
        hub_aliases
    )
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(hub_aliases[name])))
        for name in _SKETCH_COLUMNS
    )
    is_candidate = (
        (F.col("class_id") != F.col("hub_class_id"))
        & (~F.col("is_hub") | (F.col("doc_id") > F.col("hub_doc_id")))
        & _meets_jaccard_threshold(
            F.least("reach", "hub_reach"), F.col("hub_size"), threshold
        )
        & _meets_jaccard_threshold(
            (F.col("size") + F.col("hub_size") - hamming_distance) / 2,
            F.col("hub_size"),
            threshold,
        )
    )
    if "bands" in members.columns:
        is_candidate &= F.arrays_overlap("bands", "hub_bands")
    return (
        _assign_tiles(members, "member", "hub")
        .join(hubs.hint("merge"), _TILE_KEY)
        .where(is_candidate)
        .groupBy(
            F.least("doc_id", "hub_doc_id").alias("low"),
            F.greatest("doc_id", "hub_doc_id").alias("high"),
        )
        .agg(F.min("hub_doc_id").alias("hub_id"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Set ``is_similar`` by exact Jaccard similarity. Hub bags are joined first, while the rows are still narrow."""
    member_id = F.when(F.col("hub_id") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    hub_bags = bags.select(
        F.col("doc_id").alias("hub_id"), F.col("shingles").alias("hub_shingles")
    )
    joined = look_up(
        pairs.withColumn("doc_id", member_id), hub_bags, ["hub_id"], "inner"
    ).join(bags, "doc_id")
    is_similar = _meets_jaccard_threshold(
        F.size(F.array_intersect("shingles", "hub_shingles")),
        F.size("hub_shingles"),
        threshold,
    )
    return written(joined.select("low", "high", is_similar.alias("is_similar")))


def _compare_with_hubs(
    members: DataFrame,
    bags: DataFrame,
    state: _ClusteringState,
    hub_count: int,
    threshold: float,
) -> tuple[DataFrame, _ClusteringState]:
    """Compare each bucket's members with its hubs, and return the unresolved members and the updated state."""
    flagged = written(_with_hubs(members, hub_count))
    pairs = _generate_hub_pairs(
        flagged.join(bags.drop("shingles", "size"), "doc_id"), threshold
    )
    verified = _verify_candidate_pairs(
        pairs.join(state.verified, ["low", "high"], "left_anti"), bags, threshold
    )
    clusters = _merge_clusters(
        state.classes, verified.where("is_similar").select("low", "high")
    )
    non_hubs = written(
        _with_cluster_ids(
            flagged.where("NOT is_hub").select(*members.columns), clusters
        )
    )
    return _filter_unresolved_members(non_hubs, threshold), _ClusteringState(
        clusters, state.verified.union(verified.select("low", "high"))
    )


def _bucket_by_rare_shingles(bags: DataFrame, threshold: float) -> DataFrame:
    """Bucket documents by their rarest shingles (prefix filtering).

    Two similar bags from different clusters both land in the bucket of their rarest shared shingle. Shingles
    that occur in exactly the same bags, such as those of a shared passage, map to a single bucket.
    """
    shingles = bags.select(
        "doc_id", "class_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        (F.min("class_id") != F.max("class_id")).alias("is_mixed"),
    )
    shared_shingles = look_up(
        shingles, shingle_stats.where("is_mixed"), ["shingle"], "inner"
    )
    members = shared_shingles.groupBy(
        "doc_id", "class_id", "size", "holders", "bucket"
    ).count()
    # The overlap of two bags is limited to their rarest shared shingle and the more frequent ones.
    max_overlap = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "bucket")
    )
    prefix_members = members.withColumn("reach", max_overlap).where(
        F.col("reach") / F.col("size") >= threshold
    )
    return prefix_members.drop("holders", "count")


def _cluster_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    threshold = config.threshold
    digest = F.unhex(F.sha2(null_to_empty("text"), 256)).alias("digest")
    signatures = written(
        texts.select("doc_id", digest, _band_hashes("text", config).alias("bands"))
    )
    deduplicated = written(first_per_key(signatures, ["digest"], ["doc_id"]))

    bands = deduplicated.select("doc_id", F.explode("bands").alias("bucket"))
    collisions = written(
        look_up(
            bands,
            bands.groupBy("bucket").count().where("count > 1"),
            ["bucket"],
            "left_semi",
        )
    )
    candidates = join_on_doc_id(
        texts, _get_docs_with_min_bands(collisions, config.min_bands)
    )
    bags = candidates.select(
        "doc_id", _shingle_set("text", config.shingle_words).alias("bag")
    )
    sketch_cols = (
        F.col("bag.sketch")[i].alias(name) for i, name in enumerate(_SKETCH_COLUMNS)
    )
    bags = written(
        bags.select(
            "doc_id",
            "bag.shingles",
            F.size("bag.shingles").cast("long").alias("size"),
            *sketch_cols,
        )
    )

    members = collisions.join(
        bags.selectExpr("doc_id", "doc_id AS class_id", "size", "size AS reach"),
        "doc_id",
    )
    empty_pairs = members.select("doc_id", "class_id").limit(0)
    state = _ClusteringState(empty_pairs, empty_pairs.toDF("low", "high"))
    members, state = _compare_with_hubs(
        written(members), bags, state, _BAND_HUBS, threshold
    )

    unresolved = _get_docs_with_min_bands(members, config.min_bands).join(
        deduplicated.drop("digest"), "doc_id"
    )
    bags = written(bags.join(_with_cluster_ids(unresolved, state.classes), "doc_id"))
    members = _filter_unresolved_members(
        written(_bucket_by_rare_shingles(bags, threshold)), threshold
    )
    hub_count = _FIRST_SHINGLE_HUBS
    while not (members := written(members)).isEmpty():
        members, state = _compare_with_hubs(
            members, bags.drop("class_id"), state, hub_count, threshold
        )
        hub_count *= 4

    clusters_by_digest = _with_cluster_ids(
        deduplicated.select("doc_id", "digest"), state.classes
    ).drop("doc_id")
    digests = signatures.select("doc_id", "digest")
    return salted_look_up(
        digests, clusters_by_digest, ["digest"], spread_by=F.xxhash64("doc_id")
    ).select("doc_id", "class_id")


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``: the minimum id in its connected component of near duplicates.

    Shingles are built from lowercased, whitespace-delimited words. Similarity is weighted Jaccard (the sum of
    per-shingle minimum counts over the sum of maximum counts), and the threshold is inclusive. Texts shorter
    than a shingle match only if their words are equal, so all null and blank texts form one cluster. Rows are
    deduplicated with :func:`~laborlake.llm.corpus.deduplicate_by_doc_id`. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_doc_id(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    return materialize_result(
        documents.sparkSession, lambda: _cluster_texts(texts, config)
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the minimum id in each cluster from :func:`cluster_near_duplicates`, unchanged."""
    documents = deduplicate_by_doc_id(documents)
    representatives = cluster_near_duplicates(documents, config).where(
        "doc_id = class_id"
    )
    return unwrap_rows(
        join_on_doc_id(wrap_rows(documents, "doc_id"), representatives, "left_semi")
    )
