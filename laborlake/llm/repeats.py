"""Exact substring deduplication with a distributed suffix array, keeping each passage's first occurrence.

A window is a ``min_bytes``-byte substring of one document. Its anchor (minimizer) is the shorter substring in it
with the minimum hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so identical windows have the same anchor
at the same offset, and adjacent windows usually share an anchor. The suffix array indexes only the anchors:

1. Discard windows whose anchor occurs only once, as they are unique. This step shuffles hashes, not text.
2. For each remaining anchor, extract the text segment that its windows span. Segments are deduplicated before
   the shuffle, keeping the earliest. Skewed anchors, with too many distinct segments, are replaced by longer ones.
3. Suffix-sort blocks of anchors in both directions. The longest common extensions of adjacent suffixes identify
   identical windows, and therefore their first occurrences.

Hashes are used only to group candidates. Collisions affect runtime but never the result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from laborlake.functions.arrays import with_value
from laborlake.llm.corpus import (
    join_on_doc_id,
    null_to_empty,
    deduplicate_by_doc_id,
    unwrap_rows,
    wrap_rows,
)
from laborlake.llm.hashing import GOLDEN_GAMMA, powers, prefix_hashes
from laborlake.llm.suffix_sort import sort_suffixes
from laborlake.operators.joins import broadcast_if_small
from laborlake.session import get_shuffle_partitions
from laborlake.sources.scratch import written, materialize_result

MAX_SEGMENTS_PER_ANCHOR = 1024
_SEGMENTS_PER_BLOCK = 8192
# Number of windows per slice when hashing long texts, and the batch size for returning segments to Spark.
_SLICE_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
# A range covers the windows whose offsets lie between ``start`` (inclusive) and ``end`` (exclusive).
_RANGE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
)
_ANCHORED_RANGE_SCHEMA = _RANGE_SCHEMA.append(pa.field("anchor", pa.int64()))
_SEGMENT_SCHEMA = pa.schema(
    [*_ANCHORED_RANGE_SCHEMA, ("lead", pa.int64()), ("content", pa.binary())]
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_by_anchor(
    passages: DataFrame, min_bytes: int, anchor_bytes: int, schema: pa.Schema
) -> DataFrame:
    """Split passages (``doc_id``, ``start``, ``content``) into ranges of windows that share an ``anchor``.

    With the segment schema, each range also includes its ``content`` and ``lead``, the anchor's byte offset in it.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        forward, inverse = (
            powers(pow(int(GOLDEN_GAMMA), sign, 1 << 64), _SLICE_SIZE + min_bytes)
            for sign in (1, -1)
        )
        inverse *= GOLDEN_GAMMA
        positions = np.arange(len(forward), dtype=np.uint64)
        for doc_id, start, passage in zip(
            batch["doc_id"].to_pylist(), batch["start"].to_pylist(), batch["content"]
        ):
            passage_bytes = passage.as_py()
            for offset in range(0, len(passage_bytes) - min_bytes + 1, _SLICE_SIZE):
                content = passage_bytes[offset : offset + _SLICE_SIZE + min_bytes - 1]
                prefix_sums = prefix_hashes(np.frombuffer(content, np.uint8), forward)
                count = len(prefix_sums) - anchor_bytes
                hashes = (prefix_sums[anchor_bytes:] - prefix_sums[:count]) * inverse[
                    :count
                ]
                minima = _sliding_minimum(
                    hashes & ~_POSITION_MASK | positions[:count],
                    min_bytes - anchor_bytes + 1,
                )
                bounds = np.concatenate(
                    ([0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)])
                )
                anchors = (minima[bounds[:-1]] & _POSITION_MASK).view(np.int64)
                doc_pos = bounds + (start + offset)
                columns = [
                    np.full(len(anchors), doc_id),
                    doc_pos[:-1],
                    doc_pos[1:],
                    hashes[anchors].view(np.int64),
                ]
                if "content" in schema.names:
                    segments = [
                        content[first : end + min_bytes - 1]
                        for first, end in zip(bounds, bounds[1:])
                    ]
                    columns += [anchors - bounds[:-1], np.array(segments, object)]
                yield columns

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranges in map(split_batch, batches):
            while True:
                buffer, row_count = [], 0
                while row_count < _SLICE_SIZE and (columns := next(ranges, None)):
                    buffer.append(columns)
                    row_count += len(columns[0])
                if not buffer:
                    break
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*buffer)], schema=schema
                )

    return passages.select("doc_id", "start", "content").mapInArrow(
        find_anchors, from_arrow_schema(schema)
    )


def _subtract_ranges(ranges: DataFrame, excluded: DataFrame) -> DataFrame:
    """Subtract the disjoint subranges in ``excluded`` from ``ranges``, which must not overlap or be adjacent."""
    endpoints = ranges.selectExpr(
        "doc_id", "stack(2, start, start, end, NULL) AS (start, end)"
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    gaps = endpoints.unionByName(excluded).select(
        "doc_id", "end", F.lead("start").over(doc_window)
    )
    return gaps.toDF("doc_id", "start", "end").where("start < end")


def _find_candidate_ranges(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the ranges of windows whose anchor occurs more than once."""
    full_ranges = texts.withColumns(
        {"start": F.lit(0), "end": F.length("content") - min_bytes + 1}
    ).where("end > 0")
    # A unique anchor has only one row, so the min aggregates return its range.
    unique_ranges = (
        _split_by_anchor(full_ranges, min_bytes, anchor_bytes, _ANCHORED_RANGE_SCHEMA)
        .groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in _RANGE_SCHEMA.names),
        )
        .where("count = 1")
    )
    return written(
        _subtract_ranges(
            full_ranges.select(*_RANGE_SCHEMA.names),
            unique_ranges.select(*_RANGE_SCHEMA.names),
        )
    )


def _extract_range_content(
    texts: DataFrame, ranges: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract each range's ``content``. Ranges are grouped by document before the join, so each text is read once."""

    def extract_passages(content: Column) -> Column:
        def extract_passage(bounds: Column) -> Column:
            passage = F.substring(
                content,
                bounds["start"] + 1,
                bounds["end"] - bounds["start"] + min_bytes - 1,
            )
            return F.struct(bounds["start"].alias("start"), passage.alias("content"))

        return F.transform("ranges", extract_passage)

    doc_ranges = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    return join_on_doc_id(texts, doc_ranges).select(
        "doc_id", F.inline(with_value(F.col("content"), extract_passages))
    )


def _deduplicate_segments(
    passages: DataFrame, min_bytes: int, anchor_sizes: list[int]
) -> list[DataFrame]:
    """Return the earliest occurrence of each segment with a non-skewed anchor, one DataFrame per anchor size used."""
    anchor_bytes, *longer_sizes = anchor_sizes
    # Pack (doc_id, start) into one decimal, which unlike a struct can be aggregated without sorting.
    earliest = F.min(F.col("doc_id").cast("decimal(19)") * (1 << 32) + F.col("start"))
    start = F.pmod(earliest, 1 << 32)
    segments = written(
        _split_by_anchor(passages, min_bytes, anchor_bytes, _SEGMENT_SCHEMA)
        .groupBy("anchor", "lead", "content")
        .agg(
            ((earliest - start) / (1 << 32)).cast("long").alias("doc_id"),
            start.cast("long").alias("start"),
        )
    )
    if not longer_sizes:
        return [segments]
    counts = segments.groupBy("anchor").count()
    skewed_anchors = broadcast_if_small(
        written(counts.where(F.col("count") > MAX_SEGMENTS_PER_ANCHOR))
    )
    if skewed_anchors.isEmpty():
        return [segments]
    reanchored = _deduplicate_segments(
        segments.join(skewed_anchors, "anchor", "left_semi"), min_bytes, longer_sizes
    )
    return [segments.join(skewed_anchors, "anchor", "left_anti"), *reanchored]


def _find_first_occurrences_in_block(block: pa.Table, min_bytes: int) -> pa.Table:
    """Return the ranges of windows that have no earlier duplicate within a block of segments."""
    doc_id, start, lead, anchor = (
        block[name].to_numpy() for name in ("doc_id", "start", "lead", "anchor")
    )
    order = np.lexsort((start + lead, doc_id, anchor))
    doc_id = doc_id[order]
    start = start[order]
    lead = lead[order]
    anchor = anchor[order]
    segments = block["content"].take(order).to_pylist()
    content = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(segment) for segment in segments])
    anchor_offsets = np.cumsum(sizes) - sizes + lead
    suffix_lengths = sizes - lead
    forward = sort_suffixes(content, anchor_offsets, suffix_lengths, anchor)
    backward = sort_suffixes(content[::-1], len(content) - anchor_offsets, lead, anchor)

    # Column c is the window that starts ``anchor_col - c`` bytes before the anchor. The first and last are padding.
    anchor_col = lead.max() + 1
    is_first = np.zeros((len(anchor_offsets), anchor_col + 2), np.int8)
    for shift in range(anchor_col):
        segment_ids = np.flatnonzero(
            (lead >= shift) & (suffix_lengths >= min_bytes - shift)
        )
        window_keys = forward.classes(min_bytes - shift) * (
            len(anchor_offsets) + 1
        ) + backward.classes(shift)
        is_first[
            segment_ids[np.unique(window_keys[segment_ids], return_index=True)[1]],
            anchor_col - shift,
        ] = 1
    rows, columns = np.nonzero(np.diff(is_first))
    bounds = (start + lead)[rows] - anchor_col + columns + 1
    return pa.table(
        [doc_id[rows[::2]], bounds[::2], bounds[1::2]], schema=_RANGE_SCHEMA
    )


def _find_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that has repeated spans."""
    # The longest anchor is the window itself, which has only one segment.
    anchor_sizes = sorted({(min_bytes + 2) // 3, (3 * min_bytes + 3) // 4, min_bytes})
    candidates = _find_candidate_ranges(texts, min_bytes, anchor_sizes[0])
    passages = _extract_range_content(texts, candidates, min_bytes)
    segments = functools.reduce(
        DataFrame.unionByName, _deduplicate_segments(passages, min_bytes, anchor_sizes)
    )

    def deduplicate_block(block: pa.Table) -> pa.Table:
        return _find_first_occurrences_in_block(block, min_bytes)

    num_partitions = get_shuffle_partitions(texts.sparkSession)
    block_id = F.pmod(
        F.xxhash64("anchor"),
        max(segments.count() // _SEGMENTS_PER_BLOCK, num_partitions),
    ).cast("int")
    # Assign blocks round-robin. Hash partitioning would give some tasks twice as many blocks as others.
    blocks = (
        segments.withColumn("block", block_id)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )
    repeated = _subtract_ranges(
        candidates,
        blocks.applyInArrow(deduplicate_block, from_arrow_schema(_RANGE_SCHEMA)),
    )

    byte_ranges = repeated.withColumn("end", F.col("end") + min_bytes - 1)
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_span_start = F.col("start") > F.lag("end", 1, -1).over(doc_window)
    numbered = byte_ranges.withColumn("opens", is_span_start).withColumn(
        "span", F.count_if("opens").over(doc_window)
    )
    spans = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _with_spans(documents: DataFrame, min_bytes: int) -> DataFrame:
    if not 0 < min_bytes <= _SLICE_SIZE:
        raise ValueError(f"min_bytes must be from 1 to {_SLICE_SIZE}")
    documents = deduplicate_by_doc_id(documents)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        null_to_empty("text").cast("binary").alias("content"),
    )
    spans = materialize_result(
        documents.sparkSession, lambda: _find_repeated_spans(texts, min_bytes)
    )
    joined = join_on_doc_id(wrap_rows(documents, "doc_id"), spans, "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def mark_repeats(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``repeated_spans``, the maximal UTF-8 byte ranges of each document that duplicate earlier text.

    A byte is in a span if a window covering it also occurs earlier, either in a document with a smaller id or at
    a lower offset in the same one. Overlapping occurrences count, and windows never cross documents. Spans are
    sorted, with a zero-based ``start`` and an exclusive ``end``. Null, empty and short texts have no spans.
    Rows are deduplicated with :func:`~laborlake.llm.corpus.deduplicate_by_doc_id`. An existing ``repeated_spans``
    column is replaced, and all others pass through. Long texts are not truncated, and empty input returns no rows.
    """
    return unwrap_rows(_with_spans(documents, min_bytes), repeated_spans=F.col("spans"))


def _remove_spans(text: Column | str, spans: Column, whole_characters: bool) -> Column:
    def extract_remaining_parts(content: Column) -> Column:
        def align_to_char(position: Column, direction: int) -> Column:
            def skip_continuation_byte(offset: Column, _: Column) -> Column:
                is_continuation = F.substring(content, offset + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )
                return F.when(is_continuation, offset + direction).otherwise(offset)

            # A UTF-8 character has at most three continuation bytes.
            return (
                F.aggregate(F.lit([1, 2, 3]), position, skip_continuation_byte)
                if whole_characters
                else position
            )

        starts = F.transform(
            F.array_prepend(spans["end"], 0), lambda start: align_to_char(start, 1)
        )
        ends = F.transform(
            F.array_append(spans["start"], F.length(content)),
            lambda end: align_to_char(end, -1),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.array_join(
        with_value(null_to_empty(text).cast("binary"), extract_remaining_parts), ""
    )


def bytes_outside_spans(text: Column | str, spans: Column) -> Column:
    """Concatenate the UTF-8 bytes of ``text`` outside ``spans``. A span may split a multi-byte character."""
    return _remove_spans(text, spans, whole_characters=False).cast("binary")


def remove_repeats(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by :func:`mark_repeats` from each document's ``text``.

    Partially covered characters are removed entirely, so texts remain valid UTF-8. Documents left with no text
    are dropped. Documents without spans are unchanged, even if their text is null or empty.
    """
    has_spans = F.size("spans") > 0
    text = F.when(
        has_spans, _remove_spans("row.text", F.col("spans"), whole_characters=True)
    ).otherwise(F.col("row.text"))
    # Use explode to evaluate the text expression once. Predicate pushdown would duplicate it in a row filter.
    kept_text = F.explode(
        F.filter(F.array(text), lambda remaining: ~has_spans | (remaining != ""))
    )
    return unwrap_rows(
        _with_spans(documents, min_bytes).select("row", kept_text.alias("kept")),
        text=F.col("kept"),
    )
