"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces of equal length are interchangeable, so the whole corpus is packed at once from its length histogram,
whose size is bounded by the sequence length. The resulting patterns determine where the n-th piece of each
length goes, and pieces are numbered and assigned in parallel. Full-length pieces, which hold most of the
tokens, each form their own sequence and are never shuffled.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.llm.bin_packing import Pattern, pack
from laborlake.llm.corpus import with_shuffled_row_number, unwrap_rows, wrap_rows
from laborlake.sources.scratch import written

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "slot_length",
        "first_number",
        "pieces",
        "each",
        "first_sequence",
        "first_offset",
    )
)


def _generate_slots(patterns: list[Pattern]) -> Iterator[dict[str, int]]:
    """Yield one slot per run of equal-length pieces in a pattern. ``each`` is the piece count per sequence."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, run in itertools.groupby(lengths):
            run_size = len(list(run))
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (
                        length,
                        assigned_counts[length],
                        run_size * num_sequences,
                        run_size,
                        first_sequence,
                        offset,
                    ),
                )
            )
            assigned_counts[length] += run_size * num_sequences
            offset += run_size * length
        first_sequence += num_sequences


def _assign_pieces_to_sequences(
    pieces: DataFrame, max_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`pack_pieces` result in two parts: short pieces, and full-length or invalid ones."""
    rows = written(
        wrap_rows(pieces, "length", F.monotonically_increasing_id().alias("serial"))
    )
    is_short = F.col("length").between(1, max_tokens - 1).eqNullSafe(True)
    patterns = pack(
        dict(rows.where(is_short).groupBy("length").count().collect()), max_tokens
    )
    # Like the histogram, the slot table is bounded by the sequence length: a few thousand rows for 1,024 tokens.
    slots = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_generate_slots(patterns)), _SLOT_SCHEMA)
    )

    position = F.col("number") - F.col("first_number")
    in_slot = (
        (F.col("length") == F.col("slot_length"))
        & (position >= 0)
        & (position < F.col("pieces"))
    )
    short_pieces = unwrap_rows(
        with_shuffled_row_number(
            rows.where(is_short), "length", "serial", "number"
        ).join(F.broadcast(slots), in_slot),
        sequence_id=F.col("first_sequence") + F.floor(position / F.col("each")),
        offset=F.col("first_offset") + position % F.col("each") * F.col("length"),
    )
    is_full = F.col("length") == max_tokens
    other_pieces = unwrap_rows(
        rows.where(~is_short),
        sequence_id=F.when(
            is_full, sum(pattern.bins for pattern in patterns) + F.col("serial")
        ),
        offset=F.when(is_full, F.lit(0).cast("long")),
    )
    return short_pieces, other_pieces


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and the ``offset`` within that sequence.

    Sequences are filled contiguously from offset 0; their ids are not consecutive. Duplicate rows are packed
    separately. All columns pass through, except that ``sequence_id`` and ``offset`` are overwritten. Both are null
    for rows whose length is null or outside 1 to ``max_tokens``. Placement among equal-length pieces depends
    on input order. Empty input returns no rows.
    """
    short_pieces, other_pieces = _assign_pieces_to_sequences(pieces, max_tokens)
    return short_pieces.union(other_pieces)


def pack_sequences(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Pack token pieces as in :func:`pack_pieces` and return one row per ``sequence_id``.

    Each row has ``n_tokens`` and the concatenated ``token_ids``. ``doc_ids``, ``pieces`` and ``offsets`` list its
    pieces in order, as needed to build an attention mask.
    """
    short_pieces, other_pieces = _assign_pieces_to_sequences(
        pieces.select("doc_id", "piece", "length", "token_ids"), max_tokens
    )
    part = F.struct("offset", "doc_id", "piece", "token_ids")
    packed = short_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(part)), F.sum("length")
    )
    full_length = other_pieces.where("sequence_id IS NOT NULL").select(
        "sequence_id", F.array(part).alias("parts"), "length"
    )
    return full_length.union(packed).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.piece").alias("pieces"),
        F.col("parts.offset").alias("offsets"),
        F.col("length").alias("n_tokens"),
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
    )
