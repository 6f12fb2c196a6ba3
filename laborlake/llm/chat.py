"""Encode conversations as token ids with a loss mask for fine-tuning, and decode them back into turns.

Rather than tokenizing a rendered string, each text is encoded separately and the template's markers are inserted
as reserved ids numbered after the tokenizer's vocabulary. As a result, text cannot inject a marker, no token
crosses a mask boundary, and the mask can be computed from prefix sums of the segment lengths.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.chat_template import ChatTemplate
from laborlake.llm.corpus import null_to_empty
from laborlake.llm.tokenization import ByteVocabulary
from laborlake.operators.joins import repartition_by_key
from laborlake.session import broadcast_object

_SECTION_KEY = ["conv_id", "section"]
_LAST_SECTION = (1 << 63) - 1


def reserved_ids(
    tokenizer_file: str, template: ChatTemplate = ChatTemplate()
) -> dict[str, int]:
    """Map each template marker to its reserved token id. The model also needs embeddings for these ids."""
    return {
        marker: token_id
        for token_id, marker in enumerate(
            template.marks, ByteVocabulary(tokenizer_file).size
        )
    }


def _chunk_conversations(conversations: DataFrame, max_turns: int) -> DataFrame:
    """Split each conversation into ``parts`` ordered ``turns`` arrays of at most ``max_turns`` elements.

    Each range of ``max_turns`` turn numbers forms a section that is sorted independently, so a very long
    conversation is distributed across tasks. Text is shuffled once; part numbers need only the section row counts.
    """
    section = F.coalesce(
        F.call_function("div", F.col("turn").cast("long"), F.lit(max_turns)),
        F.lit(_LAST_SECTION),
    )
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        section.alias("section"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    section_window = Window.partitionBy(*_SECTION_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    chunks = (
        repartition_by_key(turns, *_SECTION_KEY)
        .withColumn("number", F.row_number().over(section_window) - 1)
        .groupBy(*_SECTION_KEY, F.floor(F.col("number") / max_turns).alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "role", "text"))).alias(
                "turns"
            )
        )
    )
    conv_window = Window.partitionBy("conv_id")
    section_parts = F.ceil(F.col("count") / max_turns)
    part_offset = (
        F.sum(section_parts).over(conv_window.orderBy("section")) - section_parts
    )
    sizes = turns.groupBy(*_SECTION_KEY).count()
    sections = sizes.select(
        *_SECTION_KEY,
        part_offset.alias("earlier"),
        F.sum(section_parts).over(conv_window).alias("parts"),
    )
    joined = chunks.join(sections.hint("shuffle_hash"), _SECTION_KEY)
    return joined.select(
        "conv_id", (F.col("earlier") + F.col("part")).alias("part"), "parts", "turns"
    )


def _offsets(list_array: pa.ListArray) -> np.ndarray:
    return np.append(0, np.cumsum(list_array.value_lengths().to_numpy()))


def _assemble_token_sequences(
    segments: pa.ListArray,
    encode: Callable[[str], np.ndarray],
    first_reserved_id: int,
    template: ChatTemplate,
) -> pa.StructArray:
    markers, texts, is_trained = segments.flatten().flatten()
    encoded = [
        encode(text) if text else np.empty(0, np.uint32) for text in texts.to_pylist()
    ]
    text_offsets = np.cumsum([0, *map(len, encoded)])
    marker_ids = (
        first_reserved_id
        + pc.index_in(markers, pa.array(template.marks, markers.type)).to_numpy()
    )
    token_ids = np.insert(
        np.concatenate(encoded).astype(np.int32), text_offsets[:-1], marker_ids
    )

    segment_offsets = text_offsets + np.arange(len(text_offsets))
    trained_indices = np.flatnonzero(is_trained.to_numpy(zero_copy_only=False))
    mask_deltas = np.zeros(len(token_ids) + 1, np.int8)
    mask_deltas[segment_offsets[trained_indices] + 1] += 1
    mask_deltas[segment_offsets[trained_indices + 1] + template.train_closing_mark] -= 1
    loss_mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    row_offsets = segment_offsets[_offsets(segments)]
    list_arrays = [
        pa.ListArray.from_arrays(row_offsets, values)
        for values in (token_ids, loss_mask)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["token_ids", "loss_mask"])


def format_conversations(
    conversations: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into tokenized conversations for training.

    Each output row has ``token_ids``, a ``loss_mask`` of the same length, and the rendered ``text``. ``part`` is
    its zero-based index among the conversation's ``parts`` consecutive chunks. A conversation is split only if its
    turn numbers or row count go beyond ``max_turns``. A turn's text is never split.

    Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept as repeated turns. A
    null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Other columns are ignored,
    and empty input returns no rows. The tokenizer must be byte-level BPE.
    """
    get_vocabulary = broadcast_object(
        conversations.sparkSession, ByteVocabulary(tokenizer_file)
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = get_vocabulary()
        encode = vocabulary.encoder()
        for batch in batches:
            yield _assemble_token_sequences(batch, encode, vocabulary.size, template)

    segments = template.segments(F.col("turns"), F.col("part") == 0)
    tokens = F.arrow_udf(
        encode_batches, "token_ids array<int>, loss_mask array<boolean>"
    )("segments")
    text = F.array_join(
        F.transform(
            "segments", lambda segment: F.concat(segment["mark"], segment["text"])
        ),
        "",
    )
    formatted = (
        _chunk_conversations(conversations, max_turns)
        .withColumn("segments", segments)
        .withColumn("tokens", tokens)
    )
    return formatted.select("conv_id", "part", "parts", "tokens.*", text.alias("text"))


def _decode_turns(
    token_ids: pa.ListArray,
    loss_mask: pa.ListArray,
    token_bytes: pa.Array,
    markers: list[str],
) -> pa.ListArray:
    """Split at the reserved ids and decode each segment. Their entries in ``token_bytes`` come last and are empty."""
    ids = token_ids.flatten().to_numpy()
    is_trained = loss_mask.flatten().to_numpy(zero_copy_only=False)
    first_reserved_id = len(token_bytes) - len(markers)
    segment_offsets = np.append(np.flatnonzero(ids >= first_reserved_id), len(ids))

    def detokenize(selected_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes.take(selected_ids)), b""
        ).cast(pa.string())

    fields = {
        "mark": pa.array(markers).take(ids[segment_offsets[:-1]] - first_reserved_id),
        "text": detokenize(ids, segment_offsets),
        "masked": detokenize(
            ids[is_trained], np.append(0, np.cumsum(is_trained))[segment_offsets]
        ),
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_offsets, _offsets(token_ids)), segments
    )


def decode_conversations(
    formatted: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode :func:`format_conversations` output using only its token ids and loss mask, to audit training data.

    ``turns`` holds each turn's ``role`` and ``text``, and ``loss_text`` is the text included in the loss. Both are
    unescaped. ``formatted_chars`` is the length of the decoded text, including markers and escapes.
    """
    get_vocabulary = broadcast_object(
        formatted.sparkSession, ByteVocabulary(tokenizer_file)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = pa.array(
            get_vocabulary().token_bytes() + [b""] * len(template.marks)
        )
        for batch in batches:
            yield _decode_turns(*batch.flatten(), token_bytes, template.marks)

    def add_length(total: Column, segment: Column) -> Column:
        return total + F.length(segment["mark"]) + F.length(segment["text"])

    schema = "array<struct<mark: string, text: string, masked: string>>"
    decoded = formatted.withColumn(
        "segments",
        F.arrow_udf(decode_batches, schema)(F.struct("token_ids", "loss_mask")),
    )
    loss_texts = F.transform(
        "segments", lambda segment: template.unescape(segment["masked"])
    )
    return decoded.select(
        "conv_id",
        "part",
        "parts",
        template.turns(F.col("segments")).alias("turns"),
        F.array_join(loss_texts, "").alias("loss_text"),
        F.aggregate("segments", F.lit(0).cast("long"), add_length).alias(
            "formatted_chars"
        ),
    )
