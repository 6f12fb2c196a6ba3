"""Tokenize documents into chunks of token ids that each fit in a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from laborlake.llm.corpus import null_to_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)
_DOCUMENTS_PER_BATCH = 500
# The byte-level BPE pre-tokenizer regex, and the bytes that its vocabulary stores without remapping.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_RUN_CHARACTERS = 10_000
_LONG_RUN = re.compile(
    rf"(?<!\S)\S{{{_LONG_RUN_CHARACTERS}}}|(?<!\s)\s{{{_LONG_RUN_CHARACTERS}}}"
)


def _parse_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
    )
    if not is_byte_bpe or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids) or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return None
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable_bytes, 256))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
    }


def _build_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text as token ids.

    Byte-level BPE uses ``tiktoken``, which produces the same ids five times as fast but cannot handle very long
    runs of whitespace or non-whitespace. Such texts, and other tokenizer types, fall back to ``tokenizers``.
    """
    fast_encoder = ranks and tiktoken.Encoding(
        "corpus",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    tokenizer = None

    def encode(text: str) -> np.ndarray:
        nonlocal tokenizer
        if fast_encoder and (
            len(text) < _LONG_RUN_CHARACTERS or not _LONG_RUN.search(text)
        ):
            return fast_encoder.encode_to_numpy(text, disallowed_special=())
        if tokenizer is None:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = True
        return np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    return encode


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into chunks of at most ``max_tokens``.

    Each row has ``doc_id``, the zero-based chunk index ``piece``, the ``start`` offset within the document,
    ``length``, and ``token_ids`` as little-endian uint32. Only a document's first chunk can be partial.
    Null or empty text yields only ``end_id``, and special token strings are encoded as plain text. Duplicate rows
    and null ids are processed normally. Other columns are ignored, and empty input returns no rows.
    ``tokenizer_file`` uses the ``tokenizers`` format and is read only on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _parse_byte_ranks(json.loads(tokenizer_json)))
    )
    end_id_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def iter_chunks(doc_id: int | None, token_ids: bytes) -> Iterator[tuple]:
        num_tokens = len(token_ids) // TOKEN_ID_DTYPE.itemsize
        for index, stop in enumerate(
            range((num_tokens - 1) % max_tokens + 1, num_tokens + 1, max_tokens)
        ):
            start = max(stop - max_tokens, 0)
            yield doc_id, index, start, stop - start, token_ids[
                start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize
            ]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(*broadcast_vocab.value)
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                rows = [
                    chunk
                    for doc_id, text in zip(
                        *batch.slice(offset, _DOCUMENTS_PER_BATCH).to_pydict().values()
                    )
                    for chunk in iter_chunks(
                        doc_id,
                        encode(text).astype(TOKEN_ID_DTYPE).tobytes() + end_id_bytes,
                    )
                ]
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    texts_df = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))


class ByteVocabulary:
    """A lossless byte-level BPE tokenizer that can be broadcast to executors."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = _parse_byte_ranks(config)
        if self._ranks is None:
            raise ValueError(
                f"{tokenizer_file} is not plain byte-level BPE, so its ids may not give the text back"
            )
        self.size = 1 + max(
            [*self._ranks.values(), *(token["id"] for token in config["added_tokens"])]
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as token ids, treating special token strings as plain text."""
        return _build_encoder(self._definition, self._ranks)

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        token_by_id = {rank: token for token, rank in self._ranks.items()}
        return [token_by_id.get(token_id, b"") for token_id in range(self.size)]
