"""Compact summaries and digests for comparing the output of the periodic-run and chat operators."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm import chat, periodic_runs
from laborlake.llm.corpus import null_to_empty

_CHAT_COLUMNS = (
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def compute_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """

    def serialize_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    marked = periodic_runs.mark_runs(documents.select("doc_id", "text"))
    longest_run = F.get(
        "runs",
        F.array_position("runs.length", F.array_max("runs.length")).cast("int") - 1,
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("collapsed"), r"\s{2,}+|[\t-\r]", " ")
    )
    return marked.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", serialize_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _hash_ordered_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each conversation's counts and hash its parts in order, since per-part digests can't be merged."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        totals = {name: 0 for name in _CHAT_COLUMNS if name not in digests}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        row = (
            {"conv_id": conv_id}
            | totals
            | {name: digest.hexdigest() for name, digest in digests.items()}
        )
        yield pa.RecordBatch.from_pylist([row]).select(["conv_id", *_CHAT_COLUMNS])


def compute_chat_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each formatted conversation's token ids and return sizes and digests of its turns and loss text."""
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def decode_parts(parts: DataFrame) -> DataFrame:
        return chat.decode_conversations(parts, tokenizer_file).select(
            F.col("conv_id").cast("long"),
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join(turn_texts, "").alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.col("loss_text").alias("loss_sha256"),
            "formatted_chars",
        )

    single_part = decode_parts(formatted.where("parts = 1")).drop("part")
    chunked = (
        decode_parts(formatted.where("parts > 1"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_digests = single_part.withColumns(
        {name: F.sha2(name, 256) for name in _DIGEST_COLUMNS}
    )
    return single_part_digests.union(
        chunked.mapInArrow(_hash_ordered_parts, single_part.schema.toNullable())
    )
