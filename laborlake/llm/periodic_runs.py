"""Detect and collapse periodic runs: spans in which a sequence of words repeats consecutively.

Such repetition comes from broken generators and templates, and trains models to repeat themselves. Runs never
cross document boundaries, so texts are scanned map-side in bounded slices, without a shuffle.
"""

from __future__ import annotations

import dataclasses
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from laborlake.llm.corpus import null_to_empty, unwrap_rows, wrap_rows
from laborlake.llm.suffix_classes import find_runs
from laborlake.llm.word_arrays import iter_batch_slices, split_words

_SLICE_BYTES = 1 << 18
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_RUN_RESULT_TYPE = pa.struct(
    [("runs", pa.list_(_RUN_TYPE)), ("collapsed", pa.binary())]
)
_WORD_AFTER_SPACE = re.compile(rb"\s*+\S*+")


@dataclasses.dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError("a run needs at least one word and two repeats")


def _find_runs_by_text(
    texts: pa.Array, rule: RunRule
) -> dict[int, list[tuple[int, int, int]]]:
    """Return runs by text index. Texts are concatenated for the search, each with its own symbols and end sentinel."""
    words = split_words(texts)
    text_indices = np.arange(len(texts))
    sentinel = len(words.vocabulary)
    end_offsets = np.searchsorted(words.owners, text_indices, side="right")
    symbols = np.insert(
        words.owners * (sentinel + 1) + words.ids,
        end_offsets,
        text_indices * (sentinel + 1) + sentinel,
    )
    start_offsets = np.append(0, end_offsets + text_indices + 1)
    runs = defaultdict(list)
    for start, period, length in find_runs(symbols, rule.min_words, rule.min_repeats):
        text_index = int(symbols[start] // (sentinel + 1))
        runs[text_index].append(
            (start - int(start_offsets[text_index]), length, period)
        )
    return runs


def _collapse_text(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    tokens = _WORD_AFTER_SPACE.findall(text)
    keep_mask = np.ones(len(tokens), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return b"".join(compress(tokens, keep_mask.tolist()))


def _detect_runs(text_col: str, rule: RunRule) -> Column:
    """Return a struct of the text's ``runs`` and its ``collapsed`` bytes (null if there are no runs)."""

    def process_slice(texts: pa.Array) -> Iterator[tuple]:
        runs_by_text = _find_runs_by_text(texts, rule)
        for text_index in range(len(texts)):
            runs = runs_by_text.get(text_index, [])
            yield runs, (
                _collapse_text(texts[text_index].as_py(), runs) if runs else None
            )

    def search_runs(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for row_slice in iter_batch_slices(texts, _SLICE_BYTES)
                for row in process_slice(texts[row_slice])
            ],
            _RUN_RESULT_TYPE,
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and evaluate it twice.
    return F.arrow_udf(
        search_runs, from_arrow_type(_RUN_RESULT_TYPE)
    ).asNondeterministic()(null_to_empty(text_col).cast("binary"))


def _with_detected_runs(documents: DataFrame, rule: RunRule) -> DataFrame:
    scanned = wrap_rows(documents, _detect_runs("text", rule).alias("found"))
    collapsed = F.coalesce(F.col("found.collapsed").cast("string"), "row.text")
    return scanned.select("row", "found.runs", collapsed.alias("collapsed"))


def mark_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add each text's ``runs``, sorted by start then period, and its ``collapsed`` form (see :func:`collapse_runs`).

    Each run is maximal and has a zero-based ``start`` word index, a ``length`` in words and its smallest
    ``period``. Words are split on ASCII whitespace and compared exactly. Runs can overlap or nest; all are
    listed, regardless of text length. Null and blank texts have none. Duplicate rows and null ids are processed
    normally, and empty input returns no rows. Other columns pass through, except that ``runs`` and
    ``collapsed`` are overwritten.
    """
    return unwrap_rows(
        _with_detected_runs(documents, rule),
        runs=F.col("runs"),
        collapsed=F.col("collapsed"),
    )


def collapse_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse each run in ``text`` by removing the words after its first period.

    Each word is removed with its leading whitespace, and all other bytes are preserved, so texts without runs
    (including nulls) are unchanged. All rows are kept, and other columns pass through regardless of name.
    """
    return unwrap_rows(_with_detected_runs(documents, rule), text=F.col("collapsed"))
