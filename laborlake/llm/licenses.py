"""Detect license texts and notices by template matching. The scan runs map-side, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from laborlake.llm.corpus import null_to_empty
from laborlake.llm.license_templates import TEMPLATES, Template
from laborlake.llm.token_automaton import TokenAutomaton, tokenize

_MATCH = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("template", pa.string()),
        ("label", pa.string()),
    ]
)
_SCAN = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(_MATCH))])


def _scan(text: Column, templates: Sequence[Template]) -> Column:
    automata = [TokenAutomaton(template.markup) for template in templates]
    first_word_sets = [automaton.first_words or set() for automaton in automata]
    prefilter_words = set().union(
        *first_word_sets, *(automaton.mandatory_words for automaton in automata)
    )

    def scan_text(content: str) -> tuple[int, list[tuple]]:
        words = tokenize(content)
        present_words = prefilter_words.intersection(words)
        matches = [
            (start, end, template.name, template.label)
            for template, automaton, first_words in zip(
                templates, automata, first_word_sets
            )
            if automaton.mandatory_words <= present_words
            and (not first_words or first_words & present_words)
            for start, end in automaton.find(words)
        ]
        return len(words), sorted(matches)

    def match_templates(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(content.as_py()) for content in texts], _SCAN)

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and evaluate it twice.
    return F.arrow_udf(match_templates, from_arrow_type(_SCAN)).asNondeterministic()(
        text
    )


def labels_of(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan each row for licenses, returning ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``coverage``.

    Each match has zero-based ``start`` and ``end`` word offsets (end exclusive), the ``template`` name and its
    label. Every mandatory word must appear in position. ``coverage`` is the fraction of words inside a match:
    near 1 for a license file and near 0 for a text that only carries a notice. Null and empty texts have no
    words, no matches and a coverage of 0. Duplicate rows and null ids are kept.
    Long texts are not truncated, all templates matching at the same position are listed, other columns
    are ignored, and empty input returns no rows.
    """
    scans = documents.select(
        "doc_id", _scan(null_to_empty("text"), templates).alias("scan")
    ).select("doc_id", "scan.*")
    matched_positions = F.flatten(
        F.transform(
            "matches", lambda match: F.sequence(match["start"], match["end"] - 1)
        )
    )
    coverage = F.size(F.array_distinct(matched_positions)) / F.greatest(
        "n_words", F.lit(1)
    )
    return scans.withColumns(
        {"labels": labels_of(F.col("matches")), "coverage": coverage}
    )
