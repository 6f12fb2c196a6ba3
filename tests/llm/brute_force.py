"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_spans(
    texts: Mapping[int, str | None], width: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        doc_spans = []
        for start in range(len(content) - width + 1):
            window = content[start : start + width]
            if window in seen:
                doc_spans.append(
                    (
                        (
                            doc_spans.pop()[0]
                            if doc_spans and doc_spans[-1][1] >= start
                            else start
                        ),
                        start + width,
                    )
                )
            seen.add(window)
        spans[doc_id] = doc_spans
    return spans


def parts_outside_spans(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    boundaries = [0, *itertools.chain(*spans), None]
    return [
        (text or "").encode()[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)


def duplicate_clusters(
    texts: Mapping[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    def count_shingles(text: str | None) -> Counter:
        words = split_words((text or "").lower())
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    shingles_by_doc = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in shingles_by_doc}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for other_id in {
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        }:
            min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
            if (
                min_root != max_root
                and weighted_jaccard(shingles, shingles_by_doc[other_id]) >= threshold
            ):
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in shingles_by_doc}


def top_scores(
    vectors: Mapping[int, Sequence[int]], query_ids: Sequence[int], k: int
) -> list[tuple]:
    def rank_by_dot_product(query_id: int) -> list[tuple[int, int]]:
        other_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        return sorted(
            (
                -sum(a * b for a, b in zip(vectors[query_id], vectors[other_id])),
                other_id,
            )
            for other_id in other_ids
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id in sorted(query_ids)
        for rank, (negated_score, vec_id) in enumerate(
            rank_by_dot_product(query_id)[:k], 1
        )
    ]


def mix_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float]
) -> dict[str | None, float]:
    capped: dict[str | None, float] = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / (
            sum(map(weights.get, uncapped)) or math.inf
        )
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def text_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def best_fit_loads(lengths: Sequence[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def min_bin_count(lengths: Sequence[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:bin_idx], load + length, *loads[bin_idx + 1 :])))
            for loads in packings
            for bin_idx, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def find_periodic_runs(
    sequence: Sequence, min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    smallest_period, (_, symbols) = {}, np.unique(
        np.array(sequence, object), return_inverse=True
    )
    for period in range(1, len(sequence) // min_repeats + 1):
        match_mask = (symbols[period:] == symbols[:-period]).tobytes()
        for match in (
            re.finditer(b"\x01+", match_mask) if b"\x01" * period in match_mask else ()
        ):
            if (length := len(match[0]) + period) >= max(
                min_length, min_repeats * period
            ):
                smallest_period.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in smallest_period.items()),
        key=lambda run: (run[0], run[2]),
    )


def words_outside_runs(text: str | None) -> list[str]:
    dropped_positions = {
        pos
        for start, length, period in find_periodic_runs(split_words(text))
        for pos in range(start + period, start + length)
    }
    return [
        word
        for pos, word in enumerate(split_words(text))
        if pos not in dropped_positions
    ]


def divergences(
    rows: Sequence[tuple], min_documents: int
) -> tuple[list[tuple], list[tuple]]:
    """Rank source pairs by divergence, and each source's top ten overrepresented terms, from (lang, source, text) rows."""
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    pairs = []
    top_terms = []
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang, source].update(terms)
        doc_freqs[lang].update(set(terms))

    def rank_items(group: tuple, values: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(
            values.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [
            (*group, item, value, rank)
            for rank, (item, value) in enumerate(sorted_items, 1)
        ]

    def to_distribution(lang: str, counts: Counter) -> dict[str, int]:
        weights = {
            term: counts[term] + 2
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        }
        total_weight = sum(weights.values())
        return {
            term: 1 + 10**9 * weight // total_weight for term, weight in weights.items()
        }

    def triangular_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for (lang, source), source_counts in term_counts.items():
        counts_by_source = {
            other: counts
            for (other_lang, other), counts in term_counts.items()
            if other_lang == lang
        }
        p, q = to_distribution(lang, source_counts), to_distribution(
            lang, sum(counts_by_source.values(), Counter())
        )
        pair_scores = {
            other: sum(
                map(
                    triangular_divergence,
                    p.values(),
                    to_distribution(lang, counts_by_source[other]).values(),
                )
            )
            for other in {*counts_by_source} - {source}
        }
        pairs += rank_items((lang, source), pair_scores)
        top_terms += rank_items(
            (lang, source),
            {
                t: triangular_divergence(p[t], q[t])
                for t in p
                if source_counts[t] and p[t] > q[t]
            },
        )[:10]
    return sorted(pairs), sorted(top_terms)
