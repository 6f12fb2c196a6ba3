from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laborlake.llm import queries, repeats
from laborlake.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus_df,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_landed_rows, collect_tuples


def collect_repeated_spans(documents_df, min_bytes: int) -> dict[int, list[tuple]]:
    marked_df = repeats.mark_repeats(documents_df, min_bytes).select(
        "doc_id", "repeated_spans"
    )
    return {doc_id: list(map(tuple, spans)) for doc_id, spans in marked_df.collect()}


@given(st.text("ab\0", min_size=1, max_size=70), st.integers(1, 70))
@settings(max_examples=150, database=None, deadline=None)
def test_suffix_sort_is_exact_despite_hash_collisions(text, group_size):
    content = text.encode()
    starts = np.arange(len(text))
    # Force hash collisions: all substrings collide with base 0, and all anagrams with base 1.
    order, lcp = sort_suffixes(
        np.frombuffer(content, np.uint8),
        starts,
        len(text) - starts,
        starts // group_size,
        first_bases=[0, 1],
    )
    assert list(order) == sorted(
        starts, key=lambda start: (start // group_size, content[start:])
    )
    for rank in starts[starts % group_size > 0]:
        assert lcp[rank] == len(
            os.path.commonprefix([content[order[rank - 1] :], content[order[rank] :]])
        )


def test_sorts_thue_morse_strings_that_collide_under_wraparound_hashing():
    thue_morse = bytes(ord("a") + position.bit_count() % 2 for position in range(8192))
    starts = np.arange(0, len(thue_morse) - 2047, 512)
    content = np.frombuffer(thue_morse, np.uint8)
    lengths = np.full_like(starts, 2048)
    order, _ = sort_suffixes(content, starts, lengths, np.zeros_like(starts))
    assert list(starts[order]) == sorted(
        starts, key=lambda start: thue_morse[start : start + 2048]
    )


@pytest.mark.parametrize(("min_bytes", "crowd"), [(1, 1024), (9, 1024), (14, 3)])
def test_dense_repeats_match_brute_force(spark, monkeypatch, min_bytes, crowd):
    monkeypatch.setattr(repeats, "MAX_SEGMENTS_PER_ANCHOR", crowd)
    rng = random.Random(min_bytes)
    ids = [-(2**63), 2**63 - 1, *range(-20, 40)]
    texts = {
        doc_id: "".join(rng.choices("aaabé\0", k=rng.randrange(300))) for doc_id in ids
    }
    documents_df = make_corpus_df(
        spark, [], [(doc_id, text, None) for doc_id, text in texts.items()]
    )
    assert collect_repeated_spans(
        documents_df, min_bytes
    ) == brute_force.repeated_spans(texts, min_bytes)


def test_duplicates_shared_passages_and_long_texts_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_SEGMENTS_PER_ANCHOR", 20)
    passage = generate_text(0, 40)
    long_text = generate_text(1, 40_000)
    unique_text = hashlib.sha512().hexdigest()
    texts = [
        *(
            f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 100, 30)}"
            for seed in range(2, 80)
        ),
        *[generate_text(90, 100)] * 40,
        *(
            long_text,
            replace_random_words(long_text, 1, 300),
            "a" * 150_000,
            "ab" * 300,
            None,
            "",
        ),
        *(unique_text, f"<{unique_text[:99]}>", f"[{unique_text[20:120]}]"),
    ]
    spans_by_id = collect_repeated_spans(make_corpus_df(spark, texts), 100)
    assert spans_by_id == brute_force.repeated_spans(dict(enumerate(texts)), 100)
    assert (spans_by_id[len(texts) - 2], spans_by_id[len(texts) - 1]) == (
        [],
        [(1, 101)],
    )


def test_removes_all_repeats_from_multi_megabyte_text(spark):
    passage = "".join(random.Random(0).choices("GHIJKLMNOP", k=144))
    unique_parts = [random.Random(seed).randbytes(128).hex() for seed in range(16_000)]
    [(text,)] = collect_tuples(
        repeats.remove_repeats(make_corpus_df(spark, [passage.join(unique_parts)])),
        "text",
    )
    assert text.startswith(unique_parts[0] + passage) and text[400:].islower()
    # A few hex digits next to the passage can be part of the repeat, so ignore the ends of each part.
    position = 0
    for part in unique_parts:
        position = text.index(part[10:-10], position)


def test_remove_repeats_keeps_valid_utf8_and_handles_edge_cases(spark):
    texts = ["é-shared-é", "x©-shared-èy", "é-shared-é", None, ""]
    extra_rows = [
        (0, "é-shared-é", "web"),
        (5, "first", None),
        (5, "second", None),
        (None, "no id", None),
    ]
    deduplicated_df = repeats.remove_repeats(
        with_conflicting_columns(make_corpus_df(spark, texts, extra_rows)), 8
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (0, "é-shared-é"),
        (1, "xy"),
        (3, None),
        (4, ""),
        (5, "second"),
    ]
    assert preserves_conflicting_columns(deduplicated_df)


def test_repeated_passages_match_brute_force(spark, folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_landed_rows(folder, "documents")
    }
    expected = []
    for doc_id, spans in brute_force.repeated_spans(texts, 100).items():
        size = len((texts[doc_id] or "").encode())
        retained_bytes = b"".join(brute_force.parts_outside_spans(texts[doc_id], spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert collect_tuples(queries.repeated_passages(spark, folder)) == expected
