from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from laborlake.llm import bin_packing, packing, queries
from laborlake.llm.bin_packing import Pattern
from laborlake.llm.tokenization import TOKEN_ID_DTYPE, tokenize_documents
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, read_landed_rows, collect_tuples


def bins(patterns: list[Pattern]) -> list[tuple[int, ...]]:
    return [lengths for lengths, count in patterns for _ in range(count)]


def assert_contiguous_offsets(placements: list[tuple], capacity: int) -> None:
    for _, pieces in itertools.groupby(sorted(placements), key=lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert sum(lengths) <= capacity
        assert offsets == tuple(itertools.accumulate(lengths[:-1], initial=0))


@given(st.lists(st.integers(3, 30) | st.integers(7, 13), max_size=9))
@settings(max_examples=500, database=None, deadline=None)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining = bin_packing.reduce_by_dominance(Counter(lengths), 30)
    assert Counter(itertools.chain(*bins(fixed))) + remaining == Counter(lengths)
    assert all(sum(bin_items) <= 30 for bin_items in bins(fixed))
    remaining_bin_count = brute_force.min_bin_count(list(remaining.elements()), 30)
    assert len(bins(fixed)) + remaining_bin_count == brute_force.min_bin_count(
        lengths, 30
    )


@given(st.lists(st.integers(1, 30), max_size=80))
@settings(max_examples=300, database=None, deadline=None)
def test_best_fit_on_counts_matches_per_item_best_fit(lengths):
    packed_bins = bins(bin_packing.best_fit(Counter(lengths), 30))
    assert sorted(itertools.chain(*packed_bins)) == sorted(lengths)
    assert sorted(map(sum, packed_bins)) == brute_force.best_fit_loads(lengths, 30)


def test_dominance_reduction_handles_very_large_counts():
    count = 10**12
    fixed, remaining = bin_packing.reduce_by_dominance(
        {99: count, 70: count, 30: count, 33: 3 * count}, 100
    )
    assert (fixed, remaining) == (
        [Pattern((99,), count), Pattern((70, 30), count), Pattern((33, 33, 33), count)],
        {},
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    alphabet = [
        *"ab1 \n\t'.é字🚀\0\x1c\x85\xa0\u0301\u2028",
        "'s",
        "  ",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        generate_text(1, 20_000),
        "a" * 300_000,
        " " * 30_000,
        " a" * 63,
        " a" * 64,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(300)]
    packed_df = packing.pack_sequences(
        tokenize_documents(
            with_conflicting_columns(make_corpus_df(spark, texts)), path, 2, 64
        ),
        64,
    )

    pieces = {}
    for row in collect_dicts(packed_df):
        token_ids = np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE)
        assert len(token_ids) == row["n_tokens"] <= 64
        pieces |= zip(
            zip(row["doc_ids"], row["pieces"]), np.split(token_ids, row["offsets"][1:])
        )
    assert all(
        len(token_ids) == 64 for (_, piece), token_ids in pieces.items() if piece
    )
    keys_by_document = itertools.groupby(sorted(pieces), key=lambda key: key[0])
    restored = [
        np.concatenate([pieces[key] for key in keys]).tolist()
        for _, keys in keys_by_document
    ]
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_packs_duplicate_pieces_and_leaves_invalid_lengths_unassigned(spark):
    rows = [
        *[(1, 0, 3)] * 50,
        (None, None, 7),
        (2, 0, 10),
        (3, 0, 11),
        (4, 0, 0),
        (5, 0, None),
    ]
    packed_df = packing.pack_pieces(
        with_conflicting_columns(
            make_df(spark, "doc_id long, piece int, length long", rows)
        ),
        10,
    )
    placements = collect_tuples(
        packed_df.where("sequence_id IS NOT NULL"), "sequence_id", "offset", "length"
    )
    assert_contiguous_offsets(placements, 10)
    assert (len(placements), len({sequence_id for sequence_id, *_ in placements})) == (
        52,
        19,
    )
    assert collect_tuples(packed_df.where("sequence_id IS NULL"), "doc_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert preserves_conflicting_columns(packed_df)


def test_packs_entire_corpus_with_low_padding_overhead(spark, folder):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    expected = []
    for row in read_landed_rows(folder, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        boundaries = sorted({0, *range(len(token_ids), 0, -1024)})
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    rows = collect_tuples(queries.packed_pieces(spark, folder))
    assert [row[:5] for row in rows] == sorted(expected)
    assert_contiguous_offsets([(*row[5:], row[3]) for row in rows], 1024)
    assert len({row[5] for row in rows}) <= 1.01 * sum(row[3] for row in rows) / 1024


def test_tokenizes_rows_with_null_ids_and_conflicting_columns(spark):
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, [], [(None, None, None)] * 2)
    )
    pieces_df = tokenize_documents(documents_df, queries.default_tokenizer(), end_id=2)
    assert collect_tuples(pieces_df) == [(None, 0, 0, 1, bytes([2, 0, 0, 0]))] * 2
