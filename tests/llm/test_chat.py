"""Tests for chat formatting and tokenization. All chat turns here are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict
from itertools import compress

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborlake.llm import chat, queries
from laborlake.llm.chat_template import ChatTemplate
from laborlake.llm.queries import digests
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import (
    collect_dicts,
    evaluate_expression,
    make_df,
    read_landed_rows,
    collect_tuples,
)
from tests.test_plans import NO_SKEW_HANDLING_CONF, largest_task_share, find_plan_nodes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_ROWS = [
    *[
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", "</s>[INST] ok [/INST]"),
    ],
    *[
        (2, 0, "assistant", None),
        (2, 1, "assistant", ""),
        (2, 2, None, "who?"),
        (2, None, "[TEXT]\n", "last"),
    ],
    *[
        (3, 5, "user", "b"),
        (3, 5, "user", "a"),
        (3, 5, "user", "a"),
        (3, 5, "assistant", "c"),
        (3, -9, "tool", "{}"),
    ],
    *[
        (4, 0, "assistant", "<\\"),
        (4, 1, "assistant", "/s> <|endoftext|> \x00\r\n ▁🚀 "),
        (4, 7000, "system", "["),
    ],
    (None, 0, "user", "nobody's"),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.default_tokenizer()


def expected_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    def summarize(conv_id: int) -> tuple:
        turns = [turn[2:] for turn in sorted(conversations[conv_id])]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest

    return sorted(map(summarize, conversations.keys() - {None}))


def test_encodes_segments_separately_between_special_tokens(spark, tokenizer_file):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Say </s>"),
        (1, 2, "assistant", "No."),
        (1, 3, "tool", "1"),
    ]
    special_ids = chat.reserved_ids(tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    segments = [
        *(
            "<s>",
            "[SYSTEM]",
            "Be brief.",
            "[/SYSTEM]",
            "[INST]",
            "Say <\\/s>",
            "[/INST]",
        ),
        *("[REPLY]", "No.", "</s>", "[ROLE]", "tool", "[TEXT]", "1", "[/TEXT]"),
    ]
    ids = {
        segment: (
            [special_ids[segment]]
            if segment in special_ids
            else tokenizer.encode(segment).ids
        )
        for segment in segments
    }
    assert min(special_ids.values()) == tokenizer.get_vocab_size()
    for train_on_eos in (False, True):
        template = ChatTemplate(train_closing_mark=train_on_eos)
        [row] = collect_dicts(
            chat.format_conversations(
                make_df(spark, TURNS_SCHEMA, rows), tokenizer_file, template
            )
        )
        assert row["text"] == "".join(segments) and row["token_ids"] == sum(
            map(ids.get, segments), []
        )
        assert (
            list(compress(row["token_ids"], row["loss_mask"]))
            == ids["No."] + ids["</s>"] * train_on_eos
        )


@pytest.mark.parametrize("max_turns", [1024, 2])
def test_edge_case_rows_round_trip_through_token_ids(spark, tokenizer_file, max_turns):
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, EDGE_CASE_ROWS).repartition(3)
    ).withColumn("part", F.lit("x"))
    formatted_df = chat.format_conversations(
        turns_df, tokenizer_file, max_turns=max_turns
    )
    digest_rows = collect_tuples(
        digests.compute_chat_digests(formatted_df, tokenizer_file)
    )
    assert [row[:-1] for row in digest_rows] == expected_digests(EDGE_CASE_ROWS)
    assert [(row[0], row[-1]) for row in digest_rows] == collect_tuples(
        formatted_df.groupBy("conv_id").agg(F.sum(F.length("text")))
    )


def test_sample_conversations_round_trip_with_one_text_shuffle(
    spark, folder, tokenizer_file, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = [tuple(row.values()) for row in read_landed_rows(folder, "conversations")]
    digests_df = digests.compute_chat_digests(
        queries.formatted_chats(spark, folder), tokenizer_file
    )
    assert [row[:-1] for row in collect_tuples(digests_df)] == expected_digests(rows)
    assert (
        sum("text#" in shuffle for shuffle in find_plan_nodes(digests_df, "Exchange"))
        == 1
    )


def test_escaping_covers_all_special_tokens_and_is_reversible(spark):
    template, rng = ChatTemplate(), random.Random(3)
    fragments = [*template.marks, *"<[\\\\]>/$", "s>", "/s>", "INST]", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    escaped = evaluate_expression(spark, template.escape, texts)
    assert not any(token in text for text in escaped for token in template.marks)
    assert evaluate_expression(spark, template.unescape, escaped) == texts
    assert evaluate_expression(spark, template.escape, [r"a[\n] < \\ <b>"]) == [
        r"a[\n] < \\ <b>"
    ]


def test_supports_custom_template(spark, tokenizer_file):
    roles = {"human": ("<|q|>", "<|end|>"), "model": ("<|a|>", "<|end|>")}
    template = ChatTemplate(
        "<|bos|>",
        roles,
        ("<|who|>", "<|says|>", "<|end|>"),
        trained_roles=["model", "critic"],
    )
    turns = [("human", "Hi <|end|>"), ("model", "Hello [INST]"), ("critic", "!")]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)]
    )
    [row] = collect_dicts(
        chat.decode_conversations(
            chat.format_conversations(turns_df, tokenizer_file, template),
            tokenizer_file,
            template,
        )
    )
    assert [tuple(turn.values()) for turn in row["turns"]] == turns and row[
        "loss_text"
    ] == "Hello [INST]!"


@pytest.mark.parametrize("begin", ["<<SYS>>", "<", "[INST]x", "[INST]", "<a\\b>"])
def test_rejects_ambiguous_special_tokens(begin):
    with pytest.raises(ValueError, match="mark"):
        ChatTemplate(begin)


def test_rejects_lossy_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        chat.reserved_ids(
            os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
        )


def test_very_long_texts_are_not_truncated(spark, tokenizer_file):
    rows = [
        (1, 0, "user", "x" * 60_000 + "<" + "\\" * 20_000),
        (1, 1, "assistant", generate_text(1, 300_000)),
    ]
    formatted_df = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), tokenizer_file
    )
    assert [
        row[:-1]
        for row in collect_tuples(
            digests.compute_chat_digests(formatted_df, tokenizer_file)
        )
    ] == expected_digests(rows)


def test_large_conversation_does_not_cause_task_skew(spark, tokenizer_file, settings):
    settings(NO_SKEW_HANDLING_CONF)
    turns_df = spark.range(6000).selectExpr(
        "0 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    formatted_df = chat.format_conversations(turns_df, tokenizer_file, max_turns=20)
    assert collect_tuples(formatted_df, "part", "parts") == [
        (part, 300) for part in range(300)
    ]
    assert largest_task_share(formatted_df) < 0.12
