"""Tests for conversation prefix trees. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from scoutlake.llm import chat_tree, jobs
from scoutlake.llm.chat_tree import (
    CONTROL_STRINGS,
    END,
    MARKERS,
    TEXT,
    TURN,
    format_as_trees,
    read_trees,
)
from scoutlake.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from scoutlake.session import session_settings, create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns

TOKENIZER = resolve_tokenizer_path(jobs.CHAT_TOKENIZER)
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    return create_local_df(spark, reversed(rows), SCHEMA)


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_deduplicates_shared_prefixes_and_preserves_conversation_context(spark):
    conversations = [
        ["hi", "yes", "why", "so"],
        ["hi", "no"],
        ["hi", "yes", "how"],
        ["hi", "yes"],
        ["hi", "no"],
        ["bye"],
    ]
    trees = format_as_trees(make_turns_df(spark, conversations), TOKENIZER).collect()
    assert sorted(len(tree.nodes) for tree in trees) == [1, 6]

    tokenizer = TextEncoder(TOKENIZER, MARKERS).tokenizer
    for tree in trees:
        assert [node.start for node in tree.nodes] + [len(tree.input_ids)] == [0] + [
            node.end for node in tree.nodes
        ]
        for conv_id, last_node in tree.conversations:
            node = tree.nodes[last_node]
            token_indices = [
                i
                for span in (*node.ancestors, node)
                for i in range(span.start, span.end)
            ]
            expected_text = "".join(
                f"{TURN}{('user', 'assistant')[n % 2]}{TEXT}{text}{END}"
                for n, text in enumerate(conversations[conv_id])
            )
            assert [tree.input_ids[i] for i in token_indices] == tokenizer.encode(
                expected_text
            ).ids
            assert [tree.position_ids[i] for i in token_indices] == list(
                range(len(token_indices))
            )
    weights = [
        (tokenizer.decode([id_]), w)
        for tree in trees
        for id_, w in zip(tree.input_ids, tree.loss_weights)
        if w
    ]
    assert sorted(weights) == [("no", 2), ("so", 1), ("yes", 3)]


@pytest.mark.parametrize("answer", [lambda i: generate_text(i, 5), lambda i: "same"])
def test_skewed_prefix_is_split_into_bounded_trees(spark, answer):
    turns_df = make_turns_df(spark, [["shared", answer(i)] for i in range(400)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trees = format_as_trees(
            turns_df, TOKENIZER, max_tokens=200, max_conversations=30
        )
        trees = trees.selectExpr("*", "spark_partition_id() AS task").collect()
    assert all(
        len(tree.input_ids) <= 200 and len(tree.conversations) <= 30 for tree in trees
    )
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(range(400))
    assert len(trees) < 60 and len({tree.task for tree in trees}) == 8


@pytest.mark.parametrize("broadcast", [True, False])
def test_groups_turns_across_partitions_and_batches(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(chat_tree, "broadcast_if_small", lambda df, _: df)
    conversations = [
        [
            generate_text(min(i, 30), 4),
            generate_text(i % 3, 4),
            "and",
            generate_text(i, 9),
        ]
        for i in range(60)
    ]
    turns_df = make_turns_df(spark, conversations).repartition(5)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        trees_df = format_as_trees(turns_df, TOKENIZER)
        assert sorted(len(tree.nodes) for tree in trees_df.collect()) == [4] * 30 + [
            1 + 3 + 3 + 30
        ]
        actual = sorted(read_trees(trees_df, TOKENIZER).collect())
    assert [[turn.text for turn in row.turns] for row in actual] == conversations


def test_control_strings_are_escaped_reversibly(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *MARKERS,
        *"\\<|[>/ \n\r\x00$é😀",
        "\\\\",
        "s>",
        " .",
        "é",
    ]
    conversations = [
        ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2)]
        for _ in range(300)
    ]
    actual = sorted(
        read_trees(
            format_as_trees(make_turns_df(spark, conversations), TOKENIZER), TOKENIZER
        ).collect()
    )
    assert [[turn.text for turn in row.turns] for row in actual] == conversations
    assert [row.loss_text for row in actual] == [answer for _, answer in conversations]
    assert {
        tuple(row.formatted.count(control) for control in CONTROL_STRINGS)
        for row in actual
    } == {(6, 0, 0, 0, 0)}


@pytest.mark.parametrize("name", [jobs.CHAT_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_decode_matches_tokenizers_library_for_every_token(name):
    encoder = TextEncoder(resolve_tokenizer_path(name), MARKERS)
    for ids in np.array_split(
        np.random.default_rng(0).permutation(encoder.tokenizer.get_vocab_size()), 5000
    ):
        assert encoder.decode(ids) == encoder.tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_edge_case_turns_round_trip(spark):
    rows = [
        *[(1, 0, "assistant", "twice")] * 2,
        (1, 0, "assistant", "tied"),
        (1, None, "user", "last"),
        (1, 5, None, None),
        (2, 0, f"odd\n{TEXT}", ""),
        (None, 0, "assistant", "no id"),
        (3, 0, "assistant", generate_text(1, 60_000)),
    ]
    turns_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    assert {
        row[:5] for row in jobs.round_trip_conversations(turns_df).collect()
    } == set(compute_expected_digests(rows))
    assert jobs.round_trip_conversations(turns_df.limit(0)).collect() == []


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = jobs.read_corpus(spark, sample_dir, "conversations")
    assert {
        row[:5] for row in jobs.round_trip_conversations(turns_df).collect()
    } == set(compute_expected_digests(turns_df.collect()))
