"""Format conversations as prefix trees so that shared leading turns are processed only once during training."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoutlake.checkpoints import materialize_parquet_with_count
from scoutlake.llm.expressions import sanitize_text
from scoutlake.llm.ragged import Ragged
from scoutlake.llm.tasks import SLICE_SIZE, ship_package, split_batches
from scoutlake.llm.tokenizing import TextEncoder
from scoutlake.operators.joins import broadcast_if_small

# Each turn is formatted as TURN role TEXT text END. Each marker is a single token.
TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Strings that must be escaped: the prefix of these and similar markers, and markers from other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_TREE_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "nodes array<struct<start: int, end: int, parent: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_node: int>>"
)


def format_as_trees(
    turns_df: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    trained_role: str = "assistant",
) -> DataFrame:
    """Merge conversations with a common prefix into trees and return one training sequence per tree.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. The tokenizer must be lossless (e.g. byte-level).
    Each node is a turn and appears once in ``input_ids``, in depth-first order. ``position_ids`` are offsets along
    the path from the root. A token may attend to its node's ``ancestors`` (stored as intervals) and causally within
    its node, so its context is the same as in the original conversation. ``loss_weights`` is the number of
    conversations sharing the token for ``trained_role`` text, and 0 elsewhere. ``conversations`` maps each
    conversation to its last node.

    Conversations that share a first turn are identified by turn hashes. Sorting them by their turns gives depth-first
    order and spreads them across all partitions, even if they all share the same first turn. Every other conversation
    becomes its own tree, and its text is shuffled only once. A tree ends at a partition boundary, ``max_tokens`` or
    ``max_conversations``; the next tree repeats the shared turns. A conversation longer than ``max_tokens`` starts a
    new tree and is never truncated.

    A null role or text is treated as an empty string. Turns are ordered by ``turn`` (nulls last), with ties broken by
    role and text; such ties can prevent two conversations from merging. Duplicate rows count as additional turns.
    Rows with a null ``conv_id`` form one conversation in a separate tree. Empty input produces no trees, and extra
    columns are ignored.
    """
    spark = turns_df.sparkSession
    ship_package(spark)
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    clean_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"), "turn", *text_cols
    )
    order_df = _depth_first_positions(clean_df)
    sort_cols = (asc_nulls_last("turn"), "role", "text")
    shared_df = (
        clean_df.join(order_df, "conv_id")
        .repartitionByRange("place")
        .sortWithinPartitions("place", *sort_cols)
    )
    unshared_df = (
        clean_df.join(order_df, "conv_id", "anti")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *sort_cols)
    )

    formatted = concat(
        lit(TURN), escape(col("role")), lit(TEXT), escape(col("text")), lit(END)
    )
    turn_cols = (
        "conv_id",
        formatted.alias("formatted"),
        (col("role") == trained_role).alias("trained"),
    )
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path, MARKERS))
    build_fn = partial(
        _build_trees,
        encoder,
        max_tokens,
        max_conversations,
        to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA)),
    )
    return (
        shared_df.select(*turn_cols)
        .union(unshared_df.select(*turn_cols))
        .mapInArrow(build_fn, _TREE_SCHEMA)
    )


def read_trees(trees_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn can attend to.

    Returns ``conv_id``, the ``formatted`` text, ``turns`` (structs of ``role`` and ``text``) and ``loss_text`` (the
    text with a positive loss weight). ``turns`` and ``loss_text`` are unescaped.
    """
    spark = trees_df.sparkSession
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path, MARKERS))
    encoded_df = trees_df.select("input_ids", "loss_weights", "nodes", "conversations")
    decoded_df = encoded_df.mapInArrow(
        partial(_decode_paths, encoder), "conv_id bigint, formatted string, loss string"
    )

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT, 1), TURN, -1)
        text = substring_index(turn, TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turns = transform(
        array_remove(split("formatted", re.escape(END)), ""), parse_turn
    ).alias("turns")
    return decoded_df.select(
        "conv_id", "formatted", turns, unescape(col("loss")).alias("loss_text")
    )


def escape(text: Column) -> Column:
    """Double each backslash and insert a backslash after the first character of each control string."""
    for control in ("\\", *CONTROL_STRINGS):
        text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _depth_first_positions(rows: DataFrame) -> DataFrame:
    """Return ``conv_id`` and a depth-first sort key (``place``) for conversations that share a first turn.

    The text is hashed first to avoid shuffling it.
    """
    turn = struct(
        isnull("turn"), "turn", "role", xxhash64("role", "text").alias("digest")
    )
    paths_df = rows.groupBy("conv_id").agg(
        sort_array(collect_list(turn))["digest"].alias("path")
    )
    paths_df, _ = materialize_parquet_with_count(
        paths_df.withColumn("opening", col("path")[0])
    )
    shared_roots_df = paths_df.groupBy("opening").count().where("count > 1")
    sorted_df = paths_df.join(shared_roots_df, "opening", "semi").orderBy(
        "path", "conv_id"
    )
    order_df = sorted_df.select("conv_id", monotonically_increasing_id().alias("place"))
    return broadcast_if_small(*materialize_parquet_with_count(order_df))


@dataclass
class _Node:
    """A single turn in a prefix tree. ``trained`` is its per-token loss mask."""

    ids: np.ndarray
    trained: np.ndarray
    start: int = 0
    position: int = 0
    parent: int | None = None
    ancestors: list[tuple[int, int]] = field(default_factory=list)
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token intervals of the ancestors and this node, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _Tree:
    """Prefix tree builder. Conversations arrive in depth-first order, so only the most recent path is tracked."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self.conversations: list[tuple[int | None, int]] = []
        self._path: list[int] = []

    def shared_turns(self, turns: list[_Node]) -> int:
        matches = [
            np.array_equal(self.nodes[node_idx].ids, turn.ids)
            for node_idx, turn in zip(self._path, turns)
        ]
        return [*matches, False].index(False)

    def has_room_for(
        self, turns: list[_Node], max_tokens: int, max_conversations: int
    ) -> bool:
        num_shared = self.shared_turns(turns)
        total_tokens = self.nodes[-1].end + sum(
            len(turn.ids) for turn in turns[num_shared:]
        )
        fits = total_tokens <= max_tokens or num_shared == len(turns)
        return num_shared > 0 and fits and len(self.conversations) < max_conversations

    def add(self, conv_id: int | None, turns: list[_Node]) -> None:
        del self._path[self.shared_turns(turns) :]
        for node in turns[len(self._path) :]:
            if self._path:
                parent = self.nodes[self._path[-1]]
                node.start, node.position = self.nodes[-1].end, parent.position + len(
                    parent.ids
                )
                node.parent, node.ancestors = self._path[-1], parent.lineage()
            self._path.append(len(self.nodes))
            self.nodes.append(node)
        for node_idx in self._path:
            self.nodes[node_idx].conversations += 1
        self.conversations.append((conv_id, self._path[-1]))

    def row(self) -> dict[str, object]:
        return {
            "input_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": np.concatenate(
                [np.arange(len(n.ids), dtype=np.int32) + n.position for n in self.nodes]
            ),
            "loss_weights": np.concatenate(
                [node.trained * np.int32(node.conversations) for node in self.nodes]
            ),
            "nodes": [
                (node.start, node.end, node.parent, node.ancestors)
                for node in self.nodes
            ],
            "conversations": self.conversations,
        }


def _build_trees(
    encoder: Broadcast[TextEncoder],
    max_tokens: int,
    max_conversations: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size, tree = [], 0, _Tree()
    for conv_id, group in groupby(
        _tokenize_turns(encoder.value, batches), itemgetter(0)
    ):
        turns = [node for _, node in group]
        if tree.nodes and not tree.has_room_for(turns, max_tokens, max_conversations):
            buffer.append(tree.row())
            buffer_size = buffer_size + tree.nodes[-1].end + len(tree.conversations)
            tree = _Tree()
        if buffer_size >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
        tree.add(conv_id, turns)
    if tree.nodes:
        yield pa.RecordBatch.from_pylist([*buffer, tree.row()], schema)


def _tokenize_turns(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, _Node]]:
    for batch in split_batches(batches, "formatted"):
        text_marker_id = encoder.tokenizer.token_to_id(TEXT)
        encoded = encoder.encode(batch["formatted"]).rows()
        for conv_id, is_trained, ids in zip(
            batch["conv_id"].to_pylist(), batch["trained"].to_pylist(), encoded
        ):
            loss_mask = np.zeros(len(ids), bool)
            loss_mask[np.argmax(ids == text_marker_id) + 1 : -1] = is_trained
            yield conv_id, _Node(ids, loss_mask)


def _decode_paths(
    encoder: Broadcast[TextEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode conversations, batching by output text size because a small tree can expand into many conversations."""
    schema = pa.schema(
        {"conv_id": pa.int64(), "formatted": pa.string(), "loss": pa.string()}
    )
    buffer, buffer_size = [], 0
    for batch in split_batches(batches, "input_ids"):
        token_cols = (
            Ragged.of_lists(batch[name]).rows()
            for name in ("input_ids", "loss_weights")
        )
        for ids, weights, nodes, conversations in zip(
            *token_cols, batch["nodes"], batch["conversations"]
        ):
            for conversation in _read_tree(
                encoder.value, ids, weights > 0, nodes.as_py(), conversations.as_py()
            ):
                buffer.append(conversation)
                buffer_size += len(conversation["formatted"])
                if buffer_size >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_tree(
    encoder: TextEncoder,
    ids: np.ndarray,
    loss_mask: np.ndarray,
    nodes: list[dict],
    conversations: list[dict],
) -> Iterator[dict[str, object]]:
    """Yield the conversations in a tree, decoding each token only once.

    Tokens are split into segments at node and loss mask boundaries, decoded, and concatenated along each path.
    """
    boundaries = np.union1d(
        [0, *(node["end"] for node in nodes)], np.flatnonzero(np.diff(loss_mask)) + 1
    ).tolist()
    segments = [
        (encoder.decode(ids[start:end]), loss_mask[start])
        for start, end in pairwise(boundaries)
    ]
    for conversation in conversations:
        last_node, path_segments = nodes[conversation["last_node"]], []
        for span in (*last_node["ancestors"], last_node):
            path_segments += segments[
                bisect_left(boundaries, span["start"]) : bisect_left(
                    boundaries, span["end"]
                )
            ]
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": "".join(text for text, _ in path_segments),
            "loss": "".join(text for text, in_loss in path_segments if in_loss),
        }
