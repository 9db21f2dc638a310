"""Sequence packing of documents into training windows that each have the same source mixture."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from scoutlake.checkpoints import materialize, materialize_with_count
from scoutlake.llm.expressions import sanitize_text
from scoutlake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from scoutlake.llm.round_robin import RoundRobin
from scoutlake.llm.tasks import ship_package, split_batches
from scoutlake.llm.tokenizing import TextEncoder
from scoutlake.operators.joins import broadcast_if_small

_QUEUED_SCHEMA = "doc_id bigint, source string, shard int, queue int, position bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)
_SPLIT_BATCH_BYTES = 4 << 20


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Split documents into pieces that fill windows of ``window`` tokens in the proportions given by ``mixture``.

    Each source forms a queue of documents in stored order, each terminated by ``end_id``. The queues are drained by
    deficit round-robin (see ``round_robin``). Every token is packed exactly once, every window but the last is full,
    and each window matches the target proportions to within about two tokens until a source is exhausted.

    ``mixture`` maps sources to weights. The ``None`` key covers unlisted and null sources, which share one queue;
    without that key they get one token per window. The default is the corpus's token distribution, the only mixture
    that exhausts no source early, with dedicated queues for the top ``max_queues`` sources by document count.

    Each piece has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in the document, its
    ``sequence_id`` and ``offset`` in the output, and its ``ids`` as little-endian unsigned 32-bit integers. Null and
    empty texts produce only ``end_id``, and long texts span multiple windows. Duplicate rows are each packed, null ids
    are preserved, and empty input produces no pieces. Other columns are ignored.

    Texts are tokenized once and stay in their partition, regardless of source size. Computing their positions
    shuffles only one token count per partition and queue; the token ids are shuffled only if that table of counts is
    too large to broadcast.
    """
    if window < 1 or any(
        not 0 <= weight < np.inf for weight in (mixture or {}).values()
    ):
        raise ValueError(
            "The window must be positive, and the weights finite and not negative."
        )
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        col(source_col).cast("string").alias("source"),
        sanitize_text(text_col).alias("text"),
    )
    if mixture is None:
        sources = _largest_sources(texts, max_queues)
    else:
        sources = sorted(
            mixture.keys() - {None}, key=lambda source: (-mixture[source], source)
        )
    source_rank = array_position(lit(sources).cast("array<string>"), col("source"))
    texts = texts.withColumn(
        "queue",
        when(source_rank > 0, source_rank - 1).otherwise(len(sources)).cast("int"),
    )

    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    queued = materialize(
        texts.mapInArrow(
            partial(_enqueue, encoder, end_id, len(sources) + 1), _QUEUED_SCHEMA
        )
    )

    window_spec = Window.partitionBy("queue").orderBy("shard")
    shard_totals = queued.groupBy("shard", "queue").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    shard_totals, row_count = materialize_with_count(
        shard_totals.withColumn(
            "base", F.sum("tokens").over(window_spec) - col("tokens")
        )
    )
    tokens_by_queue = dict(shard_totals.groupBy("queue").sum("tokens").collect())
    queue_totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    weights = (
        queue_totals
        if mixture is None
        else [mixture.get(source, 0) for source in (*sources, None)]
    )

    with_offsets = queued.join(
        broadcast_if_small(shard_totals.drop("tokens"), row_count), ["shard", "queue"]
    )
    return with_offsets.mapInArrow(
        partial(_split_documents, RoundRobin(queue_totals, weights, window)),
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate the pieces from ``pack_mixture`` into one training sequence per window.

    Returns ``sequence_id``, ``n_tokens``, the ``piece_offsets`` at which attention should reset, and the ``ids``
    padded to ``window``. A sequence whose length is a power of two is left unpadded.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        concat(ids, padding).alias("ids"),
    )


def _largest_sources(docs: DataFrame, limit: int) -> list[str]:
    source_counts = docs.filter("source IS NOT NULL").groupBy("source").count()
    return [
        row.source for row in source_counts.orderBy(desc("count"), "source").take(limit)
    ]


def _enqueue(
    encoder: Broadcast[TextEncoder],
    end_id: int,
    queue_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition and set ``position`` to each document's partition-local token offset in its queue."""
    partition_id = TaskContext.get().partitionId()
    queue_sizes = np.zeros(queue_count, np.int64)
    id_dtype = (
        "<u2"
        if max(encoder.value.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
        else "<u4"
    )
    for batch in split_batches(batches, "text"):
        encoded = encoder.value.encode(batch["text"])
        queues = batch["queue"].to_numpy()
        lengths = encoded.lengths + 1
        positions = np.zeros(len(batch), np.int64)
        for queue in np.unique(queues):
            offsets = queue_sizes[queue] + lengths_to_offsets(lengths[queues == queue])
            positions[queues == queue], queue_sizes[queue] = offsets[:-1], offsets[-1]
        ids = Ragged(
            np.insert(encoded.values.astype(id_dtype), encoded.offsets[1:], end_id),
            lengths_to_offsets(lengths),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "shard": np.full(len(batch), partition_id, np.int32),
                "queue": queues,
                "position": positions,
                "doc_tokens": lengths,
                "ids": ids.to_binary(),
            }
        )


def _split_documents(
    schedule: RoundRobin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each document at the boundaries of its queue's grants (per-window token allocations)."""
    for batch in split_batches(batches, "ids", _SPLIT_BATCH_BYTES):
        shards, queues, lengths = (
            batch[name].to_numpy() for name in ("shard", "queue", "doc_tokens")
        )
        starts = batch["base"].to_numpy() + batch["position"].to_numpy()
        group_keys = shards.astype(np.int64) << 32 | queues
        group_pieces = []
        for group_key in np.unique(group_keys):
            doc_rows = np.flatnonzero(group_keys == group_key)
            group_pieces.append(
                _compute_pieces(
                    schedule, queues[doc_rows[0]], doc_rows, starts, starts + lengths
                )
            )
        pieces = np.concatenate(group_pieces, axis=1)
        row, start, length, window, offset = pieces[
            :, np.argsort(pieces[0], kind="stable")
        ]

        id_bytes = Ragged.of_bytes(batch["ids"]).values
        ids = id_bytes.view(f"<u{len(id_bytes) // lengths.sum()}").astype("<u4")
        yield pa.record_batch(
            {name: batch[name].take(row) for name in ("doc_id", "source", "doc_tokens")}
            | {
                "start": start,
                "length": length,
                "sequence_id": window,
                "offset": offset,
            }
            | {"ids": Ragged(ids, lengths_to_offsets(length)).to_binary()}
        )


def _compute_pieces(
    schedule: RoundRobin,
    queue: int,
    doc_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the row, start, length, window and offset of each overlap between a document in ``queue`` and a grant."""
    grants = schedule.grants(queue, starts[doc_rows].min(), ends[doc_rows].max())
    first_grants = np.searchsorted(grants.ends, starts[doc_rows], "right")
    grant_counts = np.searchsorted(grants.starts, ends[doc_rows]) - first_grants
    row = np.repeat(doc_rows, grant_counts)
    grant = concat_ranges(first_grants, grant_counts)
    piece_start = np.maximum(starts[row], grants.starts[grant])
    piece_end = np.minimum(ends[row], grants.ends[grant])
    offset = grants.offsets[grant] + piece_start - grants.starts[grant]
    return np.stack(
        [
            row,
            piece_start - starts[row],
            piece_end - piece_start,
            grants.windows[grant],
            offset,
        ]
    )
