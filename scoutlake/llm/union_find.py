"""Connected components by union-find, first within each partition and then across partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from scoutlake.checkpoints import materialize_parquet_with_count
from scoutlake.llm.tasks import ship_package
from scoutlake.operators.joins import broadcast_if_small

# Number of edges a task processes at a time, which uses about 100 MB.
_MAX_BUFFERED_LINKS = 1_000_000


def find_min_roots(node_count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``left[i]``-``right[i]``."""
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def linked_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` joined by a ``src``-``dst`` edge with its ``component``, the smallest connected id.

    In each iteration, every task runs union-find on its edges to build trees rooted at their smallest node. Trees that
    share a node are connected by the next iteration's edges. Even iterations do not repartition, so a high-degree
    node's edges stay spread over all tasks. Odd iterations repartition each edge by a random endpoint, which shrinks
    even a path graph by a constant factor. No task has to hold a whole component. The result is materialized, with a
    broadcast hint if its row count is small enough.
    """
    ship_package(edges.sparkSession)
    edges = edges.select("src", "dst").filter("src <> dst")
    levels = []
    while True:
        forest, _ = materialize_parquet_with_count(
            edges.mapInArrow(_union_batches, "node bigint, root bigint")
        )
        levels.append(
            _materialize_labels(
                forest.groupBy("node").agg(F.min("root").alias("component"))
            )
        )
        cross_edges = forest.join(levels[-1], "node").filter("root <> component")
        edges, edge_count = materialize_parquet_with_count(
            cross_edges.selectExpr("root AS src", "component AS dst").distinct()
        )
        if not edge_count:
            break
        if (seed := len(levels)) % 2:
            edges = edges.repartition(
                expr(f"least(xxhash64(src, {seed}), xxhash64(dst, {seed}))")
            )

    components = levels.pop()
    for level in reversed(levels):
        components = _materialize_labels(merge_components(level, components))
    return components


def merge_components(labelled_df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap each row's ``component`` by looking it up as a ``node`` in ``components``, keeping unmatched values."""
    mapping = components.selectExpr("node AS component", "component AS merged")
    joined = labelled_df.join(mapping, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *labelled_df.columns
    )


def _materialize_labels(labels: DataFrame) -> DataFrame:
    return broadcast_if_small(*materialize_parquet_with_count(labels))


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_LINKS:
            yield _build_forest(buffer)
            buffer = []
    if buffer:
        yield _build_forest(buffer)


def _build_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("src", "dst") for batch in batches]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[find_min_roots(len(nodes), *indices.reshape(2, -1))],
        }
    )
