"""Exact k-nearest-neighbour search without a cross join of queries and candidates.

Each group's candidates are partitioned into cells of bounded size by a multi-level index of k-d trees built
from samples. A query first searches its home cell, the one that contains it. The k-th distance found there
is an upper bound on the search radius, so only the other cells within that radius are searched next.
If the home cell has too few rows from other owners, the radius comes from the *witnesses* of its ancestor nodes
(k + 1 sampled rows with distinct owners), which limits the search to the sibling cells.

Spark cogroups bounded blocks of rows with their cell's tree or candidates; NumPy computes the distances.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoutlake.checkpoints import materialize, materialize_parquet_with_count
from scoutlake.functions.columns import uniform_hash
from scoutlake.functions.sql import struct_of
from scoutlake.operators.dedup import top_n_per_key
from scoutlake.operators.joins import join_on
from scoutlake.operators.summaries import count_rows, grouped_summary

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CELL_ROWS = 4096
_TREE_DEPTH = 10
_SAMPLES_PER_LEAF = 32
_BLOCK_ROWS = 8192
_ROWS_PER_MATRIX = 256
# The search radius is exclusive, so radii derived from witnesses are padded slightly.
_DISTANCE_TOLERANCE = 1e-9


def nearest_neighbours(
    points: DataFrame,
    query_filter: str,
    *,
    key: Sequence[str],
    groups: Sequence[str],
    columns: Sequence[str],
    owner: str,
    k: int,
    cell_rows: int = MAX_CELL_ROWS,
    tree_depth: int = _TREE_DEPTH,
) -> DataFrame:
    """For each row matching ``query_filter``, find the ``k`` nearest rows in its group with a different ``owner``.

    Returns ``query`` and ``match`` (structs of the ``key`` columns), a 1-based ``match_no`` and the Euclidean
    ``distance`` over ``columns``, which must be finite doubles. ``points`` is read twice, so materialize it first.
    """
    vectors = points.selectExpr(
        f"{struct_of(key)} AS id",
        f"{owner} AS owner",
        f"array({', '.join(columns)}) AS x",
        "0D AS reach",
        "double('inf') AS bound",
        f"to_json({struct_of(groups)}) AS cell",
        f"({query_filter}) AS asks",
    )
    candidates, levels = _build_index(
        _cap_duplicate_points(vectors, k), max(cell_rows, 8 * k), tree_depth, k
    )
    match_schema = vectors.selectExpr("id", "id AS match", "reach AS distance").schema

    def route_to_leaves(queries: DataFrame, condition: str) -> DataFrame:
        for trees in levels:
            queries = _assign_to_leaves(materialize(queries), trees)
        return materialize(queries.filter(condition))

    def search(routed_queries: DataFrame) -> DataFrame:
        return _by_block(
            routed_queries, candidates, partial(_find_nearest_in_cell, k), match_schema
        )

    queries = vectors.filter("asks").selectExpr("*", "true AS at_home")
    home_cell_queries = route_to_leaves(queries, condition="at_home")
    pairs = search(home_cell_queries)
    if levels:
        pairs = materialize(pairs)
        kth_dist = grouped_summary(
            pairs, ["id"], {"bound": f"IF(count(*) = {k}, max(distance), NULL)"}
        )
        radii = grouped_summary(
            kth_dist.union(home_cell_queries.select("id", "bound")),
            ["id"],
            {"reach": "min(bound)"},
        )
        pairs = pairs.union(
            search(
                route_to_leaves(
                    queries.drop("reach").join(radii, "id"), condition="NOT at_home"
                )
            )
        )

    row_number = "row_number() OVER (PARTITION BY id ORDER BY distance, match)"
    return pairs.selectExpr(
        "id AS query", "match", f"{row_number} AS match_no", "distance"
    ).filter(f"match_no <= {k}")


def _cap_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Limit the number of candidates with identical coordinates, which a tree cannot split.

    Keeps up to k per owner and 2k in total. Any query that had k candidates from other owners still has k,
    and the dropped rows tie with those kept, so the resulting distances are unchanged.
    """
    point_key = ["xxhash64(x)", "x", "cell"]
    return top_n_per_key(
        top_n_per_key(points, [*point_key, "owner"], ["id"], k),
        point_key,
        ["id"],
        2 * k,
    )


def _build_index(
    points: DataFrame, cell_rows: int, max_depth: int, k: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Partition points into cells of at most ``cell_rows`` rows and return them with the trees of each level."""
    levels = []
    while True:
        points, _ = materialize_parquet_with_count(points)
        oversized_cells = count_rows(points, ["cell"]).filter(
            f"row_count > {cell_rows}"
        )
        if oversized_cells.isEmpty():
            return points, levels
        is_sampled = f"{uniform_hash('id', 'cell')} <= {_SAMPLES_PER_LEAF << max_depth} / row_count"
        samples = (
            join_on(points, oversized_cells, ["cell"])
            .filter(is_sampled)
            .select("cell", "row_count", "x", "owner")
        )
        trees = samples.groupBy("cell").applyInArrow(
            lambda sample: _build_tree(sample, cell_rows, max_depth, k),
            "cell string, node bigint, axis bigint, cut double, witnesses array<double>",
        )
        levels.append(materialize(trees))
        points = _assign_to_leaves(
            points.selectExpr("*", "true AS at_home"), levels[-1]
        ).drop("at_home")


def _assign_to_leaves(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Assign each row to its leaf in its cell's tree, and replicate it to the other leaves within ``reach``."""
    schema = rows.selectExpr("*", "0L AS leaf", "true AS inside").schema
    return _by_block(rows, trees, _find_leaves_in_radius, schema).selectExpr(
        "* EXCEPT (cell, leaf, at_home, inside)",
        "concat(cell, '/', leaf) AS cell",
        "at_home AND inside AS at_home",
    )


def _by_block(
    rows: DataFrame,
    contents: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``work`` to bounded blocks of materialized ``rows``, each cogrouped with its cell's ``contents``."""
    counts = grouped_summary(
        rows, ["cell"], {"blocks": f"ceil(count(*) / {_BLOCK_ROWS})"}
    )
    left, right = (
        join_on(df, counts, ["cell"])
        .selectExpr("* EXCEPT (blocks)", f"{salt} AS block")
        .groupBy("cell", "block")
        for df, salt in [
            (rows, "pmod(xxhash64(id), blocks)"),
            (contents, "explode(sequence(0, blocks - 1))"),
        ]
    )
    return left.cogroup(right).applyInArrow(
        lambda block, content: work(block.drop_columns("block"), content),
        schema.toNullable(),
    )


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return table["x"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _build_tree(sample: pa.Table, cell_rows: int, max_depth: int, k: int) -> pa.Table:
    """Build the internal nodes of a cell's k-d tree. Node n routes values <= its cut to 2n and the rest to 2n + 1."""
    leaf_size = sample.num_rows / sample["row_count"][0].as_py() * cell_rows / 2
    nodes = []
    stack = [(1, _to_feature_matrix(sample), sample["owner"].to_numpy())]
    while stack:
        node, points, owners = stack.pop()
        if len(points) <= leaf_size or node >> max_depth:
            continue
        # Try splitting just above and just below each median, favouring balanced splits on high-spread axes.
        median = np.median(points, axis=0)
        thresholds = np.stack([median, np.nextafter(median, -np.inf)])
        is_left = points <= thresholds[:, None, :]
        scores = np.minimum(is_left.sum(axis=1), (~is_left).sum(axis=1)) ** 2 * np.abs(
            points - median
        ).mean(axis=0)
        side, axis = np.unravel_index(scores.argmax(), scores.shape)
        distance_order = np.argsort(np.linalg.norm(points - median, axis=1))
        first_per_owner = np.sort(
            np.unique(owners[distance_order], return_index=True)[1]
        )
        witnesses = points[
            distance_order[first_per_owner[: k + 1 if len(first_per_owner) > k else 0]]
        ]
        nodes.append(
            (
                sample["cell"][0].as_py(),
                node,
                int(axis),
                thresholds[side, axis],
                witnesses.ravel(),
            )
        )
        left = is_left[side, :, axis]
        stack += [
            (2 * node, points[left], owners[left]),
            (2 * node + 1, points[~left], owners[~left]),
        ]
    return pa.table(
        list(map(list, zip(*nodes, strict=True))),
        names=["cell", "node", "axis", "cut", "witnesses"],
    )


def _find_leaves_in_radius(rows: pa.Table, tree: pa.Table) -> pa.Table:
    splits = {node["node"]: node for node in tree.to_pylist()}
    x = _to_feature_matrix(rows)
    sq_radii = rows["reach"].to_numpy() ** 2
    bounds = rows["bound"].to_numpy().copy()
    # Stack entries: (node, row indices, per-axis squared distances to the node, mask of the rows it contains).
    assignments = []
    stack = [(1, np.arange(len(x)), np.zeros_like(x), np.ones(len(x), bool))]
    while stack:
        node, row_idx, sq_dists, inside = stack.pop()
        if node not in splits or not len(row_idx):
            assignments.append((row_idx, np.full(len(row_idx), node), inside))
            continue
        if witnesses := splits[node]["witnesses"]:
            max_dist = np.linalg.norm(
                x[row_idx, None] - np.reshape(witnesses, (-1, x.shape[1])), axis=2
            ).max(axis=1)
            bounds[row_idx] = np.minimum(
                bounds[row_idx],
                max_dist * (1 + _DISTANCE_TOLERANCE) + _DISTANCE_TOLERANCE,
            )
        axis = splits[node]["axis"]
        offset = x[row_idx, axis] - splits[node]["cut"]
        for child, same_side in ((2 * node, offset <= 0), (2 * node + 1, offset > 0)):
            child_sq_dists = sq_dists.copy()
            child_sq_dists[~same_side, axis] = offset[~same_side] ** 2
            should_visit = same_side | (child_sq_dists.sum(axis=1) < sq_radii[row_idx])
            stack.append(
                (
                    child,
                    row_idx[should_visit],
                    child_sq_dists[should_visit],
                    (inside & same_side)[should_visit],
                )
            )
    row_idx, leaf, inside = map(np.concatenate, zip(*assignments, strict=True))
    rows = rows.set_column(
        rows.schema.get_field_index("bound"), "bound", pa.array(bounds)
    )
    return (
        rows.take(row_idx)
        .append_column("leaf", pa.array(leaf))
        .append_column("inside", pa.array(inside))
    )


def _find_nearest_in_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    x = _to_feature_matrix(queries)
    y = _to_feature_matrix(candidates)
    query_owners = queries["owner"].to_numpy()
    candidate_owners = candidates["owner"].to_numpy()
    num_neighbours = min(k, len(y))
    centre = y.mean(axis=0)
    half_sq_norms = ((y - centre) ** 2).sum(axis=1) / 2
    nearest = []
    for start in range(0, len(x), _ROWS_PER_MATRIX):
        batch = slice(start, start + _ROWS_PER_MATRIX)
        distance_scores = half_sq_norms - (x[batch] - centre) @ (y - centre).T
        distance_scores[query_owners[batch, None] == candidate_owners] = np.inf
        nearest.append(
            np.argpartition(distance_scores, num_neighbours - 1, axis=1)[
                :, :num_neighbours
            ].ravel()
        )
    query_idx = np.repeat(np.arange(len(x)), num_neighbours)
    match_idx = np.concatenate(nearest)
    dist = np.linalg.norm(x[query_idx] - y[match_idx], axis=1)
    in_range = queries["at_home"].to_numpy()[query_idx] | (
        dist < queries["reach"].to_numpy()[query_idx]
    )
    pairs = pa.table(
        {
            "id": queries["id"].take(query_idx),
            "match": candidates["id"].take(match_idx),
            "distance": dist,
        }
    )
    return pairs.filter(
        in_range & (query_owners[query_idx] != candidate_owners[match_idx])
    )
