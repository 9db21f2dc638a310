"""Near-duplicate vector detection with collision-counting LSH (based on QALSH, Huang et al., 2015).

For unit vectors at distance ``d``, the difference between their Gaussian projections is normally distributed with
standard deviation ``d``. Two vectors *collide* on a projection if one lies in the window centred on the other.
Similar pairs collide on most projections and dissimilar pairs on few, so cosine similarity is computed only for
pairs that reach a collision count calibrated to the target recall.

A window on one projection contains a fixed fraction of all vectors, which would make counting quadratic. Collisions
are therefore counted within *cells* (LSH buckets) keyed by the sign bits of additional projections, with more bits
for larger inputs. Multiple independent hash tables give a similar pair a high probability of sharing a cell. Each
pair is counted only in the first hash table where it does.

Only a *sketch* of about 50 bytes is shuffled to each cell, regardless of vector dimension: one byte per projection
and one bit per sign. The full vector is shuffled only to cells where its sketch produced a candidate pair.

Hashing cannot split a dense cluster of near duplicates. However, by the triangle inequality, all vectors within
half the threshold angle of a centroid are linked. Links within such a *clique*, built around the centroid of a hot
cell, are counted without pairwise comparisons, and its members are compared only with vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from scoutlake.checkpoints import (
    materialize,
    materialize_with_count,
    materialize_parquet_with_count,
)
from scoutlake.llm.ragged import Ragged, concat_ranges
from scoutlake.llm.tasks import map_column
from scoutlake.llm.union_find import find_min_roots, linked_components, merge_components
from scoutlake.operators.joins import broadcast_if_small, join_on

_NUM_PROJECTIONS = 32
# Window half-width, as a multiple of the distance at the similarity threshold.
_COLLISION_WINDOW = 1.6
# Minimum quantization levels per standard deviation. Each projection is stored in one byte (256 levels).
_QUANTIZATION_LEVELS = 40
_COUNTING, _DIVIDING = 0, 1
# Only the largest hot cells get a clique. The rest are searched block by block, with the same result.
_MAX_CLIQUES, _NO_CLIQUE = 256, -1
# Rounding tolerance, so that bounds that hold in exact arithmetic also hold in double precision.
_TOLERANCE = 1e-9
_LSH_INDEX_SCHEMA = "struct<cells: array<bigint>, sketch: binary>"
_TILE_KEY = ("cell", "low", "high")
_TILE_ASSIGNMENT_COLUMNS = ("key", "block", *_TILE_KEY)
_LINK_SCHEMA = "key bigint, links bigint, src bigint, dst bigint"


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that achieve the target recall for pairs with similarity exactly at ``threshold``.

    Projections are rounded down to multiples of ``step``, and a window extends ``reach`` steps on each side.
    Quantization can add collisions but never removes them.
    """

    threshold: float
    step: float
    reach: int
    min_collisions: int
    signs: int
    divisions: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, vector_count: int, cell_rows: int
    ) -> Calibration:
        """Derive parameters, splitting the miss rate evenly between the binomial collision test and bucketing."""
        miss_rate = (1 - recall) / 2
        collision_prob = math.erf(_COLLISION_WINDOW / math.sqrt(2))
        binomial_pmf = (
            math.comb(_NUM_PROJECTIONS, k)
            * collision_prob**k
            * (1 - collision_prob) ** (_NUM_PROJECTIONS - k)
            for k in range(_NUM_PROJECTIONS)
        )
        min_collisions = sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
        num_bits = max(math.ceil(math.log2(max(vector_count, 1) / cell_rows)), 1)
        table_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** num_bits
        num_tables = math.ceil(
            math.log(miss_rate) / math.log(max(table_miss_prob, miss_rate))
        )
        half_window = _COLLISION_WINDOW * math.sqrt(2 - 2 * threshold) + _TOLERANCE
        radius = math.ceil(half_window * _QUANTIZATION_LEVELS)
        return cls(
            threshold,
            max(half_window / radius, 0.5 / _QUANTIZATION_LEVELS),
            radius,
            min_collisions,
            num_bits,
            num_tables,
        )


def embedding_duplicate_groups(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    cell_rows: int = 512,
    block_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Pairs below it are
    never linked, pairs exactly at it are found with probability ``recall``, and more similar pairs almost always.
    Cells hold at most ``cell_rows`` vectors on average. Identical vectors are deduplicated before the search and
    joined back on a 128-bit digest. Cells larger than ``block_rows`` are split into blocks, and block pairs are
    distributed across tasks. Tasks return link counts and union-find trees rather than individual pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are rows
    with a null id, which are kept with a null component. Any dimension is supported, but vectors of different
    dimensions are never linked. Duplicate rows each produce an output row and link to each other. Empty input
    produces empty output. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must lie above 0 and at most at 1, and the recall between 0 and 1."
        )
    nodes_df = embeddings_df.select(
        col(id_col).cast("long").alias("node"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = coalesce(
        col("node").isNotNull() & is_finite & exists("vector", lambda x: x != 0),
        lit(False),
    )
    distinct_df = (
        nodes_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("node").alias("component"), F.count("*").alias("copies"))
    )
    distinct_df, vector_count = materialize_with_count(
        distinct_df.withColumn("key", monotonically_increasing_id())
    )

    search = Calibration.for_recall(threshold, recall, vector_count, cell_rows)
    spark = embeddings_df.sparkSession
    lsh_index = map_column(
        spark, partial(_index_vectors, search), col("vector"), _LSH_INDEX_SCHEMA
    ).alias("placement")
    no_clique = lit(_NO_CLIQUE).alias("clique")
    indexed_df = materialize(
        distinct_df.select("*", lsh_index).select(
            *distinct_df.columns, "placement.*", no_clique
        )
    )
    if centres := _hot_cell_centroids(indexed_df, block_rows):
        clique_id = map_column(
            spark, partial(_assign_cliques, threshold, centres), col("vector"), "int"
        )
        indexed_df = materialize(indexed_df.withColumn("clique", clique_id))
    members_df = indexed_df.filter(col("clique") != _NO_CLIQUE)
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("component").alias("least")
    )
    clique_links_df = members_df.join(broadcast(cliques_df), "clique").selectExpr(
        "key", "size - copies", "component", "least"
    )
    links_df, _ = materialize_parquet_with_count(
        _find_similar_links(indexed_df, search, block_rows).union(clique_links_df)
    )

    digest_cols = (
        xxhash64("vector").alias("digest"),
        xxhash64(lit(1), "vector").alias("check"),
    )
    link_counts_df = links_df.groupBy("key").agg(F.sum("links").alias("links"))
    components_df = indexed_df.select("key", "component", "copies", *digest_cols).join(
        link_counts_df, "key", "left"
    )
    components_df = merge_components(components_df, linked_components(links_df))
    result_df = join_on(
        nodes_df.filter(is_valid).select("node", *digest_cols),
        components_df,
        ["digest", "check"],
    ).selectExpr("node", "copies - 1 + coalesce(links, 0) AS n_links", "component")
    return result_df.union(
        nodes_df.filter(~is_valid).selectExpr("node", "0L", "node")
    ).selectExpr(
        "node AS vec_id",
        "n_links",
        "component AS component_id",
        "node <=> component AS kept",
    )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> np.ndarray:
    """For each query-target pair, count the projections (columns) where the target lies in the query's window.

    Windows and each bit plane of the counts are stored as bitsets, so 64 pairs are counted at a time.
    """
    bit_planes: list[np.ndarray] = []
    for num_added, carry in enumerate(
        _window_bitsets(queries, targets, half_window), 1
    ):
        for i, plane in enumerate(bit_planes):
            bit_planes[i], carry = plane ^ carry, plane & carry
        if num_added.bit_length() > len(bit_planes):
            bit_planes.append(carry)
    counts = np.zeros((len(queries), len(targets)), np.uint8)
    for plane in reversed(bit_planes):
        counts += counts + np.unpackbits(
            plane.view(np.uint8), axis=1, count=len(targets), bitorder="little"
        )
    return counts


def _window_bitsets(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> Iterator[np.ndarray]:
    """Yield, per projection, a bitset of the targets in each query's window (the XOR of two sorted prefixes)."""
    target_indices = np.arange(len(targets), dtype=np.uint64)
    target_masks = np.zeros((len(targets), math.ceil(len(targets) / 64)), "<u8")
    target_masks[target_indices, target_indices // 64] = 1 << target_indices % 64
    prefix_masks = np.zeros((len(targets) + 1, target_masks.shape[1]), "<u8")
    for centres, values, order in zip(
        queries.T, targets.T, np.argsort(targets.T, kind="stable")
    ):
        np.bitwise_or.accumulate(target_masks.take(order, axis=0), out=prefix_masks[1:])
        sorted_values = values.take(order)
        start = sorted_values.searchsorted(centres - half_window)
        end = sorted_values.searchsorted(centres + half_window, "right")
        yield prefix_masks.take(start, axis=0) ^ prefix_masks.take(end, axis=0)


def _find_similar_links(
    placed: DataFrame, search: Calibration, block_rows: int
) -> DataFrame:
    """Find candidates in each tile using sketches, then verify them against the full vectors."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        queries, targets, _ = _candidates(search, tile)
        return tile.select(_TILE_ASSIGNMENT_COLUMNS).take(np.union1d(queries, targets))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _link_tile(search, tile)

    tiles_df = _tiles(placed, block_rows)
    candidates_df = tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        filter_candidates,
        ", ".join(f"{name} bigint" for name in _TILE_ASSIGNMENT_COLUMNS),
    )
    candidate_vectors_df = placed.drop("cells").join(
        broadcast_if_small(*materialize_parquet_with_count(candidates_df)), "key"
    )
    return candidate_vectors_df.groupBy(*_TILE_KEY).applyInArrow(
        verify_candidates, _LINK_SCHEMA
    )


def _hot_cell_centroids(placed: DataFrame, block_rows: int) -> list[np.ndarray]:
    """Return the centroid directions of the first hash table's hot cells, largest cell first."""
    cells_df = placed.select(col("cells")[0].alias("cell"), "vector")
    sizes_df = cells_df.groupBy("cell").count().filter(col("count") > block_rows)
    hot_cells = [
        row.cell for row in sizes_df.orderBy(desc("count"), "cell").take(_MAX_CLIQUES)
    ]
    norm_expr = "aggregate(vector, 0D, (length, x) -> hypot(length, x)) AS length"
    exploded_df = (
        cells_df.filter(col("cell").isin(hot_cells))
        .selectExpr("*", norm_expr)
        .selectExpr("*", "posexplode(vector)")
    )
    sums_df = exploded_df.groupBy("cell", "pos").agg(expr("sum(col / length) AS total"))
    centres = dict(
        sums_df.groupBy("cell")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total"))
        .collect()
    )
    return [np.array(centres[cell]) for cell in hot_cells]


def _assign_cliques(
    threshold: float, centres: list[np.ndarray], column: pa.Array
) -> pa.Array:
    """Return the index of the first centroid within half the threshold angle of each vector, or ``_NO_CLIQUE``."""
    clique_ids = np.full(len(column), _NO_CLIQUE, np.int32)
    min_cosine = math.cos(math.acos(threshold) / 2) + _TOLERANCE
    for row_indices, matrix in _matrices_by_dimension(column):
        norms = np.linalg.norm(matrix, axis=1)
        for clique_id, centre in reversed(list(enumerate(centres))):
            if len(centre) == matrix.shape[1]:
                clique_ids[
                    row_indices[
                        matrix @ centre > min_cosine * norms * np.linalg.norm(centre)
                    ]
                ] = clique_id
    return pa.array(clique_ids)


def _tiles(placed: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each sketch to its tiles. A tile is a pair of blocks (``low``, ``high``) compared within a cell.

    The largest clique in a hot cell occupies the last blocks, which do not need to be compared with each other.
    """
    sketches_df = placed.select(
        "key", "clique", "sketch", explode("cells").alias("cell")
    )
    largest_clique_expr = (
        f"max(IF(clique = {_NO_CLIQUE}, NULL, struct(count, clique))) AS largest"
    )
    sizes_df = (
        sketches_df.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("size"), expr(largest_clique_expr))
    )
    block_counts_df = sizes_df.filter(col("size") > block_rows).selectExpr(
        "cell",
        "largest.clique AS settled",
        f"ceil((size - coalesce(largest.count, 0)) / {block_rows}) AS open_blocks",
        f"open_blocks + ceil(coalesce(largest.count, 0) / {block_rows}) AS blocks",
    )
    joined_df = sketches_df.join(
        broadcast_if_small(*materialize_parquet_with_count(block_counts_df)),
        "cell",
        "left",
    )
    block_pairs_df = (
        joined_df.fillna(1, ["open_blocks", "blocks"])
        .filter("open_blocks > 0")
        .selectExpr(
            *sketches_df.columns,
            """IF(clique = settled, open_blocks + pmod(xxhash64(key), blocks - open_blocks),
              pmod(xxhash64(key), open_blocks)) AS block""",
            "explode(sequence(0, IF(clique = settled, open_blocks, blocks) - 1)) AS other",
        )
    )
    return block_pairs_df.selectExpr(
        "* EXCEPT (other)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )


@lru_cache(maxsize=8)
def _random_projections(purpose: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng([purpose, dimensions]).standard_normal(
        (dimensions, count)
    )


def _to_scaled_matrix(values: np.ndarray, rows: int) -> np.ndarray:
    """Reshape to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squared."""
    matrix = values.reshape(rows, -1).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _matrices_by_dimension(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and ``_to_scaled_matrix`` result."""
    vectors = Ragged.of_lists(column)
    for dimensions in np.unique(vectors.lengths):
        row_indices = np.flatnonzero(vectors.lengths == dimensions)
        yield row_indices, _to_scaled_matrix(
            vectors.values[
                concat_ranges(
                    vectors.offsets[row_indices], vectors.lengths[row_indices]
                )
            ],
            len(row_indices),
        )


def _index_vectors(search: Calibration, column: pa.Array) -> pa.StructArray:
    """Compute each vector's sketch and cell id per hash table. Ids encode the dimension, table and sign bits."""
    total_bits = search.divisions * search.signs
    row_offsets = np.arange(len(column) + 1)
    cells = np.zeros((len(column), search.divisions), np.int64)
    sketches = np.zeros(
        (len(column), _NUM_PROJECTIONS + math.ceil(total_bits / 8)), np.uint8
    )
    for row_indices, matrix in _matrices_by_dimension(column):
        dimensions = matrix.shape[1]
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        sign_bits = matrix @ _random_projections(_DIVIDING, dimensions, total_bits) > 0
        hashes = sign_bits.reshape(len(row_indices), search.divisions, -1) @ (
            1 << np.arange(search.signs)
        )
        cells[row_indices] = (
            dimensions * search.divisions + np.arange(search.divisions)
        ) << search.signs | hashes
        quantized = np.floor(
            unit_vectors
            @ _random_projections(_COUNTING, dimensions, _NUM_PROJECTIONS)
            / search.step
        )
        sketches[row_indices] = np.hstack(
            [np.clip(quantized + 128, 0, 255), np.packbits(sign_bits, axis=1)]
        )
    cell_lists = Ragged(cells.ravel(), row_offsets * search.divisions).to_lists()
    packed_sketches = Ragged(
        sketches.ravel(), row_offsets * sketches.shape[1]
    ).to_binary()
    return pa.StructArray.from_arrays(
        [cell_lists, packed_sketches], ["cells", "sketch"]
    )


def _candidates(
    search: Calibration, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate row indices in each of a tile's two blocks, and a boolean mask of candidate pairs.

    A candidate pair reaches ``min_collisions``, is not within one clique, and shares no cell in an earlier hash table.
    """
    sketches = Ragged.of_bytes(tile["sketch"].combine_chunks()).values.reshape(
        len(tile), -1
    )
    quantized = sketches[:, :_NUM_PROJECTIONS].astype(np.int16)
    clique_ids = tile["clique"].to_numpy()
    cell, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
    queries, targets = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    pair_mask = (
        count_collisions(quantized[queries], quantized[targets], search.reach)
        >= search.min_collisions
    )
    queries, targets, pair_mask = _filter_paired_vectors(
        queries, targets, np.triu(pair_mask, 1) if low == high else pair_mask
    )

    pair_mask &= (clique_ids[queries, None] != clique_ids[targets]) | (
        clique_ids[targets] == _NO_CLIQUE
    )
    table_index = (cell >> search.signs) % search.divisions
    sign_bits = np.unpackbits(
        sketches[:, _NUM_PROJECTIONS:], axis=1, count=table_index * search.signs
    )
    for earlier_hashes in (
        sign_bits.reshape(len(tile), table_index, search.signs)
        @ (1 << np.arange(search.signs))
    ).T:
        pair_mask &= earlier_hashes[queries, None] != earlier_hashes[targets]
    return _filter_paired_vectors(queries, targets, pair_mask)


def _filter_paired_vectors(
    queries: np.ndarray, targets: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_mask = pair_mask.any(axis=1)
    target_mask = pair_mask.any(axis=0)
    return (
        queries[query_mask],
        targets[target_mask],
        pair_mask[query_mask][:, target_mask],
    )


def _link_tile(search: Calibration, tile: pa.Table) -> pa.Table:
    """Return each linked vector in a tile with its tile-local count of linked rows and its union-find root."""
    queries, targets, pair_mask = _candidates(search, tile)
    vectors = _to_scaled_matrix(
        tile["vector"].combine_chunks().flatten().to_numpy(), len(tile)
    )
    norms = np.sqrt(np.sum(vectors**2, axis=1))
    similarities = (
        vectors[queries] @ vectors[targets].T / np.outer(norms[queries], norms[targets])
    )
    left, right = np.nonzero(pair_mask & (similarities >= search.threshold))
    left, right = queries[left], targets[right]

    keys, components, copies = (
        tile[name].to_numpy() for name in ("key", "component", "copies")
    )
    link_counts = np.bincount(
        np.append(left, right), np.append(copies[right], copies[left]), len(tile)
    ).astype(np.int64)
    roots = components[find_min_roots(len(tile), left, right)]
    return pa.table(
        {"key": keys, "links": link_counts, "src": components, "dst": roots}
    ).filter(link_counts > 0)
