"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are linked to their minimum id, and only that document is processed further.
2. The minimum id in an LSH bucket is its *leader*. A leader's *candidate group* is the union of the buckets it
   leads, so any two documents that share a bucket also share a group, without enumerating candidate pairs.
3. Each task receives a group's full shingle sets and merges those that meet the similarity threshold. An *oversized*
   group, too large for one task, is hash-partitioned into blocks, with the leader replicated to each block. This
   resolves a large cluster of near-duplicates in linear time.
4. Members of oversized groups that share too few shingles with other components to match any of them are pruned,
   which resolves groups that only have a passage in common. Remaining members outside their group's largest component
   are compared with all remaining members, block by block, so no bucket is capped and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from scoutlake.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_parquet_with_count,
)
from scoutlake.llm.expressions import sanitize_text
from scoutlake.llm.ragged import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from scoutlake.llm.superminhash import (
    band_keys,
    choose_rows_per_band,
    shingle_sets,
    compute_signatures,
)
from scoutlake.llm.tasks import ship_package, split_batches
from scoutlake.llm.union_find import linked_components, merge_components
from scoutlake.operators.joins import broadcast_if_small, join_on


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``similarity``. The ``signature_size`` slots are banded so that a pair exactly at the threshold is missed with
    probability ``max_miss``, and a more similar pair far less often. Each task verifies blocks of about
    ``block_documents`` documents or ``block_shingles`` shingles; the block size does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    signature_size: int = 192
    max_miss: float = 1e-6
    block_documents: int = 2000
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must lie above 0 and at most at 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The similarity threshold as (numerator, denominator), so that comparisons at the boundary are exact."""
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()

    def blocks_needed(self, load: Column) -> Column:
        return ceil(load / self.block_shingles).cast("int")

    def load(self) -> Column:
        """Return the block capacity that a document uses, in shingles."""
        return greatest("n_shingles", lit(self.block_shingles // self.block_documents))


def near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept``, which flags
    that minimum id as the tie-breaker. Null, empty and blank texts have no shingles and match nothing; long texts are
    not truncated. Rows with a duplicate id each produce an output row but count as one document. Rows with a null id
    match nothing, have a null component and are kept. Empty input produces no rows, and other columns are ignored.
    Shingles are compared by their 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        col(id_col).cast("long").alias("node"), sanitize_text(text_col).alias("text")
    )
    rows_per_band = choose_rows_per_band(
        settings.signature_size, settings.similarity, settings.max_miss
    )
    sketch_fn = partial(_sketch_batches, settings, rows_per_band)
    sketches = materialize(
        texts.mapInArrow(
            sketch_fn,
            "node bigint, n_shingles bigint, digest binary, bands array<bigint>",
        )
    )

    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    exact_duplicates, duplicate_count = materialize_parquet_with_count(
        _find_key_duplicates(valid_sketches.select("digest", "node"), "digest").filter(
            "node > leader"
        )
    )
    deduped = valid_sketches.join(
        broadcast_if_small(exact_duplicates, duplicate_count),
        ["digest", "node"],
        "anti",
    )
    buckets = deduped.select(explode("bands").alias("bucket"), "node", "n_shingles")
    groups, member_count = materialize_parquet_with_count(
        _find_key_duplicates(buckets, "bucket").drop("bucket").distinct()
    )
    group_sizes = groups.groupBy("leader").agg(
        settings.blocks_needed(F.sum(settings.load())).alias("blocks")
    )
    oversized_groups, oversized_count = materialize_parquet_with_count(
        group_sizes.filter("blocks > 1")
    )
    groups = groups.join(
        broadcast_if_small(oversized_groups, oversized_count), "leader", "left"
    )

    candidates = _select_member_texts(texts, groups, member_count)
    if oversized_count:
        # Oversized groups reuse these texts, and a second join would rescan, and possibly shuffle, the whole corpus.
        candidates, _ = materialize_parquet_with_count(candidates)
    block_links = _links_within_blocks(
        groups, _compute_shingle_sets(candidates, settings), settings
    )
    components = linked_components(
        exact_duplicates.selectExpr("node AS src", "leader AS dst").union(block_links)
    )
    labelled = merge_components(
        sketches.selectExpr("node", "n_shingles", "node AS component"), components
    )
    if oversized_count:
        oversized_members = groups.filter("blocks > 1").select("leader", "node")
        sets = _compute_shingle_sets(
            _select_member_texts(candidates, oversized_members, member_count), settings
        )
        sets = materialize(merge_components(sets, components))
        labelled = merge_components(
            labelled,
            linked_components(_links_across_blocks(oversized_members, sets, settings)),
        )
    return labelled.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each group from ``near_duplicate_groups``.

    If several rows share that id, one of them is kept. All rows with a null id are kept, and all columns are preserved.
    """
    groups = near_duplicate_groups(docs, settings, id_col, text_col).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids, metrics = materialize_with_metrics(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        {"ids": "count(*)", "repeated": "count_if(kept)"},
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), metrics["ids"])
        return docs.join(ids, docs[id_col] == ids["doc_id"], how)

    deduped = filter_by_ids(duplicate_ids, "anti")
    if not metrics["repeated"]:
        return deduped
    return deduped.union(
        filter_by_ids(duplicate_ids.filter("kept"), "semi").dropDuplicates([id_col])
    )


def _find_key_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows that share ``key`` with another node, adding the minimum node per key as ``leader``."""
    leaders = rows.groupBy(key).agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return join_on(
        rows,
        broadcast_if_small(
            *materialize_parquet_with_count(
                leaders.filter("leader < last").drop("last")
            )
        ),
        [key],
    )


def _select_member_texts(
    texts: DataFrame, members: DataFrame, member_count: int
) -> DataFrame:
    return texts.join(
        broadcast_if_small(members.select("node"), member_count), "node", "semi"
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Recompute shingle sets for the few candidates, which is cheaper than storing a set for every document."""
    sets = texts.mapInArrow(
        partial(_shingle_batches, settings.shingle_words),
        "node bigint, shingles array<bigint>",
    )
    return sets.withColumn("component", col("node"))


def _links_within_blocks(
    groups: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    n_blocks = coalesce("blocks", lit(1))
    block_ids = when(col("node") == col("leader"), _all_block_ids(n_blocks)).otherwise(
        array(_block_id(n_blocks))
    )
    return _verify_candidates(
        groups.select("leader", "node", explode(block_ids).alias("tile")),
        sets,
        settings,
    )


def _links_across_blocks(
    oversized_members: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    postings = sets.select(
        "node",
        "component",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("contested")
    )
    overlaps = join_on(
        postings, shingle_flags.filter("contested"), ["shingle"]
    ).groupBy("node", "component", "n_shingles")
    numerator, denominator = settings.ratio
    eligible = overlaps.count().filter(
        col("count") * denominator >= col("n_shingles").cast("long") * numerator
    )
    members, _ = materialize_parquet_with_count(
        oversized_members.join(eligible, "node").select(
            "leader", "node", "component", settings.load().alias("load")
        )
    )

    component_loads = members.groupBy("leader", "component").agg(
        F.sum("load").alias("load")
    )
    block_plans = component_loads.groupBy("leader").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        settings.blocks_needed(F.sum("load")).alias("blocks"),
        settings.blocks_needed(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    member_plans = join_on(members, block_plans.filter("stray_blocks > 0"), ["leader"])
    n_blocks = col("blocks")
    n_probe_blocks = col("stray_blocks")
    member_tiles = transform(
        _all_block_ids(n_probe_blocks), lambda i: i * n_blocks + _block_id(n_blocks)
    )
    probe_tiles = transform(
        _all_block_ids(n_blocks), lambda j: _block_id(n_probe_blocks) * n_blocks + j
    )
    tiles = when(col("component") == col("largest"), member_tiles).otherwise(
        array_union(member_tiles, probe_tiles)
    )
    return _verify_candidates(
        member_plans.select("leader", "node", explode(tiles).alias("tile")),
        sets,
        settings,
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks.cast("long") - 1)


def _verify_candidates(
    tile_assignments: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return links between components, at most one per input row, that connect all similar pairs in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = _union_similar_sets(
            Ragged.of_lists(tile["shingles"].combine_chunks()),
            old_labels,
            *settings.ratio,
        )
        return pa.table(
            {
                "src": old_labels[old_labels != new_labels],
                "dst": new_labels[old_labels != new_labels],
            }
        )

    tiles = tile_assignments.join(sets, "node").groupBy("leader", "tile")
    return materialize_parquet_with_count(
        tiles.applyInArrow(verify_tile, "src bigint, dst bigint")
    )[0]


def _union_similar_sets(
    sets: Ragged, components: np.ndarray, numerator: int, denominator: int
) -> np.ndarray:
    """Merge the components of sets whose Jaccard similarity is at least ``numerator / denominator``.

    Skips pairs already in the same component, and sets that share too few shingles with the rest of the tile.
    """
    _, shingle_ids, frequency = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequency[shingle_ids] > 1
    shared = Ragged(shingle_ids[is_shared], lengths_to_offsets(is_shared)[sets.offsets])
    sizes = sets.lengths
    shared_sizes = shared.lengths
    components = components.copy()

    def filter_similar(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap * denominator
            >= (sizes[row] + sizes[candidates] - overlap) * numerator
        ]

    eligible = np.flatnonzero(shared_sizes * denominator >= sizes * numerator)
    in_row = np.zeros(len(frequency), bool)
    for next_index, row in enumerate(eligible[:-1], 1):
        candidates = eligible[next_index:][
            components[eligible[next_index:]] != components[row]
        ]
        candidates = filter_similar(
            np.minimum(shared_sizes[row], shared_sizes[candidates]), row, candidates
        )
        if len(candidates):
            row_shingles = shared.values[shared.offsets[row] : shared.offsets[row + 1]]
            in_row[row_shingles] = True
            hits = in_row[
                shared.values[
                    concat_ranges(shared.offsets[candidates], shared_sizes[candidates])
                ]
            ]
            in_row[row_shingles] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(shared_sizes[candidates])[:-1], dtype=np.int64
            )
            labels_to_merge = components[
                [row, *filter_similar(overlaps, row, candidates)]
            ]
            components[np.isin(components, labels_to_merge)] = labels_to_merge.min()
    return components


def _sketch_batches(
    settings: MinHashSettings, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = shingle_sets(batch["text"], settings.shingle_words)
        row_offsets = np.arange(len(batch) + 1)
        hashes = mix64(sets.values)
        digests = np.column_stack(
            [row_sums(hashes, sets.offsets), row_sums(mix64(hashes), sets.offsets)]
        )
        bands = band_keys(compute_signatures(sets, settings.signature_size), rows)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": sets.lengths,
                "digest": Ragged(digests.ravel(), row_offsets * 2).to_binary(),
                "bands": Ragged(bands.ravel(), row_offsets * bands.shape[1]).to_lists(),
            }
        )


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        values, offsets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": Ragged(values.view(np.int64), offsets).to_lists(),
            }
        )
