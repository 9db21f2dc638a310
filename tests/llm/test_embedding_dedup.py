"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scoutlake.llm import embedding_dedup, jobs
from scoutlake.llm.embedding_dedup import (
    Calibration,
    count_collisions,
    embedding_duplicate_groups,
)
from scoutlake.session import create_local_df
from tests.llm.corpus import brute_force_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(ids, matrix):
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= 0.95
    component_ids = brute_force_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return sorted(
        (vec_id, row.sum() - 1, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, row in zip(ids, adjacency)
    )


def test_collisions_are_counted_in_windows_centred_on_the_query():
    queries, targets = np.random.default_rng(0).normal(size=(2, 300, 9))
    expected = (np.abs(queries[:, None] - targets) <= 0.4).sum(axis=2)
    assert (count_collisions(queries, targets, 0.4) == expected).all()


def test_meets_target_recall_for_pairs_at_threshold(spark):
    pairs = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, 48, 2)))[0]
    angle = math.acos(0.9501)
    matrix = np.concatenate(
        [pairs[:, :, 0], pairs @ [math.cos(angle), math.sin(angle)]]
    )
    vectors_df = create_local_df(spark, enumerate(matrix.tolist()), SCHEMA)
    matched_count = (
        embedding_duplicate_groups(vectors_df, recall=0.95, cell_rows=64)
        .filter("n_links = 1")
        .count()
    )
    assert 0.94 * 2000 <= matched_count < 2000


def test_search_parameters_scale_sublinearly_with_row_count():
    small, large = (
        Calibration.for_recall(0.95, 0.99, row_count, 512)
        for row_count in (10**6, 10**9)
    )
    assert large.signs == small.signs + 10 and large.divisions < 4 * small.divisions


def test_counts_each_edge_once_with_skewed_buckets_and_exact_duplicates(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=24) + rng.uniform(0, 0.3, (150, 1)) * rng.normal(
        size=(150, 24)
    )
    matrix = np.concatenate(
        [
            cluster,
            np.repeat(cluster[:2], 40, axis=0),
            3 * cluster[:5],
            rng.normal(size=(200, 24)),
        ]
    )
    ids = rng.permutation(len(matrix)).tolist()
    vectors_df = create_local_df(spark, zip(ids, matrix.tolist()), SCHEMA).repartition(
        4
    )
    groups_df = embedding_duplicate_groups(
        vectors_df, recall=1 - 1e-7, cell_rows=64, block_rows=60
    )
    assert sorted(groups_df.collect()) == brute_force_dedup(ids, matrix)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    matrix = np.concatenate(
        [rng.normal(size=32) + 0.03 * rng.normal(size=(3000, 32)), np.eye(32)]
    )
    groups_df = embedding_duplicate_groups(
        create_local_df(spark, enumerate(matrix.tolist()), SCHEMA), block_rows=50
    )
    assert groups_df.filter("n_links = 2999 AND component_id = 0").count() == 3000
    assert (
        tile_dfs[0].count()
        <= len(matrix)
        * Calibration.for_recall(0.95, 0.9999, len(matrix), 512).divisions
        * 1.5
    )


def test_only_sketches_are_replicated_across_buckets(spark, monkeypatch):
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    originals = np.random.default_rng(4).normal(size=(60, 768))
    matrix = np.concatenate([originals, originals[:10] + 0.2 * originals[10:20]])
    groups_df = embedding_duplicate_groups(
        create_local_df(spark, enumerate(matrix.tolist()), SCHEMA)
    )
    assert sorted(groups_df.collect()) == brute_force_dedup(range(len(matrix)), matrix)
    assert not any(dtype.startswith("array") for _, dtype in tile_dfs[0].dtypes)
    assert tile_dfs[0].selectExpr("max(length(sketch))").first()[0] < 50


@pytest.mark.parametrize("threshold", [0.1, 0.8, 0.95, 0.9999, 1])
def test_quantized_windows_cover_exact_windows(threshold):
    calibration = Calibration.for_recall(threshold, 0.9999, 10**6, 512)
    assert calibration.reach * calibration.step >= 1.6 * math.sqrt(2 - 2 * threshold)


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark):
    vectors_df = create_local_df(
        spark, enumerate([[1.0, -0.0], [1.0, 0.0], [-0.0, 1.0]]), SCHEMA
    )
    assert sorted(embedding_duplicate_groups(vectors_df).collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    at_threshold = [[1.0, 0, 0, 0, 0], [19.0, 5, 3, 2, 1]]
    rows = [
        *enumerate(
            [
                *invalid,
                *at_threshold,
                [1.0, 0],
                [1e300, 1e290],
                [1e-300, 0],
                [1.0] * 5000,
            ]
        ),
        (10, [1.0, 0]),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, [*rows, (None, [1.0, 0])], SCHEMA), "vector", "kept"
    )
    actual = sorted(
        embedding_duplicate_groups(vectors_df).collect(),
        key=lambda row: (row.vec_id is None, row.vec_id),
    )
    assert actual == [
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        (8, 1, 8, True),
        (9, 1, 8, False),
        *[(10, 3, 10, True)] * 2,
        (11, 3, 10, False),
        (12, 3, 10, False),
        (13, 0, 13, True),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_duplicate_groups(create_local_df(spark, [], SCHEMA)).collect() == []
    )


def test_rejects_invalid_recall(spark):
    with pytest.raises(ValueError, match="recall"):
        embedding_duplicate_groups(create_local_df(spark, [], SCHEMA), recall=1)


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *jobs.read_corpus(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sorted(
        jobs.group_similar_embeddings(spark, sample_dir).collect()
    ) == brute_force_dedup(ids, np.array(vectors))
