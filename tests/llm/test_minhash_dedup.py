"""Tests for MinHash signatures and duplicate groups, checked against element-wise and all-pairs references."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoutlake.llm import jobs
from scoutlake.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from scoutlake.llm.ragged import GOLDEN_GAMMA, Ragged, mix64, lengths_to_offsets
from scoutlake.llm.superminhash import shingle_sets, compute_signatures
from scoutlake.llm.union_find import linked_components
from scoutlake.session import session_settings, create_local_df
from tests.llm.corpus import (
    documents,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
)

TRIGRAM_SETTINGS = MinHashSettings(shingle_words=3, similarity=0.85)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts, width=3, threshold_pct=85):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    ids_by_size = sorted(
        (doc_id for doc_id in sets if sets[doc_id]),
        key=lambda doc_id: len(sets[doc_id]),
    )
    candidates = (
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if 100 * len(sets[a]) >= threshold_pct * len(sets[b])
    )
    edges = [
        (a, b)
        for a, b in candidates
        if (100 + threshold_pct) * len(sets[a] & sets[b])
        >= threshold_pct * (len(sets[a]) + len(sets[b]))
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in brute_force_components(sets, edges).items()
    )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_early_termination_does_not_change_signatures():
    size, lengths = 16, np.array([1, 0, 3, 20, 200])
    sets = Ragged(
        np.random.default_rng(0).integers(2**64, size=lengths.sum(), dtype=np.uint64),
        lengths_to_offsets(lengths),
    )
    for elements, signature in zip(sets.rows(), compute_signatures(sets, size)):
        expected = [2**64 - 1] * size
        for element in elements:
            permutation = list(range(size))
            for rank, hash_value in enumerate(
                mix64(
                    element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
                ).tolist()
            ):
                swap_index = rank + ((hash_value & 0xFFFFFF) * (size - rank) >> 24)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 48 | hash_value >> 16
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2000, 40), dtype=np.uint64)
    left, right = (
        compute_signatures(Ragged(subset.ravel(), np.arange(2001) * 30), 64)
        for subset in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 64


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\v\x1c\xa0\x00", max_size=25), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(row.tolist()) for row in shingle_sets(pa.array(texts), width).rows()]
    unhashed = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_splitting_skewed_buckets_into_blocks_preserves_groups(spark):
    borderline = [
        apply_random_edits(generate_text(1, 150), 1 + seed % 6, seed)
        for seed in range(120)
    ]
    shared_prefix = [
        f"{generate_text(2, 70)} {generate_text(100 + seed, 3 + seed % 25)}"
        for seed in range(80)
    ]
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts = [*borderline, *shared_prefix, *chain, *[generate_text(4)] * 100]
    random.Random(0).shuffle(texts)
    expected = brute_force_dedup(dict(enumerate(texts)))
    assert 30 < sum(row[3] for row in expected) < 200
    for block_size in (2000, 7):
        groups_df = near_duplicate_groups(
            documents(spark, texts),
            replace(TRIGRAM_SETTINGS, block_documents=block_size),
        )
        assert sorted(groups_df.collect()) == expected


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    words = [f"w{i}" for i in range(102)]
    long_text = generate_text(5, 100_000)
    at_threshold = [" ".join(words[:22]), " ".join(words[:19])]
    below_threshold = [" ".join(words), " ".join(words[:86])]
    texts = [
        *at_threshold,
        *below_threshold,
        None,
        "",
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    actual = sorted(
        near_duplicate_groups(documents(spark, texts), TRIGRAM_SETTINGS).collect()
    )
    assert actual == brute_force_dedup(dict(enumerate(texts)))
    assert [row.doc_id for row in actual if not row.kept] == [1, 9, 13]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (None, generate_text(1)),
        (None, generate_text(1)),
        (7, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 0, 3, 7]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_finds_connected_components_of_path_and_star_graphs_across_partitions(spark):
    edges = [
        *pairwise(range(300)),
        *((999, leaf) for leaf in range(400, 700)),
        (-5, 2**62),
        (1000, 1000),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = linked_components(
            create_local_df(spark, edges, "src bigint, dst bigint").repartition(8)
        )
    assert dict(components_df.collect()) == brute_force_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(jobs.read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    assert sorted(
        jobs.group_similar_documents(spark, sample_dir).collect()
    ) == brute_force_dedup(texts)
