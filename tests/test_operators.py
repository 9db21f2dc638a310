"""Compare operators with brute-force results, using low thresholds to exercise the large-input code paths."""

from __future__ import annotations

import math
from itertools import groupby
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scoutlake.operators import neighbours
from scoutlake.operators.changes import deduplicate_consecutive_skewed
from scoutlake.operators.clustering import ClusteringError, k_means
from scoutlake.operators.graph import group_by_shared_values
from scoutlake.operators.ranking import rank_rows, with_running_total, filter_top_ranked
from scoutlake.operators.slices import RangeSlices
from scoutlake.session import create_local_df
from tests.compare import assert_same_rows

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
scored_rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "cold", None]),
        st.sampled_from([0.0, 0.0, None]) | st.floats(-5, 5),
        st.sampled_from([1, 2, None]),
    ),
    min_size=60,
    max_size=120,
)


def brute_force_ranks(rows, grouped):
    def sort_key(row):
        return [(value is not None, value or 0) for value in row[1:]]

    return [
        (
            *row,
            1
            + sum(
                sort_key(other) > sort_key(row)
                for other in rows
                if not grouped or other[0] == row[0]
            ),
        )
        for row in rows
    ]


@pytest.mark.parametrize("task_rows", [7, 40])
@few_examples
@given(rows=scored_rows, grouped=st.booleans())
@example(
    rows=[("hot", 0.0, 1)] * 40 + [("hot", 1.0, None), ("hot", None, None)],
    grouped=True,
)
@example(rows=[], grouped=False)
def test_range_partitioned_ranks_match_brute_force(spark, task_rows, rows, grouped):
    df = create_local_df(
        spark, rows, "cohort string, score double, minutes int"
    ).repartition(3)
    ranked_df = rank_rows(
        df, ["score", "minutes"], ["cohort"] if grouped else [], task_rows=task_rows
    )
    assert_same_rows(ranked_df.collect(), brute_force_ranks(rows, grouped))


@few_examples
@given(rows=scored_rows)
def test_top_ranks_keep_ties(spark, rows):
    df = create_local_df(spark, rows, "cohort string, score double, minutes int")
    top_df = filter_top_ranked(df, ["score", "minutes"], ["cohort"], 10)
    assert_same_rows(
        top_df.collect(),
        [row for row in brute_force_ranks(rows, True) if row[-1] <= 10],
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rows = [(None if i % 5 == 0 else 1, i, i % 7) for i in range(600)]
    df = create_local_df(spark, rows, "account int, place int, amount int").repartition(
        3
    )
    actual_df = with_running_total(
        df, ["place"], "amount", ["account"], row_count=600, task_rows=100
    )
    expected = [
        (*row, sum(other[2] for other in rows[: row[1] + 1] if other[0] == row[0]))
        for row in rows
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_range_partitions_are_balanced_and_isolate_hot_key(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0D, pow(id, 3)) AS score")
    sizes = dict(
        RangeSlices(df, "score", 30_000, 1_000)
        .assign(df)
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert sizes.pop(1) == 10_000
    assert max(sizes.values()) < 400


@pytest.mark.parametrize("task_rows", [5, 40, 100, 1000])
def test_removes_consecutive_duplicates_across_range_partitions(spark, task_rows):
    rng = Random(task_rows)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), i, rng.choice(["a", "a", "a", "b", None]))
        for i in range(250)
    ]
    rows += [(4, i, "a") for i in range(100)]
    expected = []
    for (key, value), group in groupby(sorted(rows), lambda row: (row[0], row[2])):
        indices = [row[1] for row in group]
        expected.append((key, value, indices[0], indices[-1], len(indices)))
    df = create_local_df(spark, rows, "player int, place int, text string").repartition(
        3
    )
    deduplicated_df = deduplicate_consecutive_skewed(
        df, ["player"], ["place"], ["text"], task_rows
    )
    assert_same_rows(
        deduplicated_df.select(
            "player", "text", "place", "last.place", "copies"
        ).collect(),
        expected,
    )


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(-50, 50), 100)
    edges = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in range(100, 200)] + [
        (300, None),
        (301, None),
        (400, "pair"),
        (401, "pair"),
    ]
    actual_df = group_by_shared_values(
        create_local_df(spark, edges, "id bigint, clue string"), "id", "clue"
    )
    expected = dict.fromkeys(chain, -50) | dict.fromkeys(range(100, 200), 100)
    expected |= {300: 300, 301: 301, 400: 400, 401: 400}
    assert sorted(actual_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize(
    "limits", [{}, {"cell_rows": 24}, {"cell_rows": 24, "tree_depth": 3}]
)
def test_nearest_neighbours_are_exact(spark, monkeypatch, limits):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 50)
    rng = Random(2)

    def sample_point():
        return (
            (0.0, 0.0, 0.0)
            if rng.random() < 0.3
            else (rng.gauss(0, 1), rng.expovariate(0.1), 0.0)
        )

    rows = [(i, "big", rng.choice([0, i]), *sample_point()) for i in range(3000)]
    rows += [(3000 + i, None, i // 2, *sample_point()) for i in range(4)] + [
        (4000, "alone", 1, *sample_point())
    ]
    df = create_local_df(
        spark, rows, "id int, position string, player int, a double, b double, c double"
    )
    actual = neighbours.nearest_neighbours(
        df,
        "id >= 2800",
        key=["id"],
        groups=["position"],
        columns=["a", "b", "c"],
        owner="player",
        k=3,
        **limits,
    ).collect()

    expected = []
    for query in rows[2800:]:
        candidates = [row for row in rows if row[1] == query[1] and row[2] != query[2]]
        nearest = sorted(math.dist(query[3:], row[3:]) for row in candidates)[:3]
        expected += [
            (query[0], rank, distance) for rank, distance in enumerate(nearest, 1)
        ]
    assert_same_rows(
        [(row.query.id, row.match_no, row.distance) for row in actual], expected
    )
    assert len({(row.query, row.match) for row in actual}) == len(actual)


def test_query_replication_is_bounded_when_one_player_fills_cells(spark, monkeypatch):
    replication_counts = []
    original_by_block = neighbours._by_block

    def by_block_spy(rows, contents, work, schema):
        if "match" in schema.names:
            replication_counts.append(
                rows.groupBy("id").count().agg({"count": "max"}).first()[0]
            )
        return original_by_block(rows, contents, work, schema)

    monkeypatch.setattr(neighbours, "_by_block", by_block_spy)
    rows = [(i, 0, 0 if 1000 <= i < 1060 else i + 1, float(i)) for i in range(3000)]
    df = create_local_df(spark, rows, "id int, position int, player int, a double")
    options = {
        "key": ["id"],
        "groups": ["position"],
        "columns": ["a"],
        "owner": "player",
        "k": 3,
        "cell_rows": 24,
    }
    actual_df = neighbours.nearest_neighbours(df, "player = 0", **options).filter(
        "query.id = 1029"
    )
    assert sorted(actual_df.select("match.id", "distance").collect()) == [
        (998, 31),
        (999, 30),
        (1060, 31),
    ]
    assert max(replication_counts) < 30, "of about 250 cells"


def test_k_means_isolates_outliers_and_raises_on_non_convergence(spark):
    df = spark.range(50_000).selectExpr(
        "id", "IF(id < 2, 1e6 * (id + 1), id % 2 * 50 + id % 7) AS a"
    )
    sizes_df = k_means(df, ["a"], ["id"], 4, restarts=3).groupBy("cluster").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [1, 1, 24_999, 24_999]
    assert k_means(df.filter("a = 0"), ["a"], ["id"], 4).select(
        "cluster", "distance"
    ).distinct().collect() == [(0, 0)]
    assert k_means(df.limit(0), ["a"], ["id"], 4).collect() == []
    with pytest.raises(ClusteringError):
        k_means(df, ["a"], ["id"], 2, max_passes=1)
