"""k-means with multiple restarts, each initialized, refined and evaluated on all rows.

A single random initialization can converge to a poor local optimum, so several restarts run together and share each
pass over the data. Tasks compute partial sums per restart and cluster, and only the aggregated totals
and the centroids are collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from scoutlake.checkpoints import materialize
from scoutlake.functions.sql import sql_number
from scoutlake.operators.summaries import grouped_summary

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fraction of rows nearest to their own cluster's mean: the minimum for a valid result, and the convergence threshold.
_REQUIRED_SHARE, _SETTLED_SHARE = 0.95, 0.99
_SEED_CANDIDATES = 4


class ClusteringError(RuntimeError):
    """No restart reached a sufficiently stable clustering."""


class _ClusteringState(NamedTuple):
    """The ``centres`` used to assign rows, the resulting cluster ``means``, and the ``explained`` sum of squares."""

    centres: np.ndarray
    means: np.ndarray
    explained: float = 0.0


def k_means(
    df: DataFrame,
    columns: Sequence[str],
    row_key: Sequence[str],
    k: int,
    restarts: int = 10,
    max_passes: int = 50,
) -> DataFrame:
    """Append a zero-based ``cluster`` id and the Euclidean ``distance`` to the cluster mean.

    ``columns`` must be finite doubles. Selects the lowest-inertia clustering from any restart in which at least 95%
    of the rows are nearest to their own mean, and raises ``ClusteringError`` if there is none. All ``k`` clusters are
    non-empty if there are that many distinct rows. Initialization depends on ``row_key``, not on the partitioning.
    """
    points = materialize(df)
    seeds = _init_centroids(points, columns, row_key, k, restarts)
    if not seeds:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    active_states = {
        restart: _ClusteringState(centres, centres)
        for restart, centres in seeds.items()
    }
    stable_states = []
    for iteration in range(max_passes):
        for restart, state, unchanged_fraction in _lloyd_pass(
            points, columns, dict(active_states)
        ):
            if iteration and unchanged_fraction >= _REQUIRED_SHARE:
                stable_states.append(active_states[restart])
            active_states[restart] = state
            if (iteration and unchanged_fraction >= _SETTLED_SHARE) or len(
                state.means
            ) < len(state.centres):
                del active_states[restart]
        if not active_states:
            break
    if not stable_states:
        raise ClusteringError(
            f"None of {restarts} restarts settled in {max_passes} passes; allow more of either."
        )
    centres, means, _ = max(stable_states, key=lambda state: state.explained)
    cluster_expr = f"transform(array({_squared_distances_sql(columns, centres)}), d -> int(array_position(d, array_min(d))) - 1)[0]"
    return points.selectExpr(
        "*",
        f"{cluster_expr} AS cluster",
        f"sqrt({_squared_distances_sql(columns, means)}[cluster]) AS distance",
    )


def _init_centroids(
    df: DataFrame, columns: Sequence[str], row_key: Sequence[str], k: int, restarts: int
) -> dict[int, np.ndarray]:
    """Choose up to ``k`` distinct rows per restart as initial centroids, using greedy k-means++.

    Candidates are sampled with weight equal to their squared distance from the nearest chosen centroid, and the one
    that minimizes the sum of those distances is kept. Each row draws an exponential waiting time with its weight as
    the rate and the minimum is selected, so one pass both evaluates a step's candidates and samples the next step's.
    """
    points = df.selectExpr(*columns, f"xxhash64({', '.join(row_key)})")
    candidate_sets, seeds = np.empty((restarts, 1, 0, len(columns))), {}
    for _ in range(k + 1):
        samples_df = points.mapInArrow(
            partial(_sample_seed_candidates, candidate_sets),
            "race array<bigint>, cost double, wait double, point array<double>",
        )
        trials = sorted(
            grouped_summary(
                samples_df,
                ["race"],
                {"cost": "sum(cost)", "point": "min_by(point, wait)"},
            ).collect()
        )
        if not trials:
            break
        costs, samples = (
            np.reshape(
                [row[name] for row in trials],
                (*candidate_sets.shape[:2], _SEED_CANDIDATES, -1),
            )
            for name in ("cost", "point")
        )
        best = np.arange(restarts), costs[:, :, 0, 0].argmin(axis=1)
        seeds = dict(enumerate(candidate_sets[best]))
        if not costs[best].all():
            break
        candidate_sets = np.array(
            [
                [[*centres, point] for point in candidates]
                for centres, candidates in zip(candidate_sets[best], samples[best])
            ]
        )
    return seeds


def _sample_seed_candidates(
    options: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's cost and shortest-wait point per restart, candidate centroid set in ``options`` and trial."""
    for batch in batches:
        *features, row_hashes = (column.to_numpy() for column in batch.columns)
        records = []
        for restart, candidate_sets in enumerate(options):
            multipliers = np.random.default_rng([restart, options.shape[2]]).integers(
                2**64, size=(_SEED_CANDIDATES, 1), dtype=np.uint64
            )
            exp_samples = -np.log(
                (row_hashes.view(np.uint64) * (multipliers | 1) >> 12) / 2**52 + 2**-53
            )
            for set_index, centres in enumerate(candidate_sets):
                rates = (
                    _squared_distances(features, centres).min(axis=1)
                    if len(centres)
                    else np.ones(len(row_hashes))
                )
                wait_times = np.divide(
                    exp_samples,
                    rates,
                    out=np.full_like(exp_samples, np.inf),
                    where=rates > 0,
                )
                for trial, row in enumerate(wait_times.argmin(axis=1)):
                    records.append(
                        (
                            [restart, set_index, trial],
                            rates.sum(),
                            wait_times[trial, row],
                            [feature[row] for feature in features],
                        )
                    )
        yield pa.record_batch(
            list(map(list, zip(*records, strict=True))),
            ["race", "cost", "wait", "point"],
        )


def _lloyd_pass(
    df: DataFrame, columns: Sequence[str], groupings: Mapping[int, _ClusteringState]
) -> Iterator[tuple[int, _ClusteringState, float]]:
    """Run one Lloyd iteration, yielding each restart with its new state and fraction of unchanged assignments."""
    sum_columns = ["size", "unmoved", *(f"axis_{axis}" for axis in range(len(columns)))]
    names = ["restart", "cluster", *sum_columns]
    partial_sums = df.select(*columns).mapInArrow(
        partial(_partial_cluster_sums, groupings, names),
        ", ".join(f"{n} double" for n in names),
    )
    totals_df = grouped_summary(
        partial_sums.filter("size > 0"),
        names[:2],
        {name: f"sum({name})" for name in sum_columns},
    )
    totals = np.array(sorted(totals_df.collect()))
    for restart, previous in groupings.items():
        sizes, unchanged, *feature_sums = totals[totals[:, 0] == restart, 2:].T
        means = (feature_sums / sizes).T
        yield restart, _ClusteringState(
            previous.means, means, sizes @ np.sum(means**2, axis=1)
        ), unchanged.sum() / sizes.sum()


def _partial_cluster_sums(
    groupings: Mapping[int, _ClusteringState],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, partial_sums = [column.to_numpy() for column in batch.columns], []
        for restart, (centres, means, _) in groupings.items():
            old_labels, new_labels = (
                _squared_distances(features, centroids).argmin(axis=1)
                for centroids in (centres, means)
            )
            totals = [
                np.bincount(new_labels, weights, len(means))
                for weights in (None, new_labels == old_labels, *features)
            ]
            partial_sums.append(
                np.stack([np.full(len(means), restart), np.arange(len(means)), *totals])
            )
        yield pa.record_batch(list(np.hstack(partial_sums)), names)


def _squared_distances(
    features: Sequence[np.ndarray], centres: np.ndarray
) -> np.ndarray:
    """Return each row's squared distance to each centroid, summed in the same order as ``_squared_distances_sql``."""
    return sum(
        (values - centres[:, axis, None]) ** 2 for axis, values in enumerate(features)
    ).T


def _squared_distances_sql(columns: Sequence[str], centres: np.ndarray) -> str:
    centres_sql = ", ".join(
        f"array({', '.join(map(sql_number, centre))})" for centre in centres
    )
    sum_of_squares = " + ".join(
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(columns)
    )
    return f"transform(array({centres_sql}), centre -> {sum_of_squares})"
