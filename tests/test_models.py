"""Compare iterative, approximate and ML jobs with NumPy reference implementations on the same silver rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scoutlake.domain.record import STAT_LINE_KEY
from scoutlake.domain.target import POSITIONS, SCORE_INPUTS
from scoutlake.plans import models, networks, styles
from scoutlake.portable_sql import expand_references
from tests.builders import bronze_row, entry, record, write_tables
from tests.compare import assert_same_rows, run_sql

KEY = list(STAT_LINE_KEY)
STYLE = list(styles.STYLE_FEATURES)
EDGE_CASE_OVERRIDES = [
    {"position": None},
    {"position": "Coach"},
    {"season": None},
    {"team_id": None},
    {"rating": "6,85"},
    {"rating": "685"},
    {"pass_accuracy_percent": None},
    {"pass_accuracy_percent": 117},
    {"passes_total": 2**32},
    {"shots_total": -5},
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def patterned_dir(tmp_path_factory):
    """Generate learnable data: style depends on position, accuracy on rating, and minutes on a per-player mean."""
    rng = np.random.default_rng(3)
    rates = rng.uniform(0.5, 4, (len(POSITIONS), len(STYLE)))
    rows = []
    for player_id in range(-10, 800):
        mean_minutes, entries = rng.uniform(0, 2000), []
        for season in (2021, 2022, 2023, 2024):
            minutes = max(int(rng.normal(mean_minutes, 600)), 0)
            rating = rng.normal(6.9, 0.4)
            stats = dict(
                zip(
                    STYLE,
                    rng.poisson(rates[player_id % 4] * minutes / 90).tolist(),
                    strict=True,
                )
            ) | {
                "season": season,
                "minutes_played": minutes,
                "position": POSITIONS[player_id % 4],
                "rating": f"{rating:.2f}",
                "pass_accuracy_percent": int(rng.normal(10 * rating, 3)),
            }
            if rng.random() < 0.1:
                stats |= rng.choice(EDGE_CASE_OVERRIDES)
            entries.append(entry(**stats))
        rows.append(bronze_row(record(player_id, *entries, None)))
    return write_tables(tmp_path_factory.mktemp("patterned"), raw_players=rows)


@pytest.fixture(params=["sample_dir", "patterned_dir"])
def learnable_dir(request):
    return request.getfixturevalue(request.param)


def table(sql, data_dir):
    columns, rows = run_sql(expand_references(sql), data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def silver(data_dir, condition="true"):
    return table("FROM {{players_cleaned_all_leagues}} WHERE " + condition, data_dir)


def result(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def standardize_style_features(pdf, fit_rows=slice(None)):
    per_90 = pdf[STYLE].to_numpy(float) * 90 / pdf[["minutes_played"]].to_numpy(float)
    has_variance = np.ptp(per_90[fit_rows], axis=0) > 0
    return (per_90 - per_90[fit_rows].mean(axis=0)) / np.where(
        has_variance, per_90[fit_rows].std(axis=0), np.inf
    )


def test_league_adjusted_ratings(spark, data_dir):
    pdf = silver(data_dir, "rating IS NOT NULL")
    minutes = pdf.minutes_played
    league = pdf.league_id
    offset = pd.Series(0.0, league.unique())
    for _ in range(10):
        weighted_sum = (
            (minutes * (pdf.rating - league.map(offset)))
            .groupby(pdf.player_id)
            .transform("sum")
        )
        ability = weighted_sum / minutes.groupby(pdf.player_id).transform("sum")
        offset = (minutes * (pdf.rating - ability)).groupby(league).sum() / (
            900 + minutes.groupby(league).sum()
        )
    mean_rating = (minutes * pdf.rating).groupby(league).sum() / minutes.groupby(
        league
    ).sum()
    expected = pd.concat(
        [league.value_counts(), mean_rating, mean_rating - offset], axis=1
    ).itertuples()
    assert_same_rows(
        networks.league_adjusted_ratings(spark, data_dir).collect(), expected
    )


def test_club_transfer_rank(spark, data_dir):
    pdf = table("FROM {{club_minutes}} ORDER BY played, team_id DESC", data_dir)
    teams = sorted(set(pdf.team_id))
    primary_team = {
        (row.player_id, row.season): teams.index(row.team_id)
        for row in pdf.itertuples()
    }
    transfers = np.zeros((len(teams), len(teams)), int)
    for (player_id, season), team in primary_team.items():
        transfers[team, primary_team.get((player_id, season + 1), team)] += 1
    np.fill_diagonal(transfers, 0)
    edge_weights = np.where(transfers.any(axis=1, keepdims=True), transfers, 1)
    pagerank = np.full(len(teams), 1 / len(teams))
    for _ in range(20):
        pagerank = 0.15 / len(teams) + 0.85 * pagerank @ (
            edge_weights / edge_weights.sum(axis=1, keepdims=True)
        )
    expected = zip(
        teams,
        transfers.sum(axis=0).tolist(),
        transfers.sum(axis=1).tolist(),
        pagerank.tolist(),
        strict=True,
    )
    assert_same_rows(networks.club_transfer_rank(spark, data_dir).collect(), expected)


def test_similar_players_are_nearest_neighbours(spark, data_dir):
    pdf = silver(
        data_dir,
        "minutes_played >= 900 AND team_id + season IS NOT NULL AND position IS NOT NULL",
    )
    features = standardize_style_features(pdf)
    index_by_key = {
        key: index for index, key in enumerate(pdf[KEY].itertuples(index=False))
    }
    expected = []
    for query in pdf[
        (pdf.league_id == 135) & (pdf.nationality == "colombia")
    ].itertuples():
        is_peer = (
            (pdf.season == query.season)
            & (pdf.position == query.position)
            & (pdf.player_id != query.player_id)
        )
        nearest = np.sort(
            np.linalg.norm(features[is_peer] - features[query.Index], axis=1)
        )[:5].tolist()
        expected += [
            (query.player_id, query.team_id, query.season, *pair)
            for pair in enumerate(nearest, 1)
        ]

    actual = styles.similar_players(spark, data_dir).collect()
    assert_same_rows([(*row[:4], row.distance) for row in actual], expected)
    for row in actual:
        diff = (
            features[index_by_key[135, *row[:3]]]
            - features[index_by_key[*row[4:7], row.season]]
        )
        assert (
            row.distance == pytest.approx(np.linalg.norm(diff))
            and row.match_player_id != row.player_id
        )


def test_learned_weights_match_ridge_regression(spark, data_dir):
    sql = """WITH members AS (SELECT *, 0 AS cohort FROM {{players_cleaned_all_leagues}} WHERE minutes_played >= 900)
             FROM {{ranked_cohorts}} WHERE rating IS NOT NULL"""
    pdf = table(sql, data_dir)
    actual = result(models.learn_score_weights(spark, data_dir))
    assert set(actual.position) == set(POSITIONS)
    for position, fit in actual.set_index("term").groupby("position"):
        inputs = np.array(pdf.inputs[pdf.position == position].tolist())
        design = np.vstack(
            [np.column_stack([np.ones(len(inputs)), inputs[:, 1:]]), np.eye(8)[1:]]
        )
        expected = np.linalg.lstsq(
            design, np.append(inputs[:, 0], np.zeros(7)), rcond=None
        )[0]
        assert np.allclose(
            fit.coefficient[["intercept", *list(SCORE_INPUTS)[1:]]], expected, rtol=1e-6
        )
        assert set(fit.training_rows) == {len(inputs)}


def test_anomaly_scores(spark, data_dir):
    pdf = silver(data_dir, f"minutes_played >= 900 AND position IN {POSITIONS}")
    merged = pdf.merge(result(styles.stat_line_anomalies(spark, data_dir)), how="outer")
    for _, group in merged.groupby("position"):
        features = standardize_style_features(group)
        precision = np.linalg.inv(
            features.T @ features / len(features) + 0.01 * np.eye(8)
        )
        assert np.allclose(
            group.anomaly_score,
            np.einsum("ri,ij,rj->r", features, precision, features),
            rtol=1e-8,
        )
    assert (merged.flagged == (merged.anomaly_score > 26.12)).all()


def test_style_clusters_converge_with_low_inertia(spark, data_dir):
    pdf = silver(data_dir, "minutes_played >= 900")
    merged = pdf.merge(
        result(styles.player_style_clusters(spark, data_dir)), how="outer"
    )
    features = standardize_style_features(merged)
    labels = merged["style"].to_numpy()
    assert set(labels) == set(range(8))

    def get_centroid_distances(assignments):
        centroids = np.array(
            [
                features[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )
        return np.linalg.norm(features[:, None] - centroids, axis=2)

    assert np.allclose(
        merged.distance, get_centroid_distances(labels)[np.arange(len(labels)), labels]
    )
    assert (get_centroid_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    for seed in range(10):
        baseline_labels = np.random.default_rng(seed).integers(8, size=len(features))
        for _ in range(30):
            baseline_labels = get_centroid_distances(baseline_labels).argmin(axis=1)
        assert (merged.distance**2).sum() <= 1.05 * (
            get_centroid_distances(baseline_labels).min(axis=1) ** 2
        ).sum()


def test_predicted_positions_match_or_beat_nearest_centroid_baseline(
    spark, learnable_dir
):
    pdf = silver(learnable_dir, "minutes_played >= 900")
    merged = pdf.merge(
        result(styles.predict_position(spark, learnable_dir)), how="outer"
    )
    labelled = merged.position.isin(POSITIONS)
    train = labelled & (merged.player_id % 5 != 0)
    test = merged.row_role == "test"
    assert (merged.predicted_position.isin(POSITIONS) == ~train).all() and (
        test == (labelled & ~train)
    ).all()
    features = standardize_style_features(merged, train)
    centroids = np.array(
        [
            features[train & (merged.position == position)].mean(axis=0)
            for position in POSITIONS
        ]
    )
    baseline = np.array(POSITIONS)[
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    ]
    assert (merged.predicted_position == merged.position)[test].mean() >= (
        baseline == merged.position
    )[test].mean()


def test_imputed_accuracy_beats_linear_regression_on_passes(spark, learnable_dir):
    pdf = silver(learnable_dir, f"minutes_played >= 900 AND position IN {POSITIONS}")
    merged = pdf.merge(
        result(models.impute_pass_accuracy(spark, learnable_dir)), how="outer"
    )
    y_true = merged.pass_accuracy_percent
    passes_per_90 = merged.passes_total * 90 / merged.minutes_played
    train = y_true.between(0, 100) & (merged.player_id % 5 != 0)
    test = merged.row_role == "test"
    assert (merged.estimated_accuracy.between(0, 100) == ~train).all()
    for position in POSITIONS:
        in_position = merged.position == position
        coefficients = np.polyfit(
            passes_per_90[in_position & train], y_true[in_position & train], 1
        )
        merged.loc[in_position, "line"] = np.polyval(
            coefficients, passes_per_90[in_position]
        )
    assert ((merged.estimated_accuracy - y_true)[test] ** 2).mean() < (
        (merged.line - y_true)[test] ** 2
    ).mean()


def test_forecast_beats_logistic_regression_on_minutes(spark, learnable_dir):
    sql = """WITH seasons AS {{season_over_season}}
             SELECT s.player_id, s.season, s.minutes, coalesce(n.minutes >= 900, false) AS truth
             FROM seasons AS s LEFT JOIN seasons AS n ON n.player_id = s.player_id AND n.season = s.season + 1"""
    merged = table(sql, learnable_dir).merge(
        result(models.forecast_qualification(spark, learnable_dir)), how="outer"
    )
    train = merged.season < merged.season.max() - 1
    test = merged.season == merged.season.max() - 1
    assert (merged.probability.between(0, 1) == ~train).all()
    assert (merged.qualified_next == merged.truth)[
        test
    ].all() and merged.qualified_next[~test].isna().all()

    design = np.column_stack([np.ones(len(merged)), merged.minutes / 1000])
    weights = np.zeros(2)
    for _ in range(20):
        baseline = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * (baseline * (1 - baseline) * train.to_numpy())) @ design
        weights += np.linalg.solve(
            hessian, design[train].T @ (merged.truth - baseline)[train]
        )
    assert ((merged.probability - merged.truth)[test] ** 2).mean() < (
        (baseline - merged.truth)[test] ** 2
    ).mean()


def test_held_out_labels_do_not_leak_into_models(spark, data_folder):
    def write_data(held_out_position, held_out_accuracy):
        def make_entry(player):
            is_held_out = player % 5 == 0
            return entry(
                position=held_out_position if is_held_out else POSITIONS[player % 2],
                pass_accuracy_percent=held_out_accuracy if is_held_out else 50 + player,
                shots_total=40 * (player % 2 == 0),
                passes_total=100 + player,
            )

        return data_folder(
            raw_players=[
                bronze_row(record(player, make_entry(player))) for player in range(20)
            ]
        )

    original = write_data("defender", 10)
    cases = {
        styles.predict_position: write_data("attacker", 10),
        models.impute_pass_accuracy: write_data("defender", 99),
    }
    for job, changed in cases.items():
        before, after = (
            {row.player_id: row[-1] for row in job(spark, path).collect()}
            for path in (original, changed)
        )
        assert before == after and len(before) == 4 and None not in before.values()


@pytest.mark.parametrize(
    ("job", "last_columns"),
    [
        (styles.predict_position, (None,)),
        (models.impute_pass_accuracy, (None,)),
        (models.forecast_qualification, (None, None)),
        (styles.player_style_clusters, (0, 0.0)),
        (styles.stat_line_anomalies, (0.0, False)),
    ],
)
def test_handles_single_held_out_player(spark, data_folder, job, last_columns):
    (row,) = job(
        spark,
        data_folder(raw_players=[bronze_row(record(5, entry(position="Defender")))]),
    ).collect()
    assert row[-len(last_columns) :] == last_columns
