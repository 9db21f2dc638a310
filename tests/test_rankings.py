"""Test rankings and comparisons against hand-calculated results, covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import datetime

import pytest

from scoutlake.plans import careers, comparisons, models, rankings
from tests.builders import bronze_row, entry, record, write_tables
from tests.compare import assert_same_rows

OLD_TIMESTAMP = datetime(2025, 1, 14, 23, 59, 59)


def line(player_id, nationality="Colombia", **values):
    return bronze_row(record(player_id, entry(**values), nationality=nationality))


@pytest.fixture(scope="module")
def ranked_dir(tmp_path_factory):
    """Write ranking inputs. Qualified Colombians score 36.4, 18.9, 18.9, 0 and 0; player 6 is one minute short."""
    attacker = {"position": "Attacker", "rating": "7"}
    old_run = {"run_ts": OLD_TIMESTAMP, "loaded_at": OLD_TIMESTAMP}
    players = [
        line(1, **attacker) | old_run,
        line(1, goals_total=4, **attacker),
        line(2, goals_total=2, **attacker) | old_run,
        line(3, goals_total=2, **attacker) | {"loaded_at": datetime(2025, 1, 15)},
        line(4, position="Coach", rating="9") | old_run,
        line(5),
        line(6, goals_total=40, minutes_played=899, **attacker),
        line(7, "Varenia", position="Goalkeeper", rating="5", saves=10, goals_total=8),
        line(
            8,
            None,
            league_id=2,
            season=None,
            position="Defender",
            pass_accuracy_percent=50,
        ),
        line(9, position="Attacker", goals_total=1) | old_run,
        line(9, minutes_played=0),
    ]
    targets = [
        {"target_id": 1},
        {"target_id": 2, "nationality": " VARENIA "},
        {"target_id": 3, "min_minutes": 901},
    ]
    weights = [
        {"set_name": "bench", "position_name": position, "w_rating": 2.0}
        for position in ("coach", "Attacker")
    ]
    data_dir = tmp_path_factory.mktemp("ranked")
    return write_tables(
        data_dir, raw_players=players, cohort_targets=targets, weight_sets=weights
    )


def test_cohort_guard_avoids_zero_ranges_and_returns_null_bounds_when_empty(
    spark, ranked_dir
):
    assert sorted(rankings.cohort_guard(spark, ranked_dir).collect()) == [
        (1, "ok", 5, 0, 4, 4, 0, 1, 1, 0, 1, 1),
        (2, "ok", 1, 8, 8, 1, 0, 1, 1, 10, 10, 1),
        (3, "empty", 0, *[None] * 9),
    ]


COLOMBIA = [(1, 36.4, 1), (2, 18.9, 2), (3, 18.9, 2), (4, 0.0, 4), (5, 0.0, 5)]
SCORE_COLUMNS = ["player_id", "composite_score", "performance_rank"]


def test_targets_are_ranked_independently(spark, ranked_dir):
    result_df = rankings.ranking_per_target(spark, ranked_dir).select(
        *SCORE_COLUMNS, "target_id"
    )
    assert_same_rows(
        result_df.collect(), [*((*row, 1) for row in COLOMBIA), (7, 2.0, 1, 2)]
    )


def test_cohort_ranking_normalizes_per_nationality(spark, ranked_dir):
    result_df = rankings.ranking_all_cohorts(spark, ranked_dir).select(
        *SCORE_COLUMNS, "cohort_size"
    )
    assert_same_rows(
        result_df.collect(), [*((*row, 5) for row in COLOMBIA), (7, 2.0, 1, 1)]
    )


def test_global_ranking_uses_shared_bounds_and_includes_null_nationality(
    spark, ranked_dir
):
    expected = [
        (7, 37.0, 1),
        (1, 18.9, 2),
        (8, 15.0, 3),
        (2, 10.15, 4),
        (3, 10.15, 4),
        (4, 0.0, 6),
        (5, 0.0, 7),
    ]
    assert_same_rows(
        rankings.global_player_ranking(spark, ranked_dir)
        .select(SCORE_COLUMNS)
        .collect(),
        expected,
    )


def test_top_players_excludes_unknown_positions(spark, ranked_dir):
    top_df = rankings.top_players_by_position(spark, ranked_dir).select(
        "player_id", "composite_score", "position_rank"
    )
    assert_same_rows(
        top_df.collect(),
        [(1, 18.9, 1), (2, 10.15, 2), (3, 10.15, 2), (7, 37.0, 1), (8, 15.0, 1)],
    )


def test_top_players_includes_ties_for_tenth_place(spark, data_folder):
    ratings = [9 - place / 10 for place in (*range(10), 9, 10)]
    data_dir = data_folder(
        raw_players=[
            line(n, position="Defender", rating=str(r)) for n, r in enumerate(ratings)
        ]
    )
    top_rows = rankings.top_players_by_position(spark, data_dir).collect()
    assert sorted(row.position_rank for row in top_rows) == [*range(1, 11), 10]


def test_score_breakdown_and_position_fit(spark, ranked_dir):
    terms = (
        rankings.score_breakdown(spark, ranked_dir)
        .drop("team_id", "season", "position")
        .collect()
    )
    assert len(terms) == 5 * 8
    assert_same_rows(
        [row for row in terms if row.metric_value and row.player_id in (1, 4, 5)],
        [
            (1, "rating", 7.0, 0.2, 1.4),
            (1, "goals", 100.0, 0.35, 35.0),
            (4, "rating", 9.0, 0.0, 0.0),
        ],
    )
    fit_df = (
        rankings.position_fit(spark, ranked_dir)
        .filter("player_id = 1")
        .select("scored_as", "composite_score")
    )
    assert_same_rows(
        fit_df.collect(),
        [
            ("attacker", 36.4),
            ("midfielder", 16.4),
            ("defender", 1.75),
            ("goalkeeper", 2.8),
        ],
    )


def test_custom_weights_match_only_normalized_position_names(spark, ranked_dir):
    result_df = rankings.ranking_under_weight_sets(spark, ranked_dir).select(
        *SCORE_COLUMNS, "places_gained"
    )
    assert_same_rows(
        result_df.collect(),
        [
            (4, 18.0, 1, 3),
            (1, 0.0, 2, -1),
            (2, 0.0, 2, 0),
            (3, 0.0, 2, 0),
            (5, 0.0, 5, 0),
        ],
    )


def test_ranking_movement_classifies_all_change_types(spark, ranked_dir):
    expected = [
        (1, 3, 1, 1.4, 36.4, "up"),
        (2, 1, 2, 36.4, 18.9, "down"),
        (3, None, 2, None, 18.9, "entered"),
        (4, 4, 4, 0.0, 0.0, "same"),
        (5, None, 5, None, 0.0, "entered"),
        (9, 2, None, 17.5, None, "left"),
    ]
    assert_same_rows(
        rankings.ranking_movement(spark, ranked_dir)
        .drop("team_id", "season")
        .collect(),
        expected,
    )


def test_rollup_distinguishes_subtotals_from_null_groups(spark, data_folder):
    rows = [
        line(1, None, goals_total=1, rating="6"),
        line(1, None, season=None, rating="8"),
        line(2, goals_total=2),
    ]
    result_df = comparisons.nationality_summary_rollup(
        spark, data_folder(raw_players=rows)
    )
    columns = [
        "grain",
        "season",
        "nationality",
        "total_players",
        "distinct_players",
        "total_goals",
        "avg_player_rating",
    ]
    expected = [
        ("nationality", 2024, None, 1, 1, 1, 6.0),
        ("nationality", 2024, "colombia", 1, 1, 2, None),
        ("nationality", None, None, 1, 1, 0, 8.0),
        ("season", 2024, None, 2, 2, 3, 6.0),
        ("season", None, None, 1, 1, 0, 8.0),
        ("league", None, None, 3, 2, 3, 7.0),
        ("all", None, None, 3, 2, 3, 7.0),
    ]
    assert_same_rows(result_df.select(columns).collect(), expected)


def test_team_nationality_share(spark, data_folder):
    rows = [
        line(1, goals_total=1),
        line(2, None, minutes_played=2700, assists_total=4),
        line(3, team_id=None),
    ]
    rows += [line(4, team_id=2, assists_total=1), line(5, team_id=3)]
    result_df = comparisons.team_nationality_share(
        spark, data_folder(raw_players=rows)
    ).drop("league_id", "season")
    expected = [
        (1, "colombia", 1, 900, 1, 25.0, 20.0, 1),
        (1, None, 1, 2700, 4, 75.0, 80.0, 1),
        (2, "colombia", 1, 900, 1, 100.0, 100.0, 1),
        (3, "colombia", 1, 900, 0, 100.0, None, 3),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_goalkeeper_performance(spark, data_folder):
    stats = [(900, 3, 1), (900, 6, 2), (1800, None, None), (899, 1, 0)]
    rows = [
        line(
            player_id,
            position="Goalkeeper",
            minutes_played=minutes,
            saves=saves,
            goals_conceded=conceded,
        )
        for player_id, (minutes, saves, conceded) in enumerate(stats)
    ]
    result_df = comparisons.goalkeeper_performance(
        spark, data_folder(raw_players=[*rows, line(9, saves=1)])
    )
    assert_same_rows(
        result_df.select(
            "player_id", "save_percent", "conceded_per_90", "keeper_rank"
        ).collect(),
        [
            (0, 75.0, 0.1, 1),
            (1, 75.0, 0.2, 1),
            (2, None, 0.0, 3),
            (3, 100.0, 0.0, None),
        ],
    )


def test_percentiles_ignore_nulls_and_are_equal_for_ties(spark, data_folder):
    rows = [
        line(n, rating=rating, goals_total=n // 4)
        for n, rating in enumerate(["6", "6", "7", "8", None])
    ]
    result_df = comparisons.position_percentiles(
        spark, data_folder(raw_players=[*rows, line(9, minutes_played=899)])
    )
    percentiles = [
        (50.0, 80.0),
        (50.0, 80.0),
        (75.0, 80.0),
        (100.0, 80.0),
        (None, 100.0),
    ]
    expected = [
        (player_id, None, 5, *values, None, None)
        for player_id, values in enumerate(percentiles)
    ]
    assert_same_rows(
        result_df.drop("league_id", "team_id", "season").collect(), expected
    )


def test_duel_rates_shrink_toward_position_prior(spark, data_folder):
    duels = [
        (None, 2, 10),
        (None, 8, 10),
        (None, 11, 10),
        (None, 0, 0),
        ("Defender", 1, 4),
    ]
    rows = [
        line(n, position=position, duels_won=won, duels_total=total)
        for n, (position, won, total) in enumerate(duels)
    ]
    result_df = models.shrunken_duel_rates(spark, data_folder(raw_players=rows))
    prior = 0.25 / (0.3**2 - 0.25 * 2 / 20) - 1
    assert_same_rows(
        result_df.select(
            "player_id", "prior_rate", "prior_duels", "shrunken_rate"
        ).collect(),
        [
            *(
                (n, 50.0, prior, 100 * (duels[n][1] + prior / 2) / (10 + prior))
                for n in (0, 1)
            ),
            (4, 25.0, 1000.0, 25.0),
        ],
    )


def test_season_totals_aggregate_across_teams_and_leagues(spark, data_folder):
    rows = [
        line(
            1,
            team_id=5,
            minutes_played=450,
            rating="6",
            shots_total=1,
            shots_on_target=1,
        ),
        line(1, team_id=3, minutes_played=150, rating="8", shots_total=3),
        line(1, team_id=3, minutes_played=300, league_id=2),
        line(2),
        line(2, team_id=None, league_id=2),
        line(3, minutes_played=899),
    ]
    data_dir = data_folder(raw_players=rows)
    assert sorted(
        careers.player_season_totals(spark, data_dir)
        .drop("season", "goals", "assists")
        .collect()
    ) == [
        (1, 2, 2, 900, 6.5, 25.0, None, "combined"),
        (2, 1, 2, 1800, None, None, None, "alone"),
        (3, 1, 1, 899, None, None, None, "no"),
    ]
    assert careers.mid_season_transfers(spark, data_dir).collect() == [
        (1, 2024, [3, 5], 900, 3, 50.0)
    ]


def test_missing_season_resets_streak(spark, data_folder):
    minutes_by_season = {2020: 900, 2021: 1000, 2023: 900, 2024: 899, None: 900}
    data_dir = data_folder(
        raw_players=[
            line(1, season=s, minutes_played=m, goals_total=m // 900)
            for s, m in minutes_by_season.items()
        ]
    )
    assert sorted(
        careers.season_over_season(spark, data_dir).drop("player_id").collect()
    ) == [
        (2020, 900, 1, None, None, 900, 1),
        (2021, 1000, 1, 100, 0, 1900, 2),
        (2023, 900, 1, None, None, 2800, 1),
        (2024, 899, 0, -1, -1, 3699, 0),
    ]
