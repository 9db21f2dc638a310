"""Test change tracking across runs against hand-computed results. Input rows are loaded out of order."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from scoutlake.plans import history, upkeep
from scoutlake.streaming import players
from tests.builders import bronze_row, day, entry, record, write_tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory):
    """Write daily runs from 30 March. Player 1 appears in five (twice in the second); player 2 misses two of those."""
    rows = [
        bronze_row(
            record(1, entry(minutes_played=800), injured=True, nationality=None), day(4)
        ),
        bronze_row(
            record(1, entry(minutes_played=899), injured=True, height="185 cm"), day(0)
        ),
        bronze_row(record(1, entry(minutes_played=5), injured=False), day(1)),
        bronze_row(
            record(
                1,
                entry(goals_total=1),
                injured=True,
                height="185",
                nationality=" COLOMBIA",
            ),
            day(1),
        ),
        bronze_row(record(1, entry(goals_total=1), height="185"), day(2)),
        bronze_row(record(1, injured=False), day(3)),
        bronze_row(record(2, entry()), day(0)),
        *(
            bronze_row(record(2, entry(minutes_played=None)), day(run_day))
            for run_day in (3, 4)
        ),
        bronze_row(record(None, entry(league_id=2)), day(5)),
    ]
    return write_tables(tmp_path_factory.mktemp("runs"), raw_players=rows)


def test_snapshot_deltas_report_increases_and_corrections(spark, runs_dir):
    assert sorted(
        history.snapshot_deltas(spark, runs_dir)
        .drop("league_id", "team_id", "season")
        .collect()
    ) == [
        (1, day(1), day(0), 1, 1, 0, False),
        (1, day(4), day(2), -100, -1, 0, True),
        (2, day(3), day(0), -900, 0, 0, True),
    ]


def test_profile_history_tracks_changes_to_null_but_ignores_formatting(spark, runs_dir):
    assert sorted(
        history.player_profile_history(spark, runs_dir)
        .drop("player_name", "weight_kg")
        .collect()
    ) == [
        (1, 1, "colombia", 185, day(0), day(3)),
        (1, 2, "colombia", None, day(3), day(4)),
        (1, 3, None, None, day(4), None),
        (2, 1, "colombia", None, day(0), None),
    ]


def test_null_injured_flag_does_not_start_or_end_injury_spell(spark, runs_dir):
    spells = history.injury_spells(spark, runs_dir).collect()
    assert sorted(spells) == [
        (1, day(0), day(1), 2, day(3)),
        (1, day(4), day(4), 1, None),
    ]


def test_roster_changes_handle_departures_rejoins_and_empty_rosters(spark, runs_dir):
    assert sorted(
        history.roster_changes(spark, runs_dir)
        .drop("roster_team_id", "roster_season")
        .collect()
    ) == [
        (day(1), 2, "left", day(0)),
        (day(3), 2, "joined", day(2)),
        (day(5), 1, "left", day(4)),
        (day(5), 2, "left", day(4)),
    ]


def test_month_end_summary_uses_latest_version_of_each_row(spark, runs_dir):
    assert sorted(history.nationality_summary_history(spark, runs_dir).collect()) == [
        (date(2025, 3, 1), "colombia", 2, 2, 1, 0, 1800),
        (date(2025, 4, 1), None, 1, 0, 0, 0, 800),
    ]


def test_corrections_retract_streaming_totals_but_not_qualification_alerts(
    spark, runs_dir
):
    assert players.stream_team_contribution(spark, runs_dir).collect() == [
        (None, None, 2024, 1, 0, 0, 800)
    ]
    alerts_df = players.stream_qualification_alerts(spark, runs_dir).drop(
        "league_id", "team_id", "season"
    )
    assert sorted(alerts_df.collect()) == [
        (1, day(1), "colombia", 900),
        (2, day(0), "colombia", 900),
    ]


def test_change_feed_ignores_no_op_updates_and_stale_late_arrivals(spark, data_folder):
    baseline_ts = datetime(2025, 2, 14)
    cutoff_ts = datetime(2025, 2, 15)
    rows = [
        bronze_row(record(player_id, entry()), baseline_ts)
        for player_id in (1, 2, 3, 4)
    ]
    rows += [
        bronze_row(record(1, entry(rating="7", minutes_played=990), age=20), cutoff_ts),
        bronze_row(record(2, entry(minutes_played=0)), cutoff_ts),
        bronze_row(record(3, entry(goals_total=0), nationality="COLOMBIA "), cutoff_ts),
        bronze_row(
            record(4, entry(minutes_played=1)),
            datetime(2025, 1, 1),
            loaded_at=cutoff_ts,
        ),
        bronze_row(record(5, entry(team_id=None)), cutoff_ts),
    ]
    changes_df = upkeep.silver_change_feed(spark, data_folder(raw_players=rows)).drop(
        "league_id", "team_id", "season"
    )
    assert_same_rows(
        changes_df.collect(),
        [
            (1, "update", "age,minutes_played,rating", 900, 990),
            (2, "delete", None, 900, None),
            (5, "insert", None, None, 900),
        ],
    )
