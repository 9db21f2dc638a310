"""Test jobs that span multiple layers against hand-computed results."""

from __future__ import annotations

import pytest

from scoutlake.plans import ingestion, upkeep
from scoutlake.streaming import players
from tests.builders import (
    RUN,
    add_file,
    answer,
    bronze_row,
    day,
    entry,
    landed_line,
    league_lookup,
    page_request,
    record,
    team_lookup,
)


def make_player_record(player_id, *minutes_per_entry, **entry_fields):
    return record(
        player_id,
        *(
            entry(minutes_played=minutes, **entry_fields)
            for minutes in minutes_per_entry
        ),
    )


@pytest.fixture
def logged_service(data_folder):
    """Write API logs where runs 1 and 3 list teams 7, 8 and 9, team 9 has no response, and run 2 finds no league."""
    league_body = answer({"league": {"id": 135}})
    teams_body = answer(*({"team": {"id": team_id}} for team_id in (7, 8, 9)))
    first_page = page_request(
        answer(
            make_player_record(1, 10),
            make_player_record(2, 20),
            make_player_record(2, 21),
            total=2,
        ),
        team_id=7,
    )
    wrong_type_record = record(
        3, entry(minutes_played=30), entry(minutes_played=5, league_id=2), age="27"
    )
    return data_folder(
        league_responses=[
            league_lookup(1, league_body),
            league_lookup(2, answer()),
            league_lookup(3, league_body),
        ],
        team_responses=[team_lookup(run_id, teams_body) for run_id in (1, 2, 3)],
        player_pages=[
            first_page,
            first_page,
            page_request(
                answer(
                    wrong_type_record,
                    make_player_record(4, 40),
                    make_player_record(None, 50),
                    total=2,
                ),
                team_id=7,
                page=2,
            ),
            page_request(
                answer(
                    make_player_record(1, 11), {"player": {"id": 5}}, record(6), total=2
                ),
                team_id=8,
            ),
            page_request("<html>", team_id=8, page=2),
            page_request(answer(make_player_record(98, 90)), team_id=10),
            page_request(answer(make_player_record(99, 90)), team_id=7, run_id=2),
            page_request(
                answer(make_player_record(4, 0)), team_id=7, run_id=3, run_ts=day(1)
            ),
        ],
    )


def test_bronze_loads_accepted_records_of_listed_teams_exactly_once(
    spark, logged_service, lake
):
    expected = [
        (RUN, 1, "P1", None, 1, 10, False),
        (RUN, 2, "P2", None, 1, 20, False),
        (RUN, 2, "P2", None, 1, 21, False),
        (RUN, 3, "P3", None, 2, 35, True),
        (RUN, 4, "P4", None, 1, 40, False),
        (RUN, None, "PNone", None, 1, 50, False),
        (RUN, 1, "P1", None, 1, 11, False),
        (RUN, 5, None, None, None, None, False),
        (RUN, 6, "P6", None, 0, None, False),
        (day(1), 4, "P4", None, 1, 0, False),
    ]
    for _ in range(2):
        actual = ingestion.service_to_bronze(spark, logged_service, lake).collect()
        assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_silver_tracks_request_lineage_of_deduplicated_entries(
    spark, logged_service, lake
):
    silver_df = ingestion.service_to_silver(spark, logged_service, lake)
    lineage_columns = ["run_id", "run_ts", "roster_team_id", "roster_season", "page"]
    assert sorted(
        silver_df.select(
            "player_id", "league_id", "minutes_played", *lineage_columns
        ).collect()
    ) == [
        (1, 135, 11, 1, RUN, 8, 2024, 1),
        (2, 135, 21, 1, RUN, 7, 2024, 1),
        (3, 2, 5, 1, RUN, 7, 2024, 2),
        (3, 135, 30, 1, RUN, 7, 2024, 2),
    ]


def test_largest_folder_is_ingested_first_and_others_are_deferred(
    spark, data_folder, lake
):
    lines_by_path = {
        "a_2024/x.json": [
            record(1),
            record(1),
            record(2, entry(league_id=9, season=2021)),
        ],
        "B_2024/x.json": [record(3), '{"player": {"id": 4', " "],
        "blank/x.json": [""],
        "x.json": [record(None)],
    }
    lines = [
        landed_line(line, file_path=path)
        for path, file_lines in lines_by_path.items()
        for line in file_lines
    ]
    assert sorted(
        ingestion.ingest_per_league_season(
            spark, data_folder(landing_lines=lines), lake=lake
        ).collect()
    ) == [
        (1, "", 0, 0, 0, 0),
        (1, "B_2024", 2, 2, 1, 1),
        (1, "a_2024", 0, 0, 0, 0),
        (1, "blank", 0, 0, 0, 0),
        (2, "", 1, 1, 0, 0),
        (2, "B_2024", 0, 2, 1, 1),
        (2, "a_2024", 3, 3, 0, 2),
        (2, "blank", 0, 0, 0, 0),
    ]


def test_upsert_orders_by_run_time_not_load_time(spark, data_folder, lake):
    loads = [
        (make_player_record(1, 10), 2, 9),
        (make_player_record(1, 11), 1, 10),
        (make_player_record(2, 20), 1, 9),
        (make_player_record(2, 0), 3, 10),
        (make_player_record(2, 22), 2, 20),
        (make_player_record(3, 30, season=None), 1, 20),
        (make_player_record(3, 31, 32, season=None), 1, 9),
        (make_player_record(4, None), 1, 9),
        (make_player_record(4, 41), 2, 20),
        (make_player_record(None, 50), 1, 9),
        (make_player_record(6, 60, league_id=None), 1, 10),
    ]
    rows = [
        bronze_row(payload, day(run_day), loaded_at=day(load_day), record_id=index)
        for index, (payload, run_day, load_day) in enumerate(loads)
    ]
    merged_df = upkeep.silver_upsert(
        spark, data_folder(raw_players=rows), [day(10), day(20)], lake
    )
    assert sorted(
        merged_df.select("player_id", "season", "minutes_played", "record_id").collect()
    ) == [
        (1, 2024, 10, 0),
        (3, None, 32, 6),
        (4, 2024, 41, 8),
    ]


def test_streaming_silver_orders_versions_by_run_file_line_and_entry(
    spark, tmp_path, lake
):
    first_batch = [
        landed_line(make_player_record(1, 10), day(1), file_path="a.json"),
        landed_line(make_player_record(2, 20), file_path="a.json", line_no=1),
        landed_line(make_player_record(3, 30), file_path="a.json", line_no=9),
        landed_line(make_player_record(4, 40)),
        landed_line(make_player_record(None, 50)),
    ]
    second_batch = [
        landed_line(make_player_record(1, 11), file_path="z.json"),
        landed_line(make_player_record(2, 21), file_path="Z.json", line_no=2),
        landed_line(make_player_record(3, 32, 31), file_path="a.json", line_no=10),
        landed_line(make_player_record(4, "41"), day(1)),
        landed_line('{"player": {"id": 5'),
    ]
    for rows in (first_batch, second_batch):
        add_file(tmp_path, "landing_lines", rows)
    silver_df = players.stream_players_cleaned(
        spark, str(tmp_path), lake, files_per_batch=1
    )
    assert sorted(silver_df.select("player_id", "minutes_played").collect()) == [
        (1, 10),
        (2, 20),
        (3, 31),
    ]
    assert {row.player_id for row in lake.read(players.LIVE_BAD_LINES).collect()} == {
        4,
        None,
    }
