"""Test table merges, backfills and compaction."""

from __future__ import annotations

import pytest

from scoutlake.plans import cleaning, upkeep
from scoutlake.plans.inputs import ALL_LEAGUES, read_bronze
from scoutlake.session import create_local_df
from scoutlake.sources import files
from scoutlake.sources.keyed_table import KeyedTable
from scoutlake.sources.lakehouse import SILVER, Lakehouse, Table
from tests.builders import bronze_row, day, entry, record

LINES_TABLE = Table(SILVER, "lines", "Made up for the test.", ("season",))


@pytest.fixture
def table(lake):
    return KeyedTable(
        lake, LINES_TABLE, ["id", "season"], version=["run"], keep="minutes > 0"
    )


@pytest.fixture
def batch(spark):
    return lambda *rows: create_local_df(
        spark, rows, "id int, run int, minutes int, season int"
    )


def test_merge_upserts_and_deletes_regardless_of_arrival_order(table, batch):
    initial_df = batch(
        (1, 2, 90, 2024), (2, 2, 90, 2024), (3, 2, 90, None), (4, 2, 90, 2023)
    )
    table.merge(initial_df)
    unaffected_files = [
        path for path in table.read().inputFiles() if "season=2023" in path
    ]

    affected_partitions = table.merge(
        batch((1, 3, 180, 2024), (2, 1, 45, 2024), (3, 3, 0, None), (5, 3, 10, 2024))
    )
    assert affected_partitions == {(2024,), (None,)}
    expected = [(1, 3, 180, 2024), (2, 2, 90, 2024), (4, 2, 90, 2023), (5, 3, 10, 2024)]
    assert sorted(table.read().collect()) == expected
    assert unaffected_files and set(unaffected_files) < set(table.read().inputFiles())

    table.merge(initial_df)
    table.merge(batch())
    assert sorted(table.read().collect()) == expected


@pytest.mark.parametrize(
    "dies_at", ["/staging/2", "silver/lines/season=2024", "lines_tombstones"]
)
def test_merge_recovers_from_interrupted_file_move(
    lake, table, batch, monkeypatch, dies_at
):
    table.merge(batch((1, 1, 90, 2024), (4, 1, 90, 2024)))
    original_move = files.move

    def failing_move(spark, source, target):
        if dies_at in target:
            raise InterruptedError
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        table.merge(batch((2, 2, 90, 2024), (4, 2, 0, 2024)))
    reopened_table = KeyedTable(
        lake, LINES_TABLE, ["id", "season"], version=["run"], keep="minutes > 0"
    )
    assert sorted(row.id for row in reopened_table.read().collect()) == (
        [1, 4] if dies_at == "/staging/2" else [1, 2]
    )
    reopened_table.merge(batch((2, 2, 90, 2024), (3, 2, 90, 2024), (4, 2, 0, 2024)))
    assert sorted(row.id for row in reopened_table.read().collect()) == [1, 2, 3]


def test_merge_rewrites_only_team_buckets_with_newer_rows(spark, data_folder, lake):
    def merge_and_list_files(*rows):
        return set(
            upkeep.merge_into_silver(
                lake, read_bronze(spark, data_folder(raw_players=rows))
            ).inputFiles()
        )

    season_rows = [
        bronze_row(record(team_id, entry(team_id=team_id)), day(1))
        for team_id in range(640)
    ]
    files_before = merge_and_list_files(*season_rows)
    assert (
        len(files_before) == 10 and merge_and_list_files(*season_rows) == files_before
    )

    newer = bronze_row(record(5, entry(team_id=5)), day(2))
    older = bronze_row(record(99, entry(team_id=99)), day(0))
    files_after = merge_and_list_files(newer, older)
    assert (
        len(files_after) == 10
        and spark.read.parquet(*files_after - files_before).count() == 64
    )


def test_keyed_table_supports_orc_format(spark, lake, batch):
    table = KeyedTable(
        Lakehouse(spark, lake.root, lake.prefix, "orc"),
        LINES_TABLE,
        ["id"],
        version=["run"],
    )
    table.merge(batch((1, 1, 90, 2024)))
    table.merge(batch((1, 2, 180, 2024)))
    assert table.read().collect() == [(1, 2, 180, 2024)]
    assert all(path.endswith(".orc") for path in table.read().inputFiles())


def test_backfill_overwrites_only_target_season_even_when_result_is_empty(
    spark, data_folder, lake
):
    seasons = (2022, 2023, None)
    older = bronze_row(record(1, *(entry(season=season) for season in seasons)), day(0))
    newer = bronze_row(
        record(
            1, *(entry(season=season, minutes_played=0) for season in seasons), entry()
        ),
        day(2),
    )
    cleaning.players_cleaned_all_leagues(spark, data_folder(raw_players=[older]), lake)
    unaffected_files = {
        path
        for path in lake.read(ALL_LEAGUES).inputFiles()
        if "season=2023" not in path
    }

    data_dir = data_folder(raw_players=[older, newer])
    for _ in range(2):
        assert {
            r.season
            for r in upkeep.season_backfill(spark, data_dir, 2023, lake=lake).collect()
        } == {2022, None}
    assert unaffected_files <= set(lake.read(ALL_LEAGUES).inputFiles())


def test_compaction_collapses_consecutive_duplicates_and_preserves_payloads(
    spark, data_folder, lake
):
    original = record(1, entry(goals_total=1))
    changed = record(1, entry(goals_total=2))
    rows = [
        bronze_row(payload, day(offset))
        for offset, payload in enumerate([original, original, changed, original])
    ]
    upkeep.compact_bronze(spark, data_folder(raw_players=rows), lake)
    df = lake.read(upkeep.COMPACTED_BRONZE).selectExpr(
        "run_ts", "last_run_ts", "copies", "statistics[0].goals.total"
    )
    assert sorted(df.collect()) == [
        (day(0), day(1), 2, 1),
        (day(2), day(2), 1, 2),
        (day(3), day(3), 1, 1),
    ]
