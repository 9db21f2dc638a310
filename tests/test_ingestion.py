"""Tests for the landing zone, bronze ingestion and schema evolution."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from scoutlake.plans import audits, cleaning, extraction, history, ingestion, refresh
from scoutlake.portable_sql import expand_references
from scoutlake.sources.bronze import BRONZE_PLAYERS, BronzeTable, prune_loads_by_league
from scoutlake.sources.dataset import LakeSource, read_table
from scoutlake.sources.landing import LandingZone
from scoutlake.sources.league_seasons import (
    BRONZE_BY_LEAGUE,
    LOADED_FILES,
    LeagueSeasonStore,
)
from scoutlake.streaming.loading import ingest_incremental
from tests.builders import (
    RUN,
    answer,
    bronze_row,
    day,
    entry,
    landed_line,
    page_request,
    record,
)
from tests.compare import run_sql


@pytest.fixture
def lines(spark, data_folder):
    return lambda *rows: read_table(
        spark, data_folder(landing_lines=list(rows)), "landing_lines"
    )


def read_landing_files(lake):
    return {
        path: path.read_bytes()
        for path in Path(urlparse(lake.path("landing")).path).rglob("part-*.txt")
    }


def get_total_bytes_read(spark):
    """Return the total bytes read from files so far by a local-mode session."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_landing_is_idempotent_and_preserves_records(spark, data_folder, lake):
    records = [
        record(1, entry(pass_accuracy_percent=81.0)),
        record("2", age="27") | {"new": [1]},
        {"statistics": 3},
    ]
    pages = [
        page_request(answer(*records, records[0])),
        page_request(answer(), team_id=2),
    ]
    landed = extraction.land_player_files(
        spark, data_folder(player_pages=pages), lake
    ).collect()
    assert sorted(repr(json.loads(row.line_text)) for row in landed) == sorted(
        map(repr, [*records, records[0]])
    )
    assert {row[:3] for row in landed} == {
        (RUN, 1, 1),
        (RUN, None, 0),
        (RUN, None, None),
    }
    files_before = read_landing_files(lake)
    assert all("20250330_020000" in str(path) for path in files_before)

    same_timestamp_page = page_request(answer(record(3)), run_id=2)
    both_runs_dir = data_folder(player_pages=[*pages, same_timestamp_page])
    assert extraction.land_player_files(spark, both_runs_dir, lake).count() == 5
    assert files_before.items() < read_landing_files(lake).items()


def test_landing_zone_contains_exactly_the_accepted_records(spark, awkward_dir):
    _, pages = run_sql(
        expand_references(
            "SELECT answer FROM {{roster_walk}} WHERE page_class = 'data'"
        ),
        awkward_dir,
    )
    expected = [
        payload for (body,) in pages for payload in json.loads(body)["response"]
    ]
    landed = [
        json.loads(row.line_text)
        for row in extraction.land_player_files(spark, awkward_dir).collect()
    ]
    assert expected and sorted(map(repr, landed)) == sorted(map(repr, expected))


def test_failed_landing_write_leaves_no_partial_data(lake, lines):
    landing = LandingZone(lake)
    valid_df = lines(landed_line(record(1)))
    with pytest.raises(PySparkException):
        landing.land_lines(
            valid_df.union(
                valid_df.selectExpr(
                    "* EXCEPT (line_text)", "string(raise_error('lost'))"
                )
            )
        )
    assert landing.read().count() == 0
    landing.land_lines(valid_df)
    assert landing.read().count() == 1


def test_incremental_ingestion_evolves_schema_and_rescues_malformed_records(
    spark, lake, lines
):
    landing = LandingZone(lake)

    def ingest(*rows):
        landing.land_lines(lines(*rows))
        return ingest_incremental(landing, BronzeTable(lake))

    records = [record(player_id, entry()) for player_id in (1, 2, 3)]
    assert (
        ingest(
            *(landed_line(payload) for payload in records), landed_line("  ")
        ).count()
        == 3
    )
    assert ingest().count() == 3

    extended_record = record(4, entry() | {"running": {"km": 9.5}}) | {
        "revision": "b",
        "RUN_TS": 1,
    }
    bronze_df = ingest(
        *(landed_line(payload, day(1)) for payload in [*records, extended_record])
    )
    new_fields = bronze_df.selectExpr(
        "revision", "statistics[0].running.km", "RUN_TS_", "run_ts"
    ).collect()
    assert set(new_fields) == {
        (None, None, None, RUN),
        (None, None, None, day(1)),
        ("b", 9.5, 1, day(1)),
    }

    # Two deliberately malformed lines, plus one whose only type mismatch is in an inferred field.
    wrong_type = json.dumps(record(5, age="27"))
    truncated = json.dumps(record(6))[:-5]
    ingest(
        *(
            landed_line(payload, day(2))
            for payload in [f"{wrong_type}\r\n{truncated}", record(7) | {"RUN_TS": "x"}]
        )
    )
    table_df = spark.table(lake.identifier(BRONZE_PLAYERS))
    assert table_df.count() == 10
    rescued_df = table_df.filter("_rescued_data IS NOT NULL").select(
        "_rescued_data", "player.name", "player.age"
    )
    assert set(rescued_df.collect()) == {
        (wrong_type, "P5", None),
        (truncated, None, None),
    }


@pytest.mark.parametrize("after_writing", [False, True])
def test_ingestion_is_exactly_once_after_interruption(lake, lines, after_writing):
    class FailingBronzeTable(BronzeTable):
        def append(self, batch, load_id):
            if after_writing:
                super().append(batch, load_id)
            raise InterruptedError

    landing = LandingZone(lake)
    landing.land_lines(lines(landed_line(record(1)), landed_line(record(2), day(1))))
    with pytest.raises(StreamingQueryException):
        ingest_incremental(landing, FailingBronzeTable(lake), max_files_per_batch=1)
    assert sorted(
        ingest_incremental(landing, BronzeTable(lake)).select("player.id").collect()
    ) == [(1,), (2,)]


def test_ingests_files_written_by_external_tools(lake):
    landing = LandingZone(lake)
    Path(
        urlparse(landing.folder).path, "team_1_page_1_20250330_020000.json"
    ).write_text(json.dumps(record(1)))
    assert ingest_incremental(landing, BronzeTable(lake)).select(
        "player.id", "run_ts"
    ).collect() == [(1, RUN)]


def test_schema_inference(spark, data_folder):
    raw_lines = [
        '{"whole": 1, "mixed": 1, "big": 1, "flag": true, "quoted": "1", "none": null, "blend": {"x": 1}}',
        '{"whole": null, "mixed": 1.0, "big": 99999999999999999999, "flag": null, "quoted": 2, "blend": [1]}',
        '{"hollow": {}, "bare": [], "hollows": [{}], "grid": [[1], []], "list": [{"a": 1}, null, {"b": "x"}]}',
        '{"numbers": [100.0, 0.001, -0.0, 1e400, 1234567890123456789012345678901234567890]}',
        '{"cased": {"key": 1}}',
        '{"cased": {"KEY": true}}',
        '{"twice": 1, "twice": 2, "odd `OBJECT<key>": 1}',
        '[{"in_array": 1}]',
        '{"trailing": 1} x',
        '{"cut": 1',
    ]
    schema_df = ingestion.infer_json_schema(
        spark, data_folder(landing_lines=[landed_line(line) for line in raw_lines])
    )
    assert dict(schema_df.collect()) == {
        "whole": "bigint",
        "mixed": "double",
        "big": "double",
        "flag": "boolean",
        "quoted": "string",
        "none": "string",
        "blend": "string",
        "bare[]": "string",
        "grid[][]": "bigint",
        "list[].a": "bigint",
        "list[].b": "string",
        "numbers[]": "double",
        "cased.key": "bigint",
        "cased.KEY": "boolean",
        "twice": "bigint",
        "odd `OBJECT<key>": "bigint",
    }


def test_schema_evolution(spark, data_folder):
    runs = [
        [record(1, foot=None) | {"tags": [], "extra": {}}],
        [
            record(1, foot="left", Foot=1) | {"code": 1, "tags": [1]},
            {"player": "unknown", "statistics": [3]},
        ],
        [
            record(1, {"km": 2}, 5) | {"code": "x", "tags": ["x", 2], "extra": "text"},
            record(2) | {"code": 2},
        ],
    ]
    rows = [
        landed_line(payload, day(i)) for i, run in enumerate(runs) for payload in run
    ]
    data_dir = data_folder(landing_lines=rows)
    expected = [
        ("code", "bigint", day(1), 2, 3),
        ("extra", "string", day(2), 1, 4),
        ("player.Foot", "bigint", day(1), 1, 4),
        ("player.foot", "string", day(1), 1, 4),
        ("statistics[].km", "bigint", day(2), 1, 4),
        ("tags[]", "bigint", day(1), 2, 3),
    ]
    assert sorted(ingestion.evolve_bronze_schema(spark, data_dir).collect()) == expected
    assert sorted(ingestion.pending_schema_changes(spark, data_dir).collect()) == [
        row[:3] for row in expected
    ]


def test_landing_files_are_read_twice_regardless_of_schema_changes(spark, lake, lines):
    landing = LandingZone(lake)
    padding = " " * 200_000
    raw_lines = [json.dumps(record(i) | {f"field_{i}": 1}) + padding for i in range(4)]
    landing.land_lines(
        lines(*(landed_line(line, day(i)) for i, line in enumerate(raw_lines)))
    )
    bytes_before = get_total_bytes_read(spark)
    bronze_df = ingest_incremental(landing, BronzeTable(lake), run_by_run=True)
    assert (
        round((get_total_bytes_read(spark) - bytes_before) / sum(map(len, raw_lines)))
        == 2
    )
    assert bronze_df.count() == 4


def test_per_run_ingestion_loads_edge_case_files_exactly_once(lake, lines):
    def ingest():
        return ingest_incremental(landing, BronzeTable(lake), run_by_run=True)

    # The lines that are not JSON objects are deliberately malformed.
    landing = LandingZone(lake)
    landing.land_lines(lines(landed_line('{"early', day(1), file_path="early.json")))
    assert ingest().count() == 1

    duplicates = [landed_line(record(1) | {"code": 7}, day(1)) for _ in range(2)]
    blank_lines = [landed_line(" ", day(3)), landed_line("", day(3), line_text=None)]
    empty_struct_line = landed_line(record(None) | {"code": {}})
    landing.land_lines(
        lines(
            empty_struct_line, *duplicates, landed_line('{"cut', day(2)), *blank_lines
        )
    )
    for name, player_id in {
        "no stamp.json": 2,
        "a [1] {b,c}*?+ 100%25 é_20250331_020000.json": 3,
    }.items():
        Path(urlparse(landing.folder).path, name).write_text(
            json.dumps(record(player_id))
        )
    for _ in range(2):
        assert Counter(
            ingest().select("run_ts", "player.id", "code", "_rescued_data").collect()
        ) == {
            (None, 2, None, None): 1,
            (RUN, None, None, None): 1,
            (day(1), None, None, '{"early'): 1,
            (day(1), 1, 7, None): 2,
            (day(1), 3, None, None): 1,
            (day(2), None, None, '{"cut'): 1,
        }


def test_daily_refresh_is_idempotent(spark, data_folder, lake):
    def attacker(player_id, goals):
        return record(player_id, entry(position="Attacker", goals_total=goals))

    data_dir = data_folder(
        raw_players=[bronze_row(attacker(1, 5)), bronze_row(attacker(2, 1))],
        landing_lines=[
            landed_line(attacker(2, goals) | {"season": "new", "entry": 1}, day(1))
            for goals in (7, 8, 6)
        ],
    )
    for _ in range(2):
        ranking_df = refresh.daily_refresh(spark, data_dir, lake=lake)
        assert ranking_df.select("player_name", "goals_total").collect() == [
            ("P2", 8),
            ("P1", 5),
        ]
        assert lake.read(BRONZE_PLAYERS).count() == 5


def test_double_encoded_and_injected_json_is_rescued(spark, data_folder, lake):
    # These lines are deliberately malformed.
    double_encoded = json.dumps(
        {
            "player": {"id": 1},
            "statistics": [json.dumps(entry()), entry(minutes_played=5)],
        }
    )
    injection_lines = [
        '{"player":{"id":1}},{}]} junk',
        '{"new":1},{}] junk',
        '{}],"pair":[{"player":{"id":1}}',
        '{},{"b":1}',
    ]
    data_dir = data_folder(
        landing_lines=[landed_line(line) for line in (double_encoded, *injection_lines)]
    )
    assert set(
        ingestion.ingest_bronze(spark, data_dir, lake)
        .drop("run_ts", "player_name", "age")
        .collect()
    ) == {
        (1, 2, 5, double_encoded),
        *((None, None, None, line) for line in injection_lines),
    }
    assert BronzeTable(lake).record_schema().names == ["player", "statistics"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_downstream_jobs_run_on_ingested_bronze_table(spark, data_folder, lake):
    def ingest(*pages):
        pages_df = read_table(
            spark, data_folder(player_pages=list(pages)), "player_pages"
        )
        bronze_df = ingestion.load_pages(
            lake, extraction.store_rosters(lake, pages_df).accepted_pages
        )
        return sorted(
            bronze_df.select(
                "record_id",
                "run_id",
                "roster_team_id",
                "roster_season",
                "page",
                "player.id",
            ).collect()
        )

    injured = record(1, entry(), injured=True)
    duplicates = [record(2, entry(goals_total=goals)) for goals in (5, 4)]
    before = ingest(
        page_request(answer(duplicates[1]), 7, 2),
        page_request(answer(injured, duplicates[0], total=2), 7),
    )
    after = ingest(
        page_request(
            answer(record(1, entry(), injured=False), 3), 7, run_id=2, run_ts=day(1)
        )
    )
    assert after[:3] == before and len({row.record_id for row in after}) == 5
    assert [row[1:] for row in after] == [
        (1, 7, 2024, 1, 1),
        (1, 7, 2024, 1, 2),
        (1, 7, 2024, 2, 2),
        (2, 7, 2024, 1, 1),
        (2, 7, 2024, 1, None),
    ]

    source = LakeSource(lake.root)
    assert audits.quality_report(spark, source).select(
        "passed", "failed"
    ).distinct().collect() == [(2, 0)]
    silver_df = cleaning.players_cleaned_all_leagues(spark, source)
    assert dict(silver_df.select("player_id", "goals_total").collect()) == {1: 0, 2: 4}
    assert history.injury_spells(spark, source).collect() == [(1, RUN, RUN, 1, day(1))]
    assert history.roster_changes(spark, source).collect() == [
        (7, 2024, day(1), 2, "left", RUN)
    ]


def test_league_season_load_and_read_prune_other_partitions(lake, lines):
    def corrupt_files(folder):
        """Deliberately corrupt the other league's files and return their original contents."""
        paths = Path(urlparse(lake.path(folder)).path).glob(
            "**/league_season=other*/*/part-*"
        )
        contents = {path: path.read_bytes() for path in paths}
        for path, content in contents.items():
            path.write_bytes(bytes(len(content)))
        assert contents
        return contents

    store = LeagueSeasonStore(lake)
    names = ["Top 24/25/a.json", "top 24/25/a.json", "other/a.json", "a.json"]
    store.land(
        lines(*(landed_line(record(i), file_path=name) for i, name in enumerate(names)))
    )
    original_contents = corrupt_files("landing_by_league")
    store.load(["Top 24/25", ""], files_per_load=1)
    assert sorted(store.read().select("player.id").collect()) == [(0,), (3,)]

    for path, content in original_contents.items():
        path.write_bytes(content)
    store.load()
    assert store.read().count() == 4
    corrupt_files("bronze")
    assert store.read(["top 24/25"]).select("player.id").collect() == [(1,)]


def test_ingestion_reads_bronze_once_and_loaded_files_once_per_load(
    spark, data_folder, lake
):
    data_dir = data_folder(
        landing_lines=[
            landed_line(record(1), file_path=f"{name}/x.json") for name in "ab"
        ]
    )
    with patch.object(lake, "read", wraps=lake.read) as read_spy:
        assert (
            ingestion.ingest_per_league_season(spark, data_dir, lake=lake).count() == 4
        )
    assert Counter(call.args[0] for call in read_spy.call_args_list) == {
        BRONZE_BY_LEAGUE: 1,
        LOADED_FILES: 2,
    }


def test_previously_ingested_rows_count_in_totals_but_not_as_added(
    spark, data_folder, lake
):
    def ingest(rows, first_folders=None):
        return ingestion.ingest_per_league_season(
            spark, data_folder(landing_lines=rows), first_folders, lake
        )

    def file(path, *payloads):
        return [landed_line(payload, file_path=path) for payload in payloads]

    # The truncated line is deliberately malformed.
    old = [
        *file("a/1.json", record(1), record(1), '{"cut'),
        landed_line("", file_path="c/1.json", line_text=None),
    ]
    new = [
        *file("a/2.json", record(1), record(2), record(None)),
        *file("b/1.json", record(1)),
        *file(None, record(3)),
    ]
    empty_df = ingest([])
    initial_df = ingest(old, [])
    incremental_df = ingest(new, ["b"])
    rerun_df = ingest(old)
    assert empty_df.collect() == []
    assert sorted(initial_df.collect()) == [
        (1, "a", 0, 0, 0, 0),
        (1, "c", 0, 0, 0, 0),
        (2, "a", 3, 3, 1, 1),
        (2, "c", 0, 0, 0, 0),
    ]
    assert incremental_df.orderBy("load_no", "folder").collect() == [
        (1, None, 0, 0, 0, 0),
        (1, "a", 0, 3, 1, 1),
        (1, "b", 1, 1, 0, 1),
        (2, None, 0, 0, 0, 0),
        (2, "a", 3, 6, 1, 2),
        (2, "b", 0, 1, 0, 1),
    ]
    assert sorted(rerun_df.filter("folder = 'a'").collect()) == [
        (1, "a", 0, 6, 1, 2),
        (2, "a", 0, 6, 1, 2),
    ]


def test_pruning_skips_loads_without_the_requested_league(lake, lines):
    landing = LandingZone(lake)
    for i, league_ids in enumerate([[135, None], [63], [-1, 135]]):
        landing.land_lines(
            lines(
                landed_line(
                    record(
                        i, *(entry(league_id=league_id) for league_id in league_ids)
                    ),
                    day(i),
                )
            )
        )
    bronze_df = ingest_incremental(landing, BronzeTable(lake), max_files_per_batch=1)
    assert sorted(
        prune_loads_by_league(bronze_df, 135).select("player.id").collect()
    ) == [(0,), (2,)]
    assert sorted(
        prune_loads_by_league(bronze_df, -1).select("player.id").collect()
    ) == [(1,), (2,)]
