"""Test record, line and request audits against hand-computed results. Malformed inputs are intentional."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from scoutlake.plans import audits, cleaning, extraction, ingestion, upkeep
from scoutlake.streaming import players, requests
from tests.builders import (
    RUN,
    answer,
    bronze_row,
    day,
    entry,
    landed_line,
    league_lookup,
    page_request,
    record,
    team_lookup,
    write_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory):
    payloads = [
        record(1, entry(minutes_played=5, team_name="Alba"), None, height="185 cm"),
        record(
            1,
            entry(shots_on_target=2, pass_accuracy_percent=100, team_name=" ALBA"),
            height="170 cm",
        ),
        record(
            2,
            entry(minutes_played=None, appearances=1, team_name="Alba\t", rating="6,5"),
            height="1.85 m",
        ),
        record(
            3,
            entry(minutes_played=899, team_id=2, team_name="Alba", season=None),
            height="",
        ),
        record(
            None, entry(league_id=2, pass_accuracy_percent=101), height="99999999999 cm"
        ),
        record(4),
    ]
    rows = [
        bronze_row(payload, record_id=index, page=index % 2)
        for index, payload in enumerate(payloads)
    ]
    rows[-1] |= {"roster_team_id": 3, "_rescued_data": "{"}
    lookups = [
        team_lookup(
            run_id, answer({"team": {"id": 1}}, {"team": {"id": 2}}, {"team": {}})
        )
        for run_id in (1, 1, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("flawed"), raw_players=rows, team_responses=lookups
    )


def test_flatten_entries_preserves_null_fields(spark, flawed_dir):
    flattened_df = cleaning.flatten_entries(spark, flawed_dir).select(
        "record_id", "entry_no", "height_cm", "minutes_played"
    )
    expected = [
        (0, 1, 185, 5),
        (1, 1, 170, 900),
        (2, 1, 1, None),
        (3, 1, None, 899),
        (4, 1, None, 900),
    ]
    assert sorted(flattened_df.collect()) == expected
    assert audits.records_without_entries(spark, flawed_dir).collect() == [
        (1, 6, 1, 1, 5)
    ]


def test_every_quality_rule_is_evaluated_on_every_row(spark, flawed_dir):
    expected = [
        ("active_players_only", 2, False),
        ("valid_minutes_if_appeared", 2, False),
        ("valid_pass_accuracy", 4, False),
        ("valid_player_id", 4, False),
        ("valid_shot_consistency", 1, True),
    ]
    violations_df = audits.quality_violations(spark, flawed_dir).select(
        "rule", "record_id", "kept"
    )
    assert sorted(violations_df.collect()) == expected
    stream_counts_df = (
        players.stream_quality_counts(spark, flawed_dir)
        .filter("failed > 0")
        .select("rule", "passed", "failed")
    )
    assert sorted(stream_counts_df.collect()) == [(rule, 4, 1) for rule, *_ in expected]


def test_unparseable_values_count_as_missing(spark, flawed_dir):
    completeness = {
        (row.season, row.field): row[2:]
        for row in audits.field_completeness(spark, flawed_dir).collect()
    }
    assert len(completeness) == 2 * 42
    assert [
        completeness[2024, "rating"],
        completeness[2024, "height_cm"],
        completeness[None, "team_id"],
    ] == [(4, 4, 100), (4, 1, 25), (1, 0, 0)]


def test_measurement_formats_groups_heights_by_pattern(spark, flawed_dir):
    expected = [
        ("height", "9 cm", 3, 1, 170, 185),
        ("height", "9.9 m", 1, 1, 1, 1),
        ("height", "", 1, 1, None, None),
        ("height", None, 1, 1, None, None),
        ("weight", None, 6, 4, None, None),
    ]
    assert_same_rows(audits.measurement_formats(spark, flawed_dir).collect(), expected)


def test_name_normalization_ignores_case_and_spaces_but_not_tabs(spark, flawed_dir):
    assert sorted(audits.team_name_conflicts(spark, flawed_dir).collect()) == [
        (1, "alba", 2, 2, 2, 2024, 2024),
        (1, "alba\t", 2, 1, 1, 2024, 2024),
        (2, "alba", 1, 2, 1, None, None),
    ]
    spellings_df = (
        audits.key_spellings(spark, flawed_dir)
        .filter("field = 'team_name'")
        .drop("field")
    )
    expected = [
        (" ALBA", 1, "alba", False),
        ("Alba", 2, "alba", False),
        ("Alba\t", 1, "alba\t", True),
    ]
    assert sorted(spellings_df.collect()) == expected


def test_reconciliation_accounts_for_every_entry(spark, flawed_dir):
    assert sorted(audits.layer_reconciliation(spark, flawed_dir).collect()) == [
        (2, 1, 0, 1, 0, 0, 0, 0),
        (135, 4, 1, 0, 1, 2, 2, 1),
    ]
    assert audits.duplicate_conflicts(spark, flawed_dir).collect() == [
        (135, 1, 1, 2024, RUN, 2, 5, 900, 0, 0, 0, 0)
    ]
    gate_results = cleaning.fail_gate_by_league(spark, flawed_dir).collect()
    assert sorted(gate_results) == [(2, 1, 1, "failed", 0), (135, 3, 0, "published", 2)]


def test_league_retains_published_rows_and_history_after_quality_failure(
    spark, data_folder, lake
):
    rows = [
        bronze_row(record(1, entry()), day(0)),
        *(bronze_row(record(player_id, entry()), day(1)) for player_id in (2, None)),
    ]
    for _ in range(2):
        history_df = cleaning.quality_history(
            spark, data_folder(raw_players=rows), [day(1)], lake
        ).filter("action = 'fail'")
        assert sorted(history_df.drop("rule", "action").collect()) == [
            (1, 135, 1, 0, "published", 1),
            (2, 135, 2, 1, "failed", 1),
        ]


def test_bronze_completeness_compares_listed_and_loaded_teams(spark, flawed_dir):
    assert sorted(extraction.list_teams(spark, flawed_dir).collect()) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    assert sorted(audits.bronze_completeness(spark, flawed_dir).collect()) == [
        (1, 1, "loaded", 5, 2, 0),
        (1, 2, "missing", 0, 0, 0),
        (1, 3, "unlisted", 1, 1, 1),
    ]


def test_response_errors_are_classified_from_errors_field_only(spark, data_folder):
    cases = {
        None: ("broken", 0, None),
        answer(record(1))[:-1]: ("broken", 0, None),
        answer(record(1), errors={"plan": "Page parameter"}): ("hard_limit", 0, 1),
        answer(errors=["page parameter"], total="2"): ("transient", 0, None),
        answer("Page parameter", None, errors="", total=2): ("data", 2, 2),
        answer(errors={}): ("empty", 0, 1),
    }
    lookups = [
        league_lookup(1, answer({"league": {"id": 7}}, {"league": {"id": 8}})),
        league_lookup(2, "<html>"),
    ]
    data_dir = data_folder(
        player_pages=[page_request(body) for body in cases] * 2,
        league_responses=lookups * 2,
    )
    assert [
        row[4:] for row in sorted(extraction.classify_pages(spark, data_dir).collect())
    ] == list(cases.values())
    assert sorted(
        extraction.resolve_league(spark, data_dir)
        .select("run_id", "league_id")
        .collect()
    ) == [(1, 7), (2, None)]
    windows = sorted(requests.stream_request_windows(spark, data_dir).collect())
    assert windows == [
        (1, RUN - timedelta(minutes=offset), 6, 3, 1, 2) for offset in (4, 3, 2, 1, 0)
    ]


def test_peak_minute_window_excludes_start_and_spans_midnight(spark, data_folder):
    midnight_offset = -RUN.hour * 3600
    pages = [
        page_request(None, second=midnight_offset + second)
        for second in (-60, *[-1] * 9, 0, 0)
    ]
    data_dir = data_folder(
        player_pages=pages * 2, league_responses=[league_lookup(1, None)] * 2
    )
    assert sorted(upkeep.request_quota_usage(spark, data_dir, per_day=3).collect()) == [
        (1, day(-1).date(), 0, 10, 10, True, False),
        (1, RUN.date(), 1, 2, 11, False, True),
    ]


def test_bad_record_detection_ignores_unknown_fields(spark, data_folder):
    lines = [
        " ",
        '{"player": {"id": 1, "name": 5}, "new": 1}',
        '{"player": {"id": 2, "age": 81.5}}',
        '{"player": {"id": 3}',
    ]
    data_dir = data_folder(landing_lines=[landed_line(line) for line in lines])
    bad_records_df = ingestion.rescue_bad_records(spark, data_dir).select(
        "reason", "player_id", "_rescued_data"
    )
    assert sorted(bad_records_df.collect()) == [
        ("malformed", None, lines[3]),
        ("wrong_type", 2, lines[2]),
    ]
    assert players.stream_landing_health(spark, data_dir).collect() == [(RUN, 3, 1, 1)]


def test_retention_marks_only_loaded_expired_files_for_removal(spark, data_folder):
    expired_ts = datetime(2025, 4, 14, 23, 59, 59)
    cutoff_ts = datetime(2025, 4, 15)
    rows = [
        landed_line("é", expired_ts),
        landed_line("", expired_ts),
        landed_line("", cutoff_ts),
        landed_line("", file_path="x.json"),
    ]
    rows.append(landed_line("", landed_at=datetime(2025, 4, 22)))
    plan_df = upkeep.landing_retention_plan(spark, data_folder(landing_lines=rows))
    assert_same_rows(
        plan_df.select("team_id", "run_stamp", "lines", "bytes", "action").collect(),
        [
            (1, expired_ts, 2, 4, "remove"),
            (1, cutoff_ts, 1, 1, "keep"),
            (None, None, 1, 1, "keep"),
            (1, RUN, 1, 1, "pending"),
        ],
    )
