"""Check that every job with an equivalent SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from scoutlake.cli import discover_jobs
from scoutlake.portable_sql import load_statement, list_statement_names
from scoutlake.sources.dataset import LakeSource
from tests.compare import assert_matches_sql, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(list_statement_names() & JOBS.keys())
MAIN_PATH_JOBS = [
    "preflight_targets",
    "extract_player_pages",
    "players_cleaned",
    "player_ranking",
    "daily_refresh",
]
NO_OP_JOBS = [
    "service_to_bronze",
    "extract_within_quota",
    "ingest_per_league_season",
    "quality_history",
    "players_cleaned",
    "infer_json_schema",
    "quality_report",
    "global_player_ranking",
    "season_backfill",
    "player_identity_clusters",
    "stream_extraction_sessions",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert run_sql(load_statement(name), awkward_dir)[
        1
    ], "the input gives this job nothing to do"
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), load_statement(name), awkward_dir
    )


@pytest.mark.parametrize("name", NO_OP_JOBS)
def test_matches_sql_on_empty_tables(spark, data_folder, name):
    data_dir = data_folder()
    assert_matches_sql(JOBS[name](spark, data_dir), load_statement(name), data_dir)


def test_matches_sql_on_stored_silver_table(spark, awkward_dir, lake):
    JOBS["players_cleaned_all_leagues"](spark, awkward_dir, lake)
    for name in ("player_ranking", "player_season_totals"):
        assert_matches_sql(
            JOBS[name](spark, LakeSource(lake.root, stored_silver=True)),
            load_statement(name),
            awkward_dir,
        )


@pytest.mark.parametrize("name", MAIN_PATH_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), load_statement(name), sample_dir)
