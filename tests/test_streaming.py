"""Test that streaming results match batch results regardless of micro-batch size, arrival order or crashes."""

from __future__ import annotations

import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from scoutlake.portable_sql import load_statement
from scoutlake.session import session_settings
from scoutlake.sources.dataset import read_table
from scoutlake.sources.files import list_names
from scoutlake.streaming import players, requests
from scoutlake.streaming.drain import drain_available
from tests import awkward
from tests.builders import (
    RUN,
    add_file,
    answer,
    bronze_row,
    day,
    entry,
    page_request,
    record,
)
from tests.compare import assert_matches_sql

STREAMS = {
    players.stream_players_cleaned: "landing_lines",
    players.stream_team_contribution: "raw_players",
    players.stream_qualification_alerts: "raw_players",
    players.stream_quality_counts: "raw_players",
    players.stream_load_freshness: "raw_players",
    requests.stream_request_windows: "player_pages",
    requests.stream_extraction_sessions: "player_pages",
    requests.stream_retry_recovery: "player_pages",
}


def drain_and_crash_before_the_second_commit(lake, job, stream, sink, **options):
    def failing_sink(batch_df, batch_id):
        sink(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    drain_available(lake, job, stream, failing_sink, **options)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_after_crash_and_ingests_new_files(
    spark, lake, tmp_path, monkeypatch, job
):
    table = STREAMS[job]
    rows = awkward.generate_tables(seed=8)[table]
    add_file(tmp_path, table, rows[0::3])
    add_file(tmp_path, table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(
            sys.modules[job.__module__],
            "drain_available",
            drain_and_crash_before_the_second_commit,
        )
        job(spark, str(tmp_path), lake=lake, files_per_batch=1)

    add_file(tmp_path, table, rows[2::3])
    assert_matches_sql(
        job(spark, str(tmp_path), lake=lake),
        load_statement(job.__name__),
        str(tmp_path),
    )


@pytest.mark.parametrize("runs", [1, 2])
@pytest.mark.parametrize("layout", ["flat", "subfolders", "partitions"])
def test_results_are_independent_of_file_layout(
    spark, data_folder, lake, tmp_path, layout, runs
):
    rows = [
        bronze_row(record(player_id), day(player_id % runs), loaded_at=day(2))
        for player_id in range(6)
    ]
    bronze_df = read_table(spark, data_folder(raw_players=rows), "raw_players")
    data_dir = f"{tmp_path}/my data+"
    for run in range(runs):
        writer = bronze_df.filter(f"player.id % {runs} = {run}").write.mode("append")
        subdir = f"/a/b{run}" if layout == "subfolders" else ""
        writer.parquet(
            f"{data_dir}/raw_players.parquet{subdir}",
            partitionBy=["run_ts"] * (layout == "partitions"),
        )
    result_df = players.stream_load_freshness(
        spark, data_dir, lake=lake, files_per_batch=1
    )
    assert result_df.collect() == [
        (day(2).date(), 6, 6 // runs, 0, 2 * 86_400, day(runs - 1))
    ]
    assert (
        len(
            list_names(
                spark, lake.path("checkpoints", players.LOAD_FRESHNESS.name, "commits")
            )
        )
        == runs
    )


@pytest.mark.parametrize("job", list(STREAMS)[-3:], ids=lambda job: job.__name__)
def test_late_request_reads_only_affected_day_partitions(spark, lake, tmp_path, job):
    add_file(
        tmp_path,
        "player_pages",
        [page_request(None, second=days * 86_400) for days in (0, 50, 100)],
    )
    job(spark, str(tmp_path), lake=lake)
    unaffected_files = Path(urlparse(lake.root).path).glob(
        f"audit/*/day={day(50).date()}/*.parquet"
    )
    original_contents = {path: path.read_bytes() for path in unaffected_files}
    assert len(original_contents) == 2
    # Corrupt the log and result files for day 50 so that any read of that partition fails.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))

    add_file(
        tmp_path,
        "player_pages",
        [page_request(answer(), second=days * 86_400 + 30) for days in (0, 100)],
    )
    result_df = job(spark, str(tmp_path), lake=lake)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_matches_sql(result_df, load_statement(job.__name__), str(tmp_path))


def test_club_totals_file_count_is_bounded_regardless_of_clubs_or_tasks(
    spark, data_folder, lake
):
    data_dir = data_folder(
        raw_players=[
            bronze_row(record(n, entry(team_id=16 * n)), day(1)) for n in range(400)
        ]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = players.stream_team_contribution(spark, data_dir, lake=lake)
    assert_matches_sql(totals_df, load_statement("stream_team_contribution"), data_dir)
    assert [
        len(lake.read(table).inputFiles())
        for table in (players.CLUB_LINES, players.CLUB_TOTALS)
    ] == [32, 32]


def test_club_totals_do_not_double_count_after_reducing_bucket_count(
    spark, lake, tmp_path, monkeypatch
):
    def add_run(day_offset, *player_minutes):
        records = [
            record(n, entry(team_id=7001, minutes_played=minutes))
            for n, minutes in enumerate(player_minutes)
        ]
        add_file(
            tmp_path,
            "raw_players",
            [bronze_row(payload, day(day_offset)) for payload in records],
        )

    add_run(2, 0, 90, 90)
    with monkeypatch.context() as patch:
        patch.setattr(
            players, "TEAM_BUCKET", "int(pmod(team_id DIV 64, 1024)) AS team_bucket"
        )
        players.stream_team_contribution(spark, str(tmp_path), lake=lake)
    add_run(1, 45, 45, 45, 45)
    totals_df = players.stream_team_contribution(spark, str(tmp_path), lake=lake)
    assert totals_df.select("total_players", "total_minutes").collect() == [(3, 225)]


def test_multi_day_session_is_merged_across_micro_batches(spark, tmp_path):
    for day_offsets in ([0, 1], [2, 3], [4, 6]):
        add_file(
            tmp_path,
            "player_pages",
            [page_request(None, second=offset * 86_400) for offset in day_offsets],
        )
    sessions = requests.stream_extraction_sessions(
        spark, str(tmp_path), gap_seconds=86_400, files_per_batch=1
    )
    assert sorted(sessions.select("first_request", "requests").collect()) == [
        (day(0), 5),
        (day(6), 1),
    ]


def test_late_request_merges_two_sessions_across_midnight(spark, tmp_path):
    midnight = -RUN.hour * 3600
    add_file(
        tmp_path,
        "player_pages",
        [page_request(None, second=midnight + s) for s in (-180, -120, -60, 60, 121)],
    )
    add_file(tmp_path, "player_pages", [page_request(None, team_id=2, second=midnight)])
    sessions = requests.stream_extraction_sessions(
        spark, str(tmp_path), files_per_batch=1
    ).select("requests", "teams")
    assert sorted(sessions.collect()) == [(1, 1), (5, 2)]


def test_out_of_order_request_preserves_later_recoveries(spark, tmp_path):
    failure = page_request(None, second=290)
    retry = page_request(answer(), second=590)
    late_arrival = page_request(None, second=0)
    add_file(tmp_path, "player_pages", [failure, retry])
    add_file(tmp_path, "player_pages", [late_arrival])
    df = requests.stream_retry_recovery(spark, str(tmp_path), files_per_batch=1).select(
        "request_id", "recovered_by"
    )
    assert dict(df.collect()) == {
        failure["request_id"]: retry["request_id"],
        late_arrival["request_id"]: None,
    }
