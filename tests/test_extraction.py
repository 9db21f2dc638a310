"""Test run validation and roster extraction using logged responses and a stub of the live API."""

from __future__ import annotations

import io
import json
from dataclasses import replace
from itertools import pairwise
from urllib.error import HTTPError

import pytest

from scoutlake import cli
from scoutlake.operators.quality import QualityError
from scoutlake.plans import extraction, ingestion, publishing, quotas
from scoutlake.session import create_local_df
from scoutlake.sources import request_log, service
from scoutlake.sources.request_log import (
    LEAGUE_LOOKUPS,
    PAGE_REQUESTS,
    QuotaExhaustedError,
    ServiceError,
)
from scoutlake.sources.service import RequestContext, RateLimitedClient, Pace
from tests.builders import (
    RUN,
    answer,
    entry,
    league_lookup,
    page_request,
    record,
    team_lookup,
)

PAGE_LIMIT_RESPONSE = answer(errors={"plan": "Page parameter is above 3."})
RATE_LIMIT_RESPONSE = answer(errors={"rateLimit": "Slow down."})
NO_DELAY_PACE = Pace(
    seconds_per_request=0, seconds_before_retry=0, max_retries=2, workers=2
)


def test_failed_runs_report_the_invalid_setting(spark, data_folder, lake):
    league_body = answer({"league": {"id": 135}}, {"league": {"id": 999}})
    data_dir = data_folder(
        league_responses=[
            league_lookup(1, league_body),
            league_lookup(2, answer(), league_name="Tset League"),
            league_lookup(3, league_body, season="24/25"),
        ],
        team_responses=[
            team_lookup(run_id, answer({"team": {"id": 7}})) for run_id in (1, 2)
        ],
    )
    assert sorted(extraction.preflight_targets(spark, data_dir, lake).collect()) == [
        (1, 135, 7, "test_league_2024", "ok"),
        (2, None, None, "tset_league_2024", "no_league"),
        (3, 135, None, "test_league_24/25", "no_teams"),
    ]
    messages = dict(
        lake.read(extraction.FAILED_RUNS).select("run_id", "message").collect()
    )
    assert messages.keys() == {2, 3}
    assert (
        "'Tset League' in 'Varenia'" in messages[2] and "season '24/25'" in messages[3]
    )


def test_pagination_outcomes_and_accepted_pages(spark, data_folder, lake):
    player = record(1)
    responses_by_team = {
        1: [
            (1, answer(player, total=2)),
            (2, answer(player, total=5)),
            (3, answer(player)),
        ],
        2: [
            (1, RATE_LIMIT_RESPONSE),
            (1, None),
            (1, answer(player, player)),
            (1, answer(player)),
        ],
        3: [
            (1, answer(total=3)),
            (2, answer(player)),
            (3, PAGE_LIMIT_RESPONSE),
            (3, answer(player)),
        ],
        4: [
            (1, answer(player, total=3)),
            (2, RATE_LIMIT_RESPONSE),
            (3, answer(player)),
        ],
        5: [(2, answer(player, total=2))],
        6: [(1, json.dumps({"response": [player]})), (2, answer(player))],
    }
    log = [
        page_request(body, team_id, page)
        for team_id, responses in responses_by_team.items()
        for page, body in responses
    ]
    outcomes_df = extraction.extract_player_pages(
        spark, data_folder(player_pages=log + log), lake
    )
    assert sorted(outcomes_df.drop("run_id").collect()) == [
        (1, "complete", 2, 2, 2, 2),
        (2, "complete", 1, 1, 3, 2),
        (3, "capped", 3, 2, 3, 1),
        (4, "failed", 3, 1, 2, 1),
        (5, "failed", 1, 0, 0, 0),
        (6, "complete", 1, 1, 1, 1),
    ]
    accepted_df = lake.read(extraction.ACCEPTED_PAGES).select("team_id", "page")
    assert sorted(accepted_df.collect()) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 2),
        (4, 1),
        (6, 1),
    ]


def test_client_stops_after_max_retries():
    responses = iter(
        [
            RATE_LIMIT_RESPONSE,
            "<html>",
            answer(record(1), total=3),
            TimeoutError(),
            RATE_LIMIT_RESPONSE,
            RATE_LIMIT_RESPONSE,
            answer(),
        ]
    )

    def fetch(_endpoint, _params):
        response = next(responses)
        if isinstance(response, Exception):
            raise response
        return response

    client = RateLimitedClient(RequestContext(fetch, NO_DELAY_PACE), 0)
    assert [attempt["page"] for attempt in client.roster(7, "2024")] == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]


def test_client_stops_at_page_limit():
    client = RateLimitedClient(
        RequestContext(
            lambda _, params: (
                PAGE_LIMIT_RESPONSE if params["page"] > 3 else answer(total=9)
            ),
            NO_DELAY_PACE,
        ),
        0,
    )
    assert [attempt["page"] for attempt in client.roster(7, "2024")] == [1, 2, 3, 4]


def test_workers_share_rate_limit_regardless_of_start_time(monkeypatch):
    class FakeClock:
        now = 0.0

        def time(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    clock, request_times = FakeClock(), []
    monkeypatch.setattr(service, "time", clock)

    def fetch(_endpoint, _params):
        request_times.append(clock.now)
        return RATE_LIMIT_RESPONSE if len(request_times) % 4 == 0 else answer(total=5)

    for worker_id, start_time in enumerate([1000.0, 1000.0, 1033.3]):
        clock.now = start_time
        list(
            RateLimitedClient(RequestContext(fetch, Pace(workers=3)), worker_id).roster(
                7, "2024"
            )
        )
    assert min(
        later - earlier for earlier, later in pairwise(sorted(request_times))
    ) == pytest.approx(7)


def test_sleep_overshoot_skips_no_slots_at_high_request_rate(monkeypatch):
    class FakeClock:
        now = 1.0

        def time(self):
            self.now += 1e-6
            return self.now

        def sleep(self, seconds):
            self.now += seconds + 2e-4

    clock, request_times = FakeClock(), []
    monkeypatch.setattr(service, "time", clock)
    context = RequestContext(
        lambda *_: request_times.append(clock.now) or answer(total=50),
        Pace(2.5e-5, workers=4),
    )
    list(RateLimitedClient(context, 1).roster(7, "2024"))
    assert [
        later - earlier for earlier, later in pairwise(request_times)
    ] == pytest.approx([1e-4] * 49, abs=3e-6)


def test_http_fetch_sends_query_params_and_headers(monkeypatch):
    sent_requests = []
    monkeypatch.setattr(
        service.request,
        "urlopen",
        lambda request, timeout: sent_requests.append(request) or io.BytesIO(b"{}"),
    )
    # The URL and API key are dummy values.
    fetch = service.http_fetch("https://scores.invalid/", {"X-key": "made-up"})
    assert fetch("leagues", {"name": "Test League"}) == "{}"
    assert (
        sent_requests[0].full_url == "https://scores.invalid/leagues?name=Test+League"
    )
    assert sent_requests[0].headers == {"X-key": "made-up"}


def test_cli_ingests_from_api_and_publishes_ranking(lake, monkeypatch):
    responses = {
        ("leagues", "Test League", "Varenia"): answer({"league": {"id": 135}}),
        ("teams", 135, "2024"): answer({"team": {"id": 1}}, {"team": {"id": 2}}),
        ("players", 1, "2024", 1): answer(
            record(1, entry(position="Attacker", goals_total=9)), total=2
        ),
        ("players", 1, "2024", 2): PAGE_LIMIT_RESPONSE,
        ("players", 2, "2024", 1): answer(
            record(2, entry(team_id=2, position="Attacker"))
        ),
    }
    monkeypatch.setattr(
        cli,
        "http_fetch",
        lambda *_: lambda endpoint, params: responses.get(
            (endpoint, *params.values()), "{}"
        ),
    )
    lake_args = ["--root", lake.root, "--prefix", lake.prefix]
    ingest_args = [
        "ingest",
        *lake_args,
        "--service-url",
        "unused",
        "--seconds-per-request",
        "0",
        "--country",
        "Varenia",
    ]

    with pytest.raises(QualityError, match="season '2099'"):
        cli.main([*ingest_args, "--league", "Test League", "--season", "2099"])
    cli.main([*ingest_args, "--league", "Test League", "--season", "2024"])
    cli.main(["refresh", *lake_args])
    ranking_df = publishing.read_gold(lake, publishing.RANKING)
    assert ranking_df.select("performance_rank", "player_name").collect() == [
        (1, "P1"),
        (2, "P2"),
    ]
    cli.main(["run", "quality_report", *lake_args])


def teams(spark, *team_ids):
    return create_local_df(
        spark,
        [(1, team_id, "2024") for team_id in team_ids],
        "run_id bigint, team_id bigint, season string",
    )


def test_rejected_api_key_raises_without_retrying(spark, lake):
    def fetch(_endpoint, _params):
        raise HTTPError("https://scores.invalid/", 401, "Unauthorized", None, None)

    schema = "run_id bigint, run_ts timestamp_ntz, league_name string, country string, season string"
    with pytest.raises(ServiceError, match="access key .*401"):
        ingestion.ingest_live(
            lake,
            create_local_df(spark, [(1, RUN, "Test", "Varenia", "2024")], schema),
            fetch,
            NO_DELAY_PACE,
        )
    assert lake.read(LEAGUE_LOOKUPS).count() == 1


def test_extraction_raises_on_total_failure_and_warns_on_partial_failure(
    spark, lake, caplog
):
    throttled_body = RATE_LIMIT_RESPONSE
    success_body = answer(record(1))
    with pytest.raises(ServiceError, match="No roster"):
        extraction.extract_live(
            lake, teams(spark, 1, 2), lambda *_: throttled_body, NO_DELAY_PACE
        )
    rerun_result = extraction.extract_live(
        lake,
        teams(spark, 1, 2),
        lambda _, params: [throttled_body, success_body][params["team"] % 2],
        NO_DELAY_PACE,
    )
    assert sorted(rerun_result.outcomes.select("team_id", "outcome").collect()) == [
        (1, "complete"),
        (2, "failed"),
    ]
    assert "Team 2 of run 1 failed" in caplog.text


def test_exhausted_quota_reports_pending_teams_and_rerun_skips_fetched_pages(
    spark, lake
):
    body = answer(record(1), total=3)
    limits = replace(NO_DELAY_PACE, workers=1, requests_per_day=5)
    for _ in range(2):
        with pytest.raises(
            QuotaExhaustedError, match="2 left, by run_id/team_id: 1/8; 1/9"
        ):
            extraction.extract_live(
                lake, teams(spark, 7, 8, 9), lambda *_: body, limits
            )
    higher_limits = replace(NO_DELAY_PACE, requests_per_day=9)
    rosters = extraction.extract_live(
        lake, teams(spark, 7, 8, 9), lambda *_: body, higher_limits
    )
    assert rosters.outcomes.select("outcome", "pages_read").distinct().collect() == [
        ("complete", 3)
    ]
    requests = lake.read(PAGE_REQUESTS).collect()
    assert (
        len(requests)
        == len({row.request_id for row in requests})
        == len({(row.team_id, row.page) for row in requests})
        == 9
    )


def test_batches_run_in_order_with_single_request_log_scan(spark, lake, monkeypatch):
    dedup_calls = []
    dedup = request_log.dedup_by_key
    body = answer(record(1), total=2)
    monkeypatch.setattr(
        request_log, "dedup_by_key", lambda *args: dedup_calls.append(1) or dedup(*args)
    )
    log = request_log.RequestLog(
        lake, lambda *_: body, replace(NO_DELAY_PACE, workers=1, rows_per_wave=2)
    )
    requests_df = log.read_pages(teams(spark, 5, 3, 1, 4, 2)).select(
        "request_id", "team_id", "page"
    )
    assert sorted(requests_df.collect()) == [
        (2 * team_id + page - 2, team_id, page)
        for team_id in range(1, 6)
        for page in (1, 2)
    ]
    assert len(dedup_calls) == 1


def test_duplicate_team_rows_exceeding_batch_size_do_not_block_other_teams(spark, lake):
    body = answer(record(1))
    log = request_log.RequestLog(
        lake, lambda *_: body, replace(NO_DELAY_PACE, rows_per_wave=1)
    )
    assert {row.team_id for row in log.read_pages(teams(spark, 1, 1, 2)).collect()} == {
        1,
        2,
    }


def test_extraction_stops_at_quota_and_resumes_next_day(spark, data_folder, lake):
    page_body = answer(record(1), total=2)
    responses = [
        (1, 1, 1, RATE_LIMIT_RESPONSE),
        (1, 1, 1, page_body),
        (1, 1, 2, page_body),
        (1, 2, 2, page_body),
        (1, 3, 1, PAGE_LIMIT_RESPONSE),
        (2, 1, 1, answer()),
    ]
    log = [
        page_request(body, team_id, page, run_id=run_id)
        for run_id, team_id, page, body in responses
    ]
    data_dir = data_folder(
        player_pages=[*log, *log, page_request(answer(), run_id=3, account_id=2)]
    )
    expected = [
        (1, 1, 1, "complete", 2, 3, 2, 1, 2, 3),
        (1, 2, 1, "failed", 0, 0, 0, None, None, None),
        (1, 3, 1, "capped", 0, 1, 0, 2, 2, 2),
        (2, 1, 1, "complete", 1, 1, 0, 3, 3, 3),
        (3, 1, 2, "complete", 1, 1, 0, 1, 1, 1),
    ]
    first_day_df = quotas.extract_within_quota(
        spark, data_dir, per_day=4, through_day=1, lake=lake
    )
    assert sorted(first_day_df.collect()) == [expected[1], expected[4]]
    assert sorted(lake.read(quotas.REQUEST_USAGE).collect()) == [(1, 4, 1), (2, 3, 1)]
    assert sorted(
        lake.read(quotas.PENDING_TEAMS).select("run_id", "team_id").collect()
    ) == [(1, 1), (1, 3), (2, 1)]

    assert (
        sorted(
            quotas.extract_within_quota(spark, data_dir, per_day=4, lake=lake).collect()
        )
        == expected
    )
    stored_pages_df = lake.read(quotas.QUOTA_PAGES).select("run_id", "page", "start_no")
    assert sorted(stored_pages_df.collect()) == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 2),
        (3, 1, 1),
    ]
