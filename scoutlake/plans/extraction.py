"""Jobs that validate runs, extract paginated rosters and write their records to the landing zone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from scoutlake.checkpoints import materialize, materialize_with_metrics
from scoutlake.domain.record import record_schema
from scoutlake.sources import responses
from scoutlake.sources.bronze import parse_lines
from scoutlake.sources.dataset import Source, read_table
from scoutlake.sources.lakehouse import AUDIT, BRONZE, Lakehouse, Table
from scoutlake.sources.landing import LandingZone
from scoutlake.sources.paging import RosterResults, read_rosters
from scoutlake.sources.request_log import (
    LEAGUE_LOOKUPS,
    PAGE_REQUESTS,
    TEAM_LOOKUPS,
    RequestLog,
    ServiceError,
)
from scoutlake.sources.service import Fetch, Pace

log = logging.getLogger(__name__)

FAILED_RUNS = Table(
    AUDIT,
    "failed_runs",
    "Runs of the last extraction that had a wrong setting, and which.",
)
ROSTER_OUTCOMES = Table(
    AUDIT, "roster_outcomes", "How the last extraction ended for each run and team."
)
ACCEPTED_PAGES = Table(
    BRONZE, "accepted_pages", "The pages that the last extraction accepted, each once."
)

_MAX_WARNINGS = 100


def validate_runs(
    lake: Lakehouse, league_responses_df: DataFrame, team_responses_df: DataFrame
) -> DataFrame:
    """Return the ``preflight`` results. Failed runs are stored with their errors and do not block other runs."""
    measures = {"failed": "count(message)", "example": "min(message)"}
    targets_df, metrics = materialize_with_metrics(
        responses.preflight(league_responses_df, team_responses_df), measures
    )
    lake.write(targets_df.filter("status <> 'ok'").drop("team_id"), FAILED_RUNS)
    if metrics["failed"]:
        log.warning(
            "%d runs failed, see %s. One: %s",
            metrics["failed"],
            lake.identifier(FAILED_RUNS),
            metrics["example"],
        )
    return targets_df


def get_teams_to_fetch(targets_df: DataFrame) -> DataFrame:
    """Return the teams from runs that passed validation."""
    return targets_df.filter("status = 'ok'")


def store_rosters(
    lake: Lakehouse, pages_df: DataFrame, teams_df: DataFrame | None = None
) -> RosterResults:
    """Apply the pagination rules to a request log and store the outcomes and accepted pages."""
    rosters = read_rosters(pages_df, teams_df)
    written_tables = lake.write_all(
        {ROSTER_OUTCOMES: rosters.outcomes, ACCEPTED_PAGES: rosters.accepted_pages}
    )
    return RosterResults(
        written_tables[ROSTER_OUTCOMES], written_tables[ACCEPTED_PAGES], rosters.asked
    )


def validate_live(
    lake: Lakehouse, runs_df: DataFrame, fetch: Fetch, rate_limits: Pace
) -> DataFrame:
    """Run ``validate_runs`` against the live API, for rows with league_name, country and season."""
    request_log = RequestLog(lake, fetch, rate_limits)
    league_responses_df = request_log.look_up(
        runs_df,
        "leagues",
        {"name": "league_name", "country": "country"},
        LEAGUE_LOOKUPS,
    )
    resolved_df = (
        responses.resolve_league(league_responses_df)
        .filter("league_id IS NOT NULL")
        .select("run_id", "league_id", "season")
    )
    team_responses_df = request_log.look_up(
        materialize(resolved_df),
        "teams",
        {"league": "league_id", "season": "season"},
        TEAM_LOOKUPS,
    )
    return validate_runs(lake, league_responses_df, team_responses_df)


def extract_live(
    lake: Lakehouse, teams_df: DataFrame, fetch: Fetch, rate_limits: Pace
) -> RosterResults:
    """Fetch the roster for each run_id, team_id and season in parallel, under a shared rate limit and daily quota.

    Previously stored pages are not refetched. Failed teams are logged as warnings and do not block other teams.
    Raises ``ServiceError`` if no pages were read or the API key is rejected, and ``QuotaExhaustedError`` if the
    quota runs out before extraction completes.
    """
    rosters = store_rosters(
        lake, RequestLog(lake, fetch, rate_limits).read_pages(materialize(teams_df))
    )
    failed_df = rosters.outcomes.filter("outcome = 'failed'")
    for team in failed_df.take(_MAX_WARNINGS):
        log.warning(
            "Team %d of run %d failed after %d pages.",
            team.team_id,
            team.run_id,
            team.pages_read,
        )
    page_count, failure_count = rosters.outcomes.selectExpr(
        "sum(pages_read)", "count_if(outcome = 'failed')"
    ).first()
    if page_count == 0:
        raise ServiceError(
            f"No roster could be read. The answers are in {lake.identifier(PAGE_REQUESTS)}."
        )
    if failure_count:
        log.warning(
            "%d teams failed in all, see %s.",
            failure_count,
            lake.identifier(ROSTER_OUTCOMES),
        )
    return rosters


def resolve_league(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Resolve each run's league name and country to the first matching league id, or null if none matches."""
    lookups_df = read_table(spark, data_dir, "league_responses")
    return responses.resolve_league(
        lookups_df.select("run_id", "league_name", "country", "season", "body")
    ).distinct()


def list_teams(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the teams the API returned for each run, whether or not the run passed validation."""
    return responses.list_teams(read_table(spark, data_dir, "team_responses"))


def preflight_targets(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Validate each run's league and season against its league and team lookups, and list the teams to extract."""
    lookup_dfs = (
        read_table(spark, data_dir, name)
        for name in ("league_responses", "team_responses")
    )
    targets_df = validate_runs(lake or Lakehouse.scratch(spark), *lookup_dfs)
    return targets_df.select("run_id", "league_id", "team_id", "folder", "status")


def classify_pages(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Classify each logged response as data, empty, page cap, transient error or broken."""
    pages_df = read_table(spark, data_dir, "player_pages").select(
        "request_id", "run_id", "team_id", "page", "body"
    )
    return responses.classify_responses(pages_df).distinct()


def extract_player_pages(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Extract each team's roster from the logged responses, store the accepted pages and return the outcomes."""
    return store_rosters(
        lake or Lakehouse.scratch(spark), read_table(spark, data_dir, "player_pages")
    ).outcomes


def land_player_files(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Write records from accepted pages to the landing zone as JSON lines without envelopes, then read them back."""
    landing = LandingZone(lake or Lakehouse.scratch(spark))
    pages_df = read_rosters(read_table(spark, data_dir, "player_pages")).accepted_pages
    landing.land_pages(materialize(pages_df), envelopes=False)
    return parse_lines(
        landing.read(), record_schema(["player.id", "entry.team.id"])
    ).selectExpr(
        "run_ts",
        "parsed.player.id AS player_id",
        "array_size(parsed.statistics) AS entries",
        "line_text",
    )
