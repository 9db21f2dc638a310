"""Parse API responses: the league and team lookups that start a run, and the roster pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoutlake.functions.columns import slug
from scoutlake.functions.json import parse_objects
from scoutlake.functions.sql import sql_text

# Substring of the error the API returns for a page beyond the subscription's limit.
PAGE_CAP_MESSAGE = "Page parameter"

IS_ACCEPTED = "page_class IN ('data', 'empty')"
IS_RETRYABLE = "page_class IN ('transient', 'broken')"

_LEAGUES_SCHEMA = "response array<struct<league: struct<id: bigint>>>"
_TEAMS_SCHEMA = "response array<struct<team: struct<id: bigint>>>"
_PAGE_SCHEMA = "errors variant, paging struct<total: bigint>, response array<struct<>>"


def resolve_league(league_responses: DataFrame) -> DataFrame:
    """Replace each lookup's ``body`` with the ``league_id`` of its first match, or null if there is no match."""
    parsed = parse_objects(
        league_responses, "body", StructType.fromDDL(_LEAGUES_SCHEMA)
    )
    return parsed.selectExpr(
        *_columns_except_body(league_responses),
        "get(parsed.response, 0).league.id AS league_id",
    )


def list_teams(team_responses: DataFrame) -> DataFrame:
    """Return the distinct ``run_id`` and ``team_id`` pairs in the team lookup responses."""
    parsed = parse_objects(team_responses, "body", StructType.fromDDL(_TEAMS_SCHEMA))
    teams = parsed.selectExpr("run_id", "explode(parsed.response.team.id) AS team_id")
    return teams.filter("team_id IS NOT NULL").distinct()


def preflight(league_responses: DataFrame, team_responses: DataFrame) -> DataFrame:
    """Validate each run before it uses quota on page requests.

    A valid run has one row per team with status ``ok``. An invalid run has a single row with
    status ``no_league`` or ``no_teams`` and a ``message`` that names the setting to correct.
    """
    runs = resolve_league(league_responses).distinct()
    teams = list_teams(team_responses).withColumnRenamed("run_id", "listed_by")
    run_teams = runs.join(
        teams, (runs.run_id == teams.listed_by) & runs.league_id.isNotNull(), "left"
    )
    no_league_msg = sql_text(
        "The service knows no league '%s' in '%s'. Check the league name and the country."
    )
    no_teams_msg = sql_text(
        "League '%s' has no teams in season '%s'. Check the season."
    )
    return run_teams.selectExpr(
        *runs.columns,
        "team_id",
        f"concat({slug('league_name')}, '_', season) AS folder",
        "CASE WHEN league_id IS NULL THEN 'no_league' WHEN team_id IS NULL THEN 'no_teams' ELSE 'ok' END AS status",
        f"""CASE WHEN league_id IS NULL THEN format_string({no_league_msg}, league_name, country)
                 WHEN team_id IS NULL THEN format_string({no_teams_msg}, league_name, season) END AS message""",
    )


def classify_responses(pages: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with ``page_class``, ``records`` and ``paging_total``. Supports streaming.

    Classes, in order of precedence: ``broken`` (not a JSON object), ``hard_limit`` (page limit exceeded),
    ``transient`` (any other error), ``data`` (at least one record), ``empty``.
    """
    parsed = parse_objects(pages, "body", StructType.fromDDL(_PAGE_SCHEMA))
    flattened = parsed.selectExpr(
        *_columns_except_body(pages),
        "parsed IS NULL AS broken",
        "to_json(parsed.errors) AS errors",
        "array_size(parsed.response) AS listed",
        "parsed.paging.total AS paging_total",
    )
    return flattened.selectExpr(
        *_columns_except_body(pages),
        f"""CASE WHEN broken THEN 'broken'
                 WHEN contains(errors, {sql_text(PAGE_CAP_MESSAGE)}) THEN 'hard_limit'
                 WHEN errors NOT IN ('null', '""', '[]', '{{}}') THEN 'transient'
                 WHEN listed > 0 THEN 'data'
                 ELSE 'empty' END AS page_class""",
        "IF(page_class = 'data', listed, 0) AS records",
        "paging_total",
    )


def _columns_except_body(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "body"]
