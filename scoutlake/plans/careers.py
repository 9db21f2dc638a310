"""Player career statistics by season, across clubs and competitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutlake.domain.silver import GOAL_CONTRIBUTIONS
from scoutlake.domain.target import MIN_MINUTES
from scoutlake.functions.columns import safe_ratio
from scoutlake.operators.summaries import grouped_summary
from scoutlake.plans.inputs import read_silver
from scoutlake.sources.dataset import Source

PLAYER_SEASON_KEY = ["player_id", "season"]

# Each player has one row per season, so window partitions stay small regardless of the source record count.
CAREER_WINDOW = "OVER (PARTITION BY player_id ORDER BY season)"

# Aggregate over club_minutes rows: selects the club with the most minutes, breaking ties by lowest team id.
MAIN_TEAM = "min(struct(-minutes, team_id)).team_id"


def club_minutes(silver_df: DataFrame) -> DataFrame:
    """Sum each player's ``minutes`` per club and season, across league and cup matches."""
    valid_df = silver_df.filter("team_id IS NOT NULL AND season IS NOT NULL")
    return grouped_summary(
        valid_df, [*PLAYER_SEASON_KEY, "team_id"], {"minutes": "sum(minutes_played)"}
    )


def last_season(column: str) -> str:
    """Return SQL for ``column`` in the preceding season, or NULL after a gap. Expects one row per player and season."""
    return f"IF(lag(season) {CAREER_WINDOW} = season - 1L, lag({column}) {CAREER_WINDOW}, NULL)"


def player_season_totals(
    spark: SparkSession, data_dir: Source, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Aggregate clubs and competitions into one row per player and season, so transferred players count once."""
    columns = [
        "goals_total",
        "assists_total",
        "rating",
        "shots_on_target",
        "shots_total",
        "duels_won",
        "duels_total",
    ]
    silver_df = read_silver(spark, data_dir, columns)
    measures = {
        "teams": "count(DISTINCT team_id)",
        "competitions": "count(DISTINCT league_id)",
        "minutes": "sum(minutes_played)",
        "goals": "sum(goals_total)",
        "assists": "sum(assists_total)",
        "rating": "sum(rating * minutes_played) / sum(IF(rating IS NULL, NULL, minutes_played))",
        "shot_accuracy_percent": safe_ratio(
            "sum(shots_on_target)", "sum(shots_total)", 100
        ),
        "duel_win_rate": safe_ratio("sum(duels_won)", "sum(duels_total)", 100),
        "qualifies": f"""CASE WHEN max(minutes_played) >= {min_minutes} THEN 'alone'
                              WHEN sum(minutes_played) >= {min_minutes} THEN 'combined' ELSE 'no' END""",
    }
    return grouped_summary(silver_df, PLAYER_SEASON_KEY, measures)


def mid_season_transfers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find the players who played for more than one club in a season, and the club they played most for."""
    measures = {
        "team_ids": "sort_array(collect_list(team_id))",
        "minutes": "sum(minutes)",
        "main_team_id": MAIN_TEAM,
        "main_team_percent": "max(minutes) / sum(minutes) * 100",
    }
    seasons_df = grouped_summary(
        club_minutes(read_silver(spark, data_dir, [])), PLAYER_SEASON_KEY, measures
    )
    return seasons_df.filter("size(team_ids) > 1")


def season_over_season(
    spark: SparkSession, data_dir: Source, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute each player's season-over-season changes, cumulative minutes and streak of qualifying seasons."""
    silver_df = read_silver(spark, data_dir, ["goals_total", "assists_total"]).filter(
        "season IS NOT NULL"
    )
    measures = {
        "minutes": "sum(minutes_played)",
        "goal_contributions": f"sum({GOAL_CONTRIBUTIONS})",
    }
    deltas_df = grouped_summary(silver_df, PLAYER_SEASON_KEY, measures).selectExpr(
        "*",
        f"minutes - {last_season('minutes')} AS minutes_change",
        f"goal_contributions - {last_season('goal_contributions')} AS contributions_change",
        f"sum(minutes) {CAREER_WINDOW} AS career_minutes",
    )
    streak_start_expr = f"max(IF(minutes - minutes_change >= {min_minutes}, NULL, season)) {CAREER_WINDOW}"
    streak_expr = f"IF(minutes >= {min_minutes}, 1L + season - {streak_start_expr}, 0)"
    return deltas_df.selectExpr("*", f"{streak_expr} AS qualified_streak")
