"""Gold layer: five views of the target nationality, each derived from one league's silver rows.

``total_players`` counts stat lines, so a player who changed teams counts once per team. Averages are
unweighted means of the per-row rates and ignore nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoutlake.checkpoints import materialize_with_count
from scoutlake.domain.record import SILVER_COLUMNS
from scoutlake.domain.scores import SCORED_COLUMNS, rank_materialized_cohorts
from scoutlake.domain.silver import GOAL_CONTRIBUTIONS
from scoutlake.domain.target import DEFAULT_TARGET, Target
from scoutlake.functions.columns import cast_numeric, round_metric
from scoutlake.operators.flatten import filter_cohort, filter_qualified
from scoutlake.operators.quality import Rule, expect_cohort, require_non_empty
from scoutlake.operators.summaries import global_summary, grouped_summary

EMPTY_COHORT_MESSAGE = (
    "No player of nationality '%s' has %d minutes or more in league %d. Check the spelling of the "
    "nationality, lower the threshold, or load the league first."
)

_TOTALS = {
    "total_players": "count(*)",
    "total_goals": "sum(goals_total)",
    "total_assists": "sum(assists_total)",
}


def cohort_rows(silver: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Filter stat lines to the target nationality."""
    return filter_cohort(silver, "nationality", target.nationality)


def qualified_rows(silver: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Return the cohort's stat lines that meet the minutes threshold. Minutes are not summed across teams."""
    return filter_qualified(
        cohort_rows(silver, target), "minutes_played", target.min_minutes
    )


def require_qualified(
    qualified_df: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return ``qualified_df``, failing with an error that lists the target settings if it is empty."""
    return require_non_empty(
        qualified_df,
        EMPTY_COHORT_MESSAGE
        % (target.nationality, target.min_minutes, target.league_id),
    )


def performance_rules(target: Target = DEFAULT_TARGET) -> list[Rule]:
    """Return the data quality rules whose violations are counted for ``player_performance``."""
    return [
        expect_cohort("valid_nationality_filter", "nationality", target.nationality)
    ]


def player_performance(silver: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Return all silver columns for the cohort's stat lines, without applying the minutes threshold."""
    return cohort_rows(silver, target).selectExpr(*SILVER_COLUMNS)


def player_ranking(silver: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Rank qualified stat lines across all seasons by composite score. Fails if the cohort is empty."""
    projected_df = qualified_rows(silver, target).selectExpr(
        "player_name", "team_name", "appearances", *SCORED_COLUMNS
    )
    qualified_df, row_count = materialize_with_count(projected_df)
    ranked_df = rank_materialized_cohorts(
        require_qualified(qualified_df, target), row_count, weights=target.weights
    )
    return ranked_df.selectExpr(
        "int(performance_rank) AS performance_rank",
        "player_name",
        "team_name",
        "position",
        "appearances",
        "minutes_played",
        "goals_total",
        "assists_total",
        f"{cast_numeric(GOAL_CONTRIBUTIONS)} AS goal_contributions",
        _round_column("composite_score", 2),
        _round_column("rating", 2),
        _round_column("normalized_goals", 1),
        _round_column("normalized_assists", 1),
        _round_column("duel_win_rate", 1),
        "pass_accuracy_percent",
        _round_column("shot_accuracy_percent", 1),
        _round_column("dribble_success_rate", 1),
    )


def team_nationality_contribution(
    silver: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Aggregate the cohort's stat lines by team and season. Teams are grouped by name, not id."""
    aggregations = _TOTALS | {
        "total_minutes": "sum(minutes_played)",
        "avg_rating": _rounded_avg("rating"),
        "avg_pass_accuracy": _rounded_avg("pass_accuracy_percent"),
    }
    return grouped_summary(
        cohort_rows(silver, target), ["team_name", "season"], aggregations
    )


def position_performance_breakdown(
    silver: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Aggregate qualified stat lines by position and season."""
    aggregations = _TOTALS | {
        "avg_minutes_played": _rounded_avg("minutes_played", 0),
        "avg_rating": _rounded_avg("rating"),
        "avg_duel_win_rate": _rounded_avg("duel_win_rate"),
        "avg_shot_accuracy": _rounded_avg("shot_accuracy_percent"),
    }
    return grouped_summary(
        qualified_rows(silver, target), ["position", "season"], aggregations
    )


def league_nationality_summary(
    silver: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return a single summary row for the cohort across all seasons, even if the cohort is empty."""
    aggregations = _TOTALS | {
        "total_minutes_played": "sum(minutes_played)",
        "avg_player_rating": _rounded_avg("rating"),
        "avg_pass_accuracy": _rounded_avg("pass_accuracy_percent"),
        "avg_duel_win_rate": _rounded_avg("duel_win_rate"),
        "total_yellow_cards": "sum(yellow_cards)",
        "total_red_cards": "sum(red_cards)",
    }
    return global_summary(cohort_rows(silver, target), aggregations)


def _rounded_avg(column: str, decimals: int = 2) -> str:
    return round_metric(f"avg({column})", decimals)


def _round_column(column: str, decimals: int) -> str:
    return f"{round_metric(column, decimals)} AS {column}"
