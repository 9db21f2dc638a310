"""Peer comparisons of nationalities, clubs and players across all competitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.checkpoints import materialize_with_count
from scoutlake.domain.record import STAT_LINE_KEY
from scoutlake.domain.silver import GOAL_CONTRIBUTIONS
from scoutlake.domain.target import MIN_MINUTES
from scoutlake.functions.columns import add_measures, round_for_comparison, safe_ratio
from scoutlake.functions.sql import alias_expressions
from scoutlake.operators.joins import join_group_values
from scoutlake.operators.ranking import rank_rows
from scoutlake.operators.summaries import grouped_summary
from scoutlake.plans.inputs import read_qualified_silver, read_silver
from scoutlake.sources.dataset import Source

_PERCENTILES = {
    "rating_percentile": "rating",
    "contributions_percentile": GOAL_CONTRIBUTIONS,
    "pass_accuracy_percentile": "pass_accuracy_percent",
    "duel_win_percentile": "duel_win_rate",
}


def nationality_summary_rollup(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Roll up summary metrics by league, season and nationality, with subtotals for comparison.

    ``grain`` is the aggregation level, which distinguishes subtotals from groups with a null season or nationality.
    """
    silver_df = read_silver(
        spark,
        data_dir,
        ["nationality", "goals_total", "assists_total", "rating", "duel_win_rate"],
    )
    rollup_keys = ["league_id", "season", "nationality"]
    measures = {
        "total_players": "count(*)",
        "distinct_players": "count(DISTINCT player_id)",
        "total_goals": "sum(goals_total)",
        "total_assists": "sum(assists_total)",
        "total_minutes_played": "sum(minutes_played)",
        "avg_player_rating": "avg(rating)",
        "avg_duel_win_rate": "avg(duel_win_rate)",
    }
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'nationality' WHEN 1 THEN 'season' WHEN 3 THEN 'league' ELSE 'all' END"
    rollup_df = silver_df.rollup(*rollup_keys).agg(
        *map(F.expr, alias_expressions(measures | {"grain": grain_expr}))
    )
    return rollup_df.selectExpr("grain", *rollup_keys, *measures)


def team_nationality_share(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each nationality's share of club minutes and goal contributions, and rank clubs per nationality."""
    silver_df = read_silver(
        spark, data_dir, ["nationality", "goals_total", "assists_total"]
    ).filter("team_id IS NOT NULL")
    club_keys = ["league_id", "season", "team_id"]
    measures = {
        "players": "count(*)",
        "minutes": "sum(minutes_played)",
        "goal_contributions": f"sum({GOAL_CONTRIBUTIONS})",
    }
    summary_df, row_count = materialize_with_count(
        grouped_summary(silver_df, [*club_keys, "nationality"], measures)
    )
    partition_keys = ["league_id", "season", "nationality"]
    ranked_df = rank_rows(
        summary_df,
        ["goal_contributions", "minutes"],
        partition_keys,
        row_count=row_count,
    )
    club_measures = {
        "club_minutes": "sum(minutes)",
        "club_contributions": "sum(goal_contributions)",
    }
    return join_group_values(
        ranked_df, grouped_summary(summary_df, club_keys, club_measures), club_keys
    ).selectExpr(
        *summary_df.columns,
        f"{safe_ratio('minutes', 'club_minutes', 100)} AS minutes_percent",
        f"{safe_ratio('goal_contributions', 'club_contributions', 100)} AS contributions_percent",
        "int(rank) AS club_rank",
    )


def goalkeeper_performance(
    spark: SparkSession, data_dir: Source, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute goalkeeper save metrics, and rank those with at least ``min_minutes`` within each league and season."""
    passthrough_columns = [
        "player_name",
        "minutes_played",
        "saves",
        "goals_conceded",
        "penalties_saved",
    ]
    goalkeepers_df = read_silver(
        spark, data_dir, ["position", *passthrough_columns]
    ).filter("position = 'goalkeeper'")
    metrics_df = goalkeepers_df.selectExpr(
        *STAT_LINE_KEY,
        *passthrough_columns,
        f"{safe_ratio('saves', add_measures('saves', 'goals_conceded'), 100)} AS save_percent",
        "goals_conceded * 90D / minutes_played AS conceded_per_90",
        f"minutes_played >= {min_minutes} AS qualified",
    )
    ranked_df = rank_rows(
        metrics_df,
        [round_for_comparison("save_percent"), "minutes_played"],
        ["league_id", "season", "qualified"],
    )
    return ranked_df.selectExpr(
        "*", "IF(qualified, int(rank), NULL) AS keeper_rank"
    ).drop("qualified", "rank")


def position_percentiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each qualified player's percentile rank on four measures, within league, season and position.

    A percentile is the percentage of non-null peer values that are less than or equal to the player's.
    """
    columns = [
        "position",
        "rating",
        "goals_total",
        "assists_total",
        "pass_accuracy_percent",
        "duel_win_rate",
    ]
    qualified_df, row_count = materialize_with_count(
        read_qualified_silver(spark, data_dir, columns)
    )
    peer_keys = ["league_id", "season", "position"]
    row_keys = [*STAT_LINE_KEY, "position"]

    values_sql = ", ".join(
        round_for_comparison(f"double({expr})") for expr in _PERCENTILES.values()
    )
    unpivoted_df = qualified_df.selectExpr(
        *row_keys, f"posexplode(array({values_sql})) AS (measure, value)"
    )
    ranked_df = rank_rows(
        unpivoted_df,
        ["value"],
        [*peer_keys, "measure"],
        row_count=row_count * len(_PERCENTILES),
    )
    higher_count_exprs = {
        f"ahead_{name}": f"max(rank - 1) FILTER (WHERE measure = {index} AND value IS NOT NULL)"
        for index, name in enumerate(_PERCENTILES)
    }
    peer_count_exprs = {"peers": "count(*)"} | {
        f"with_{name}": f"count({expr})" for name, expr in _PERCENTILES.items()
    }
    counts_df = join_group_values(
        grouped_summary(ranked_df, row_keys, higher_count_exprs),
        grouped_summary(qualified_df, peer_keys, peer_count_exprs),
        peer_keys,
    )
    percentile_exprs = {
        name: f"100 * (with_{name} - ahead_{name}) / nullif(with_{name}, 0)"
        for name in _PERCENTILES
    }
    return counts_df.selectExpr(
        *row_keys, "peers", *alias_expressions(percentile_exprs)
    )
