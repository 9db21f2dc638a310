"""Player rankings for alternative cohorts, weights and dates, plus score breakdowns."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, explode

from scoutlake.checkpoints import materialize
from scoutlake.domain.gold import EMPTY_COHORT_MESSAGE
from scoutlake.domain.record import STAT_LINE_KEY
from scoutlake.domain.scores import (
    NORMALIZED_METRICS,
    RANK_ORDER,
    SCORED_COLUMNS,
    normalize_cohorts,
    rank_cohorts,
    score_cohorts,
    weights_by_column,
)
from scoutlake.domain.silver import HAS_KNOWN_POSITION
from scoutlake.domain.target import DEFAULT_TARGET, SCORE_INPUTS, Target
from scoutlake.functions.columns import clean_key, zero_if_null
from scoutlake.functions.sql import case_by_category, sql_number, sql_text
from scoutlake.operators.changes import join_snapshots
from scoutlake.operators.ranking import rank_rows, filter_top_ranked
from scoutlake.operators.scoring import compute_metric_bounds, weighted_score
from scoutlake.plans.inputs import (
    read_qualified_silver,
    read_silver,
    read_target_cohort,
)
from scoutlake.session import run_concurrently
from scoutlake.sources.dataset import Source, read_table
from scoutlake.sources.lakehouse import AUDIT, GOLD, Lakehouse, Table

log = logging.getLogger(__name__)

COHORT_CHECKS = Table(
    AUDIT,
    "cohort_checks",
    "Whether anyone qualifies for each requested cohort, and if not, why.",
)
TARGET_RANKINGS = Table(
    GOLD,
    "ranking_per_target",
    "The ranking of every requested league, nationality and threshold.",
)

_KEY_WITHIN_LEAGUE = ("player_id", "team_id", "season")
_SCORE_AND_RANK = ("composite_score", "int(performance_rank) AS performance_rank")


def join_target_cohorts(silver_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join each silver row to every target it qualifies for, adding the ``target_id``."""
    # Spark pushes this filter down below the deduplication, so unrequested leagues are never shuffled.
    league_ids = targets_df.selectExpr("collect_set(league_id)").scalar()
    filtered_df = silver_df.filter(array_contains(league_ids, col("league_id")))
    return filtered_df.join(targets_df, ["league_id", "nationality"]).filter(
        "minutes_played >= min_minutes"
    )


def read_targets(
    spark: SparkSession, data_dir: Source, defaults: Target = DEFAULT_TARGET
) -> DataFrame:
    """Read the requested cohorts, filling in defaults and normalizing nationalities."""
    return read_table(spark, data_dir, "cohort_targets").selectExpr(
        "target_id",
        f"coalesce(league_id, {defaults.league_id}) AS league_id",
        f"{clean_key(f'coalesce(nationality, {sql_text(defaults.nationality)})')} AS nationality",
        f"coalesce(min_minutes, {defaults.min_minutes}) AS min_minutes",
    )


def cohort_guard(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Check that each requested cohort is non-empty and report its normalization bounds."""
    targets_df = read_targets(spark, data_dir)
    cohorts_df = join_target_cohorts(
        read_silver(spark, data_dir, ["nationality", *NORMALIZED_METRICS.values()]),
        targets_df,
    )
    bounds_df = compute_metric_bounds(cohorts_df, NORMALIZED_METRICS, ["target_id"])
    message_sql = f"format_string({sql_text(EMPTY_COHORT_MESSAGE)}, nationality, min_minutes, league_id)"
    checks_df = targets_df.join(bounds_df, "target_id", "left").selectExpr(
        "target_id",
        "IF(cohort_size IS NULL, 'empty', 'ok') AS status",
        "coalesce(cohort_size, 0) AS qualified",
        *(
            f"{metric}_{bound}"
            for metric in NORMALIZED_METRICS
            for bound in ("min", "max", "range")
        ),
        f"IF(cohort_size IS NULL, {message_sql}, NULL) AS message",
    )
    written_df = (lake or Lakehouse.scratch(spark)).write(checks_df, COHORT_CHECKS)
    for empty_cohort in (
        written_df.filter("status = 'empty'")
        .select("target_id", "message")
        .toLocalIterator()
    ):
        log.warning("Target %d: %s", *empty_cohort)
    return written_df.drop("message")


def ranking_per_target(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the rankings of all requested cohorts to one table, in a single pass over bronze."""
    silver_df = read_silver(
        spark, data_dir, ["player_name", "nationality", *SCORED_COLUMNS]
    )
    ranked_df = rank_cohorts(
        join_target_cohorts(silver_df, read_targets(spark, data_dir)), ["target_id"]
    )
    output_df = ranked_df.selectExpr(
        "target_id", *_KEY_WITHIN_LEAGUE, "player_name", "position", *_SCORE_AND_RANK
    )
    return (lake or Lakehouse.scratch(spark)).write(output_df, TARGET_RANKINGS)


def ranking_all_cohorts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank players within each league, season and nationality, normalizing each cohort independently."""
    qualified_df = read_qualified_silver(
        spark, data_dir, ["nationality", *SCORED_COLUMNS]
    ).filter("nationality IS NOT NULL")
    ranked_df = rank_cohorts(qualified_df, ["league_id", "season", "nationality"])
    return ranked_df.selectExpr(
        *STAT_LINE_KEY, "nationality", "position", *_SCORE_AND_RANK, "cohort_size"
    )


def global_player_ranking(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank all qualified stat lines together, using global normalization bounds so scores are comparable."""
    ranked_df = rank_cohorts(
        read_qualified_silver(
            spark, data_dir, ["player_name", "nationality", *SCORED_COLUMNS]
        )
    )
    return ranked_df.selectExpr(
        *STAT_LINE_KEY,
        "player_name",
        "nationality",
        "position",
        "composite_score",
        "performance_rank",
    )


def top_players_by_position(
    spark: SparkSession, data_dir: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` players per league, season and position. Ties can produce additional rows."""
    qualified_df = materialize(
        read_qualified_silver(
            spark, data_dir, ["player_name", "nationality", *SCORED_COLUMNS]
        )
    )
    scored_df = score_cohorts(qualified_df, ["league_id", "season"]).filter(
        HAS_KNOWN_POSITION
    )
    top_players_df = filter_top_ranked(
        scored_df, RANK_ORDER, ["league_id", "season", "position"], top_n
    )
    return top_players_df.selectExpr(
        *STAT_LINE_KEY,
        "position",
        "player_name",
        "nationality",
        "composite_score",
        "int(rank) AS position_rank",
    )


def score_breakdown(
    spark: SparkSession, data_dir: Source, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Break down each ranked player's score into its eight weighted terms."""

    def build_term_sql(metric: str) -> str:
        weights_by_position = {
            position: sql_number(weights.get(metric, 0))
            for position, weights in target.weights.items()
        }
        value_sql = zero_if_null(SCORE_INPUTS[metric])
        weight_sql = case_by_category("position", weights_by_position, "0D")
        return f"struct('{metric}' AS metric, position, double({value_sql}) AS metric_value, {weight_sql} AS weight)"

    normalized_df = normalize_cohorts(
        materialize(read_target_cohort(spark, data_dir, SCORED_COLUMNS, target))
    )
    terms_df = normalized_df.selectExpr(
        *_KEY_WITHIN_LEAGUE,
        f"inline(array({', '.join(map(build_term_sql, SCORE_INPUTS))}))",
    )
    return terms_df.selectExpr("*", "metric_value * weight AS points")


def position_fit(
    spark: SparkSession, data_dir: Source, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Score each ranked player with every position's weights to measure sensitivity to the listed position."""
    normalized_df = normalize_cohorts(
        materialize(read_target_cohort(spark, data_dir, SCORED_COLUMNS, target))
    )
    position_scores_sql = ", ".join(
        f"struct({sql_text(position)} AS scored_as, {weighted_score(weights)} AS composite_score)"
        for position, weights in weights_by_column(target.weights).items()
    )
    return normalized_df.selectExpr(
        *_KEY_WITHIN_LEAGUE, "position", f"inline(array({position_scores_sql}))"
    )


def ranking_under_weight_sets(
    spark: SparkSession, data_dir: Source, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Re-rank players with each user-defined weight set and report the change from their standard rank."""
    weights_df = read_table(spark, data_dir, "weight_sets").withColumnRenamed(
        "position_name", "position"
    )
    set_names = weights_df.selectExpr("collect_set(set_name)").scalar()
    baseline_df = rank_cohorts(
        read_target_cohort(spark, data_dir, SCORED_COLUMNS, target),
        weights=target.weights,
    )
    exploded_df = baseline_df.withColumns(
        {"standard_rank": col("performance_rank"), "set_name": explode(set_names)}
    )
    score_sql = weighted_score(
        {column: f"w_{metric}" for metric, column in SCORE_INPUTS.items()}
    )
    rescored_df = exploded_df.join(
        weights_df, ["set_name", "position"], "left"
    ).selectExpr(
        "set_name",
        *_KEY_WITHIN_LEAGUE,
        f"{score_sql} AS composite_score",
        "rating",
        "minutes_played",
        "standard_rank",
    )
    return rank_rows(
        rescored_df, RANK_ORDER, ["set_name"], "performance_rank"
    ).selectExpr(
        "set_name",
        *_KEY_WITHIN_LEAGUE,
        *_SCORE_AND_RANK,
        "int(standard_rank) AS standard_rank",
        "int(standard_rank - performance_rank) AS places_gained",
    )


def ranking_movement(
    spark: SparkSession,
    data_dir: Source,
    since: datetime = datetime(2025, 1, 15),
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Compare the current ranking with one built from data loaded by ``since``, reporting moves, entries and exits."""

    def build_ranking(loaded_before: datetime | None) -> DataFrame:
        cohort_df = read_target_cohort(
            spark, data_dir, SCORED_COLUMNS, target, loaded_before
        )
        return rank_cohorts(cohort_df, weights=target.weights).selectExpr(
            *_KEY_WITHIN_LEAGUE, *_SCORE_AND_RANK
        )

    old_df, new_df = run_concurrently(
        spark, [partial(build_ranking, since), partial(build_ranking, None)]
    )
    return join_snapshots(old_df, new_df, _KEY_WITHIN_LEAGUE).selectExpr(
        *_KEY_WITHIN_LEAGUE,
        "old.performance_rank AS old_rank",
        "new.performance_rank AS new_rank",
        "old.composite_score AS old_score",
        "new.composite_score AS new_score",
        """CASE WHEN old IS NULL THEN 'entered' WHEN new IS NULL THEN 'left'
                WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down'
                ELSE 'same' END AS movement""",
    )
