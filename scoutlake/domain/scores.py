"""Composite score: a weighted sum of player metrics with position-specific weights.

Goals, assists and saves are min-max scaled to 0-100 within the cohort being ranked, so scores are not comparable
across cohorts. The rating stays on its 0-10 scale, so it contributes less than its weight suggests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoutlake.checkpoints import materialize_with_count
from scoutlake.domain.target import SCORE_INPUTS, STANDARD_WEIGHTS, Weights
from scoutlake.functions.columns import round_for_comparison
from scoutlake.operators.ranking import rank_rows
from scoutlake.operators.scoring import minmax_normalize, score_by_category

NORMALIZED_METRICS = {
    "goals": "goals_total",
    "assists": "assists_total",
    "saves": "saves",
}

# Silver columns required for scoring and ranking.
SCORED_COLUMNS = (
    "position",
    "minutes_played",
    *NORMALIZED_METRICS.values(),
    *(
        column
        for metric, column in SCORE_INPUTS.items()
        if metric not in NORMALIZED_METRICS
    ),
)

RANK_ORDER = (round_for_comparison("composite_score"), "rating", "minutes_played")


def normalize_cohorts(df: DataFrame, cohort_keys: Sequence[str] = ()) -> DataFrame:
    """Min-max scale goals, assists and saves within each cohort. Saves apply to goalkeepers only."""
    return minmax_normalize(
        df, NORMALIZED_METRICS, cohort_keys, gates={"saves": "position = 'goalkeeper'"}
    )


def weights_by_column(weights: Weights) -> Weights:
    """Return each position's weights keyed by column name instead of metric name."""
    return {
        position: {
            SCORE_INPUTS[metric]: weight for metric, weight in metric_weights.items()
        }
        for position, metric_weights in weights.items()
    }


def score_cohorts(
    df: DataFrame, cohort_keys: Sequence[str] = (), weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Normalize a materialized ``df`` and add ``composite_score``. Positions without weights score 0."""
    score = score_by_category("position", weights_by_column(weights))
    return normalize_cohorts(df, cohort_keys).selectExpr(
        "*", f"{score} AS composite_score"
    )


def rank_cohorts(
    df: DataFrame, cohort_keys: Sequence[str] = (), weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Score ``df`` and add ``performance_rank``, ordered by score with ties broken by rating, then minutes."""
    return rank_materialized_cohorts(*materialize_with_count(df), cohort_keys, weights)


def rank_materialized_cohorts(
    df: DataFrame,
    row_count: int,
    cohort_keys: Sequence[str] = (),
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Like ``rank_cohorts``, but for an already materialized DataFrame with a known row count."""
    scored_df = score_cohorts(df, cohort_keys, weights)
    return rank_rows(
        scored_df, RANK_ORDER, cohort_keys, "performance_rank", row_count=row_count
    )
