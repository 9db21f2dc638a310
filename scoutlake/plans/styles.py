"""Playing style analyses based on actions per 90 minutes, regardless of outcome."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoutlake.checkpoints import materialize
from scoutlake.domain.record import STAT_LINE_KEY
from scoutlake.domain.silver import IS_HOLDOUT, HAS_KNOWN_POSITION
from scoutlake.domain.target import DEFAULT_TARGET, POSITIONS, Target
from scoutlake.functions.columns import clean_key
from scoutlake.functions.sql import (
    case_by_category,
    alias_expressions,
    sql_number,
    sql_text,
)
from scoutlake.operators.clustering import k_means
from scoutlake.operators.moments import (
    Moments,
    squared_mahalanobis_sql,
    compute_group_moments,
    pool_moments,
    standardize,
)
from scoutlake.operators.neighbours import nearest_neighbours
from scoutlake.plans.inputs import read_qualified_silver
from scoutlake.sources.dataset import Source

STYLE_FEATURES = (
    "shots_total",
    "key_passes",
    "passes_total",
    "dribble_attempts",
    "duels_total",
    "tackles_total",
    "interceptions",
    "saves",
)

# Chi-squared critical value for eight degrees of freedom: 0.1% of stat lines exceed it by chance.
ANOMALY_THRESHOLD = 26.12
# Added to standardized variances so the covariance stays invertible with constant features, e.g. defenders' saves.
_VARIANCE_FLOOR = 0.01


def read_style_features(
    spark: SparkSession, data_dir: Source, *extra_columns: str
) -> DataFrame:
    """Read qualified stat lines with their position and ``STYLE_FEATURES`` as per-90-minute rates."""
    qualified_df = read_qualified_silver(
        spark, data_dir, ["position", *extra_columns, *STYLE_FEATURES]
    )
    per_90_exprs = {name: f"{name} * 90D / minutes_played" for name in STYLE_FEATURES}
    return qualified_df.selectExpr(
        *STAT_LINE_KEY, "position", *extra_columns, *alias_expressions(per_90_exprs)
    )


def similar_players(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    num_neighbours: int = 5,
) -> DataFrame:
    """Find each target cohort player's nearest neighbours by style within the same season and position."""
    features_df = read_style_features(spark, data_dir, "nationality").dropna(
        subset=["team_id", "season", "position"]
    )
    neighbours_df = nearest_neighbours(
        standardize(materialize(features_df), STYLE_FEATURES),
        f"league_id = {target.league_id} AND nationality = {clean_key(sql_text(target.nationality))}",
        key=STAT_LINE_KEY,
        groups=["season", "position"],
        columns=STYLE_FEATURES,
        owner="player_id",
        k=num_neighbours,
    )
    return neighbours_df.selectExpr(
        "query.player_id",
        "query.team_id",
        "query.season",
        "match_no",
        *(
            f"match.{name} AS match_{name}"
            for name in ("league_id", "player_id", "team_id")
        ),
        "distance",
    )


def player_style_clusters(
    spark: SparkSession, data_dir: Source, styles: int = 8
) -> DataFrame:
    """Cluster qualified players with k-means into styles finer than, and independent of, the four positions."""
    features_df = materialize(read_style_features(spark, data_dir))
    clustered_df = k_means(
        standardize(features_df, STYLE_FEATURES), STYLE_FEATURES, STAT_LINE_KEY, styles
    )
    return clustered_df.selectExpr(
        *STAT_LINE_KEY, "position", "cluster AS style", "distance"
    )


def stat_line_anomalies(
    spark: SparkSession, data_dir: Source, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Flag stat lines that are multivariate outliers for their position, which individual rules would miss."""
    features_df = materialize(
        read_style_features(spark, data_dir).filter(HAS_KNOWN_POSITION)
    )
    distance_exprs = {
        position: squared_mahalanobis_sql(
            STYLE_FEATURES,
            moments.mean,
            moments.scale,
            _standardized_covariance(moments, moments.scale),
        )
        for position, moments in compute_group_moments(
            features_df, "position", POSITIONS, STYLE_FEATURES
        ).items()
    }
    scored_df = features_df.selectExpr(
        *STAT_LINE_KEY,
        "position",
        f"{case_by_category('position', distance_exprs, '0D')} AS anomaly_score",
    )
    return scored_df.withColumn("flagged", col("anomaly_score") > threshold)


def predict_position(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Predict position from playing style for unlabelled players and a 20% holdout set.

    Models each position as a Gaussian. Compares a classifier with per-position covariances (QDA) against a
    nearest-centroid classifier, which is more robust to outliers, and uses the one with higher training accuracy.
    """
    features_df = materialize(read_style_features(spark, data_dir))
    is_training_row = f"{HAS_KNOWN_POSITION} AND NOT {IS_HOLDOUT}"
    prediction_sql = "string(NULL)"
    if position_moments := compute_group_moments(
        features_df.filter(is_training_row), "position", POSITIONS, STYLE_FEATURES
    ):
        scale = pool_moments(position_moments).scale
        models = [
            _most_likely_position_sql(
                position_moments,
                scale,
                {
                    position: np.eye(len(STYLE_FEATURES))
                    for position in position_moments
                },
            ),
            _most_likely_position_sql(
                position_moments,
                scale,
                {
                    position: _standardized_covariance(moments, scale)
                    for position, moments in position_moments.items()
                },
            ),
        ]
        correct_counts = (
            features_df.filter(is_training_row)
            .selectExpr(*(f"count_if(position = {model}) AS hits" for model in models))
            .first()
        )
        prediction_sql = models[int(np.argmax(correct_counts))]
    return features_df.filter(f"({is_training_row}) IS NOT TRUE").selectExpr(
        *STAT_LINE_KEY,
        f"IF({HAS_KNOWN_POSITION}, 'test', 'unlabelled') AS row_role",
        "position",
        f"{prediction_sql} AS predicted_position",
    )


def _standardized_covariance(moments: Moments, scale: np.ndarray) -> np.ndarray:
    return moments.covariance * np.outer(scale, scale) + _VARIANCE_FLOOR * np.eye(
        len(scale)
    )


def _most_likely_position_sql(
    position_moments: dict[str, Moments],
    scale: np.ndarray,
    covariances: dict[str, np.ndarray],
) -> str:
    candidate_exprs = []
    for position, covariance in covariances.items():
        distance_sql = squared_mahalanobis_sql(
            STYLE_FEATURES, position_moments[position].mean, scale, covariance
        )
        log_determinant = sql_number(np.linalg.slogdet(covariance)[1])
        candidate_exprs.append(
            f"struct({distance_sql} + {log_determinant} AS surprise, {sql_text(position)} AS position)"
        )
    return f"array_min(array({', '.join(candidate_exprs)})).position"
