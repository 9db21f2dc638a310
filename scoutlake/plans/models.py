"""Statistical models that validate the scoring assumptions and estimate missing values."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from scoutlake.checkpoints import materialize, materialize_with_metrics
from scoutlake.domain.record import STAT_LINE_KEY
from scoutlake.domain.scores import SCORED_COLUMNS, normalize_cohorts
from scoutlake.domain.silver import IS_HOLDOUT, HAS_KNOWN_POSITION
from scoutlake.domain.target import MIN_MINUTES, POSITIONS, SCORE_INPUTS
from scoutlake.functions.columns import zero_if_null
from scoutlake.functions.sql import case_by_category, alias_expressions
from scoutlake.operators.joins import join_group_values
from scoutlake.operators.moments import (
    Moments,
    linear_combination_sql,
    compute_group_moments,
    pool_moments,
    fit_ridge_regression,
)
from scoutlake.operators.summaries import count_rows, grouped_summary
from scoutlake.plans.careers import CAREER_WINDOW, PLAYER_SEASON_KEY, last_season
from scoutlake.plans.inputs import read_qualified_silver, read_silver
from scoutlake.session import create_local_df
from scoutlake.sources.dataset import Source

_TYPICAL_RATING = 6.9
_PRIOR_DUELS_BOUNDS = (1, 1000)


def learn_score_weights(
    spark: SparkSession, data_dir: Source, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression per position that predicts the source rating from the other score inputs."""
    terms = [metric for metric in SCORE_INPUTS if metric != "rating"]
    normalized_df = normalize_cohorts(
        materialize(read_qualified_silver(spark, data_dir, SCORED_COLUMNS))
    )
    feature_exprs = {
        term: f"double({zero_if_null(SCORE_INPUTS[term])})" for term in terms
    }
    training_df = normalized_df.filter("rating IS NOT NULL").selectExpr(
        "position", "rating", *alias_expressions(feature_exprs)
    )
    coefficients = []
    for position, moments in compute_group_moments(
        training_df, "position", POSITIONS, [*terms, "rating"]
    ).items():
        intercept, weights = fit_ridge_regression(moments, penalty)
        coefficients_by_term = dict(zip(terms, weights.tolist(), strict=True)) | {
            "intercept": intercept
        }
        coefficients += [
            (position, term, value, moments.rows)
            for term, value in coefficients_by_term.items()
        ]
    return create_local_df(
        spark,
        coefficients,
        "position string, term string, coefficient double, training_rows bigint",
    )


def impute_pass_accuracy(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Impute missing or out-of-range pass accuracy, which scoring would otherwise use as is.

    Fits a linear model per position on passes per 90 minutes and rating. Also returns predictions for a 20%
    holdout of players with a known accuracy, so the error can be measured.
    """
    columns = ["position", "passes_total", "rating", "pass_accuracy_percent"]
    feature_exprs = {
        "passing_rate": "passes_total * 90D / minutes_played",
        "standing": f"IF(rating BETWEEN 0 AND 10, rating, {_TYPICAL_RATING}D)",
    }
    features_df = materialize(
        read_qualified_silver(spark, data_dir, columns)
        .filter(HAS_KNOWN_POSITION)
        .selectExpr("*", *alias_expressions(feature_exprs))
    )
    has_valid_label = "pass_accuracy_percent BETWEEN 0 AND 100"
    is_training_row = f"{has_valid_label} AND NOT {IS_HOLDOUT}"

    def build_prediction_sql(moments: Moments) -> str:
        intercept, weights = fit_ridge_regression(moments)
        return f"least(greatest({linear_combination_sql(list(feature_exprs), weights, intercept)}, 0D), 100D)"

    position_moments = compute_group_moments(
        features_df.filter(is_training_row),
        "position",
        POSITIONS,
        [*feature_exprs, "pass_accuracy_percent"],
    )
    prediction_exprs = {
        position: build_prediction_sql(moments)
        for position, moments in position_moments.items()
    }
    prediction_sql = case_by_category(
        "position",
        prediction_exprs,
        default=(
            build_prediction_sql(pool_moments(position_moments))
            if position_moments
            else "double(NULL)"
        ),
    )
    return features_df.filter(f"({is_training_row}) IS NOT TRUE").selectExpr(
        *STAT_LINE_KEY,
        f"IF({has_valid_label}, 'test', 'missing') AS row_role",
        "pass_accuracy_percent",
        f"{prediction_sql} AS estimated_accuracy",
    )


def forecast_qualification(
    spark: SparkSession, data_dir: Source, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Predict each player's probability of reaching the ranking's minutes threshold next season.

    Trains a logistic regression on current and previous season minutes, excluding the two latest seasons.
    Returns the second-latest season with its known outcome as the test set, and the latest as the forecast.
    """
    silver_df = read_silver(spark, data_dir, []).filter("season IS NOT NULL")
    next_minutes_sql = f"IF(lead(season) {CAREER_WINDOW} = season + 1L, lead(minutes) {CAREER_WINDOW}, 0)"
    player_seasons_df = grouped_summary(
        silver_df, PLAYER_SEASON_KEY, {"minutes": "sum(minutes_played)"}
    ).selectExpr(
        "*",
        f"coalesce({last_season('minutes')}, minutes) AS minutes_before",
        f"int({next_minutes_sql} >= {min_minutes}) AS label",
    )
    player_seasons_df, metrics = materialize_with_metrics(
        player_seasons_df, {"newest": "coalesce(max(season), 0)"}
    )
    latest_season = metrics["newest"]
    probability_sql = _fit_logistic(
        player_seasons_df.filter(f"season < {latest_season - 1}"),
        ["minutes", "minutes_before"],
    )
    return player_seasons_df.filter(f"season >= {latest_season - 1}").selectExpr(
        *PLAYER_SEASON_KEY,
        "minutes",
        f"IF(season = {latest_season}, NULL, label = 1) AS qualified_next",
        f"{probability_sql} AS probability",
    )


def _fit_logistic(training_df: DataFrame, columns: list[str]) -> str:
    """Fit a logistic regression and return SQL for P(``label`` = 1). Duplicates collapse into one weighted row."""
    weighted_df, metrics = materialize_with_metrics(
        count_rows(training_df, [*columns, "label"]), {"labels": "collect_set(label)"}
    )
    if len(metrics["labels"]) < 2:
        return f"double({next(iter(metrics['labels']), 'NULL')})"
    features_df = weighted_df.withColumn("features", array_to_vector(array(*columns)))
    model = LogisticRegression(weightCol="row_count", tol=1e-5).fit(features_df)
    return f"1 / (1 + exp(-{linear_combination_sql(columns, model.coefficients.toArray(), model.intercept)}))"


def shrunken_duel_rates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Shrink small-sample duel win rates toward the position mean, as an alternative to a minutes threshold.

    Uses a beta-binomial prior fitted by the method of moments. ``prior_duels`` is its pseudo-count: large when
    sampling noise explains the variance between players, small when their true rates differ.
    """
    silver_df = read_silver(
        spark, data_dir, ["position", "duels_total", "duels_won", "duel_win_rate"]
    )
    valid_df = materialize(
        silver_df.filter("duels_total > 0 AND duels_won BETWEEN 0 AND duels_total")
    )
    position_aggs = {
        "norm": "sum(duels_won) / sum(duels_total)",
        "mean_square": "sum(duels_won / duels_total * duels_won) / sum(duels_total)",
        "lines_per_duel": "count(*) / sum(duels_total)",
    }
    min_prior_duels, max_prior_duels = _PRIOR_DUELS_BOUNDS
    priors_df = grouped_summary(valid_df, ["position"], position_aggs).selectExpr(
        "position",
        "norm",
        "mean_square - norm * norm - norm * (1 - norm) * lines_per_duel AS spread",
        f"IF(spread > 0, least(greatest(norm * (1 - norm) / spread - 1, {min_prior_duels}), {max_prior_duels}), {max_prior_duels}) AS prior_duels",
    )
    return join_group_values(valid_df, priors_df, ["position"]).selectExpr(
        *STAT_LINE_KEY,
        "position",
        "duel_win_rate",
        "100 * norm AS prior_rate",
        "prior_duels",
        "100 * (duels_won + prior_duels * norm) / (duels_total + prior_duels) AS shrunken_rate",
    )
