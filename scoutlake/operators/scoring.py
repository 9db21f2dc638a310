"""Min-max normalization and weighted scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scoutlake.functions.columns import safe_max, safe_range, zero_if_null
from scoutlake.functions.sql import case_by_category, alias_expressions, sql_number
from scoutlake.operators.joins import join_group_values
from scoutlake.operators.summaries import grouped_summary


def compute_metric_bounds(
    df: DataFrame, metrics: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cohort_size`` and each metric's ``<label>_min``, ``_max`` and ``_range`` per group."""
    measures = {"cohort_size": "count(*)"}
    for label, column in metrics.items():
        min_expr = f"min({column})"
        max_expr = f"max({column})"
        measures[f"{label}_min"] = f"double({zero_if_null(min_expr)})"
        measures[f"{label}_max"] = safe_max(max_expr)
        measures[f"{label}_range"] = safe_range(min_expr, max_expr)
    return grouped_summary(df, keys, measures)


def minmax_normalize(
    df: DataFrame,
    metrics: Mapping[str, str],
    keys: Sequence[str] = (),
    gates: Mapping[str, str] | None = None,
    scale: int = 100,
) -> DataFrame:
    """Add ``cohort_size`` and, for each metric, ``normalized_<label>`` scaled from 0 to ``scale`` per group.

    ``gates`` maps labels to eligibility conditions. Ineligible rows get 0 for that metric but still count
    towards the group's bounds. The input is read twice, so pass a materialized DataFrame.
    """
    normalized = {}
    for label, column in metrics.items():
        condition = (gates or {}).get(label, "true")
        normalized[f"normalized_{label}"] = (
            f"IF({condition}, ({column} - {label}_min) / {label}_range * {scale}, 0D)"
        )
    with_bounds = join_group_values(df, compute_metric_bounds(df, metrics, keys), keys)
    return with_bounds.selectExpr(
        *df.columns, "cohort_size", *alias_expressions(normalized)
    )


def weighted_score(weights: Mapping[str, float | str]) -> str:
    """Build SQL for a weighted sum of columns, where each weight is a number or a column name.

    A null value or weight counts as 0, and the remaining weights are not rescaled.
    """
    terms = [
        f"{zero_if_null(column)} * {zero_if_null(weight) if isinstance(weight, str) else sql_number(weight)}"
        for column, weight in weights.items()
        if weight
    ]
    return f"({' + '.join(terms) or '0D'})"


def score_by_category(
    category: str,
    weight_matrix: Mapping[str, Mapping[str, float]],
    default: float = 0.0,
) -> str:
    """Build SQL for a weighted score with per-category weights, using ``default`` for unlisted categories."""
    scores = {
        value: weighted_score(weights) for value, weights in weight_matrix.items()
    }
    return case_by_category(category, scores, sql_number(default))
