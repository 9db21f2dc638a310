"""Linear models fitted from means and covariances.

A single distributed aggregation computes the sufficient statistics. The resulting small linear systems
are solved on the driver, and the fitted model is applied in Spark as a SQL expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoutlake.functions.sql import alias_expressions, sql_number
from scoutlake.operators.summaries import grouped_summary


class Moments(NamedTuple):
    """Row count, means and population covariance of a group. Constant columns have exactly 0 covariance."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """Inverse standard deviation of each column, or 0 for constant columns."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)


def compute_group_moments(
    df: DataFrame, group: str, values: Sequence[str], columns: Sequence[str]
) -> dict[str, Moments]:
    """Compute the moments of non-null ``columns`` for each ``group`` value in ``values``, omitting empty groups."""
    pairs = list(combinations_with_replacement(columns, 2))
    measures = {
        "row_count": "count(*)",
        "mean": _array_sql(f"avg({column})" for column in columns),
        "varies": _array_sql(f"min({column}) < max({column})" for column in columns),
        "upper": _array_sql(f"covar_pop({first}, {second})" for first, second in pairs),
    }
    moments_by_group = {}
    for row in grouped_summary(
        df.filter(col(group).isin(list(values))), [group], measures
    ).collect():
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = row.upper
        covariance = (upper + np.triu(upper, 1).T) * np.outer(row.varies, row.varies)
        moments_by_group[row[group]] = Moments(
            row.row_count, np.array(row.mean), covariance
        )
    return {
        value: moments_by_group[value] for value in values if value in moments_by_group
    }


def pool_moments(groups: Mapping[str, Moments]) -> Moments:
    """Combine per-group moments into the moments of all rows."""
    total_rows = sum(group.rows for group in groups.values())
    origin = next(iter(groups.values())).mean
    mean = (
        origin
        + sum(group.rows * (group.mean - origin) for group in groups.values())
        / total_rows
    )
    scatter = sum(
        group.rows * (group.covariance + np.outer(group.mean - mean, group.mean - mean))
        for group in groups.values()
    )
    return Moments(total_rows, mean, scatter / total_rows)


def fit_ridge_regression(
    moments: Moments, penalty: float = 0.0
) -> tuple[float, np.ndarray]:
    """Regress the last column on the others and return the intercept and weights.

    Minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights.
    """
    varying = np.diag(moments.covariance)[:-1] > 0
    gram = (
        moments.covariance[:-1, :-1][np.ix_(varying, varying)]
        + np.eye(varying.sum()) * penalty / moments.rows
    )
    scale = np.diag(gram) ** -0.5
    weights = np.zeros(len(varying))
    target_cov = moments.covariance[:-1, -1][varying]
    weights[varying] = (
        scale
        * np.linalg.lstsq(
            gram * np.outer(scale, scale), scale * target_cov, rcond=None
        )[0]
    )
    return float(moments.mean[-1] - weights @ moments.mean[:-1]), weights


def linear_combination_sql(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> str:
    """Build SQL for an intercept plus a weighted sum of columns."""
    terms = [
        f"{column} * {sql_number(weight)}"
        for column, weight in zip(columns, weights, strict=True)
        if weight
    ]
    return f"({' + '.join([sql_number(intercept), *terms])})"


def squared_mahalanobis_sql(
    columns: Sequence[str], mean: np.ndarray, scale: np.ndarray, covariance: np.ndarray
) -> str:
    """Build SQL for the squared Mahalanobis norm of ``(columns - mean) * scale`` under ``covariance``."""
    centred = [
        f"({column} - {sql_number(centre)})"
        for column, centre in zip(columns, mean, strict=True)
    ]
    whitening = np.tril(np.linalg.inv(np.linalg.cholesky(covariance))) * scale
    return f"({' + '.join(f'pow({linear_combination_sql(centred, row)}, 2)' for row in whitening)})"


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to zero mean and unit population standard deviation. Constant columns become 0.

    The statistics are computed eagerly and embedded in the plan as literals, so pass a materialized DataFrame.
    """
    stat_exprs = [
        f"array(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0D))"
        for name in columns
    ]
    scaled = {
        name: (
            f"({name} - {sql_number(mean)}) / {sql_number(stddev)}" if stddev else "0D"
        )
        for name, (mean, stddev) in zip(
            columns, df.selectExpr(*stat_exprs).first(), strict=True
        )
    }
    return df.selectExpr(
        *alias_expressions({name: scaled.get(name, name) for name in df.columns})
    )


def _array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"
