"""Null-safe join helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from scoutlake.operators.summaries import grouped_summary

BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``. Assumes only a few numeric columns."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column.

    No broadcast is forced: Spark decides from its size estimates. Without a broadcast, the null-safe condition
    gives each side its own shuffle, even directly after an aggregation on the same keys. That is the plan
    shape adaptive query execution needs to split a skewed key across tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {
                key: expr(f"coalesce({key}, {alias})")
                for key, alias in right_aliases.items()
            }
        )
    return joined.drop(*right_aliases.values())


def join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each row to its group's row in ``group_values``. With no keys, all rows form one group."""
    if keys:
        return join_on(df, group_values, keys, "left")
    scalar_subquery = group_values.selectExpr("struct(*)").scalar()
    return (
        df.withColumn("_group", scalar_subquery)
        .selectExpr("*", "_group.*")
        .drop("_group")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Append group-level aggregates to each row.

    Unlike a window, this never requires a whole group in one task. ``df`` is read twice, so materialize it first.
    """
    return join_group_values(df, grouped_summary(df, keys, aggregations), keys)
