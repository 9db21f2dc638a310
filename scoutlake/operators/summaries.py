"""Grouped and global aggregations from named SQL expressions, plus sorting helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last, expr

from scoutlake.functions.sql import alias_expressions


def grouped_summary(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Aggregate by ``keys``, including null keys, with one column per measure."""
    return df.groupBy(*keys).agg(*map(expr, alias_expressions(measures)))


def global_summary(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Aggregate to exactly one row with one column per measure, even if the input is empty."""
    return df.selectExpr(*alias_expressions(measures))


def count_rows(
    df: DataFrame, keys: Sequence[str] = (), name: str = "row_count"
) -> DataFrame:
    """Count rows, optionally grouped by ``keys``."""
    return grouped_summary(df, keys, {name: "count(*)"})


def sort_descending(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort by ``columns`` in descending order, with nulls last."""
    return df.orderBy(*map(desc_nulls_last, columns))


def sort_ascending(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort by ``columns`` in ascending order, with nulls first."""
    return df.orderBy(*map(asc_nulls_first, columns))
