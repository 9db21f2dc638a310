"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key (null-safe): the highest by ``order_by``, or an arbitrary row if no order is given."""
    return top_n_per_key(df, keys, order_by or keys, 1)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL expressions ``order_by``, descending with nulls last.

    Spark applies a limit of up to 1000 within each input partition before the shuffle, so even a heavily
    skewed key shuffles at most ``limit`` rows per partition.
    """
    order = ", ".join(f"{expression} DESC" for expression in order_by)
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter(f"_place <= {limit}")
        .drop("_place")
    )


def top_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows tied for the highest ``order_by`` per key. Most other rows are dropped before the shuffle."""
    order = ", ".join(f"{expression} DESC" for expression in order_by)
    rank = f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return df.selectExpr("*", f"{rank} AS _place").filter("_place = 1").drop("_place")
