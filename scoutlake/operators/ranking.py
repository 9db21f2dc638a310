"""Exact ranks and running totals within groups of any size.

Ranks order rows by a list of SQL expressions, all descending with nulls last. Rows tied on every expression
share a rank and leave a gap, as with SQL ``rank()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from scoutlake.checkpoints import materialize_with_count
from scoutlake.functions.sql import struct_of
from scoutlake.operators.dedup import top_n_per_key
from scoutlake.operators.joins import join_on
from scoutlake.operators.slices import ROWS_PER_TASK, RangeSlices
from scoutlake.operators.summaries import count_rows, grouped_summary


def rank_rows(
    df: DataFrame,
    order_by: Sequence[str],
    groups: Sequence[str] = (),
    name: str = "rank",
    *,
    row_count: int | None = None,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the bigint rank column ``name``: 1 plus the number of rows in the group that sort strictly earlier.

    Rows are range-partitioned into slices. Each slice is ranked independently, then offset by the group's row
    count in higher-ranked slices, so no window partition exceeds a slice, even with skewed groups or many ties.

    The input is read up to three times, so it is materialized first. If it is already materialized, pass
    ``row_count`` to skip that step; an order-of-magnitude estimate is enough.
    """
    if row_count is None:
        df, row_count = materialize_with_count(df)
    keyed = df.selectExpr("*", f"{_sort_key([*groups, *order_by])} AS _key")
    slices = RangeSlices(keyed, "_key", row_count, task_rows)
    sliced = slices.assign(keyed)

    # All rows in an odd-numbered slice are tied, so they can be salted across any number of tasks.
    salt = f"IF(_slice % 2 = 1, pmod(xxhash64(*), {slices.count}), 0)"
    partition = ", ".join([*groups, "_slice", "_spread"])
    ranked = sliced.selectExpr("*", f"{salt} AS _spread").selectExpr(
        "*",
        f"bigint(rank() OVER (PARTITION BY {partition} ORDER BY _key DESC)) AS {name}",
    )
    if slices.count > 1:
        # Safe to broadcast: only groups spanning a slice boundary need an offset, at most two rows per boundary.
        offsets = _compute_rank_offsets(
            count_rows(sliced, [*groups, "_slice"]), groups, "_slice"
        ).filter("_ahead > 0")
        ranked = join_on(ranked, broadcast(offsets), [*groups, "_slice"], "left")
        ranked = ranked.withColumn(name, expr(f"{name} + coalesce(_ahead, 0)"))
    return ranked.drop("_key", "_slice", "_spread", "_ahead")


def filter_top_ranked(
    df: DataFrame,
    order_by: Sequence[str],
    groups: Sequence[str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return rows ranked at most ``limit`` in their group, with their rank. Ties can yield extra rows.

    Only the top ``limit`` distinct sort keys per group are ranked, using their row counts. The input is read
    twice, so pass a materialized DataFrame.
    """
    keyed = df.selectExpr("*", f"{_sort_key(order_by)} AS _key")
    top_keys = top_n_per_key(
        count_rows(keyed, [*groups, "_key"]), groups, ["_key"], limit
    )
    offsets = _compute_rank_offsets(top_keys, groups, "_key").filter(
        f"_ahead < {limit}"
    )
    ranked = join_on(keyed, offsets, [*groups, "_key"])
    return ranked.selectExpr("*", f"_ahead + 1 AS {name}").drop("_key", "_ahead")


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    amount: str,
    groups: Sequence[str] = (),
    name: str = "total",
    *,
    row_count: int,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the running total of ``amount`` per group as ``name``, in ascending order with nulls first.

    ``df`` must be materialized, with ``row_count`` rows and no ties. As in ``rank_rows``, windows span one slice.
    """
    keyed = df.selectExpr("*", f"{_sort_key([*groups, *order_by])} AS _key")
    slices = RangeSlices(keyed, "_key", row_count, task_rows)
    slice_key = [*groups, "_slice"]
    sliced = slices.assign(keyed)
    summed = sliced.selectExpr(
        "*",
        f"sum({amount}) OVER (PARTITION BY {', '.join(slice_key)} ORDER BY _key) AS {name}",
    )
    if slices.count > 1:
        slice_totals = grouped_summary(
            sliced, slice_key, {"row_count": f"sum({amount})"}
        )
        offsets = _compute_rank_offsets(slice_totals, groups, "_slice", "ASC").filter(
            "_ahead <> 0"
        )
        summed = join_on(summed, broadcast(offsets), slice_key, "left")
        summed = summed.withColumn(name, expr(f"{name} + coalesce(_ahead, 0)"))
    return summed.drop("_key", "_slice", "_ahead")


def _sort_key(expressions: Sequence[str]) -> str:
    return struct_of(
        f"{expression} AS part_{index}" for index, expression in enumerate(expressions)
    )


def _compute_rank_offsets(
    counts: DataFrame, groups: Sequence[str], sort_col: str, direction: str = "DESC"
) -> DataFrame:
    partition = f"PARTITION BY {', '.join(groups)}" if groups else ""
    running_total = f"sum(row_count) OVER ({partition} ORDER BY {sort_col} {direction} ROWS UNBOUNDED PRECEDING)"
    return counts.selectExpr(
        *groups, sort_col, f"{running_total} - row_count AS _ahead"
    )
