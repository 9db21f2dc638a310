"""Change detection between table snapshots and between consecutive rows of a history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline

from scoutlake.functions.sql import sql_text, struct_of
from scoutlake.operators.joins import join_on
from scoutlake.operators.slices import ROWS_PER_TASK, RangeSlices
from scoutlake.operators.summaries import count_rows


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots, with non-key columns in the structs ``old`` and ``new`` (null if absent)."""

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            *keys,
            f"{struct_of(name for name in df.columns if name not in keys)} AS {side}",
        )

    return join_on(pack_values(old_df, "old"), pack_values(new_df, "new"), keys, "full")


def classify_changes(joined: DataFrame) -> DataFrame:
    """Keep rows where ``old`` and ``new`` differ, adding ``change_type`` and, for updates, ``changed_columns``."""
    value_columns = sorted(joined.schema["new"].dataType.names)
    diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, {sql_text(name)})"
        for name in value_columns
    )
    return joined.filter("NOT old <=> new").selectExpr(
        "*",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        f"IF(change_type = 'update', concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
    )


def deduplicate_consecutive(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], content: Sequence[str]
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal ``content`` (null-safe), per key.

    ``order_by`` must be unique within a key. Adds ``copies``, the run length, and ``last``, a struct of the
    ``order_by`` columns of the run's last row. All rows for a key are processed in one task; for skewed keys,
    use ``deduplicate_consecutive_skewed``.
    """
    return _merge_adjacent_runs(
        df.selectExpr("*", "1L AS copies", f"{struct_of(order_by)} AS last"),
        keys,
        order_by,
        content,
    )


def deduplicate_consecutive_skewed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    content: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``deduplicate_consecutive`` to a materialized DataFrame whose keys may be heavily skewed.

    Rows are range-partitioned into slices, and a key that spans several slice boundaries is treated as hot. Hot keys
    are deduplicated within each slice, then only the first and last runs of each slice are merged across slices.
    """
    sort_key = f"struct({struct_of(keys)} AS owner, {', '.join(order_by)}) AS _place"
    slices = RangeSlices(df.selectExpr(sort_key), "_place", df.count(), rows_per_task)
    boundary_keys = df.sparkSession.range(0, 1, numPartitions=1).select(
        inline(slices.cuts["owner"])
    )
    hot_keys = broadcast(
        count_rows(boundary_keys, keys).filter("row_count > 1").select(*keys)
    )
    if hot_keys.isEmpty():
        return deduplicate_consecutive(df, keys, order_by, content)

    unskewed_runs = deduplicate_consecutive(
        join_on(df, hot_keys, keys, "anti"), keys, order_by, content
    )
    skewed_df = slices.assign(
        join_on(df, hot_keys, keys, "semi").selectExpr("*", sort_key)
    ).drop("_place")
    slice_runs = deduplicate_consecutive(
        skewed_df, [*keys, "_slice"], order_by, content
    )
    slice_window = (
        f"OVER (PARTITION BY {', '.join(keys)}, _slice ORDER BY {', '.join(order_by)})"
    )
    flagged_runs = slice_runs.selectExpr(
        "*",
        f"lag(copies) {slice_window} IS NULL AS _opens",
        f"IF(lag(copies) {slice_window} IS NULL OR lead(copies) {slice_window} IS NULL, NULL, _slice) AS _inside",
    )
    merged_runs = _merge_adjacent_runs(
        flagged_runs, [*keys, "_inside"], order_by, content, adjacent="_opens"
    )
    return unskewed_runs.unionByName(merged_runs.drop("_slice", "_opens", "_inside"))


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    content: Sequence[str],
    adjacent: str = "true",
) -> DataFrame:
    """Merge each run into the previous one if the ``adjacent`` predicate is true and their content is equal."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    matches_previous = " AND ".join(
        f"lag({column}) OVER ({window_spec}) <=> {column}" for column in content
    )
    flagged_runs = runs.selectExpr(
        "* EXCEPT (copies, last)",
        f"{adjacent} AND {matches_previous} AS _same",
        f"struct(sum(copies) {preceding_window} AS copies, lag(last) OVER ({window_spec}) AS last) AS _before",
        f"struct(sum(copies) {full_window} AS copies, last_value(last) {full_window} AS last) AS _end",
    )
    # A run ends just before the next run starts, or at the key's last row.
    run_end = f"coalesce(lead(_before) OVER ({window_spec}), _end)"
    return flagged_runs.filter("NOT _same OR _before.copies IS NULL").selectExpr(
        "* EXCEPT (_same, _before, _end)",
        f"{run_end}.copies - coalesce(_before.copies, 0) AS copies",
        f"{run_end}.last AS last",
    )
