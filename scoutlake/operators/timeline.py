"""Event-time sessionization, rolling sums and as-of joins for heavily skewed keys.

Events are pre-aggregated and bucketed by time, so no window spans all events of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoutlake.functions.times import epoch_micros, seconds_between, time_bucket
from scoutlake.operators.joins import join_on
from scoutlake.operators.summaries import grouped_summary


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, name: str
) -> DataFrame:
    """Add each event's session start time as ``name``. A gap longer than ``gap_seconds`` starts a new session.

    Events in the same ``gap_seconds``-wide bucket always share a session, so only the buckets are sorted.
    The input is read twice.
    """
    bucketed = events.selectExpr(
        "*", f"{time_bucket(time_col, gap_seconds)} AS _bucket"
    )
    bounds = grouped_summary(
        bucketed,
        [*keys, "_bucket"],
        {"opens": f"min({time_col})", "closes": f"max({time_col})"},
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _bucket)"
    same_session = (
        f"{seconds_between(f'lag(closes) {window}', 'opens')} <= {gap_seconds}"
    )
    session_starts = bounds.selectExpr(
        *keys, "_bucket", f"IF({same_session}, NULL, opens) AS starts"
    )
    sessions = session_starts.selectExpr(
        *keys, "_bucket", f"max(starts) {window} AS {name}"
    )
    return join_on(bucketed, sessions, [*keys, "_bucket"]).drop("_bucket")


def merge_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping closed time intervals per key. Expects only a few intervals per key and day."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {start}, {end}"
    prev_max_end = (
        f"max({end}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    marked = intervals.selectExpr(
        *keys, start, end, f"IF({start} <= {prev_max_end}, NULL, {start}) AS _opens"
    )
    grouped = marked.selectExpr(*keys, f"max(_opens) OVER ({window}) AS _opened", end)
    return grouped_summary(
        grouped.withColumnRenamed("_opened", start),
        [*keys, start],
        {end: f"max({end})"},
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount: str,
    window_seconds: int,
    name: str,
) -> DataFrame:
    """Add the per-key sum of ``amount`` over the trailing ``window_seconds`` (start exclusive) as ``name``.

    Expects one row per key and timestamp. Each row is replicated to the next bucket, and the sum is the
    difference of two running totals, so the cost does not depend on the number of rows in the window.
    """
    bucket = time_bucket(time_col, window_seconds)
    replicated = df.selectExpr(
        "*",
        f"{epoch_micros(time_col)} AS _micros",
        f"posexplode(array({bucket}, {bucket} + 1)) AS (_copy, _bucket)",
    )
    running_total = (
        f"sum({amount}) OVER (PARTITION BY {', '.join(keys)}, _bucket ORDER BY _micros"
    )
    prior_total = f"{running_total} RANGE BETWEEN UNBOUNDED PRECEDING AND {window_seconds * 1_000_000} PRECEDING)"
    summed = replicated.selectExpr(
        "*", f"{running_total}) - coalesce({prior_total}, 0) AS {name}"
    )
    return summed.filter("_copy = 0").drop("_micros", "_copy", "_bucket")


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: int,
    name: str,
) -> DataFrame:
    """Join each ``left`` row to the earliest later ``right`` row with the same key within ``tolerance_seconds``.

    ``name`` is a struct of ``time_col`` and the other ``right`` columns, which break ties, or null if unmatched.
    To avoid a range join, both sides are unioned and aggregated to distinct timestamps. ``left`` is read twice.
    """
    bucket = time_bucket(time_col, tolerance_seconds)
    payload = ", ".join(
        [
            time_col,
            *(column for column in right.columns if column not in (*keys, time_col)),
        ]
    )
    left_bucketed = left.selectExpr(
        *keys, time_col, f"{bucket} AS _bucket", "true AS asked"
    )
    right_bucketed = right.selectExpr(
        *keys,
        time_col,
        f"explode(array({bucket}, {bucket} - 1)) AS _bucket",
        f"struct({payload}) AS offer",
    )
    timeline = grouped_summary(
        left_bucketed.unionByName(right_bucketed, allowMissingColumns=True),
        [*keys, "_bucket", time_col],
        {"asked": "max(asked)", "offer": "min(offer)"},
    )
    next_match = (
        f"min(offer) OVER (PARTITION BY {', '.join(keys)}, _bucket ORDER BY {time_col} DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    matches = timeline.selectExpr(*keys, time_col, "asked", f"{next_match} AS {name}")
    valid_matches = matches.filter(
        f"asked AND {seconds_between(time_col, f'{name}.{time_col}')} <= {tolerance_seconds}"
    )
    return join_on(left, valid_matches.drop("asked"), [*keys, time_col], "left")
