"""Streaming monitors for the page requests logged during extraction.

Requests can arrive out of order, and duplicates can be logged arbitrarily far apart. A watermark would drop
such rows, and without one Spark's state would grow unbounded. Instead, each batch is appended, without response
bodies, to a table partitioned by day, and results are recomputed only for the affected time intervals. Only
those partitions are read, and the join keys include the day, which also spreads a hot account across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from scoutlake.checkpoints import materialize, materialize_with_metrics
from scoutlake.operators.dedup import dedup_by_key
from scoutlake.operators.joins import join_on
from scoutlake.operators.summaries import grouped_summary
from scoutlake.operators.timeline import (
    asof_join_forward,
    merge_overlapping_intervals,
    sessionize,
)
from scoutlake.sources.dataset import Source, read_table, table_path
from scoutlake.sources.keyed_table import KeyedTable
from scoutlake.sources.lakehouse import AUDIT, Lakehouse, Table
from scoutlake.sources.responses import IS_ACCEPTED, IS_RETRYABLE, classify_responses
from scoutlake.streaming.drain import FILES_PER_BATCH, drain_available, stream_table

WINDOWS = Table(
    AUDIT,
    "request_windows",
    "Each account's requests and errors in sliding windows.",
    ("day",),
)
SESSIONS = Table(
    AUDIT, "extraction_sessions", "Each account's bursts of requests.", ("day",)
)
RECOVERIES = Table(
    AUDIT,
    "retry_recoveries",
    "Each failed request and the retry that made up for it.",
    ("day",),
)

_ACCOUNT_KEY = ["account_id"]
_PAGE_KEY = ["run_id", "team_id", "page"]

_WINDOW_KEY = [*_ACCOUNT_KEY, "window_start"]
_WINDOW_MEASURES = {
    "requests": "count(*)",
    "failures": f"count_if({IS_RETRYABLE})",
    "capped": "count_if(page_class = 'hard_limit')",
    "records": "sum(records)",
}
_SESSION_KEY = [*_ACCOUNT_KEY, "first_request"]
# Sessions are partitioned by start date. Those ending after the next day go to the NULL partition, which is always read.
_SESSION_DAY = (
    "IF(datediff(last_request, first_request) <= 1, date(first_request), NULL) AS day"
)
_SESSION_MEASURES = {
    "last_request": "max(requested_at)",
    "requests": "count(*)",
    "runs": "count(DISTINCT run_id)",
    "teams": "count(DISTINCT team_id)",
}


def request_windows(
    responses_df: DataFrame, minutes: int, predicate: str = "true"
) -> DataFrame:
    """Aggregate deduplicated, classified responses per account in windows matching ``predicate`` (1-minute slide)."""
    windowed_df = responses_df.withColumn(
        "window", window("requested_at", f"{minutes} minutes", "1 minute")
    )
    filtered_df = windowed_df.filter(predicate).selectExpr(
        "*", "window.start AS window_start"
    )
    return grouped_summary(filtered_df, _WINDOW_KEY, _WINDOW_MEASURES).selectExpr(
        "*", "date(window_start) AS day"
    )


def extraction_sessions(requests_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each account's deduplicated requests and return one summary row per session."""
    sessionized_df = sessionize(
        requests_df, _ACCOUNT_KEY, "requested_at", gap_seconds, name="first_request"
    )
    return grouped_summary(sessionized_df, _SESSION_KEY, _SESSION_MEASURES).selectExpr(
        "*", _SESSION_DAY
    )


def retry_recoveries(
    responses_df: DataFrame, within_seconds: int, predicate: str = "true"
) -> DataFrame:
    """Join each failure matching ``predicate`` to the next accepted response for the same page.

    ``responses_df`` must already be deduplicated and classified.
    """
    failures_df = responses_df.filter(IS_RETRYABLE).filter(predicate)
    accepted_df = responses_df.filter(IS_ACCEPTED).select(
        *_PAGE_KEY, "requested_at", "request_id"
    )
    return asof_join_forward(
        failures_df,
        accepted_df,
        _PAGE_KEY,
        "requested_at",
        within_seconds,
        name="retry",
    ).selectExpr(
        "request_id",
        *_PAGE_KEY,
        "retry.request_id AS recovered_by",
        "retry.requested_at AS recovered_at",
        "day",
    )


def stream_request_windows(
    spark: SparkSession,
    data_dir: Source,
    minutes: int = 5,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor each account's request and error rates in sliding windows that start on every minute."""
    lake = lake or Lakehouse.scratch(spark)
    responses_df = classify_responses(
        _stream_requests(spark, data_dir, files_per_batch, *_ACCOUNT_KEY, "body")
    )
    table = KeyedTable(lake, WINDOWS, _WINDOW_KEY, version=["requests"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        intervals_df = _append_batch_to_log(
            lake, WINDOWS, batch_df, _ACCOUNT_KEY, margin_seconds=minutes * 60
        )
        is_window_covered = "window.start >= earliest AND window.end <= latest"
        table.merge(
            request_windows(
                _read_logged_requests(lake, WINDOWS, intervals_df),
                minutes,
                is_window_covered,
            )
        )

    drain_available(lake, WINDOWS.name, responses_df, process_batch)
    return table.read(request_windows(responses_df, minutes).schema).drop("day")


def stream_extraction_sessions(
    spark: SparkSession,
    data_dir: Source,
    gap_seconds: int = 60,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each account's requests to show how long extraction takes and which runs overlap.

    Each batch recomputes the stored sessions within ``gap_seconds`` of its time ranges. If a late request
    merges a session into an earlier one, the superseded session is deleted.
    """
    lake = lake or Lakehouse.scratch(spark)
    requests_df = _stream_requests(
        spark, data_dir, files_per_batch, *_ACCOUNT_KEY, "run_id", "team_id"
    )
    table = KeyedTable(
        lake,
        SESSIONS,
        [*_SESSION_KEY, "day"],
        version=["batch_id"],
        keep="requests > 0",
    )
    schema = _with_batch_id(extraction_sessions(requests_df, gap_seconds), 0).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_intervals_df = _append_batch_to_log(
            lake, SESSIONS, batch_df, _ACCOUNT_KEY, margin_seconds=gap_seconds
        )
        daily_intervals_df, days = _explode_intervals_by_day(batch_intervals_df)
        partitions = {
            (None,),
            *((day - timedelta(days=lookback),) for day in days for lookback in (0, 1)),
        }
        existing_df = table.read(schema).filter(SESSIONS.in_partitions(partitions))
        existing_df = existing_df.selectExpr(
            "*", f"{_explode_days_sql('first_request', 'last_request')} AS met_on"
        )
        joined_df = join_on(
            existing_df,
            daily_intervals_df.withColumnRenamed("day", "met_on"),
            [*_ACCOUNT_KEY, "met_on"],
        )
        overlapping_df = materialize(
            joined_df.filter("last_request >= earliest AND first_request <= latest")
        )
        bounds = {
            "first_request": "min(first_request)",
            "last_request": "max(last_request)",
        }
        intervals_df = batch_intervals_df.union(
            grouped_summary(overlapping_df, [*_ACCOUNT_KEY, "earliest"], bounds).drop(
                "earliest"
            )
        )

        recomputed_df = extraction_sessions(
            _read_logged_requests(lake, SESSIONS, intervals_df), gap_seconds
        )
        tombstones_df = overlapping_df.selectExpr(
            *_SESSION_KEY, "day", "0L AS requests"
        )
        changes_df = recomputed_df.unionByName(tombstones_df, allowMissingColumns=True)
        table.merge(
            _with_batch_id(
                dedup_by_key(changes_df, [*_SESSION_KEY, "day"], ["requests"]), batch_id
            )
        )

    drain_available(lake, SESSIONS.name, requests_df, process_batch)
    return table.read(schema).drop("batch_id", "day")


def stream_retry_recovery(
    spark: SparkSession,
    data_dir: Source,
    within_seconds: int = 300,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each failed request to the first accepted response for its page within ``within_seconds``, if any.

    Failures are written immediately, even if unmatched, and are rematched as more requests for the page arrive.
    """
    lake = lake or Lakehouse.scratch(spark)
    responses_df = classify_responses(
        _stream_requests(spark, data_dir, files_per_batch, *_PAGE_KEY, "body")
    )
    table = KeyedTable(lake, RECOVERIES, ["request_id"], version=["batch_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = _append_batch_to_log(
            lake, RECOVERIES, batch_df, _PAGE_KEY, margin_seconds=within_seconds
        )
        is_retry_window_covered = (
            f"requested_at + INTERVAL {within_seconds} SECONDS <= latest"
        )
        recoveries_df = retry_recoveries(
            _read_logged_requests(lake, RECOVERIES, intervals_df),
            within_seconds,
            is_retry_window_covered,
        )
        table.merge(_with_batch_id(recoveries_df, batch_id))

    drain_available(lake, RECOVERIES.name, responses_df, process_batch)
    return table.read(
        _with_batch_id(retry_recoveries(responses_df, within_seconds), 0).schema
    ).drop("batch_id", "day")


def _stream_requests(
    spark: SparkSession, data_dir: Source, files_per_batch: int, *columns: str
) -> DataFrame:
    schema = (
        read_table(spark, data_dir, "player_pages")
        .select("request_id", "requested_at", *columns)
        .schema
    )
    requests_df = stream_table(
        spark, table_path(data_dir, "player_pages"), schema, files_per_batch
    )
    return requests_df.selectExpr("*", "date(requested_at) AS day")


def _get_log_table(output_table: Table) -> Table:
    return Table(
        AUDIT,
        f"{output_table.name}_log",
        f"The requests behind {output_table.name}, with repeats.",
        ("day",),
    )


def _append_batch_to_log(
    lake: Lakehouse,
    output_table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    margin_seconds: int,
) -> DataFrame:
    """Append a batch to the log and return the affected interval (``earliest``, ``latest``) per key and day."""
    batch_df = materialize(batch_df)
    lake.append(batch_df, _get_log_table(output_table))
    margin = f"INTERVAL {margin_seconds} SECONDS"
    bounds = {
        "earliest": f"min(requested_at) - {margin}",
        "latest": f"max(requested_at) + {margin}",
    }
    return grouped_summary(batch_df, [*keys, "day"], bounds).drop("day")


def _read_logged_requests(
    lake: Lakehouse, output_table: Table, intervals_df: DataFrame
) -> DataFrame:
    """Read the distinct logged requests within each key's intervals, scanning only the day partitions they cover."""
    keys = intervals_df.drop("earliest", "latest").columns
    daily_intervals_df, days = _explode_intervals_by_day(
        merge_overlapping_intervals(intervals_df, keys, "earliest", "latest")
    )
    log_df = lake.read(_get_log_table(output_table)).filter(
        _get_log_table(output_table).in_partitions([(day,) for day in days])
    )
    in_range_df = join_on(log_df, daily_intervals_df, [*keys, "day"]).filter(
        "requested_at BETWEEN earliest AND latest"
    )
    return materialize(in_range_df.distinct())


def _explode_intervals_by_day(intervals_df: DataFrame) -> tuple[DataFrame, list[date]]:
    """Explode each interval into one row per ``day`` it covers, and return those rows and the distinct days."""
    exploded_df = intervals_df.selectExpr(
        "*", f"{_explode_days_sql('earliest', 'latest')} AS day"
    )
    exploded_df, metrics = materialize_with_metrics(
        exploded_df, {"days": "collect_set(day)"}
    )
    return exploded_df, list(metrics["days"])


def _explode_days_sql(start: str, end: str) -> str:
    return f"explode(sequence(date({start}), date({end})))"


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.selectExpr("*", f"{batch_id}L AS batch_id")
