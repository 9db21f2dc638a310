"""Maintenance jobs: incremental updates, backfills, compaction, retention planning and API quota monitoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from scoutlake.domain import silver
from scoutlake.domain.record import (
    FLAT_COLUMNS,
    STAT_LINE_KEY,
    PLAYER_FIRST_KEY,
    SILVER_COLUMNS,
)
from scoutlake.domain.silver import (
    IS_ACTIVE,
    TEAM_PARTITION_COLUMNS,
    LOAD_ORDER_COLUMNS,
    HAS_REQUIRED_IDS,
    TEAM_BUCKET,
    TEAM_BUCKETS,
)
from scoutlake.functions.columns import cast_numeric
from scoutlake.functions.sql import sql_text, struct_of
from scoutlake.functions.times import STAMP_PATTERN, parse_stamp, sql_time
from scoutlake.operators.changes import classify_changes, deduplicate_consecutive_skewed
from scoutlake.operators.summaries import grouped_summary
from scoutlake.operators.timeline import with_rolling_sum
from scoutlake.plans.inputs import ALL_LEAGUES, read_bronze, read_silver
from scoutlake.sources.dataset import Source, read_records, read_table
from scoutlake.sources.keyed_table import KeyedTable
from scoutlake.sources.lakehouse import BRONZE, SILVER, Lakehouse, Table
from scoutlake.sources.service import REQUESTS_PER_DAY, REQUESTS_PER_MINUTE

MERGED_SILVER = Table(
    SILVER,
    "players_merged",
    "The latest active stat lines of all competitions, merged batch by batch.",
    TEAM_PARTITION_COLUMNS,
    TEAM_BUCKETS,
)
COMPACTED_BRONZE = Table(
    BRONZE,
    "raw_players_compacted",
    "Bronze without the records that only repeat the one before.",
)

_FILE_NAME_PATTERN = rf"^team_(\d+)_page_(\d+)_({STAMP_PATTERN})\.json\z"


def merge_into_silver(lake: Lakehouse, bronze_batch: DataFrame) -> DataFrame:
    """Upsert a batch of bronze records into silver and return the table. Idempotent and safe to resume."""
    table = KeyedTable(
        lake,
        MERGED_SILVER,
        PLAYER_FIRST_KEY,
        version=LOAD_ORDER_COLUMNS,
        keep=IS_ACTIVE,
    )
    stat_lines = silver.candidates(bronze_batch).filter(HAS_REQUIRED_IDS)
    table.merge(
        stat_lines.selectExpr(*SILVER_COLUMNS, *LOAD_ORDER_COLUMNS, TEAM_BUCKET)
    )
    return table.read()


def silver_upsert(
    spark: SparkSession,
    data_dir: Source,
    batch_starts: Sequence[datetime] = (datetime(2025, 2, 15), datetime(2025, 4, 2)),
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Incrementally upsert bronze into silver, split into batches by load time at ``batch_starts``."""
    lake = lake or Lakehouse.scratch(spark)
    bronze = read_bronze(spark, data_dir)
    start_predicates = [
        f"loaded_at >= {sql_time(start)}" for start in sorted(batch_starts)
    ]
    for start_predicate, next_start_predicate in pairwise(
        ["true", *start_predicates, "false"]
    ):
        merged = merge_into_silver(
            lake, bronze.filter(f"{start_predicate} AND NOT {next_start_predicate}")
        )
    return merged.selectExpr(*SILVER_COLUMNS, "record_id")


def silver_change_feed(
    spark: SparkSession, data_dir: Source, since: datetime = datetime(2025, 2, 15)
) -> DataFrame:
    """Return the silver inserts, updates and deletes caused by records loaded at or after ``since``.

    Avoids building the before and after snapshots. A single pass finds each stat line's latest version on each side
    of the cutoff. A stat line can only have changed if its post-cutoff version is also its latest overall.
    """
    records = read_bronze(spark, data_dir).selectExpr(
        "*", f"loaded_at >= {sql_time(since)} AS newer"
    )
    versions = silver.candidates(records, per=["newer"]).filter(HAS_REQUIRED_IDS)
    row_expr = f"IF({IS_ACTIVE}, {struct_of(name for name in FLAT_COLUMNS if name not in STAT_LINE_KEY)}, NULL)"
    window = f"OVER (PARTITION BY {', '.join(PLAYER_FIRST_KEY)} ORDER BY {', '.join(LOAD_ORDER_COLUMNS)})"
    version_pairs = versions.selectExpr("*", f"{row_expr} AS new").selectExpr(
        *STAT_LINE_KEY,
        f"lag(new) {window} AS old",
        "new",
        f"newer AND lead(newer) {window} IS NULL AS wins",
    )
    return classify_changes(version_pairs.filter("wins")).selectExpr(
        *STAT_LINE_KEY,
        "change_type",
        "changed_columns",
        "old.minutes_played AS old_minutes",
        "new.minutes_played AS new_minutes",
    )


def season_backfill(
    spark: SparkSession,
    data_dir: Source,
    season: int = 2023,
    first_built: datetime = datetime(2024, 2, 15),
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Backfill one season partition of silver from the full bronze history, leaving other partitions untouched.

    If the table does not exist, it is first initialized as of ``first_built``.
    """
    lake = lake or Lakehouse.scratch(spark)
    if not lake.exists(ALL_LEAGUES):
        lake.write(read_silver(spark, data_dir, loaded_before=first_built), ALL_LEAGUES)
    lake.replace_partitions(
        silver.silver_rows(read_bronze(spark, data_dir)), ALL_LEAGUES, [(season,)]
    )
    return lake.read(ALL_LEAGUES).selectExpr(
        *STAT_LINE_KEY, "minutes_played", "goals_total", "assists_total", "rating"
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Drop consecutive duplicates per player and roster. Keeps all columns and adds ``copies`` and ``last_run_ts``.

    Records with a null player id or with rescued data are never deduplicated.
    """
    dedup_exempt_key = (
        "IF(player.id IS NULL OR _rescued_data IS NOT NULL, record_id, NULL) AS alone"
    )
    deduplicated = deduplicate_consecutive_skewed(
        records.selectExpr("*", "player.id AS player_id", dedup_exempt_key),
        keys=["player_id", "roster_team_id", "roster_season", "alone"],
        order_by=["run_ts", "record_id"],
        content=["player", "statistics"],
    )
    return deduplicated.selectExpr(
        *records.columns, "last.run_ts AS last_run_ts", "copies"
    )


def compact_bronze(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Write a copy of bronze without consecutive duplicates and return a summary of each retained record."""
    written = (lake or Lakehouse.scratch(spark)).write(
        compact_records(read_records(spark, data_dir)), COMPACTED_BRONZE
    )
    return written.selectExpr(
        "record_id", "player.id AS player_id", "run_ts", "last_run_ts", "copies"
    )


def landing_retention_plan(
    spark: SparkSession,
    data_dir: Source,
    last_ingested_at: datetime = datetime(2025, 4, 22),
    retention: timedelta = timedelta(days=7),
) -> DataFrame:
    """List landing files and flag those that are already ingested and past retention. Does not delete anything."""
    measures = {
        "lines": "count(*)",
        "bytes": "sum(octet_length(line_text) + 1L)",
        "landed_at": "max(landed_at)",
    }
    inventory = grouped_summary(
        read_table(spark, data_dir, "landing_lines"), ["file_path"], measures
    )
    team, page, timestamp = (
        f"regexp_extract(name, {sql_text(_FILE_NAME_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    return inventory.selectExpr(
        "*", "substring_index(file_path, '/', -1) AS name"
    ).selectExpr(
        "file_path",
        "IF(name = file_path, NULL, left(file_path, length(file_path) - length(name) - 1)) AS folder",
        f"{cast_numeric(team, 'BIGINT')} AS team_id",
        f"{cast_numeric(page)} AS page",
        f"{parse_stamp(timestamp)} AS run_stamp",
        "lines",
        "bytes",
        f"""CASE WHEN landed_at >= {sql_time(last_ingested_at)} THEN 'pending'
                 WHEN run_stamp < {sql_time(last_ingested_at - retention)} THEN 'remove' ELSE 'keep' END AS action""",
    )


def request_quota_usage(
    spark: SparkSession,
    data_dir: Source,
    per_day: int = REQUESTS_PER_DAY,
    per_minute: int = REQUESTS_PER_MINUTE,
) -> DataFrame:
    """Compare each account's daily request count and rolling 60-second peak with the API quota and rate limit."""

    def read_request_log(table: str, id_column: str) -> DataFrame:
        request_log = read_table(spark, data_dir, table)
        return request_log.selectExpr(
            "account_id", "requested_at", f"'{table}' AS log", f"{id_column} AS id"
        )

    lookups = read_request_log("league_responses", "run_id").union(
        read_request_log("team_responses", "run_id")
    )
    distinct_requests = lookups.union(
        read_request_log("player_pages", "request_id")
    ).distinct()
    count_exprs = {
        "lookups": "count_if(log <> 'player_pages')",
        "page_requests": "count_if(log = 'player_pages')",
    }
    counts = grouped_summary(
        distinct_requests, ["account_id", "requested_at"], count_exprs
    )
    request_rates = with_rolling_sum(
        counts,
        ["account_id"],
        "requested_at",
        "lookups + page_requests",
        60,
        "in_minute",
    )
    measures = {
        "lookups": "sum(lookups)",
        "page_requests": "sum(page_requests)",
        "peak_per_minute": "max(in_minute)",
        "over_quota": f"sum(lookups + page_requests) > {per_day}",
        "over_rate": f"max(in_minute) > {per_minute}",
    }
    rates_with_date = request_rates.selectExpr(
        "*", "date(requested_at) AS request_date"
    )
    return grouped_summary(rates_with_date, ["account_id", "request_date"], measures)
