"""Streaming tables and monitoring jobs for player records.

Rosters can be loaded months late, so no watermark is used and late rows are never dropped. Per-player state
is stored in keyed tables; Spark's state store holds only per-run or per-day aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoutlake.checkpoints import materialize
from scoutlake.domain import silver
from scoutlake.domain.record import STAT_LINE_KEY, PLAYER_FIRST_KEY, SILVER_COLUMNS
from scoutlake.domain.silver import (
    IS_ACTIVE,
    TEAM_PARTITION_COLUMNS,
    LOAD_ORDER_COLUMNS,
    HAS_REQUIRED_IDS,
    SILVER_RULES,
    TEAM_BUCKET,
    TEAM_BUCKETS,
)
from scoutlake.domain.target import DEFAULT_TARGET, MIN_MINUTES
from scoutlake.functions.json import MALFORMED, WRONG_TYPE
from scoutlake.functions.times import epoch_micros, seconds_between
from scoutlake.operators.dedup import dedup_by_key
from scoutlake.operators.quality import Rule, quality_report
from scoutlake.operators.summaries import grouped_summary
from scoutlake.plans.ingestion import bad_lines
from scoutlake.plans.inputs import read_bronze
from scoutlake.session import run_concurrently
from scoutlake.sources.bronze import parse_lines
from scoutlake.sources.dataset import RAW_PLAYERS, Source, read_table, table_path
from scoutlake.sources.keyed_table import KeyedTable
from scoutlake.sources.lakehouse import AUDIT, GOLD, SILVER, Lakehouse, Table
from scoutlake.sources.landing import LandingZone
from scoutlake.streaming.drain import FILES_PER_BATCH, drain_available, stream_table

_club_table = partial(Table, partition_by=TEAM_PARTITION_COLUMNS, buckets=TEAM_BUCKETS)

LIVE_SILVER = _club_table(
    SILVER, "players_live", "The latest active stat lines, straight from landed lines."
)
LIVE_BAD_LINES = Table(
    AUDIT,
    "bad_lines_live",
    "Faulty lines met while feeding players_live.",
    ("batch_id",),
)
CLUB_LINES = _club_table(
    SILVER, "club_lines_live", "What each stat line now adds to its club's totals."
)
CLUB_TOTALS = _club_table(
    GOLD,
    "club_totals_live",
    "Current totals per nationality, club name, season and bucket.",
)
QUALIFICATIONS = _club_table(
    GOLD, "qualifications", "The run in which each stat line first had enough minutes."
)
RUN_QUALITY = Table(
    AUDIT, "run_quality", "Entries of each run that passed and failed each rule."
)
LOAD_FRESHNESS = Table(
    AUDIT, "load_freshness", "How many records each day loaded, and how late they were."
)
LANDING_HEALTH = Table(
    AUDIT, "landing_health", "The lines that each run landed, and the faulty ones."
)

_LANDING_ORDER_COLUMNS = ("run_ts", "file_path", "line_no", "entry_no")


def stream_players_cleaned(
    spark: SparkSession,
    data_dir: Source,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landing lines directly into a silver table and quarantine invalid lines."""
    lake = lake or Lakehouse.scratch(spark)
    schema = read_table(spark, data_dir, "landing_lines").schema
    lines_df = parse_lines(
        stream_table(
            spark, table_path(data_dir, "landing_lines"), schema, files_per_batch
        )
    )
    parsed_df = lines_df.selectExpr(
        "run_ts",
        "file_path",
        "line_no",
        "parsed",
        "fault",
        "IF(fault IS NULL, NULL, line_text) AS line_text",
    )
    table = KeyedTable(
        lake,
        LIVE_SILVER,
        PLAYER_FIRST_KEY,
        version=_LANDING_ORDER_COLUMNS,
        keep=IS_ACTIVE,
    )

    def build_stat_lines(df: DataFrame) -> DataFrame:
        records_df = df.selectExpr("run_ts", "file_path", "line_no", "parsed.*")
        latest_df = silver.candidates(
            records_df, order_by=_LANDING_ORDER_COLUMNS
        ).filter(HAS_REQUIRED_IDS)
        return latest_df.selectExpr(
            *SILVER_COLUMNS, *_LANDING_ORDER_COLUMNS, TEAM_BUCKET
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        invalid_df = bad_lines(materialized_df).selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        write_quarantine = partial(
            lake.replace_partitions, invalid_df, LIVE_BAD_LINES, [(batch_id,)]
        )
        run_concurrently(
            spark,
            [partial(table.merge, build_stat_lines(materialized_df)), write_quarantine],
        )

    drain_available(lake, LIVE_SILVER.name, parsed_df, process_batch)
    return table.read(build_stat_lines(parsed_df).schema).selectExpr(*SILVER_COLUMNS)


def stream_team_contribution(
    spark: SparkSession,
    data_dir: Source,
    league_id: int = DEFAULT_TARGET.league_id,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain club totals by nationality using each player's latest snapshot.

    After each batch, the affected team buckets are re-aggregated from the latest stat lines. This is idempotent
    and retracts a stat line's previous contribution even if its club name or nationality changed. Clubs with
    the same name may fall in different buckets, so their partial totals are summed on read.
    """
    lake = lake or Lakehouse.scratch(spark)
    columns = [
        *STAT_LINE_KEY,
        "nationality",
        "team_name",
        "minutes_played",
        "goals_total",
        "assists_total",
    ]
    records_df = _stream_records(spark, data_dir, columns, files_per_batch)
    lines_table = KeyedTable(
        lake, CLUB_LINES, PLAYER_FIRST_KEY, version=LOAD_ORDER_COLUMNS, keep=IS_ACTIVE
    )
    lake.recover(CLUB_TOTALS)
    lake.fold_buckets(CLUB_TOTALS)
    group_keys = ["nationality", "team_name", "season"]
    measures = {
        "total_players": "count(*)",
        "total_goals": "sum(goals_total)",
        "total_assists": "sum(assists_total)",
        "total_minutes": "sum(minutes_played)",
    }

    def build_stat_lines(df: DataFrame) -> DataFrame:
        latest_df = silver.filter_league(silver.candidates(df, columns), league_id)
        return latest_df.filter(HAS_REQUIRED_IDS).selectExpr("*", TEAM_BUCKET)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return grouped_summary(df, [*group_keys, "team_bucket"], measures)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_partitions = lines_table.merge(build_stat_lines(batch_df))
        lake.replace_partitions(
            aggregate_totals(lines_table.read()).hint(
                "rebalance", *TEAM_PARTITION_COLUMNS
            ),
            CLUB_TOTALS,
            affected_partitions,
        )

    drain_available(lake, CLUB_TOTALS.name, records_df, process_batch)
    bucket_totals_df = lake.read(
        CLUB_TOTALS, aggregate_totals(build_stat_lines(records_df)).schema
    )
    return grouped_summary(
        bucket_totals_df, group_keys, {name: f"sum({name})" for name in measures}
    )


def stream_qualification_alerts(
    spark: SparkSession,
    data_dir: Source,
    min_minutes: int = MIN_MINUTES,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Report the first run in which each stat line had enough minutes to be ranked. Late data can backdate it."""
    lake = lake or Lakehouse.scratch(spark)
    columns = [*STAT_LINE_KEY, "nationality", "minutes_played"]
    entries_df = silver.flatten_statistics(
        _stream_records(spark, data_dir, columns, files_per_batch), columns
    )
    qualified_df = entries_df.filter(
        f"{HAS_REQUIRED_IDS} AND minutes_played >= {min_minutes}"
    ).selectExpr("*", TEAM_BUCKET)
    earliest_first = [f"-{epoch_micros('run_ts')}", "-record_id", "-entry_no"]
    table = KeyedTable(lake, QUALIFICATIONS, PLAYER_FIRST_KEY, version=earliest_first)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(dedup_by_key(batch_df, PLAYER_FIRST_KEY, earliest_first))

    drain_available(lake, QUALIFICATIONS.name, qualified_df, process_batch)
    return table.read(qualified_df.schema).selectExpr(
        *STAT_LINE_KEY, "run_ts AS qualified_at", "nationality", "minutes_played"
    )


def stream_quality_counts(
    spark: SparkSession,
    data_dir: Source,
    rules: Sequence[Rule] = SILVER_RULES,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count the entries in the bronze stream that pass and fail each data quality rule, per run."""
    lake = lake or Lakehouse.scratch(spark)
    columns = ["season", *silver.get_rule_columns(rules)]
    entries_df = silver.enrich(
        silver.flatten_statistics(
            _stream_records(spark, data_dir, columns, files_per_batch), columns
        )
    )
    return _write_streaming_aggregate(
        lake, quality_report(entries_df, rules, ["run_ts"]), RUN_QUALITY
    )


def stream_load_freshness(
    spark: SparkSession,
    data_dir: Source,
    late_after_seconds: int = 86_400,
    lake: Lakehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Report bronze record counts, run-to-load latency and rescued record counts per load date."""
    lake = lake or Lakehouse.scratch(spark)
    schema = (
        read_table(spark, data_dir, RAW_PLAYERS)
        .select("run_ts", "loaded_at", "_rescued_data")
        .schema
    )
    records_df = stream_table(
        spark, table_path(data_dir, RAW_PLAYERS), schema, files_per_batch
    ).selectExpr(
        "*",
        "date(loaded_at) AS load_date",
        f"bigint(floor({seconds_between('run_ts', 'loaded_at')})) AS delay",
    )
    measures = {
        "records": "count(*)",
        "late_records": f"count_if(delay > {late_after_seconds})",
        "rescued_records": "count(_rescued_data)",
        "max_delay_seconds": "max(delay)",
        "newest_run_ts": "max(run_ts)",
    }
    return _write_streaming_aggregate(
        lake, grouped_summary(records_df, ["load_date"], measures), LOAD_FRESHNESS
    )


def stream_landing_health(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Monitor the landing zone, counting malformed lines and type mismatches per run before ingestion."""
    lake = lake or Lakehouse.scratch(spark)
    landing = LandingZone(lake)
    landing.land_lines(read_table(spark, data_dir, "landing_lines"))
    measures = {"lines": "count(*)"} | {
        error_type: f"count_if(fault = '{error_type}')"
        for error_type in (MALFORMED, WRONG_TYPE)
    }
    lines_df = parse_lines(landing.stream(FILES_PER_BATCH))
    return _write_streaming_aggregate(
        lake, grouped_summary(lines_df, ["run_ts"], measures), LANDING_HEALTH
    )


def _stream_records(
    spark: SparkSession, data_dir: Source, columns: Sequence[str], files_per_batch: int
) -> DataFrame:
    bronze_df = read_bronze(spark, data_dir, columns)
    required_columns = [
        name
        for name in bronze_df.columns
        if name in ("run_ts", "record_id", "player", "statistics")
    ]
    return stream_table(
        spark,
        table_path(data_dir, RAW_PLAYERS),
        bronze_df.select(required_columns).schema,
        files_per_batch,
    )


def _write_streaming_aggregate(
    lake: Lakehouse, aggregate_df: DataFrame, table: Table
) -> DataFrame:
    """Write a small per-run or per-day streaming aggregate to ``table``, overwriting it after each batch."""
    drain_available(
        lake,
        table.name,
        aggregate_df,
        lambda batch_df, _: lake.write(batch_df, table),
        mode="complete",
        state_partitions=4,
    )
    return lake.read(table, aggregate_df.schema)
