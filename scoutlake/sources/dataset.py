"""Readers for job input tables, stored as ``<table>.parquet`` in a data directory or in a lakehouse."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoutlake.domain.record import record_schema
from scoutlake.domain.target import SCORE_INPUTS
from scoutlake.sources.lakehouse import BRONZE

RAW_PLAYERS = "raw_players"

# raw_players also contains the record payload in the player and statistics columns.
SCHEMAS = {
    RAW_PLAYERS: (
        "record_id bigint, run_id bigint, run_ts timestamp_ntz, loaded_at timestamp_ntz, "
        "roster_team_id bigint, roster_season int, page int, _rescued_data string"
    ),
    "landing_lines": (
        "file_path string, line_no int, run_id bigint, run_ts timestamp_ntz, landed_at timestamp_ntz, "
        "line_text string"
    ),
    "player_pages": (
        "request_id bigint, run_id bigint, run_ts timestamp_ntz, account_id bigint, "
        "requested_at timestamp_ntz, team_id bigint, season string, page int, body string"
    ),
    "league_responses": (
        "run_id bigint, run_ts timestamp_ntz, account_id bigint, requested_at timestamp_ntz, "
        "league_name string, country string, season string, body string"
    ),
    "team_responses": (
        "run_id bigint, account_id bigint, requested_at timestamp_ntz, league_id bigint, season string, "
        "body string"
    ),
    "cohort_targets": "target_id bigint, league_id bigint, nationality string, min_minutes int",
    "weight_sets": "set_name string, position_name string, "
    + ", ".join(f"w_{metric} double" for metric in SCORE_INPUTS),
}


class LakeSource(NamedTuple):
    """An input source backed by the ingested records and fetched pages of the Parquet lakehouse at ``root``.

    If ``stored_silver`` is set, jobs that consume silver read the materialized all-leagues table instead of each
    scanning the full bronze history.
    """

    root: str
    stored_silver: bool = False


# A data directory path or a lakehouse.
Source = str | LakeSource


def table_path(data_dir: Source, table: str) -> str:
    """Return the storage path of ``table``."""
    return (
        f"{data_dir.root}/{BRONZE}/{table}"
        if isinstance(data_dir, LakeSource)
        else f"{data_dir}/{table}.parquet"
    )


def read_table(spark: SparkSession, data_dir: Source, table: str) -> DataFrame:
    """Read an input table with its full declared schema."""
    if table == RAW_PLAYERS:
        return read_records(spark, data_dir)
    return _read_parquet(
        spark, table_path(data_dir, table), StructType.fromDDL(SCHEMAS[table])
    )


def read_records(
    spark: SparkSession, data_dir: Source, field_paths: Iterable[str] | None = None
) -> DataFrame:
    """Read bronze records, optionally pruning the nested schema to ``field_paths``.

    Spark cannot apply nested schema pruning when several fields of an exploded array are selected. Pruning the
    read schema here keeps a job that needs five of the record's fifty columns from scanning them all.
    """
    schema = StructType(
        StructType.fromDDL(SCHEMAS[RAW_PLAYERS]).fields
        + record_schema(field_paths).fields
    )
    return _read_parquet(spark, table_path(data_dir, RAW_PLAYERS), schema)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
