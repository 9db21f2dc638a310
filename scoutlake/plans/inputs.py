"""Readers for a source's bronze records at each cleaning stage, pruned to the fields a job requests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scoutlake.domain import gold, silver
from scoutlake.domain.record import (
    FLAT_COLUMNS,
    STAT_LINE_KEY,
    SILVER_COLUMNS,
    get_source_fields,
)
from scoutlake.domain.target import DEFAULT_TARGET, MIN_MINUTES, Target
from scoutlake.functions.times import sql_time
from scoutlake.operators.flatten import filter_qualified
from scoutlake.sources.dataset import LakeSource, Source, read_records
from scoutlake.sources.lakehouse import SILVER, Table

ALL_LEAGUES = Table(
    SILVER,
    "players_cleaned_all_leagues",
    "The latest stat line of each player, team and season in every competition.",
    partition_by=("season",),
)


def read_bronze(
    spark: SparkSession,
    data_dir: Source,
    columns: Iterable[str] = FLAT_COLUMNS,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Read nested records with the source fields for ``columns``, optionally as of an earlier load time."""
    records_df = read_records(
        spark, data_dir, [field.path for field in get_source_fields(columns)]
    )
    return (
        records_df.filter(f"loaded_at < {sql_time(loaded_before)}")
        if loaded_before
        else records_df
    )


def read_entries(
    spark: SparkSession, data_dir: Source, columns: Sequence[str] = FLAT_COLUMNS
) -> DataFrame:
    """Read all statistics entries, including duplicates, with load order and the source fields for ``columns``."""
    # At least one entry field must be read, or there is no array to explode.
    return silver.flatten_statistics(
        read_bronze(spark, data_dir, ["season", *columns]), columns
    )


def read_candidates(
    spark: SparkSession, data_dir: Source, columns: Iterable[str] = FLAT_COLUMNS
) -> DataFrame:
    """Read the latest entry for each stat line, including those without an id or minutes."""
    required_columns = [*STAT_LINE_KEY, *columns]
    return silver.candidates(
        read_bronze(spark, data_dir, required_columns), required_columns
    )


def read_silver(
    spark: SparkSession,
    data_dir: Source,
    columns: Iterable[str] = SILVER_COLUMNS,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Read silver rows for all competitions, with the key columns, minutes played and ``columns``.

    Rows are derived from bronze unless the source is configured to use its stored silver table. That table keeps no
    history, so point-in-time reads always use bronze.
    """
    required_columns = [*STAT_LINE_KEY, "minutes_played", *columns]
    if (
        isinstance(data_dir, LakeSource)
        and data_dir.stored_silver
        and not loaded_before
    ):
        stored_df = spark.read.parquet(f"{data_dir.root}/{ALL_LEAGUES.folder}")
        return stored_df.selectExpr(
            *(name for name in SILVER_COLUMNS if name in required_columns)
        )
    return silver.silver_rows(
        read_bronze(spark, data_dir, required_columns, loaded_before), required_columns
    )


def read_qualified_silver(
    spark: SparkSession, data_dir: Source, columns: Iterable[str]
) -> DataFrame:
    """Read the silver rows that meet the minimum minutes for comparison, across all competitions."""
    return filter_qualified(
        read_silver(spark, data_dir, columns), "minutes_played", MIN_MINUTES
    )


def read_target_cohort(
    spark: SparkSession,
    data_dir: Source,
    columns: Iterable[str],
    target: Target = DEFAULT_TARGET,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Read the silver rows eligible for the target's ranking."""
    silver_df = read_silver(spark, data_dir, ["nationality", *columns], loaded_before)
    return gold.qualified_rows(
        silver.filter_league(silver_df, target.league_id), target
    )
