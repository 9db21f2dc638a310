"""Recurring jobs that refresh the bronze, silver and gold layers, in that order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scoutlake.domain.silver import CONTENT_ORDER_COLUMNS, LOAD_ORDER_COLUMNS
from scoutlake.domain.target import DEFAULT_TARGET, Target
from scoutlake.functions.sql import sql_text
from scoutlake.operators.summaries import global_summary
from scoutlake.plans.cleaning import PLAYERS_CLEANED, build_silver
from scoutlake.plans.inputs import read_bronze
from scoutlake.plans.publishing import GOLD_TABLES, RANKING, build_gold, read_gold
from scoutlake.session import run_concurrently
from scoutlake.sources.bronze import BRONZE_PLAYERS, BronzeTable, prune_loads_by_league
from scoutlake.sources.dataset import Source, read_table
from scoutlake.sources.lakehouse import Lakehouse, Table
from scoutlake.sources.landing import LandingZone
from scoutlake.streaming.loading import ingest_incremental

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class RefreshResult:
    """The refresh status of each layer and the failed step's exception, if any."""

    statuses: Mapping[str, str]
    error: Exception | None = None

    def raise_if_failed(self) -> None:
        """Re-raise the original exception if a step failed."""
        if self.error:
            raise self.error


def refresh_tables(
    lake: Lakehouse, bronze_df: DataFrame, target: Target = DEFAULT_TARGET
) -> RefreshResult:
    """Rebuild silver from bronze records with load-order columns, then gold from the stored silver table.

    Each step validates before writing, so a validation failure leaves the last good tables in place.
    """
    return _run_steps(
        silver=lambda: build_silver(
            lake, bronze_df, target.league_id, LOAD_ORDER_COLUMNS
        ),
        gold=lambda: build_gold(lake, lake.read(PLAYERS_CLEANED), target),
    )


def refresh_all(lake: Lakehouse, target: Target = DEFAULT_TARGET) -> RefreshResult:
    """Ingest new files from the landing zone into bronze, then rebuild silver and gold."""
    lake.create_namespaces()
    league_id = target.league_id
    return _run_steps(
        bronze=lambda: ingest_incremental(LandingZone(lake), BronzeTable(lake)),
        silver=lambda: build_silver(
            lake,
            prune_loads_by_league(lake.read(BRONZE_PLAYERS), league_id),
            league_id,
            CONTENT_ORDER_COLUMNS,
        ),
        gold=lambda: build_gold(lake, lake.read(PLAYERS_CLEANED), target),
    )


def refresh_silver_gold(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Rebuild the silver table and the five gold tables, and return control totals for each written table."""
    lake = lake or Lakehouse.scratch(spark)
    refresh_tables(lake, read_bronze(spark, data_dir), target).raise_if_failed()
    tables = [
        PLAYERS_CLEANED,
        *(gold_table.table(target) for gold_table in GOLD_TABLES),
    ]
    return reduce(DataFrame.union, (_control_totals(lake, table) for table in tables))


def daily_refresh(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Run the full daily pipeline on the history and landing data in ``data_dir``, and return the ranking."""
    lake = lake or Lakehouse.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: BronzeTable(lake).import_history(
                read_table(spark, data_dir, "raw_players")
            ),
            lambda: LandingZone(lake).land_lines(
                read_table(spark, data_dir, "landing_lines")
            ),
        ],
    )
    refresh_all(lake, target).raise_if_failed()
    return read_gold(lake, RANKING)


def _run_steps(**steps: Callable[[], object]) -> RefreshResult:
    statuses = dict.fromkeys(steps, SKIPPED)
    for layer, step in steps.items():
        try:
            step()
        except Exception as error:
            log.error("The %s step failed: %s", layer, error)
            return RefreshResult(statuses | {layer: FAILED}, error)
        statuses[layer] = SUCCEEDED
    return RefreshResult(statuses)


def _control_totals(lake: Lakehouse, table: Table) -> DataFrame:
    df = lake.read(table)
    has_stat_line_grain = "goals_total" in df.columns
    return global_summary(
        df,
        {
            "table_name": sql_text(table.name),
            "layer": sql_text(table.layer),
            "row_count": "count(*)",
            "goals": "sum(goals_total)" if has_stat_line_grain else "sum(total_goals)",
            "assists": (
                "sum(assists_total)" if has_stat_line_grain else "sum(total_assists)"
            ),
        },
    )
