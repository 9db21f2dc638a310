"""Jobs that write the five gold tables, individually or together."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scoutlake.domain import gold
from scoutlake.domain.record import SILVER_COLUMNS
from scoutlake.domain.scores import SCORED_COLUMNS
from scoutlake.domain.silver import filter_league
from scoutlake.domain.target import DEFAULT_TARGET, Target
from scoutlake.operators.quality import quality_report
from scoutlake.operators.summaries import sort_ascending, sort_descending
from scoutlake.plans.inputs import read_silver
from scoutlake.session import run_concurrently
from scoutlake.sources.dataset import Source
from scoutlake.sources.lakehouse import AUDIT, GOLD, Lakehouse, Table

PERFORMANCE_QUALITY = Table(
    AUDIT,
    "player_performance_quality",
    "Rows of player_performance that passed and failed each rule.",
)


class GoldTable(NamedTuple):
    """A gold table definition: its build function, required silver columns and display order.

    The table depends only on rows of the target nationality, so ``build`` accepts input prefiltered to those.
    Stored files do not guarantee row order, so sorting is applied on read rather than on write.
    """

    build: Callable[[DataFrame, Target], DataFrame]
    comment: str
    reads: Sequence[str]
    sort: Callable[[DataFrame], DataFrame] = lambda df: df

    def table(self, target: Target = DEFAULT_TARGET) -> Table:
        """Return the ``Table``, named after the build function, with the target's settings in its comment."""
        return Table(GOLD, self.build.__name__, self.comment.format_map(vars(target)))


_AGGREGATED_COLUMNS = ("goals_total", "assists_total", "rating")

PERFORMANCE = GoldTable(
    gold.player_performance,
    "Every stat line of the players from {nationality}.",
    SILVER_COLUMNS,
    partial(sort_descending, columns=["goals_total", "assists_total"]),
)
RANKING = GoldTable(
    gold.player_ranking,
    "Players from {nationality} with at least {min_minutes} minutes, ranked by a score that fits their position.",
    ("player_name", "team_name", "appearances", *SCORED_COLUMNS),
    partial(sort_ascending, columns=["performance_rank"]),
)
CONTRIBUTION = GoldTable(
    gold.team_nationality_contribution,
    "What players from {nationality} gave each club in each season.",
    ("team_name", "pass_accuracy_percent", *_AGGREGATED_COLUMNS),
    partial(sort_descending, columns=["total_goals"]),
)
BREAKDOWN = GoldTable(
    gold.position_performance_breakdown,
    "Players from {nationality} with at least {min_minutes} minutes, summed up by position and season.",
    ("position", "duel_win_rate", "shot_accuracy_percent", *_AGGREGATED_COLUMNS),
    partial(sort_ascending, columns=["position"]),
)
SUMMARY = GoldTable(
    gold.league_nationality_summary,
    "Headline figures of the players from {nationality} in league {league_id}.",
    (
        "pass_accuracy_percent",
        "duel_win_rate",
        "yellow_cards",
        "red_cards",
        *_AGGREGATED_COLUMNS,
    ),
)
GOLD_TABLES = (PERFORMANCE, RANKING, CONTRIBUTION, BREAKDOWN, SUMMARY)


def build_gold(
    lake: Lakehouse,
    silver_df: DataFrame,
    target: Target,
    tables: Iterable[GoldTable] = GOLD_TABLES,
) -> None:
    """Rebuild gold tables from one league's silver rows.

    All tables are staged before any is replaced, so an empty cohort or a failed task leaves them all unchanged.
    """
    tables = list(tables)
    other_tables = [gold_table for gold_table in tables if gold_table != PERFORMANCE]
    if PERFORMANCE in tables and other_tables:
        _write_performance_first(lake, silver_df, target, other_tables)
    else:
        lake.write_all(
            {
                gold_table.table(target): gold_table.build(silver_df, target)
                for gold_table in tables
            }
        )
    if PERFORMANCE in tables:
        performance_df = lake.read(PERFORMANCE.table(target))
        lake.write(
            quality_report(performance_df, gold.performance_rules(target)),
            PERFORMANCE_QUALITY,
        )


def read_gold(lake: Lakehouse, gold_table: GoldTable) -> DataFrame:
    """Read a gold table, sorted in its display order."""
    return gold_table.sort(lake.read(gold_table.table()))


def player_performance(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Publish the full stat lines for the target nationality and return them with top scorers first."""
    return _publish(PERFORMANCE, spark, data_dir, target, lake)


def player_ranking(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Publish the target nationality's players, ranked by position-weighted score."""
    return _publish(RANKING, spark, data_dir, target, lake)


def team_nationality_contribution(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Publish the target nationality's contribution per club and return it sorted by goals, descending."""
    return _publish(CONTRIBUTION, spark, data_dir, target, lake)


def position_performance_breakdown(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Publish aggregates by position and season for the target nationality's qualified players."""
    return _publish(BREAKDOWN, spark, data_dir, target, lake)


def league_nationality_summary(
    spark: SparkSession,
    data_dir: Source,
    target: Target = DEFAULT_TARGET,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Publish the league-level summary row for the target nationality."""
    return _publish(SUMMARY, spark, data_dir, target, lake)


def _write_performance_first(
    lake: Lakehouse,
    silver_df: DataFrame,
    target: Target,
    other_tables: Iterable[GoldTable],
) -> None:
    """Stage ``player_performance`` and build the other tables from its full rows, so silver is scanned only once."""
    with lake.replacing() as replacement:
        replacement.table(
            PERFORMANCE.build(silver_df, target), PERFORMANCE.table(target)
        )
        cohort_df = replacement.read(PERFORMANCE.table(target))
        dfs_by_table = {
            gold_table.table(target): gold_table.build(cohort_df, target)
            for gold_table in other_tables
        }
        run_concurrently(
            lake.spark,
            [
                partial(replacement.table, df, table)
                for table, df in dfs_by_table.items()
            ],
        )


def _publish(
    gold_table: GoldTable,
    spark: SparkSession,
    data_dir: Source,
    target: Target,
    lake: Lakehouse | None,
) -> DataFrame:
    lake = lake or Lakehouse.scratch(spark)
    silver_df = read_silver(spark, data_dir, ["nationality", *gold_table.reads])
    build_gold(lake, filter_league(silver_df, target.league_id), target, [gold_table])
    return read_gold(lake, gold_table)
