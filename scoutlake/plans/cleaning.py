"""Jobs that transform bronze records into silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scoutlake.checkpoints import materialize
from scoutlake.domain import silver
from scoutlake.domain.record import FLAT_COLUMNS, SILVER_COLUMNS
from scoutlake.domain.silver import (
    IS_ACTIVE,
    HAS_REQUIRED_IDS,
    SILVER_RULES,
    VALID_PLAYER_ID,
)
from scoutlake.domain.target import DEFAULT_TARGET
from scoutlake.functions.sql import alias_expressions
from scoutlake.functions.times import sql_time, utc_now
from scoutlake.operators.joins import join_on, with_group_aggregates
from scoutlake.operators.quality import (
    FAIL,
    Expectations,
    Rule,
    apply_drop_rules,
    quality_report,
)
from scoutlake.operators.summaries import count_rows, grouped_summary
from scoutlake.plans.inputs import (
    ALL_LEAGUES,
    read_bronze,
    read_candidates,
    read_entries,
)
from scoutlake.sources.dataset import Source
from scoutlake.sources.lakehouse import AUDIT, SILVER, Lakehouse, Table

PLAYERS_CLEANED = Table(
    SILVER,
    "players_cleaned",
    "The latest checked stat line of each player, team and season in one league.",
)
SILVER_QUALITY = Table(
    AUDIT,
    "players_cleaned_quality",
    "Rows that passed and failed each rule, in every build.",
)
UNIDENTIFIED_STAT_LINES = Table(
    AUDIT, "unidentified_stat_lines", "Stat lines kept out of silver for lack of an id."
)
GATED_LEAGUES = Table(
    SILVER,
    "players_cleaned_gated",
    "Stat lines of the competitions in which every player has an id.",
)
QUALITY_HISTORY = Table(
    AUDIT,
    "league_quality_history",
    "Each league's rule counts and verdict in every refresh.",
    ("refresh_no",),
)


def build_silver(
    lake: Lakehouse,
    bronze_df: DataFrame,
    league_id: int,
    order_by: Sequence[str] = silver.LOAD_ORDER_COLUMNS,
    rules: Sequence[Rule] = SILVER_RULES,
) -> DataFrame:
    """Overwrite the silver table, or raise if a fail rule is violated. Quality metrics are recorded either way."""
    candidates_df = silver.filter_league(
        silver.candidates(bronze_df, order_by=order_by), league_id
    )
    expectations = Expectations(candidates_df.selectExpr(*SILVER_COLUMNS), rules)
    with lake.replacing() as replacement:
        replacement.table(expectations.rows, PLAYERS_CLEANED)
        build_metadata = {
            "checked_at": sql_time(utc_now()),
            "league_id": f"{league_id}L",
            "published": str(not expectations.fatal()),
        }
        lake.append(
            expectations.report().selectExpr(*alias_expressions(build_metadata), "*"),
            SILVER_QUALITY,
        )
        expectations.enforce()
    return lake.read(PLAYERS_CLEANED)


def flatten_entries(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flatten and clean the statistics entries of all competitions, keeping duplicates and nulls."""
    return read_entries(spark, data_dir).selectExpr(
        "record_id", "entry_no", "run_ts", *FLAT_COLUMNS
    )


def players_cleaned(
    spark: SparkSession,
    data_dir: Source,
    league_id: int = DEFAULT_TARGET.league_id,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Build one league's silver table: the latest active stat line per player, team and season."""
    return build_silver(
        lake or Lakehouse.scratch(spark), read_bronze(spark, data_dir), league_id
    )


def players_cleaned_all_leagues(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Build one silver table for all competitions. Rows missing a required id are quarantined with a reason."""
    return build_all_leagues(
        lake or Lakehouse.scratch(spark), read_bronze(spark, data_dir)
    )


def build_all_leagues(
    lake: Lakehouse, bronze_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the all-leagues silver and quarantine tables, passing through the bronze columns in ``carry``."""
    candidates_df = materialize(silver.candidates(bronze_df, carry=carry))
    reason_expr = "concat_ws(', ', IF(league_id IS NULL, 'no league id', NULL), IF(player_id IS NULL, 'no player id', NULL))"
    tables = {
        ALL_LEAGUES: candidates_df.filter(HAS_REQUIRED_IDS)
        .filter(IS_ACTIVE)
        .selectExpr(*SILVER_COLUMNS, *carry),
        UNIDENTIFIED_STAT_LINES: candidates_df.filter(
            f"NOT ({HAS_REQUIRED_IDS})"
        ).selectExpr(f"{reason_expr} AS reason", "*"),
    }
    return lake.write_all(tables)[ALL_LEAGUES]


def fail_gate_by_league(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the competitions with no null player ids and return each competition's validation status.

    Validating per league means a bad record blocks only its own league.
    """
    lake = lake or Lakehouse.scratch(spark)
    with_league_id_df = read_candidates(spark, data_dir).filter("league_id IS NOT NULL")
    candidates_df = materialize(with_league_id_df.selectExpr(*SILVER_COLUMNS))
    measures = {
        "candidates": "count(*)",
        "null_ids": f"count_if({VALID_PLAYER_ID.violated})",
    }
    metrics_df = materialize(grouped_summary(candidates_df, ["league_id"], measures))

    failed_leagues_df = metrics_df.filter("null_ids > 0").select("league_id")
    published_df = lake.write(
        join_on(
            candidates_df.filter(IS_ACTIVE), failed_leagues_df, ["league_id"], "anti"
        ),
        GATED_LEAGUES,
    )
    return metrics_df.join(
        count_rows(published_df, ["league_id"]), "league_id", "left"
    ).selectExpr(
        *metrics_df.columns,
        "IF(null_ids > 0, 'failed', 'published') AS status",
        "coalesce(row_count, 0) AS published_rows",
    )


def refresh_leagues(
    lake: Lakehouse,
    bronze_df: DataFrame,
    refresh_no: int,
    rules: Sequence[Rule] = SILVER_RULES,
) -> None:
    """Replace the silver rows of leagues that violate no fail rule, and record quality metrics for all leagues.

    A failed league keeps its existing rows. Rerunning a refresh overwrites only its own history partition.
    """
    candidates_df = materialize(
        silver.candidates(bronze_df)
        .filter("league_id IS NOT NULL")
        .selectExpr(*SILVER_COLUMNS)
    )
    status_measure = {
        "status": f"IF(any(action = '{FAIL}' AND failed > 0), 'failed', 'published')"
    }
    metrics_df = materialize(
        with_group_aggregates(
            quality_report(candidates_df, rules, ["league_id"]),
            ["league_id"],
            status_measure,
        )
    )

    passed_leagues_df = metrics_df.filter("status = 'published'").select("league_id")
    refreshed_df = join_on(
        apply_drop_rules(candidates_df, rules), passed_leagues_df, ["league_id"], "semi"
    )
    unchanged_df = join_on(
        lake.read(GATED_LEAGUES, candidates_df.schema),
        passed_leagues_df,
        ["league_id"],
        "anti",
    )
    row_counts_df = count_rows(
        lake.write(refreshed_df.unionByName(unchanged_df), GATED_LEAGUES), ["league_id"]
    )
    history_df = metrics_df.join(row_counts_df, "league_id", "left").selectExpr(
        f"{refresh_no} AS refresh_no",
        *metrics_df.columns,
        "coalesce(row_count, 0) AS silver_rows",
    )
    lake.replace_partitions(history_df, QUALITY_HISTORY, [(refresh_no,)])


def quality_history(
    spark: SparkSession,
    data_dir: Source,
    earlier_refreshes: Sequence[datetime] = (
        datetime(2023, 2, 15),
        datetime(2025, 2, 15),
    ),
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Refresh silver per league from past and current bronze snapshots. Return all metrics, including failures."""
    lake = lake or Lakehouse.scratch(spark)
    for refresh_no, cutoff in enumerate([*earlier_refreshes, None], 1):
        refresh_leagues(
            lake, read_bronze(spark, data_dir, loaded_before=cutoff), refresh_no
        )
    return lake.read(QUALITY_HISTORY).selectExpr("refresh_no", "* EXCEPT (refresh_no)")
