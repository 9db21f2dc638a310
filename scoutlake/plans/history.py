"""Jobs that derive change history from successive runs in bronze.

These jobs first deduplicate the records to one row per key and run timestamp. Runs are scheduled, so a key's
history grows only with elapsed time, regardless of its record count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from scoutlake.domain import silver
from scoutlake.domain.record import STAT_LINE_KEY, PLAYER_FIRST_KEY, get_source_fields
from scoutlake.domain.silver import IS_ACTIVE, LOAD_ORDER_COLUMNS, HAS_REQUIRED_IDS
from scoutlake.domain.target import DEFAULT_TARGET, Target
from scoutlake.functions.sql import alias_expressions
from scoutlake.operators.changes import deduplicate_consecutive
from scoutlake.operators.dedup import dedup_by_key
from scoutlake.operators.flatten import flatten_fields
from scoutlake.operators.joins import join_on
from scoutlake.operators.summaries import grouped_summary
from scoutlake.plans.inputs import read_entries
from scoutlake.sources.dataset import Source, read_records

_PROFILE_COLUMNS = ("player_name", "nationality", "height_cm", "weight_kg")
_DELTA_COLUMNS = {
    "minutes_gained": "minutes_played",
    "goals_gained": "goals_total",
    "assists_gained": "assists_total",
}
_PLAYER_HISTORY_WINDOW = "OVER (PARTITION BY player_id ORDER BY run_ts)"
_RUN_MONTH = "trunc(date(run_ts), 'MONTH')"


def snapshot_deltas(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Convert running totals to deltas between consecutive runs, and flag decreases as corrections."""
    entries_df = read_entries(
        spark, data_dir, [*STAT_LINE_KEY, *_DELTA_COLUMNS.values()]
    ).filter(HAS_REQUIRED_IDS)
    snapshots_df = silver.enrich(
        dedup_by_key(entries_df, [*PLAYER_FIRST_KEY, "run_ts"], LOAD_ORDER_COLUMNS)
    )
    history_window = (
        f"OVER (PARTITION BY {', '.join(PLAYER_FIRST_KEY)} ORDER BY run_ts)"
    )
    delta_exprs = {
        name: f"bigint({column}) - lag({column}) {history_window}"
        for name, column in _DELTA_COLUMNS.items()
    }
    deltas_df = snapshots_df.selectExpr(
        *STAT_LINE_KEY,
        "run_ts",
        f"lag(run_ts) {history_window} AS previous_run_ts",
        *alias_expressions(delta_exprs),
    )
    changed_df = deltas_df.filter(" OR ".join(f"{name} <> 0" for name in delta_exprs))
    return changed_df.selectExpr(
        "*", f"least({', '.join(delta_exprs)}) < 0 AS corrected"
    )


def player_profile_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build an SCD Type 2 history of each player's name, nationality and measurements, without gaps or overlaps."""
    fields = get_source_fields(["player_id", *_PROFILE_COLUMNS])
    profiles_df = flatten_fields(
        read_records(spark, data_dir), fields, keep=["run_ts", "record_id"]
    )
    return _build_version_intervals(profiles_df, _PROFILE_COLUMNS).selectExpr(
        "player_id",
        f"row_number() {_PLAYER_HISTORY_WINDOW} AS version",
        *_PROFILE_COLUMNS,
        "run_ts AS valid_from",
        f"lead(run_ts) {_PLAYER_HISTORY_WINDOW} AS valid_to",
    )


def injury_spells(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Derive injury spells from the point-in-time flag that bronze keeps and silver drops."""
    flags_df = read_records(spark, data_dir).selectExpr(
        "player.id AS player_id", "player.injured", "run_ts", "record_id"
    )
    intervals_df = _build_version_intervals(
        flags_df.filter("injured IS NOT NULL"), ["injured"]
    ).selectExpr(
        "injured",
        "player_id",
        "run_ts AS first_seen",
        "last.run_ts AS last_seen",
        "copies AS observations",
        f"lead(run_ts) {_PLAYER_HISTORY_WINDOW} AS recovered_at",
    )
    return intervals_df.filter("injured").drop("injured")


def roster_changes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find the players who joined or left a club's roster between consecutive runs.

    Membership is tracked per player across snapshots, which avoids collecting an entire roster in memory.
    """
    roster_keys = ["roster_team_id", "roster_season"]
    records_df = read_records(spark, data_dir).filter("roster_team_id IS NOT NULL")
    records_df = records_df.selectExpr(*roster_keys, "run_ts", "player.id AS player_id")
    roster_window = f"OVER (PARTITION BY {', '.join(roster_keys)} ORDER BY run_ts)"
    player_window = (
        f"OVER (PARTITION BY {', '.join(roster_keys)}, player_id ORDER BY run_ts)"
    )
    snapshots_df = records_df.drop("player_id").distinct()
    snapshots_df = snapshots_df.selectExpr(
        "*",
        f"lag(run_ts) {roster_window} AS before",
        f"lead(run_ts) {roster_window} AS after",
    )
    members_df = records_df.filter("player_id IS NOT NULL").distinct()
    members_df = members_df.selectExpr(
        "*",
        f"lag(run_ts) {player_window} AS last_seen",
        f"lead(run_ts) {player_window} AS next_seen",
    )

    joined_event_expr = "struct(run_ts, 'joined' AS change_type, nullif(before, last_seen) AS previous_run_ts)"
    left_event_expr = "struct(nullif(after, next_seen) AS run_ts, 'left' AS change_type, run_ts AS previous_run_ts)"
    events_df = join_on(members_df, snapshots_df, [*roster_keys, "run_ts"]).selectExpr(
        *roster_keys,
        "player_id",
        f"inline(array({joined_event_expr}, {left_event_expr}))",
    )
    changes_df = events_df.filter("run_ts IS NOT NULL AND previous_run_ts IS NOT NULL")
    return changes_df.selectExpr(
        *roster_keys, "run_ts", "player_id", "change_type", "previous_run_ts"
    )


def nationality_summary_history(
    spark: SparkSession, data_dir: Source, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Compute month-end totals per nationality in the target league, for every month with a run.

    A stat line's latest version in a month is valid until the month of its next version. Versions are pre-aggregated
    by validity interval, so only the aggregates are exploded across months.
    """
    entries_df = read_entries(
        spark, data_dir, [*STAT_LINE_KEY, "nationality", *_DELTA_COLUMNS.values()]
    ).filter(HAS_REQUIRED_IDS)
    with_month_df = silver.filter_league(entries_df, target.league_id).selectExpr(
        "*", f"{_RUN_MONTH} AS since"
    )
    versions_df = silver.enrich(
        dedup_by_key(with_month_df, [*PLAYER_FIRST_KEY, "since"], LOAD_ORDER_COLUMNS)
    ).selectExpr(
        "*",
        f"lead(since) OVER (PARTITION BY {', '.join(PLAYER_FIRST_KEY)} ORDER BY since) AS until",
    )
    measures = {
        "total_players": "count(*)",
        "qualified_players": f"count_if(minutes_played >= {target.min_minutes})",
        "total_goals": "sum(goals_total)",
        "total_assists": "sum(assists_total)",
        "total_minutes_played": "sum(minutes_played)",
    }
    intervals_df = grouped_summary(
        versions_df.filter(IS_ACTIVE), ["nationality", "since", "until"], measures
    )
    run_months = (
        read_records(spark, data_dir).selectExpr(f"collect_set({_RUN_MONTH})").scalar()
    )
    monthly_df = intervals_df.withColumn("month_start", explode(run_months))
    effective_df = monthly_df.filter(
        "month_start >= since AND (until IS NULL OR month_start < until)"
    )
    return grouped_summary(
        effective_df,
        ["month_start", "nationality"],
        {name: f"sum({name})" for name in measures},
    )


def _build_version_intervals(
    records_df: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each player's intervals of unchanged ``tracked_columns``, using the latest record per run timestamp."""
    observations_df = dedup_by_key(
        records_df.filter("player_id IS NOT NULL"),
        ["player_id", "run_ts"],
        ["record_id"],
    )
    return deduplicate_consecutive(
        observations_df, ["player_id"], ["run_ts"], tracked_columns
    )
