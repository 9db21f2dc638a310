"""Jobs that load landing zone data into bronze, manage schema evolution and quarantine bad records."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from scoutlake.checkpoints import materialize
from scoutlake.domain.record import STAT_LINE_KEY, record_schema
from scoutlake.functions.sql import case_by_category, sql_name
from scoutlake.functions.times import sql_time
from scoutlake.operators.quality import require_non_empty
from scoutlake.operators.summaries import count_rows, grouped_summary
from scoutlake.plans.cleaning import build_all_leagues
from scoutlake.plans.extraction import (
    extract_live,
    store_rosters,
    validate_live,
    validate_runs,
    get_teams_to_fetch,
)
from scoutlake.session import create_local_df, ensure_parallelism
from scoutlake.sources.bronze import BronzeTable, parse_lines
from scoutlake.sources.dataset import Source, read_table
from scoutlake.sources.lakehouse import AUDIT, Lakehouse, Table
from scoutlake.sources.landing import LandingZone
from scoutlake.sources.league_seasons import (
    PARENT_FOLDER_SQL,
    LeagueSeasonStore,
    league_season,
)
from scoutlake.sources.schemas import (
    LeafField,
    SchemaStore,
    evolve_schema,
    infer_schema,
    has_value_at_path,
    iter_leaf_fields,
)
from scoutlake.sources.service import Fetch, Pace
from scoutlake.streaming.loading import ingest_incremental

BAD_LINES = Table(
    AUDIT,
    "bad_lines",
    "Landed lines that are no JSON object or hold a value of a wrong type.",
)

_NEW_FIELD_SCHEMA = "path string, data_type string, first_run_ts timestamp_ntz"

# Summary columns the load jobs return for each bronze row. Only minutes need to be read from the statistics array.
_RECORD_SUMMARY_COLUMNS = (
    "run_ts",
    "player.id AS player_id",
    "player.name AS player_name",
    "player.age AS age",
    "array_size(statistics.games.minutes) AS entries",
    """IF(array_max(statistics.games.minutes) IS NULL, NULL,
          aggregate(array_compact(statistics.games.minutes), 0L, (sum, m) -> try_add(sum, m))) AS minutes""",
)


def load_pages(lake: Lakehouse, accepted_pages_df: DataFrame) -> DataFrame:
    """Land pages, load them into bronze and return the table. Previously landed pages add no rows."""
    landing = LandingZone(lake)
    landing.land_pages(accepted_pages_df)
    return ingest_incremental(landing, BronzeTable(lake))


def ingest_live(
    lake: Lakehouse, runs_df: DataFrame, fetch: Fetch, rate_limits: Pace
) -> DataFrame:
    """Run end-to-end ingestion from the live API (validate, extract, land and load) and return bronze.

    ``runs_df`` has one row per league and season to fetch: run_id, run_ts, league_name, country and season.
    Misconfigured runs are skipped, and an error is raised if no teams remain to fetch.
    After a failure or quota exhaustion, repeating the call resumes from the stored responses.
    """
    targets_df = validate_live(lake, runs_df, fetch, rate_limits)
    error_message = (
        targets_df.selectExpr("min(message)").first()[0] or "No run was given."
    )
    teams_df = require_non_empty(get_teams_to_fetch(targets_df), error_message).select(
        "run_id", "run_ts", "team_id", "season"
    )
    return load_pages(
        lake, extract_live(lake, teams_df, fetch, rate_limits).accepted_pages
    )


def service_to_bronze(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the logged responses (validate, extract, land and load) and return a summary of each bronze row."""
    bronze_df = _ingest_logged_responses(lake or Lakehouse.scratch(spark), data_dir)
    return bronze_df.selectExpr(
        *_RECORD_SUMMARY_COLUMNS, "_rescued_data IS NOT NULL AS rescued"
    )


def service_to_silver(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the logged responses, then build the all-leagues silver table using only the stored bronze table.

    Each stat line keeps the run, roster and page of its source record for lineage.
    """
    lake = lake or Lakehouse.scratch(spark)
    lineage_columns = ["run_id", "run_ts", "roster_team_id", "roster_season", "page"]
    silver_df = build_all_leagues(
        lake, _ingest_logged_responses(lake, data_dir), carry=lineage_columns
    )
    return silver_df.select(
        *STAT_LINE_KEY,
        "player_name",
        "minutes_played",
        "goals_total",
        "rating",
        *lineage_columns,
    )


def _ingest_logged_responses(lake: Lakehouse, data_dir: Source) -> DataFrame:
    lookup_dfs = (
        read_table(lake.spark, data_dir, name)
        for name in ("league_responses", "team_responses")
    )
    teams_df = get_teams_to_fetch(validate_runs(lake, *lookup_dfs))
    return load_pages(
        lake,
        store_rosters(
            lake, read_table(lake.spark, data_dir, "player_pages"), teams_df
        ).accepted_pages,
    )


def ingest_per_league_season(
    spark: SparkSession,
    data_dir: Source,
    initial_folders: Collection[str] | None = None,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Land each league and season separately, ingest them in two loads and return per-folder counts after each.

    The first load covers ``initial_folders`` (by default the folder with the most lines), the second all folders.
    """
    store = LeagueSeasonStore(lake or Lakehouse.scratch(spark))
    lines_df = read_table(spark, data_dir, "landing_lines")
    store.land(lines_df)
    folders_df = materialize(
        count_rows(lines_df.selectExpr(f"{PARENT_FOLDER_SQL} AS folder"), ["folder"])
    )
    if initial_folders is None:
        initial_folders = [
            row.folder
            for row in folders_df.orderBy(desc("row_count"), "folder").take(1)
        ]
    loads = {1: store.load(initial_folders), 2: store.load()}
    counts_df = materialize(_counts_after_loads(store.read(), loads))

    folder_keys_df = folders_df.selectExpr(
        "folder", f"{league_season('folder')} AS league_season"
    )
    load_structs_sql = ", ".join(
        f"""struct({n} AS load_no, folder, rows_{n} - rows_{n - 1} AS rows_added,
                   rows_{n} AS rows_total, rescued_{n} AS rescued, players_{n} AS players)"""
        for n in loads
    )
    return (
        folder_keys_df.join(counts_df, "league_season", "left")
        .fillna(0)
        .selectExpr(f"inline(array({load_structs_sql}))")
    )


def _counts_after_loads(
    bronze_df: DataFrame, loads: Mapping[int, Collection[str]]
) -> DataFrame:
    """Compute cumulative ``rows_<n>``, ``rescued_<n>`` and ``players_<n>`` per league and season after each load n.

    ``loads`` holds the ``load_id`` values of the latest loads, and ``rows_0`` counts the rows that predate them.
    Stored rows are immutable and tagged with their load id, so a single scan yields the counts for every load.
    """
    load_no_by_id = {
        load_id: str(n) for n, load_ids in loads.items() for load_id in load_ids
    }
    load_no_expr = f"{case_by_category('load_id', load_no_by_id, '0')} AS load_no"
    records_df = bronze_df.selectExpr(
        "league_season", "player.id AS player_id", "_rescued_data", load_no_expr
    )
    row_count_exprs = {"rows_0": "count_if(load_no = 0)"}
    player_count_exprs = {}
    for n in loads:
        row_count_exprs[f"rows_{n}"] = f"count_if(load_no <= {n})"
        row_count_exprs[f"rescued_{n}"] = (
            f"count_if(load_no <= {n} AND _rescued_data IS NOT NULL)"
        )
        player_count_exprs[f"players_{n}"] = (
            f"count_if(rows_{n} > 0 AND player_id IS NOT NULL)"
        )
    per_player_df = grouped_summary(
        records_df, ["league_season", "player_id"], row_count_exprs
    )
    return grouped_summary(
        per_player_df,
        ["league_season"],
        player_count_exprs | {name: f"sum({name})" for name in row_count_exprs},
    )


def ingest_bronze(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Land lines as files and stream them into bronze, the backlog first and then the latest run."""
    lake = lake or Lakehouse.scratch(spark)
    landing = LandingZone(lake)
    bronze_table = BronzeTable(lake)
    backlog_df, latest_run_df = split_latest_run(
        read_table(spark, data_dir, "landing_lines")
    )
    landing.land_lines(backlog_df)
    ingest_incremental(landing, bronze_table)
    landing.land_lines(latest_run_df)
    return ingest_incremental(landing, bronze_table).selectExpr(
        *_RECORD_SUMMARY_COLUMNS, "_rescued_data"
    )


def split_latest_run(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those from earlier runs and those with the latest ``run_ts``."""
    latest_run_ts = lines_df.selectExpr("max(run_ts)").first()[0]
    is_latest_run = f"run_ts = {sql_time(latest_run_ts)}" if latest_run_ts else "false"
    return lines_df.filter(f"NOT ({is_latest_run})"), lines_df.filter(is_latest_run)


def infer_json_schema(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Infer the nested schema of all landed records, store it, and list the stored paths with their types."""
    store = SchemaStore(lake or Lakehouse.scratch(spark), "landing_lines")
    store.save(
        infer_schema(ensure_parallelism(read_table(spark, data_dir, "landing_lines")))
    )
    field_rows = [
        (leaf.path, leaf.data_type.simpleString())
        for leaf in iter_leaf_fields(store.load())
    ]
    return create_local_df(spark, field_rows, "path string, data_type string")


def pending_schema_changes(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """List the fields that loading the landed lines would add to bronze, without loading anything."""
    current_schema = BronzeTable(lake).record_schema() if lake else record_schema()
    existing_paths = {leaf.steps for leaf in iter_leaf_fields(current_schema)}
    evolved_schema = evolve_schema(
        current_schema, ensure_parallelism(read_table(spark, data_dir, "landing_lines"))
    )
    return create_local_df(
        spark,
        [
            _describe_field(leaf)
            for leaf in iter_leaf_fields(evolved_schema)
            if leaf.steps not in existing_paths
        ],
        _NEW_FIELD_SCHEMA,
    )


def evolve_bronze_schema(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the lines into bronze one run at a time, and list the fields added by schema evolution."""
    lake = lake or Lakehouse.scratch(spark)
    landing = LandingZone(lake)
    bronze_table = BronzeTable(lake)
    landing.land_lines(read_table(spark, data_dir, "landing_lines"))
    ingest_incremental(landing, bronze_table, run_by_run=True)
    return list_added_fields(bronze_table)


def list_added_fields(bronze_table: BronzeTable) -> DataFrame:
    """List each field added to bronze, with the run that introduced it and its non-null and null row counts."""
    field_pairs = zip(
        iter_leaf_fields(bronze_table.record_schema()),
        iter_leaf_fields(bronze_table.column_schema()),
        strict=True,
    )
    added_fields = [
        (leaf, column.steps) for leaf, column in field_pairs if leaf.first_run_ts
    ]
    count_exprs = [
        count_if(has_value_at_path(col(sql_name(path_parts[0])), path_parts[1:]))
        for _, path_parts in added_fields
    ]
    total_rows, *non_null_counts = (
        bronze_table.read().agg(F.count("*"), *count_exprs).first()
    )
    report_rows = [
        (*_describe_field(leaf), count, total_rows - count)
        for (leaf, _), count in zip(added_fields, non_null_counts, strict=True)
    ]
    return create_local_df(
        bronze_table.lake.spark,
        report_rows,
        f"{_NEW_FIELD_SCHEMA}, rows_filled bigint, rows_null bigint",
    )


def _describe_field(leaf: LeafField) -> tuple:
    return leaf.path, leaf.data_type.simpleString(), leaf.first_run_ts


def rescue_bad_records(
    spark: SparkSession, data_dir: Source, lake: Lakehouse | None = None
) -> DataFrame:
    """Quarantine landed lines that are malformed or have a type mismatch, keeping their full text for auditing."""
    parsed_df = parse_lines(
        ensure_parallelism(read_table(spark, data_dir, "landing_lines"))
    )
    return (lake or Lakehouse.scratch(spark)).write(bad_lines(parsed_df), BAD_LINES)


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return each invalid line's source location, failure reason, player id and raw text."""
    return parsed_df.filter("fault IS NOT NULL").selectExpr(
        "file_path",
        "line_no",
        "run_ts",
        "fault AS reason",
        "parsed.player.id AS player_id",
        "line_text AS _rescued_data",
    )
