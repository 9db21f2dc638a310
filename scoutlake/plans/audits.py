"""Data quality audits and row count reconciliation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoutlake.checkpoints import materialize
from scoutlake.domain import silver
from scoutlake.domain.record import (
    FIELDS,
    FLAT_COLUMNS,
    STAT_LINE_KEY,
    PLAYER_FIRST_KEY,
)
from scoutlake.domain.silver import (
    IS_ACTIVE,
    LOAD_ORDER_COLUMNS,
    HAS_REQUIRED_IDS,
    SILVER_RULES,
)
from scoutlake.domain.target import DEFAULT_TARGET, Target
from scoutlake.functions.columns import clean_display, clean_key, extract_number
from scoutlake.functions.sql import sql_text, struct_of
from scoutlake.operators import quality
from scoutlake.operators.dedup import dedup_by_key
from scoutlake.operators.joins import join_on
from scoutlake.operators.quality import Rule
from scoutlake.operators.summaries import count_rows, grouped_summary
from scoutlake.plans.inputs import read_bronze, read_candidates, read_entries
from scoutlake.sources.dataset import Source, read_records, read_table
from scoutlake.sources.responses import list_teams


def quality_report(
    spark: SparkSession,
    data_dir: Source,
    league_id: int = DEFAULT_TARGET.league_id,
    rules: Sequence[Rule] = SILVER_RULES,
) -> DataFrame:
    """Count the league's stat lines that pass and fail each rule, without enforcing the rules."""
    candidates = read_candidates(spark, data_dir, silver.get_rule_columns(rules))
    return quality.quality_report(silver.filter_league(candidates, league_id), rules)


def quality_violations(
    spark: SparkSession, data_dir: Source, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """List each stat line's rule violations, with the bronze record ID for lineage."""
    candidates = read_candidates(
        spark, data_dir, ["minutes_played", *silver.get_rule_columns(rules)]
    )
    violations = quality.find_violations(candidates, rules)
    return violations.selectExpr(
        *STAT_LINE_KEY,
        "rule",
        "action",
        "record_id",
        f"{HAS_REQUIRED_IDS} AND {IS_ACTIVE} AS kept",
    )


def field_completeness(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report how often each flattened field is missing or unparseable per season, before nulls are filled."""
    fields = [name for name in FLAT_COLUMNS if name != "season"]
    measures = {"entries": "count(*)"} | {name: f"count({name})" for name in fields}
    counts = grouped_summary(read_entries(spark, data_dir), ["season"], measures)
    return counts.unpivot(["season", "entries"], None, "field", "filled").selectExpr(
        "season",
        "field",
        "entries",
        "entries - filled AS nulls",
        "nulls / entries * 100 AS null_percent",
    )


def measurement_formats(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Profile the raw height and weight formats, with the range of values parsed from each."""
    raw_values = read_records(spark, data_dir).selectExpr(
        "player.id AS player_id",
        "stack(2, 'height', player.height, 'weight', player.weight) AS (field, text)",
    )
    # Every run repeats a player's measurements, so aggregate duplicates before applying the regexes.
    distinct_values = count_rows(raw_values, ["player_id", "field", "text"]).selectExpr(
        "*",
        "regexp_replace(text, '[0-9]+', '9') AS shape",
        f"{extract_number('text')} AS value",
    )
    measures = {
        "records": "sum(row_count)",
        "players": "count(DISTINCT player_id)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return grouped_summary(distinct_values, ["field", "shape"], measures)


def unreadable_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List raw values that become null during cleaning, such as ``6,85`` or a count that overflows 32 bits."""
    text_cleaners = (clean_display, clean_key)
    parse_failure_exprs = [
        f"IF({field.source} IS NOT NULL AND {field.clean(field.source)} IS NULL, "
        f"struct('{field.name}' AS field, string({field.source}) AS raw_value), NULL)"
        for field in FIELDS
        if field.clean not in text_cleaners
    ]
    parse_failures = silver.explode_statistics(read_bronze(spark, data_dir)).selectExpr(
        f"inline(array_compact(array({', '.join(parse_failure_exprs)})))"
    )
    return count_rows(parse_failures, ["field", "raw_value"], "entries")


def key_spellings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List each raw spelling of the string grouping keys, with its cleaned value.

    ``padded`` flags keys that still have leading or trailing whitespace and therefore form a separate group.
    """
    keys = [field for field in FIELDS if field.clean is clean_key]
    pairs = ", ".join(f"'{field.name}', {field.source}" for field in keys)
    entries = silver.explode_statistics(
        read_bronze(spark, data_dir, [field.name for field in keys])
    )
    spellings = entries.selectExpr(
        f"stack({len(keys)}, {pairs}) AS (field, spelling)"
    ).filter("spelling IS NOT NULL")
    return count_rows(spellings, ["field", "spelling"], "entries").selectExpr(
        "*",
        f"{clean_key('spelling')} AS cleaned",
        r"cleaned RLIKE r'^\s|\s\z' AS padded",
    )


def records_without_entries(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the records and array elements that the explode drops per run, which downstream checks cannot detect."""
    records = read_bronze(spark, data_dir, ["season"]).selectExpr(
        "run_id",
        "array_size(statistics) AS elements",
        "array_size(array_compact(statistics)) AS entries",
    )
    measures = {
        "records": "count(*)",
        "records_without_entries": "count_if(coalesce(entries, 0) = 0)",
        "null_elements": "sum(coalesce(elements - entries, 0))",
        "entries": "sum(coalesce(entries, 0))",
    }
    return grouped_summary(records, ["run_id"], measures)


def duplicate_conflicts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find stat lines with conflicting totals in their latest run, where load order determined the silver row."""
    totals = ["minutes_played", "goals_total", "assists_total"]
    entries = silver.enrich(
        read_entries(spark, data_dir, [*STAT_LINE_KEY, *totals]).filter(
            HAS_REQUIRED_IDS
        )
    )
    bounds = {
        f"{agg}_{name}": f"{agg}({name})" for name in totals for agg in ("min", "max")
    }
    per_run = grouped_summary(
        entries, [*STAT_LINE_KEY, "run_ts"], {"copies": "count(*)"} | bounds
    )
    latest = dedup_by_key(per_run, PLAYER_FIRST_KEY, ["run_ts"])
    return latest.filter(" OR ".join(f"min_{name} < max_{name}" for name in totals))


def team_name_conflicts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find teams with multiple names and names shared by teams, which split or merge rows grouped by name."""
    entries = read_entries(spark, data_dir, ["team_id", "team_name", "season"]).dropna(
        subset=["team_id", "team_name"]
    )
    measures = {
        "entries": "count(*)",
        "first_season": "min(season)",
        "last_season": "max(season)",
    }
    pairs = materialize(grouped_summary(entries, ["team_id", "team_name"], measures))
    with_counts = join_on(
        pairs, count_rows(pairs, ["team_id"], "names_of_id"), ["team_id"]
    )
    with_counts = join_on(
        with_counts, count_rows(pairs, ["team_name"], "ids_of_name"), ["team_name"]
    )
    conflicts = with_counts.filter("names_of_id > 1 OR ids_of_name > 1")
    return conflicts.select(
        "team_id", "team_name", "names_of_id", "ids_of_name", *measures
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: Source, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Reconcile row counts across the bronze, silver and gold layers for each league."""
    entries = read_entries(
        spark, data_dir, [*STAT_LINE_KEY, "minutes_played", "nationality"]
    )
    in_cohort = f"nationality = {clean_key(sql_text(target.nationality))} AS in_cohort"
    latest = f"max({struct_of([*LOAD_ORDER_COLUMNS, 'minutes_played', in_cohort])})"
    lines = grouped_summary(
        entries, STAT_LINE_KEY, {"copies": "count(*)", "latest": latest}
    ).selectExpr("*", "latest.*")
    in_silver = f"{HAS_REQUIRED_IDS} AND {IS_ACTIVE}"
    measures = {
        "entries": "sum(copies)",
        "superseded": "sum(copies - 1)",
        "quarantined": f"count_if(NOT ({HAS_REQUIRED_IDS}))",
        "inactive": f"count_if({HAS_REQUIRED_IDS} AND ({IS_ACTIVE}) IS NOT TRUE)",
        "silver_rows": f"count_if({in_silver})",
        "cohort_rows": f"count_if({in_silver} AND in_cohort)",
        "qualified_rows": f"count_if({in_silver} AND in_cohort AND minutes_played >= {target.min_minutes})",
    }
    return grouped_summary(lines, ["league_id"], measures)


def bronze_completeness(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each non-empty run's listed teams with those loaded into bronze, flagging missing and unlisted ones."""
    records = read_records(spark, data_dir).withColumnRenamed(
        "roster_team_id", "team_id"
    )
    measures = {
        "records": "count(*)",
        "pages": "count(DISTINCT page)",
        "rescued": "count(_rescued_data)",
    }
    loaded = materialize(grouped_summary(records, ["run_id", "team_id"], measures))
    lookups = read_table(spark, data_dir, "team_responses").join(
        loaded.select("run_id").distinct(), "run_id", "semi"
    )
    listed = list_teams(lookups).selectExpr("*", "true AS listed")
    return loaded.join(listed, ["run_id", "team_id"], "full").selectExpr(
        "run_id",
        "team_id",
        "CASE WHEN records IS NULL THEN 'missing' WHEN listed THEN 'loaded' ELSE 'unlisted' END AS status",
        *(f"coalesce({name}, 0) AS {name}" for name in measures),
    )
