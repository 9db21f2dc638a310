"""Silver layer: the latest, cleaned version of every stat line."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from scoutlake.domain.record import (
    COUNTERS,
    FLAT_COLUMNS,
    STAT_LINE_KEY,
    PLAYER_FIRST_KEY,
    RATES,
    SILVER_COLUMNS,
    get_source_fields,
)
from scoutlake.domain.target import POSITIONS
from scoutlake.functions.columns import add_measures
from scoutlake.functions.sql import sql_text
from scoutlake.operators.dedup import dedup_by_key, top_per_key_with_ties
from scoutlake.operators.flatten import (
    derive_rates,
    drop_null_entries,
    explode_entries,
    fill_counters,
    flatten_fields,
)
from scoutlake.operators.quality import (
    Rule,
    expect_at_most,
    expect_drop,
    expect_fail,
    expect_implication,
    expect_nullable_range,
)

# Orderings that determine the latest entry. Records landed without metadata have no load sequence number, so ties
# within a run are broken by the highest column values, which is independent of file layout and read order.
LOAD_ORDER_COLUMNS = ("run_ts", "record_id", "entry_no")
CONTENT_ORDER_COLUMNS = (
    "run_ts",
    *(name for name in FLAT_COLUMNS if name not in STAT_LINE_KEY),
)

# Records arrive by roster, so merge targets are partitioned by season and team bucket.
# Teams with adjacent ids share a bucket, and a season's bucket count grows with its team count, up to a cap.
# Each partition costs a file, a listing and two renames per merge, so past the cap, buckets grow to multiple files.
TEAM_PARTITION_COLUMNS = ("season", "team_bucket")
TEAM_BUCKETS = 32
TEAM_BUCKET = f"int(pmod(team_id DIV 64, {TEAM_BUCKETS})) AS team_bucket"

HAS_REQUIRED_IDS = "league_id IS NOT NULL AND player_id IS NOT NULL"
IS_ACTIVE = "minutes_played > 0"
GOAL_CONTRIBUTIONS = add_measures("goals_total", "assists_total")
HAS_KNOWN_POSITION = f"position IN ({', '.join(map(sql_text, POSITIONS))})"

# Hold out all stat lines of every fifth player from training, so that models are evaluated on unseen players.
IS_HOLDOUT = "(player_id % 5 = 0)"

# Standard data quality rules for a stat line: one fails the job, one drops the row, and five only count violations.
VALID_PLAYER_ID = expect_fail("valid_player_id", "player_id IS NOT NULL")
SILVER_RULES = (
    VALID_PLAYER_ID,
    expect_drop("active_players_only", IS_ACTIVE),
    expect_at_most("valid_shot_consistency", "shots_on_target", "shots_total"),
    expect_at_most(
        "valid_dribble_consistency", "dribbles_successful", "dribble_attempts"
    ),
    expect_at_most("valid_duel_consistency", "duels_won", "duels_total"),
    expect_nullable_range("valid_pass_accuracy", "pass_accuracy_percent", 0, 100),
    expect_implication("valid_minutes_if_appeared", "appearances <> 0", IS_ACTIVE),
)


def get_rule_columns(rules: Iterable[Rule]) -> list[str]:
    """Return the silver columns whose names appear in the rules' conditions."""
    tokens = {
        token for rule in rules for token in re.findall(r"\w+", rule.condition.lower())
    }
    return [name for name in SILVER_COLUMNS if name in tokens]


def explode_statistics(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``statistics`` into one row per non-null element, with ``player``, ``entry``, ``entry_no`` and ``keep``.

    Other columns are dropped because a field added to the API later could collide with a flattened column name.
    """
    lineage_columns = [name for name in keep if name not in ("entry_no", *FLAT_COLUMNS)]
    records = bronze.selectExpr(
        *lineage_columns,
        *(name for name in bronze.columns if name in ("player", "statistics")),
    )
    return drop_null_entries(explode_entries(records, "statistics"))


def flatten_statistics(
    bronze: DataFrame,
    columns: Iterable[str] = FLAT_COLUMNS,
    keep: Sequence[str] = LOAD_ORDER_COLUMNS,
) -> DataFrame:
    """Flatten each statistics entry into a cleaned row with the source fields of ``columns``. Nulls are not filled."""
    return flatten_fields(
        explode_statistics(bronze, keep), get_source_fields(columns), keep
    )


def filter_league(entries: DataFrame, league_id: int) -> DataFrame:
    """Filter entries to the given league."""
    return entries.filter(f"league_id = {int(league_id)}")


def candidates(
    bronze: DataFrame,
    columns: Iterable[str] = FLAT_COLUMNS,
    order_by: Sequence[str] = LOAD_ORDER_COLUMNS,
    per: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the latest entry for each stat line, cleaned and enriched, before data quality rules are applied.

    Each run is a snapshot of a player's totals, so the latest entry supersedes the others even if it has no minutes.
    Most entries are superseded, so only the key is cleaned before deduplication. Flattened columns at the end of
    ``order_by`` are tie-breakers, cleaned and compared only for entries that tie on all preceding columns. A
    downstream filter on the key, such as a league filter, is still pushed down below the shuffle.

    ``per`` lists ``bronze`` columns, such as a period, to add to the deduplication key.
    Columns in ``carry`` are passed through unchanged.
    """
    dedup_key = [*PLAYER_FIRST_KEY, *per]
    tiebreakers = [name for name in order_by if name in FLAT_COLUMNS]
    keep_columns = list(dict.fromkeys([*order_by, *STAT_LINE_KEY, *per, *carry]))
    entries = flatten_fields(
        explode_statistics(bronze, keep_columns),
        get_source_fields(STAT_LINE_KEY),
        keep=["*"],
    )
    if tiebreakers:
        tied_entries = top_per_key_with_ties(
            entries, dedup_key, order_by[: -len(tiebreakers)]
        )
        entries = flatten_fields(
            tied_entries, get_source_fields(tiebreakers), keep=["*"]
        )
    remaining_fields = [
        field
        for field in get_source_fields(columns)
        if field.name not in (*STAT_LINE_KEY, *tiebreakers)
    ]
    return enrich(
        flatten_fields(
            dedup_by_key(entries, dedup_key, order_by),
            remaining_fields,
            keep=keep_columns,
        )
    )


def enrich(entries: DataFrame) -> DataFrame:
    """Fill null counters with 0 and derive every rate whose input columns are present."""
    available_columns = set(entries.columns)
    rates = [
        rate
        for rate in RATES
        if {rate.numerator, rate.denominator} <= available_columns
    ]
    return derive_rates(fill_counters(entries, COUNTERS), rates)


def silver_rows(
    bronze: DataFrame, columns: Iterable[str] = SILVER_COLUMNS
) -> DataFrame:
    """Select the key, minutes and ``columns`` from candidates with a league id, a player id and positive minutes."""
    output_columns = {*STAT_LINE_KEY, "minutes_played", *columns}
    valid_df = candidates(bronze, output_columns).filter(
        f"{HAS_REQUIRED_IDS} AND {IS_ACTIVE}"
    )
    return valid_df.selectExpr(
        *(name for name in SILVER_COLUMNS if name in output_columns)
    )
