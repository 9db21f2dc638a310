"""Schema of the API's player record and its mapping to flattened columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from scoutlake.functions.columns import (
    cast_numeric,
    clean_display,
    clean_key,
    extract_number,
    finite_number,
)
from scoutlake.operators.flatten import Field, Rate

_INT, _TEXT = LongType(), StringType()

# API field names and their JSON types. "appearences" and "commited" are misspelled in the API itself.
_PLAYER_LAYOUT = {
    "id": _INT,
    "name": _TEXT,
    "firstname": _TEXT,
    "lastname": _TEXT,
    "age": _INT,
    "nationality": _TEXT,
    "height": _TEXT,
    "weight": _TEXT,
    "injured": BooleanType(),
    "photo": _TEXT,
}
_ENTRY_LAYOUT = {
    "team": {"id": _INT, "name": _TEXT, "logo": _TEXT},
    "league": {"id": _INT, "name": _TEXT, "country": _TEXT, "season": _INT},
    "games": {
        "appearences": _INT,
        "lineups": _INT,
        "minutes": _INT,
        "number": _INT,
        "position": _TEXT,
        "rating": _TEXT,
    },
    "substitutes": {"in": _INT, "out": _INT},
    "shots": {"total": _INT, "on": _INT},
    "goals": {"total": _INT, "saves": _INT, "conceded": _INT, "assists": _INT},
    "passes": {"total": _INT, "key": _INT, "accuracy": _INT},
    "tackles": {"total": _INT, "interceptions": _INT, "blocks": _INT},
    "duels": {"total": _INT, "won": _INT},
    "dribbles": {"attempts": _INT, "success": _INT, "past": _TEXT},
    "fouls": {"committed": _INT, "drawn": _INT},
    "cards": {"yellow": _INT, "red": _INT},
    "penalty": {
        "saved": _INT,
        "missed": _INT,
        "scored": _INT,
        "won": _TEXT,
        "commited": _TEXT,
    },
}

_cast_id = partial(cast_numeric, sql_type="BIGINT")


def _cast_counter(value: str) -> str:
    """Cast a season-to-date counter. Unlike other numeric fields, null counters are later filled with 0."""
    return cast_numeric(value)


# Flattened columns in table order. "entry" is one element of a record's statistics array.
FIELDS = (
    Field("player_id", "player.id", _cast_id),
    Field("player_name", "player.name", clean_display),
    Field("first_name", "player.firstname", clean_display),
    Field("last_name", "player.lastname", clean_display),
    Field("age", "player.age", cast_numeric),
    Field("height_cm", "player.height", extract_number),
    Field("weight_kg", "player.weight", extract_number),
    Field("nationality", "player.nationality", clean_key),
    Field("team_id", "entry.team.id", _cast_id),
    Field("team_name", "entry.team.name", clean_key),
    Field("league_id", "entry.league.id", _cast_id),
    Field("league_name", "entry.league.name", clean_key),
    Field("season", "entry.league.season", cast_numeric),
    Field("appearances", "entry.games.appearences", _cast_counter),
    Field("lineups", "entry.games.lineups", _cast_counter),
    Field("minutes_played", "entry.games.minutes", _cast_counter),
    Field("sub_in", "entry.substitutes.in", _cast_counter),
    Field("sub_out", "entry.substitutes.out", _cast_counter),
    Field("position", "entry.games.position", clean_key),
    Field("rating", "entry.games.rating", finite_number),
    Field("goals_total", "entry.goals.total", _cast_counter),
    Field("assists_total", "entry.goals.assists", _cast_counter),
    Field("shots_total", "entry.shots.total", _cast_counter),
    Field("shots_on_target", "entry.shots.on", _cast_counter),
    Field("penalties_scored", "entry.penalty.scored", _cast_counter),
    Field("penalties_missed", "entry.penalty.missed", _cast_counter),
    Field("passes_total", "entry.passes.total", _cast_counter),
    Field("key_passes", "entry.passes.key", _cast_counter),
    Field("pass_accuracy_percent", "entry.passes.accuracy", cast_numeric),
    Field("dribble_attempts", "entry.dribbles.attempts", _cast_counter),
    Field("dribbles_successful", "entry.dribbles.success", _cast_counter),
    Field("duels_total", "entry.duels.total", _cast_counter),
    Field("duels_won", "entry.duels.won", _cast_counter),
    Field("tackles_total", "entry.tackles.total", _cast_counter),
    Field("interceptions", "entry.tackles.interceptions", _cast_counter),
    Field("blocks", "entry.tackles.blocks", _cast_counter),
    Field("fouls_committed", "entry.fouls.committed", _cast_counter),
    Field("fouls_drawn", "entry.fouls.drawn", _cast_counter),
    Field("yellow_cards", "entry.cards.yellow", _cast_counter),
    Field("red_cards", "entry.cards.red", _cast_counter),
    Field("goals_conceded", "entry.goals.conceded", _cast_counter),
    Field("saves", "entry.goals.saves", _cast_counter),
    Field("penalties_saved", "entry.penalty.saved", _cast_counter),
)

RATES = (
    Rate("shot_accuracy_percent", "shots_on_target", "shots_total", 100),
    Rate("dribble_success_rate", "dribbles_successful", "dribble_attempts", 100),
    Rate("duel_win_rate", "duels_won", "duels_total", 100),
    Rate("goal_conversion_rate", "goals_total", "shots_total", 100),
    Rate("minutes_per_goal", "minutes_played", "goals_total"),
)

FLAT_COLUMNS = tuple(field.name for field in FIELDS)
COUNTERS = tuple(field.name for field in FIELDS if field.clean is _cast_counter)
SILVER_COLUMNS = FLAT_COLUMNS + tuple(rate.name for rate in RATES)

# A stat line is one player's totals for one team in one competition and season.
STAT_LINE_KEY = ("league_id", "player_id", "team_id", "season")
# The same key reordered for window functions, which sort fastest with a high-cardinality column first.
PLAYER_FIRST_KEY = ("player_id", "league_id", "team_id", "season")


def get_source_fields(columns: Iterable[str]) -> list[Field]:
    """Return the flattened fields needed to derive the given silver ``columns``, in table order."""
    required_columns = set(columns)
    if unknown := required_columns.difference(SILVER_COLUMNS):
        raise ValueError(f"Not silver columns: {', '.join(sorted(unknown))}")
    required_columns.update(
        *[
            (rate.numerator, rate.denominator)
            for rate in RATES
            if rate.name in required_columns
        ]
    )
    return [field for field in FIELDS if field.name in required_columns]


def record_schema(paths: Iterable[str] | None = None) -> StructType:
    """Return the record schema, optionally pruned to ``paths`` such as ``entry.games.minutes``."""
    selected_paths = None if paths is None else set(paths)
    player = _build_struct_type(_PLAYER_LAYOUT, "player", selected_paths)
    entry = _build_struct_type(_ENTRY_LAYOUT, "entry", selected_paths)
    field_specs = [("player", player, player), ("statistics", ArrayType(entry), entry)]
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type, struct in field_specs
            if struct.fields
        ]
    )


def _build_struct_type(
    layout: Mapping[str, Mapping | DataType],
    prefix: str,
    selected_paths: set[str] | None,
) -> StructType:
    struct = StructType()
    for key, field_type in layout.items():
        path = f"{prefix}.{key}"
        if isinstance(field_type, Mapping):
            if (nested := _build_struct_type(field_type, path, selected_paths)).fields:
                struct.add(key, nested)
        elif selected_paths is None or path in selected_paths:
            struct.add(key, field_type)
    return struct
