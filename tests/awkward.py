"""Randomly generated input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from scoutlake.domain.record import COUNTERS
from scoutlake.domain.target import SCORE_INPUTS
from tests.builders import (
    RUN,
    answer,
    bronze_row,
    entry,
    landed_line,
    league_lookup,
    page_request,
    record,
    team_lookup,
)

_INT32_MAX = 2**31 - 1
_BRONZE_RUNS = [
    datetime(2023, 11, 30, 23, 59, 59),
    datetime(2024, 2, 15),
    datetime(2024, 3, 31, 2, 30),
    datetime(2025, 1, 14, 2, 0, 0, 250000),
    datetime(2025, 1, 15),
    datetime(2025, 2, 15),
    RUN,
    datetime(2025, 4, 2),
]
_LANDED_RUNS = [
    RUN,
    datetime(2025, 4, 14, 23, 59, 59),
    datetime(2025, 4, 15, 0, 0, 0, 500000),
]
_MALFORMED_BODIES = [
    None,
    "<html>Bad gateway</html>",
    '{"errors": [], "response": [{"team": {"id": 5}}',
    "[]",
    "{} {}",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "raw_players": _bronze(rng),
        "landing_lines": [_random_landed_line(rng) for _ in range(150)],
        "player_pages": _with_duplicates(
            rng, [_random_page_request(rng) for _ in range(200)]
        ),
        "league_responses": _with_duplicates(
            rng, [_random_league_lookup(rng, run_id) for run_id in range(1, 15)]
        ),
        "team_responses": _with_duplicates(
            rng,
            [
                _random_team_lookup(rng, run_id)
                for run_id in range(1, 18)
                if run_id != 6
            ],
        ),
        "cohort_targets": [
            {"target_id": 1},
            {
                "target_id": 2,
                "league_id": 135,
                "nationality": " COLOMBIA",
                "min_minutes": 900,
            },
            {"target_id": 3, "nationality": " Côte d'Ambre ", "min_minutes": -5},
            {"target_id": 4, "league_id": 2**33, "min_minutes": 1},
            {"target_id": 5, "nationality": "colmbia"},
        ],
        "weight_sets": [
            {"set_name": name, "position_name": position}
            | {
                f"w_{metric}": rng.choice([None, 0.0, 0.25, 0.5, -0.125])
                for metric in SCORE_INPUTS
            }
            for name, positions in {
                "odd": ["Attacker", "coach"],
                "full": ["attacker", "goalkeeper"],
            }.items()
            for position in positions
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_entry(
    rng: Random, league_ids: list[int | None], base_team_id: int
) -> dict | None:
    choice = rng.choice
    outliers = [_INT32_MAX, 2**32, -3] if rng.random() < 0.03 else []
    values = {
        name: choice([None, 0, 1, 2, 3, 8, 40, *outliers]) for name in COUNTERS
    } | {
        "league_id": choice(league_ids),
        "league_name": choice(["Top Flight", " TOP FLIGHT", None]),
        "team_id": choice(
            [base_team_id, base_team_id, base_team_id, base_team_id + 1, None]
        ),
        "team_name": choice(
            [
                f"Club {base_team_id}",
                f" club {base_team_id} ",
                "Unión",
                "Unión\t",
                "",
                None,
            ]
        ),
        "season": choice([2021, 2022, 2023, 2023, 2024, 2024, None, 2**40]),
        "minutes_played": choice(
            [None, 0, -10, 45, 500, 899, 900, 900, 1800, 2700, *outliers]
        ),
        "position": choice(
            [
                "Attacker",
                "midfielder ",
                "DEFENDER",
                "Goalkeeper",
                "Goalkeeper",
                "Coach",
                None,
            ]
        ),
        "rating": choice(["6.5", "7.005", " 7.25 ", "6,85", "", "NaN", "1e999", None]),
        "pass_accuracy_percent": choice([None, -1, 0, 60, 85, 100, 101]),
    }
    nested = entry(**values)
    return choice(
        [nested] * 12
        + [None, {}, nested | {"games": None}, nested | {"team": None, "goals": None}]
    )


def _random_record(rng: Random) -> dict:
    choice = rng.choice
    player_id = choice(
        [
            5,
            rng.randrange(-3, 50),
            choice([rng.randrange(50), rng.randrange(50), 2**40, None]),
        ]
    )
    league_ids = [137, 2**33, None] + [135] * (0 if player_id is None else 6)
    entries = [
        _random_entry(rng, league_ids, (player_id or 0) % 7 * 3 // 2)
        for _ in range(choice([0, 1, 1, 2, 5]))
    ]
    content = record(
        player_id,
        *entries,
        name=choice([f" P{player_id}", f"P{player_id}", None]),
        firstname=choice(["Ana", "ANA ", "", None]),
        lastname=f"Family {(player_id or 0) // 3}",
        age=choice([19, 30, None, 2**35]),
        nationality=choice(
            ["Colombia"] * 4 + [" COLOMBIA ", "Colombia\t", "Côte d'Ambre", "", None]
        ),
        height=choice(["185 cm", "185", "1.85 m", "n/a", "", "99999999999 cm", None]),
        weight=choice(["80 kg", "80 kg", "080", None]),
        injured=choice([True, True, False, None]),
        photo=choice(
            [f"photo/{player_id}"] * 9 + [f"photo/{(player_id or 0) + 1}", "", None]
        ),
    )
    return choice(
        [content] * 20
        + [content | {"statistics": None}, {"player": None, "statistics": []}]
    )


def _bronze(rng: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        content, roster_team_id = _random_record(rng), rng.choice([1, 1, 2, 3])
        for _ in range(rng.choice([1, 1, 1, 3])):
            run_ts = rng.choice(_BRONZE_RUNS)
            columns = {
                "run_id": rng.randrange(1, 8),
                "loaded_at": run_ts
                + timedelta(seconds=rng.choice([0, 0, -0.5, 86_400.5, 86_401, 4e7])),
                "roster_team_id": roster_team_id,
                "page": rng.randrange(1, 4),
                "_rescued_data": rng.choice([None] * 15 + ['{"player": {"id']),
            }
            rows += [
                bronze_row(content, run_ts, **columns)
                for _ in range(rng.choice([1, 1, 2]))
            ]
    rng.shuffle(rows)
    return rows


def _random_api_record(rng: Random) -> dict:
    content = _random_record(rng)
    if content["player"]:
        schema_drift_cases = [
            {"age": "27"},
            {"injured": "no"},
            {"height": 185},
            {"foot": "left"},
        ]
        content["player"] |= rng.choice([{}] * 6 + schema_drift_cases)
    if rng.random() < 0.1:
        content["statistics"] = [
            entry(league_id=137, minutes_played=81.0),
            entry(league_id=138, saves="3"),
        ]
    return content


def _random_landed_line(rng: Random) -> dict:
    text = json.dumps(_random_api_record(rng))
    run_ts = rng.choice(_LANDED_RUNS)
    name = f"team_{rng.randrange(3)}_page_1_{run_ts:%Y%m%d_%H%M%S}.json"
    invalid_paths = [
        f"x{name}",
        f"a/team_{'9' * 20}_page_2_{run_ts:%Y%m%d}_996100.json",
    ]
    return landed_line(
        rng.choice(
            [text] * 14 + [text[:-9], text + text, f"[{text}]", "", " \t", "null", "{}"]
        ),
        run_ts,
        file_path=rng.choice(
            [f"top_flight_2024/{name}", f"a/b/{name}", name, *invalid_paths]
        ),
        landed_at=rng.choice([run_ts] * 9 + [datetime(2025, 4, 22)]),
    )


def _random_page_request(rng: Random) -> dict:
    choice = rng.choice
    errors = choice(
        [[], {}, "", None] * 3
        + [{"plan": "Page parameter above 3"}, ["bad page parameter"], "[]"]
    )
    records = [_random_api_record(rng) for _ in range(choice([0, 1, 3]))]
    body = answer(
        *records, total=choice([1, 2, 3, 3, 4, 2**40, 0, "3", 2.0, None]), errors=errors
    )
    return page_request(
        choice([body] * 15 + _MALFORMED_BODIES),
        team_id=choice([1, 1, 2, 3]),
        page=choice([0, 1, 1, 1, 2, 2, 3, 4]),
        second=rng.randrange(-30, 30) * 60
        + choice([0, 0, 0, 0.001, 30])
        - choice([0, 7200]),
        run_id=choice([1, 1, 1, 2, 3, 4, 5, 6]),
        account_id=choice([1, 1, 1, 2]),
    )


def _random_league_lookup(rng: Random, run_id: int) -> dict:
    valid_body = answer({"league": {"id": 135}}, {"league": {"id": 136}})
    invalid_bodies = [
        answer(),
        answer(None, {"league": {"id": 1}}),
        answer({"league": {"id": "135"}}),
        *_MALFORMED_BODIES,
    ]
    body = valid_body if run_id % 3 else rng.choice(invalid_bodies)
    return league_lookup(
        run_id, body, league_name=rng.choice(["Top Flight", " TOP  FLIGHT"])
    )


def _random_team_lookup(rng: Random, run_id: int) -> dict:
    teams_body = answer(
        {"team": {"id": 1}},
        {"team": {"id": 1}},
        7,
        {"team": None},
        {"team": {"id": run_id}},
    )
    return team_lookup(
        run_id, teams_body if run_id % 4 else rng.choice([answer(), *_MALFORMED_BODIES])
    )
