"""Builders for small input tables from plain Python rows. All people, clubs and API responses are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scoutlake.domain.record import FIELDS, record_schema
from scoutlake.sources.dataset import RAW_PLAYERS, SCHEMAS, table_path

RUN = datetime(2025, 3, 30, 2, 0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FIELD_PATHS = {field.name: field.path.split(".")[1:] for field in FIELDS}
_id_counter = count(1)


def day(offset: int) -> datetime:
    """Return the run timestamp ``offset`` days after ``RUN``."""
    return RUN + timedelta(days=offset)


def entry(**values) -> dict:
    """Build a nested statistics entry from flat column names."""
    nested: dict = {}
    for name, value in (
        {"league_id": 135, "team_id": 1, "season": 2024, "minutes_played": 900} | values
    ).items():
        group, key = _FIELD_PATHS[name]
        nested.setdefault(group, {})[key] = value
    return nested


def record(player_id: int | None, *entries: dict | None, **player_fields) -> dict:
    """Build a player record in the API's format."""
    defaults = {"id": player_id, "name": f"P{player_id}", "nationality": "Colombia"}
    return {"player": defaults | player_fields, "statistics": list(entries)}


def bronze_row(content: dict, run_ts: datetime = RUN, **columns) -> dict:
    """Build a raw_players row. Record IDs increase with each call."""
    lineage = {
        "record_id": next(_id_counter),
        "run_id": 1,
        "run_ts": run_ts,
        "loaded_at": run_ts,
    }
    return (
        lineage
        | {"roster_team_id": 1, "roster_season": 2024, "page": 1}
        | content
        | columns
    )


def landed_line(content: dict | str, run_ts: datetime = RUN, **columns) -> dict:
    """Build a landing_lines row."""
    return {
        "file_path": f"test_league_2024/team_1_page_1_{run_ts:%Y%m%d_%H%M%S}.json",
        "line_no": next(_id_counter),
        "run_id": 1,
        "run_ts": run_ts,
        "landed_at": run_ts,
        "line_text": content if isinstance(content, str) else json.dumps(content),
    } | columns


def answer(*records, total=1, errors=()) -> str:
    """Build the JSON response body for one API page."""
    return json.dumps(
        {"errors": errors, "paging": {"total": total}, "response": records}
    )


def page_request(
    body: str | None, team_id: int = 1, page: int = 1, second: float = 0, **columns
) -> dict:
    """Build a player_pages row for a request sent ``second`` seconds into the run."""
    run_fields = {
        "request_id": next(_id_counter),
        "run_id": 1,
        "run_ts": RUN,
        "account_id": 1,
        "season": "2024",
    }
    request_fields = {
        "requested_at": RUN + timedelta(seconds=second),
        "team_id": team_id,
        "page": page,
    }
    return run_fields | request_fields | {"body": body} | columns


def league_lookup(run_id: int, body: str | None, **columns) -> dict:
    """Build a league_responses row."""
    run_fields = {"run_id": run_id, "run_ts": RUN, "account_id": 1, "requested_at": RUN}
    return (
        run_fields
        | {
            "league_name": "Test League",
            "country": "Varenia",
            "season": "2024",
            "body": body,
        }
        | columns
    )


def team_lookup(run_id: int, body: str | None, **columns) -> dict:
    """Build a team_responses row."""
    run_fields = {"run_id": run_id, "account_id": 1, "requested_at": RUN}
    return run_fields | {"league_id": 135, "season": "2024", "body": body} | columns


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Write each input table as a single Parquet file, empty unless rows are provided."""
    for name in SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def add_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table directory as a new Parquet part file."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        _arrow_table(table, rows), table_dir / f"part-{next(_id_counter):08d}.parquet"
    )


def _arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    fields = [pa.field(column, _ARROW_TYPES[dtype]) for column, dtype in columns]
    nested_fields = (
        list(to_arrow_schema(record_schema())) if name == RAW_PLAYERS else []
    )
    return pa.Table.from_pylist(rows, pa.schema(fields + nested_fields))
