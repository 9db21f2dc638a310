"""Reference implementations of the jobs in plain DuckDB SQL, used to validate their results.

Each statement is stored in the ``sql`` directory of its job's package and references the input tables by name.
A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PACKAGES = ("scoutlake.plans", "scoutlake.streaming")


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return set(_load_sql_sources())


def load_statement(name: str) -> str:
    """Return the SQL for statement ``name`` with all references expanded."""
    return expand_references(_load_sql_sources()[name])


def expand_references(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder in ``sql`` with that statement as a subquery."""
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{load_statement(match[1])})", sql)


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for sql_file in (resources.files(package) / "sql").iterdir()
    }
