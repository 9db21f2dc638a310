"""Helpers for building Spark SQL literals, identifiers and expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def sql_text(value: str) -> str:
    """Return ``value`` as a safely escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_number(value: float) -> str:
    """Return a finite ``value`` as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def sql_name(*parts: str) -> str:
    """Return a backtick-quoted column name or nested struct field path."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return an ``expression AS name`` string for each item, for use with ``selectExpr``."""
    return [
        f"{expression} AS {sql_name(name)}" for name, expression in expressions.items()
    ]


def struct_of(expressions: Iterable[str]) -> str:
    """Combine the expressions into a struct. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(expressions)})"


def case_by_category(
    category: str, expressions: Mapping[str, str], default: str
) -> str:
    """Build a CASE expression that branches on ``category`` and falls back to ``default``."""
    branches = " ".join(
        f"WHEN {sql_text(value)} THEN {result}" for value, result in expressions.items()
    )
    return f"CASE {category} {branches} ELSE {default} END" if branches else default
