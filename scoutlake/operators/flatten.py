"""Flattening and cleaning of nested records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from scoutlake.functions.columns import clean_key, safe_ratio, zero_if_null
from scoutlake.functions.sql import alias_expressions, sql_name, sql_text


class Field(NamedTuple):
    """A flattened column's name, dotted source path and cleaning function."""

    name: str
    path: str
    clean: Callable[[str], str]

    @property
    def source(self) -> str:
        """SQL expression for the value before cleaning."""
        return sql_name(*self.path.split("."))


class Rate(NamedTuple):
    """A column derived as the scaled ratio of two other columns."""

    name: str
    numerator: str
    denominator: str
    scale: int = 1


def explode_entries(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array into one row per element, as ``entry``, with its 1-based position as ``entry_no``.

    A null or empty array produces no rows.
    """
    other_columns = [sql_name(name) for name in df.columns if name != array_column]
    exploded = df.selectExpr(
        *other_columns, f"posexplode({sql_name(array_column)}) AS (entry_no, entry)"
    )
    return exploded.selectExpr(*other_columns, "entry_no + 1 AS entry_no", "entry")


def drop_null_entries(df: DataFrame, column: str = "entry") -> DataFrame:
    """Remove the rows that came from null array elements."""
    return df.filter(f"{sql_name(column)} IS NOT NULL")


def flatten_fields(
    df: DataFrame, fields: Iterable[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the cleaned ``fields``. Paths missing from the schema are read as null."""
    schema = df.schema
    cleaned = {
        field.name: field.clean(
            field.source if _has_path(schema, field.path) else "string(NULL)"
        )
        for field in fields
    }
    return df.selectExpr(*keep, *alias_expressions(cleaned))


def fill_counters(df: DataFrame, counters: Iterable[str]) -> DataFrame:
    """Fill nulls with 0 in the ``counters`` columns present in ``df``, leaving other columns unchanged."""
    filled = {name: zero_if_null(sql_name(name)) for name in counters}
    return df.selectExpr(
        *alias_expressions(
            {name: filled.get(name, sql_name(name)) for name in df.columns}
        )
    )


def derive_rates(df: DataFrame, rates: Iterable[Rate]) -> DataFrame:
    """Append a column per rate. Values are uncapped, and null unless the denominator is positive."""
    ratios = {
        rate.name: safe_ratio(rate.numerator, rate.denominator, rate.scale)
        for rate in rates
    }
    return df.selectExpr("*", *alias_expressions(ratios))


def filter_cohort(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep the rows whose cleaned key ``column`` equals ``value``, which is cleaned the same way."""
    return df.filter(f"{sql_name(column)} = {clean_key(sql_text(value))}")


def filter_qualified(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Keep the rows in which ``column`` is at least ``minimum``."""
    return df.filter(col(column) >= minimum)


def _has_path(data_type: DataType, path: str) -> bool:
    for part in path.split("."):
        if not isinstance(data_type, StructType) or part not in data_type.names:
            return False
        data_type = data_type[part].dataType
    return True
