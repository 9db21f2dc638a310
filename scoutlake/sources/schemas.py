"""Schema inference, evolution and versioned storage for JSON lines.

Executors aggregate the lines into a common *variant schema*, in which VOID marks an all-null path and
VARIANT marks a path with mixed types. Only these schemas are collected to the driver, never the lines.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import datetime
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    explode,
    expr,
    lit,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from scoutlake.functions.json import (
    parse_objects_with_sentinel,
    schema_without_sentinel,
)
from scoutlake.session import in_own_session
from scoutlake.sources import files
from scoutlake.sources.lakehouse import Lakehouse

# Path of keys to a nested field; None denotes the elements of an array.
FieldPath = tuple[str | None, ...]

_FIRST_RUN_KEY = "first_run_ts"
_JSON_KEY_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


class LeafField(NamedTuple):
    """A scalar field in a schema, with the run that introduced it if it was not in the initial schema."""

    steps: FieldPath
    data_type: DataType
    first_run_ts: datetime | None

    @property
    def path(self) -> str:
        """The dotted field path, with ``[]`` marking arrays, e.g. ``statistics[].games.minutes``."""
        return "".join("[]" if step is None else f".{step}" for step in self.steps)[1:]


class SchemaStore:
    """Stores the versions of a schema as immutable, numbered files."""

    def __init__(self, lake: Lakehouse, name: str):
        self._spark = lake.spark
        self._folder = lake.path("schemas", name)

    def load(self) -> StructType | None:
        """Return the latest schema version, or None if none has been saved."""
        versions = files.list_names(self._spark, self._folder)
        if not versions:
            return None
        return StructType.fromJson(
            json.loads(files.read_text(self._spark, f"{self._folder}/{versions[-1]}"))
        )

    def save(self, schema: StructType) -> None:
        """Save ``schema`` as a new version if it differs from the latest one."""
        if schema != self.load():
            version = len(files.list_names(self._spark, self._folder)) + 1
            files.write_text(
                self._spark, f"{self._folder}/{version:06d}.json", schema.json()
            )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema from all ``line_text`` values that are JSON objects, without sampling.

    Integers become bigint and other numbers double. Mixed-type and all-null fields become strings.
    """
    with in_own_session(lines, _JSON_KEY_SETTINGS) as isolated_df:
        variant_ddl = (
            parse_objects_with_sentinel(isolated_df, "line_text", "value")
            .selectExpr("schema_of_variant_agg(value)")
            .first()[0]
        )
    schema = _resolve_column_type(
        schema_without_sentinel(_parse_variant_schema(variant_ddl)),
        only_nulls=StringType(),
    )
    return schema if isinstance(schema, StructType) else StructType()


def evolve_schema(stored: StructType, lines: DataFrame) -> StructType:
    """Extend ``stored`` with the new non-null fields in ``lines``, each typed by the first run that populates it.

    Existing types never change, and new fields are appended after the existing ones.
    """
    versions = infer_schema_versions(stored, lines)
    return versions[max(versions)]


def infer_schema_versions(
    stored: StructType, lines: DataFrame, file_observation: Observation | None = None
) -> dict[datetime, StructType]:
    """Return the successive schemas of ``evolve_schema`` in order, keyed by the run at which each takes effect.

    In the same pass, ``file_observation`` collects the distinct ``source_file`` values of all lines, including
    malformed ones, as ``paths``.
    """
    run_schemas = _infer_schemas_by_run(lines, (), stored, file_observation)
    visited_paths: set[FieldPath] = set()
    while True:
        versions = {datetime.min: stored}
        schema = stored
        ambiguous = {}
        for run_ts, inferred in sorted(run_schemas, key=itemgetter(0)):
            ambiguous.update(_find_ambiguous_containers(schema, inferred))
            if (
                merged := _merge_types(
                    schema, inferred, {_FIRST_RUN_KEY: run_ts.isoformat()}
                )
            ) != schema:
                versions[run_ts] = schema = merged
        if ambiguous.keys() <= visited_paths:
            return versions
        # Re-infer mixed-type paths so that one scalar in place of an object does not mask other lines' nested fields.
        for path in ambiguous.keys() - visited_paths:
            run_schemas += _infer_schemas_by_run(lines, path, ambiguous[path])
            visited_paths.add(path)


def iter_leaf_fields(
    data_type: DataType, path: FieldPath = (), first_run: str | None = None
) -> Iterator[LeafField]:
    """Yield the leaf fields in schema order."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_fields(
                field.dataType, (*path, field.name), field.metadata.get(_FIRST_RUN_KEY)
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_fields(data_type.elementType, (*path, None), first_run)
    else:
        yield LeafField(
            path, data_type, datetime.fromisoformat(first_run) if first_run else None
        )


def has_value_at_path(column: Column, path: FieldPath) -> Column:
    """Check whether ``column`` has a non-null value at ``path``, matching any element of arrays along the path."""
    if not path:
        return column.isNotNull()
    if path[0] is None:
        return exists(column, lambda element: has_value_at_path(element, path[1:]))
    return has_value_at_path(column[path[0]], path[1:])


def _infer_schemas_by_run(
    lines: DataFrame,
    path: FieldPath,
    container_type: DataType,
    file_observation: Observation | None = None,
) -> list[tuple[datetime, DataType]]:
    """Infer the distinct per-run schemas at ``path``, each nested from the record root and paired with its first run."""
    with in_own_session(lines, _JSON_KEY_SETTINGS) as isolated_df:
        # An observation only receives metrics from actions in the session where it was attached.
        if file_observation:
            isolated_df = isolated_df.observe(
                file_observation, collect_set("source_file").alias("paths")
            )
        parsed = parse_objects_with_sentinel(isolated_df, "line_text", "value")
        values = (
            _select_containers_at_path(parsed, (None, *path), container_type)
            if path
            else parsed
        )
        per_run = values.groupBy("run_ts").agg(
            expr("schema_of_variant_agg(value) AS shape")
        )
        schema_rows = (
            per_run.groupBy("shape").agg(expr("min(run_ts) AS run_ts")).collect()
        )
    run_schemas = [
        (row.run_ts or datetime.min, _parse_variant_schema(row.shape))
        for row in schema_rows
    ]
    return [
        (
            run_ts,
            _nest_at_path(schema, path) if path else schema_without_sentinel(schema),
        )
        for run_ts, schema in run_schemas
    ]


def _select_containers_at_path(
    df: DataFrame, path: FieldPath, container_type: DataType
) -> DataFrame:
    for step in path:
        if step is None:
            child = explode(col("value").try_cast("array<variant>"))
        else:
            child = try_element_at(
                col("value").try_cast("map<string, variant>"), lit(step)
            )
        df = df.withColumn("value", child)
    cast_type = (
        "array<variant>"
        if isinstance(container_type, ArrayType)
        else "map<string, variant>"
    )
    return df.filter(col("value").try_cast(cast_type).isNotNull())


def _parse_variant_schema(variant_ddl: str) -> DataType:
    quoted_name_or_object = r"(`[^`]*`)|OBJECT<"
    return DataType.fromDDL(
        re.sub(quoted_name_or_object, lambda match: match[1] or "STRUCT<", variant_ddl)
    )


def _nest_at_path(data_type: DataType, path: FieldPath) -> DataType:
    for step in reversed(path):
        data_type = (
            ArrayType(data_type) if step is None else StructType().add(step, data_type)
        )
    return data_type


def _resolve_column_type(
    inferred: DataType,
    only_nulls: DataType | None,
    metadata: dict[str, str] | None = None,
) -> DataType | None:
    """Convert an inferred variant schema to a column type, or return None if it has no leaf fields."""
    if isinstance(inferred, StructType):
        resolved = (
            (field.name, _resolve_column_type(field.dataType, only_nulls, metadata))
            for field in inferred
        )
        fields = [
            StructField(name, data_type, True, metadata)
            for name, data_type in resolved
            if data_type
        ]
        return StructType(fields) if fields else None
    if isinstance(inferred, ArrayType):
        element_type = _resolve_column_type(inferred.elementType, only_nulls, metadata)
        return ArrayType(element_type) if element_type else None
    if isinstance(inferred, NullType):
        return only_nulls
    if isinstance(inferred, FractionalType):
        return DoubleType()
    return inferred if isinstance(inferred, (LongType, BooleanType)) else StringType()


def _merge_types(
    stored: DataType, inferred: DataType, metadata: dict[str, str]
) -> DataType:
    if isinstance(stored, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(
            _merge_types(stored.elementType, inferred.elementType, metadata)
        )
    if not (isinstance(stored, StructType) and isinstance(inferred, StructType)):
        return stored
    inferred_types = {field.name: field.dataType for field in inferred}
    existing_fields = [
        StructField(
            field.name,
            _merge_types(field.dataType, inferred_types.get(field.name), metadata),
            True,
            field.metadata,
        )
        for field in stored
    ]
    new_fields = _resolve_column_type(
        StructType([field for field in inferred if field.name not in stored.names]),
        None,
        metadata,
    )
    return StructType([*existing_fields, *(new_fields or [])])


def _find_ambiguous_containers(
    stored: DataType, inferred: DataType, path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    """Yield the stored structs and arrays inferred as VARIANT, where mixed types mask the nested fields."""
    if isinstance(inferred, VariantType) and isinstance(
        stored, (StructType, ArrayType)
    ):
        yield path, stored
    elif isinstance(stored, ArrayType) and isinstance(inferred, ArrayType):
        yield from _find_ambiguous_containers(
            stored.elementType, inferred.elementType, (*path, None)
        )
    elif isinstance(stored, StructType) and isinstance(inferred, StructType):
        for name in set(stored.names) & set(inferred.names):
            yield from _find_ambiguous_containers(
                stored[name].dataType, inferred[name].dataType, (*path, name)
            )
