"""JSON parsing with strict syntax validation and lenient type handling.

Spark's parser ignores anything after the first value and returns partial results for truncated input. To validate
that a string is exactly one object, these functions parse it as the first of two array elements. The second is a
*sentinel*, which the parser reaches only if the object is complete and has no trailing content. The sentinel's key
is random, so the input cannot spoof it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from scoutlake.functions.sql import sql_name, sql_text, struct_of

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

_SENTINEL_KEY = f"k{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"


def is_blank(text: str) -> str:
    """Return a SQL predicate that checks whether ``text`` is empty or contains only whitespace."""
    return rf"({text} NOT RLIKE r'\S')"


def is_json_object(text: str) -> str:
    """Return a SQL predicate that checks whether ``text`` is exactly one complete JSON object."""
    parsed = _from_json(
        _wrap_with_sentinel(text), f"array<struct<{_SENTINEL_KEY}: boolean>>"
    )
    return f"(to_json({parsed}) <=> '[{{}},{_SENTINEL_JSON}]')"


def parse_objects_with_sentinel(
    df: DataFrame, text: str, output_column: str
) -> DataFrame:
    """Keep rows whose ``text`` is exactly one JSON object and add ``output_column``, a variant ``[object, sentinel]``.

    A single parse both validates and reads the input. Extracting the object from the array would double the cost.
    """
    candidate_df = df.filter(rf"{text} RLIKE r'^\s*\{{'")
    parsed_df = candidate_df.selectExpr(
        "*",
        f"explode(array(try_parse_json({_wrap_with_sentinel(text)}))) AS {output_column}",
    )
    return parsed_df.filter(
        f"try_variant_get({output_column}, '$[1].{_SENTINEL_KEY}', 'boolean')"
    )


def schema_without_sentinel(parsed_type: DataType) -> StructType:
    """Return the object schema without the sentinel, given the type of ``parse_objects_with_sentinel`` values."""
    fields = parsed_type.elementType if isinstance(parsed_type, ArrayType) else []
    return StructType([field for field in fields if field.name != _SENTINEL_KEY])


def parse_objects(
    df: DataFrame, text: str, schema: StructType, checked: StructType | None = None
) -> DataFrame:
    """Parse the ``text`` column with ``schema``, adding ``parsed`` and the error code ``fault`` (null if valid).

    Input that is not a JSON object is flagged ``MALFORMED`` and parses to null. A value with a type mismatch
    becomes null while the rest of the record is preserved; the row is flagged ``WRONG_TYPE`` if the field
    is in ``checked``, which defaults to the full schema. Valid input is parsed only once.
    """
    # The generator prevents downstream filters from being pushed below the parse, which would re-evaluate it.
    parsed_df = df.selectExpr(
        "*", f"explode(array({_parse_with_sentinel(text, schema)})) AS _attempt"
    )
    is_valid = f"_attempt.misfit IS NULL AND get(_attempt.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} AND get(_attempt.{_SENTINEL_KEY}, 0) IS NOT NULL"
    classified_df = parsed_df.selectExpr(
        "*",
        f"IF({is_valid}, NULL, IF({is_json_object(text)}, '{WRONG_TYPE}', '{MALFORMED}')) AS _fault",
    )
    object_expr = f"CAST(get(_attempt.{_SENTINEL_KEY}, 0) AS {_to_ddl(_add_sentinel_field(sanitize_field_names(schema)))}) AS _first"
    unwrapped_df = classified_df.selectExpr("*", object_expr).withColumn(
        "_first", col("_first").dropFields(_SENTINEL_KEY)
    )
    return unwrapped_df.selectExpr(
        "* EXCEPT (_attempt, _fault, _first)",
        f"""CASE WHEN _fault IS NULL THEN _first
                 WHEN _fault = '{WRONG_TYPE}' THEN {_parse_lenient(text, schema)} END AS parsed""",
        f"""CASE WHEN _fault = '{WRONG_TYPE}' AND {_parse_with_sentinel(text, checked or schema)}.misfit IS NULL THEN NULL
                 ELSE _fault END AS fault""",
    )


def extract_array_elements(text: str, key: str) -> str:
    """Return SQL that extracts each element of the array at ``key`` as single-line JSON, regardless of its type."""
    strings, variants = (
        f"{_from_json(text, f'{key} array<{element_type}>')}.{key}"
        for element_type in ("string", "variant")
    )
    only_objects = (
        f"""forall(texts, t -> startswith(t, '{{')) AND NOT contains({text}, '"{{')"""
    )
    # Parsing as string strips the quotes from string elements; parsing as variant would turn 81.0 into 81.
    mixed_elements = f"zip_with(texts, {variants}, (t, v) -> IF(schema_of_variant(v) = 'STRING', to_json(v), nvl(t, 'null')))"
    return _let("texts", strings, f"IF({only_objects}, texts, {mixed_elements})")


def sanitize_field_names(
    data_type: DataType, reserved: tuple[str, ...] = ()
) -> DataType:
    """Return ``data_type`` with field names that are valid in a table schema.

    JSON keys are case-sensitive but column names are not, so underscores are appended to any key that
    collides case-insensitively with an earlier key or a ``reserved`` name.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(sanitize_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {"", *(name.lower() for name in reserved)}
    fields = []
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(StructField(name, sanitize_field_names(field.dataType)))
    return StructType(fields)


def _to_ddl(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{sql_name(field.name)}:{_to_ddl(field.dataType)}" for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def _from_json(text: str, ddl: str) -> str:
    return f"from_json({text}, {sql_text(ddl)}, {_STRICT_JSON_OPTIONS})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that ``value`` is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _wrap_with_sentinel(text: str) -> str:
    return f"concat('[', {text}, ',{_SENTINEL_JSON}]')"


def _add_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())])


def _parse_with_sentinel(text: str, schema: StructType) -> str:
    wrapped = f"""concat('{{"{_SENTINEL_KEY}":', {_wrap_with_sentinel(text)}, '}}')"""
    return _from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<{_to_ddl(_add_sentinel_field(schema))}>, misfit string",
    )


def _parse_lenient(text: str, data_type: DataType) -> str:
    """Parse arrays element by element, since Spark drops the whole array if one element has the wrong type.

    Parsing as string strips the quotes from string elements, so their contents could be mistaken for other JSON
    types. Elements are therefore also parsed as variants to identify the actual strings.
    """

    def parse_shallow(element_type: DataType) -> str:
        shallow_type = _replace_element_types(element_type, data_type)
        parsed = _from_json(
            f"""concat('{{"value":', {text}, '}}')""", f"value {_to_ddl(shallow_type)}"
        )
        return f"CAST({parsed}.value AS {_to_ddl(sanitize_field_names(shallow_type))})"

    return _parse_arrays(
        parse_shallow(StringType()), parse_shallow(VariantType()), data_type
    )


def _replace_element_types(element_type: DataType, data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(element_type)
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name, _replace_element_types(element_type, field.dataType)
                )
                for field in data_type
            ]
        )
    return data_type


def _parse_arrays(strings: str, variants: str, data_type: DataType) -> str:
    if (
        _replace_element_types(StringType(), data_type).simpleString()
        == data_type.simpleString()
    ):
        return strings
    if isinstance(data_type, ArrayType):
        element = f"IF(schema_of_variant(kind) <=> 'STRING', NULL, {_parse_lenient('element', data_type.elementType)})"
        return f"zip_with({strings}, coalesce({variants}, array()), (element, kind) -> {element})"
    fields = struct_of(
        f"{_parse_arrays(sql_name('both', 'texts', name), sql_name('both', 'kinds', name), field.dataType)} "
        f"AS {sql_name(name)}"
        for name, field in zip(
            sanitize_field_names(data_type).names, data_type, strict=True
        )
    )
    return _let(
        "`both`",
        f"struct({strings} AS texts, {variants} AS kinds)",
        f"IF(`both`.texts IS NULL, NULL, {fields})",
    )
