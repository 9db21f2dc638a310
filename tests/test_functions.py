from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from scoutlake.functions import columns as c
from scoutlake.functions import times
from scoutlake.functions.json import extract_array_elements, parse_objects
from scoutlake.functions.sql import sql_number, sql_text
from scoutlake.session import create_local_df


def evaluate(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (c.clean_display, {" Ana ": "Ana", "\tAna": "\tAna", "": ""}),
        (c.clean_key, {" SÃO Velde ": "são velde", "Colombia\t": "colombia\t"}),
        (c.slug, {" Top  Flight": "_top__flight"}),
        (
            c.extract_number,
            {
                "185 cm": 185,
                "185": 185,
                "1.85 m": 1,
                "n/a": None,
                "9999999999": None,
                "١٨٥": None,
            },
        ),
        (c.cast_numeric, {"85": 85, "85.5": None, "": None, "2147483648": None}),
        (
            c.finite_number,
            {
                "6.85": 6.85,
                " 7 ": 7.0,
                "1e1": 10.0,
                "6,85": None,
                "6.5d": None,
                "1e999": None,
            },
        ),
        (
            times.parse_stamp,
            {
                "20250330_020000": datetime(2025, 3, 30, 2),
                "20250230_020000": None,
                "": None,
            },
        ),
        (
            lambda text: text,
            {
                value: value
                for value in ["d'Ambre", "a\\'b", "${spark.app.name}", "{x}"]
            },
        ),
    ],
)
def test_string_functions_return_expected_values(spark, function, cases):
    assert evaluate(spark, [function(sql_text(text)) for text in cases]) == list(
        cases.values()
    )


def test_safe_ratio_is_null_unless_denominator_is_positive(spark):
    pairs = [("0", "4"), ("0", "0"), ("1", "-1"), ("3", "2"), ("1", "NULL")]
    assert evaluate(spark, [c.safe_ratio(*pair, 100) for pair in pairs]) == [
        0,
        None,
        None,
        150,
        None,
    ]


def test_safe_range_is_never_zero(spark):
    pairs = [("0", "0"), ("3", "3"), ("2", "10"), ("-2", "0"), ("NULL", "NULL")]
    assert evaluate(spark, [c.safe_range(*pair) for pair in pairs]) == [1, 1, 8, 3, 1]


def test_round_metric_rounds_half_up_despite_floating_point_error(spark):
    values = [1.005, 0.125, -0.125, 2.3449999999999998, 1e300]
    assert evaluate(spark, [c.round_metric(sql_number(x), 2) for x in values]) == [
        1.01,
        0.13,
        -0.13,
        2.35,
        1e300,
    ]


def test_add_measures_avoids_integer_overflow(spark):
    assert evaluate(spark, [c.add_measures("2147483647", "1")]) == [2**31]


def test_timestamps_round_trip_across_dst_and_keep_fractional_seconds(spark):
    timestamps = [datetime(2025, 3, 30, 2, 30), datetime(2025, 4, 7, 9, 41, 12, 50000)]
    format_exprs = [times.format_stamp(times.sql_time(ts)) for ts in timestamps]
    assert evaluate(spark, format_exprs) == ["20250330_023000", "20250407_094112.05"]
    assert evaluate(spark, map(times.parse_stamp, format_exprs)) == timestamps


def test_parsing_is_strict_on_syntax_and_lenient_on_types(spark):
    # The malformed lines are synthetic test data.
    cases = {
        ' {"id": 1, "new": [1], "games": [{"minutes": 5}, null]} ': (
            (1, None, [(5,), None]),
            None,
        ),
        '{"id": null, "name": 185}': ((None, "185", None), None),
        '{"id": "1", "name": "kept"}': ((None, "kept", None), "wrong_type"),
        '{"id": 1.0}': ((None, None, None), "wrong_type"),
        '{"id": 99999999999999999999}': ((None, None, None), "wrong_type"),
        '{"games": {"minutes": 5}, "id": 2}': ((2, None, None), "wrong_type"),
        '{"games":[{"minutes":5},7,"x",{"minutes":[]}]}': (
            (None, None, [(5,), None, None, (None,)]),
            "wrong_type",
        ),
        '{"id": 1, "games": [{"minutes"': (None, "malformed"),
        '{"id": 1}{"id": 2}': (None, "malformed"),
        '{"id": 1},{"id": 2}': (None, "malformed"),
        '{"id": 1}]}': (None, "malformed"),
        "{'id': 1}": (None, "malformed"),
        '[{"id": 1}]': (None, "malformed"),
        "null": (None, "malformed"),
        None: (None, "malformed"),
    }
    schema = StructType.fromDDL(
        "id bigint, name string, games array<struct<minutes: bigint>>"
    )
    rows = parse_objects(
        create_local_df(spark, zip(cases), "text string"), "text", schema
    ).collect()
    assert {row.text: (row.parsed, row.fault) for row in rows} == cases


@pytest.mark.parametrize(
    "elements",
    [
        [
            {
                "accuracy": 81.0,
                "age": "27",
                "id": 2**70,
                "note": "two\nlines é",
                "deep": [[{}]],
            },
            {},
        ],
        [{"a": 1}, None, "text", 5, [1]],
        ['{"a": 1}'],
    ],
)
def test_extract_array_elements_preserves_content(spark, elements):
    body_df = create_local_df(
        spark, [(json.dumps({"response": elements}, indent=1),)], "body string"
    )
    lines = body_df.selectExpr(extract_array_elements("body", "response")).first()[0]
    assert repr([json.loads(line) for line in lines]) == repr(elements)
    assert not any("\n" in line for line in lines)
