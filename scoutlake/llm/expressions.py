"""Column expressions for text and text spans, built from native Spark functions without Python UDFs."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression at every reference, including once per element inside an array function, and
    the optimizer may inline a named column. A lambda variable is never inlined.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of a non-negative integer array with an O(n log n) doubling prefix scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    strides = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return let(
        values,
        lambda bound: aggregate(
            F.filter(strides, lambda stride: stride < size(bound)), bound, scan_step
        ),
    )


def find_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start`` and ``end`` offsets in code points, its ``value``, and ``before`` and ``after`` context
    that stops at adjacent matches. Spark does not return match offsets, so they are derived from the cumulative
    lengths of gaps and matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            running(lengths, lambda left, right: left + right),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement_fn(span)``.

    ``spans`` must be sorted by start offset. Overlapping spans are merged and use the first span's replacement.
    Gaps are sliced from the UTF-32 encoding, which allows constant-time access to any code point.
    """

    def apply_replacements(
        spans: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(BOM_UTF32_BE),
                    substr(utf32_text, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), replacement_fn(span)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    def replace_if_any(spans: Column) -> Column:
        max_ends = running(spans["end"], greatest)
        replaced_text = let(
            encode(text, "UTF-32"),
            lambda utf32_text: let(
                max_ends, lambda ends: apply_replacements(spans, ends, utf32_text)
            ),
        )
        return when(size(spans) > 0, replaced_text).otherwise(text)

    return let(spans, replace_if_any)


def span_report(
    spans: Column, is_base: Callable[[Column], Column], kinds: Sequence[str]
) -> list[Column]:
    """Build summary columns for an array of spans.

    ``n_<kind>`` and ``base_sha256`` cover the spans that satisfy ``is_base``. The ``spans`` column lists all spans
    as comma-separated ``kind:start:end`` entries.
    """

    def serialize_spans(selected_spans: Column) -> Column:
        return array_join(
            transform(
                selected_spans,
                lambda s: concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans, is_base)
    return [
        *map(count_kind, kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
