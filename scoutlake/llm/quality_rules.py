"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from scoutlake.llm.expressions import let, sanitize_text

_SPACE = r"\x20\x09-\x0D"

# The commonest function words of English, German, French and Spanish, a language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be are this at from have not or i you
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que pour est dans qui au par sur pas avec
    el y los se las del por con no una su para al es lo
    """.split())


@dataclass(frozen=True)
class Threshold:
    """A document passes if ``low <= count / per <= high``, where both name fields of ``text_counts``.

    Without ``per`` the count itself is bounded. A missing bound does not bind, and a ratio over zero is 0.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def measure(self, counts: Column) -> Column:
        divisor = counts[self.per] if self.per else lit(1)
        return coalesce(try_divide(counts[self.count], divisor), lit(0.0))

    def fails(self, counts: Column) -> Column:
        low = float("-inf") if self.low is None else self.low
        high = float("inf") if self.high is None else self.high
        return ~self.measure(counts).between(low, high)


TOO_SHORT = Threshold("too_short", "n_words", low=50)
REPEATED_PHRASES = Threshold("repeated_phrases", "n_repeat_words", "n_words", high=0.5)
THRESHOLDS = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Threshold("word_length", "word_chars", "n_words", low=2.5, high=12),
    Threshold("symbols", "n_symbols", "n_words", high=0.2),
    Threshold("exclamations", "n_exclamations", "n_words", high=0.3),
    Threshold("capitals", "n_capitals", "word_chars", high=0.4),
    Threshold("digits", "n_digits", "word_chars", high=0.4),
    Threshold("stop_words", "n_stop_words", "n_words", low=0.05),
    Threshold("repeated_lines", "dup_line_chars", "line_chars", high=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
    output_col: str = "quality",
) -> DataFrame:
    """Add the struct ``output_col``: the ``counts`` of ``text_counts``, the ``failed`` rules' names, and ``kept``.

    A value that equals a bound passes. A null or empty text has all counts 0 and so is too short. A text of any
    length is judged whole, in n log n time. Repeated rows get equal results and an empty table stays empty. A
    column called ``output_col`` is replaced, and no other is touched. There is no shuffle.
    """
    return docs.withColumn(
        output_col, _evaluate_thresholds(text_col, thresholds, stop_words)
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """The rows that ``apply_quality_rules`` keeps, with their columns as they are."""
    return docs.filter(_evaluate_thresholds(text_col, thresholds, stop_words)["kept"])


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of everything that thresholds can refer to. Words are separated by ASCII white space.

    ``n_words``, and ``word_chars``, their code points; ``n_symbols`` (``#*$%&|<>``), ``n_exclamations``,
    ``n_capitals`` and ``n_digits``; ``n_stop_words``, in any case and between any punctuation; ``n_repeat_words``,
    the words inside any three-word window that occurs twice or more. Of the lines that hold a word: ``n_lines`` and
    ``line_chars``; ``n_dup_lines`` and ``dup_line_chars``, for those equal to an earlier one; ``n_bullet_lines`` and
    ``n_ellipsis_lines``.
    """

    def count(text: Column, words: Column, lines: Column, marks: Column) -> Column:
        def chars_of(characters: str) -> Column:
            return length(marks) - length(regexp_replace(marks, f"[{characters}]+", ""))

        def lines_like(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def total_chars(parts: Column) -> Column:
            return length(array_join(parts, ""))

        letter_runs = F.split(lower(text), r"\P{L}+")
        counts = {
            "n_words": size(words),
            "word_chars": total_chars(words),
            "n_symbols": chars_of("#*$%&|<>"),
            "n_exclamations": chars_of("!"),
            "n_capitals": chars_of(r"\p{Lu}"),
            "n_digits": chars_of("0-9"),
            "n_stop_words": size(
                F.filter(letter_runs, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "line_chars": total_chars(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": total_chars(lines) - total_chars(array_distinct(lines)),
            "n_bullet_lines": lines_like(r"^\s*+[-*•‣◦▪]\s"),
            "n_ellipsis_lines": lines_like(r"(?:\.\.\.|…)\s*+\z"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split(text: Column) -> Column:
        words = array_remove(F.split(text, f"[{_SPACE}]+"), "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
        # Counting kinds of characters needs only the small rest that plain letters and spaces leave.
        marks = regexp_replace(text, "[a-z ]+", "")
        parts = struct(words.alias("words"), lines.alias("lines"), marks.alias("marks"))
        return let(
            parts,
            lambda parts: count(text, parts["words"], parts["lines"], parts["marks"]),
        )

    return let(text, split)


def _evaluate_thresholds(
    text_col: str, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def judge(counts: Column) -> Column:
        names = array(
            *(when(rule.fails(counts), rule.name) for rule in thresholds)
        ).cast("array<string>")
        failed = F.filter(names, lambda name: name.isNotNull())
        return struct(
            counts.alias("counts"),
            failed.alias("failed"),
            (size(failed) == 0).alias("kept"),
        )

    return let(text_counts(sanitize_text(text_col), stop_words), judge)


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side; their places then say which words they cover."""

    def window(at: Column) -> Column:
        return struct(
            concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("phrase"),
            at.alias("at"),
        )

    repeated = _find_duplicates(
        transform(_repeated_hash_positions(words), window), lambda each: each["phrase"]
    )
    places = transform(repeated, lambda each: sequence(each["at"], each["at"] + 2))
    return when(size(words) > 3, size(array_distinct(flatten(places)))).otherwise(0)


def _repeated_hash_positions(words: Column) -> Column:
    """Where the windows start whose hash recurs. Hash and place are one number, which sorts far faster than text."""

    def key(at: Column) -> Column:
        return (
            shiftleft(F.hash(words[at], words[at + 1], words[at + 2]).cast("long"), 32)
            + at
        )

    keys = transform(sequence(lit(0), size(words) - 3), key)
    recurring = _find_duplicates(keys, lambda key: shiftright(key, 32))
    return transform(recurring, lambda key: key.bitwiseAND(2**32 - 1).cast("int"))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose ``key`` another one has too. Sorting the items must sort their keys."""

    def of_sorted(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda each, i: key(each).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return let(sort_array(items), of_sorted)
