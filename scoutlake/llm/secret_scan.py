"""Detect and redact credentials by matching known patterns and tracing literals assigned to sensitive names."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from scoutlake.llm.assignments import (
    ASSIGNMENT_SIGNS,
    Constant,
    Term,
    lex_assignments,
    propagate_constants,
)
from scoutlake.llm.expressions import sanitize_text
from scoutlake.llm.tasks import map_column

# Patterns reported regardless of context. The capture group holds the secret value.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f]{16,})",
}
KINDS = (*PATTERNS, "literal", "propagated")
_MIN_SECRET_CHARS = 12

# Confidence that an identifier containing this word, or pair of adjacent words, holds a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "pwd",
            "secret",
            "credential",
            "credentials",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "apikey",
            "accesskey",
            "privatekey",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ],
        1.0,
    ),
    **dict.fromkeys(["token", "auth", "authorization", "bearer", "pass"], 0.8),
    **dict.fromkeys(["key", "salt", "dsn", "connectionstring"], 0.5),
}
# Identifiers ending in one of these words hold metadata about a secret, not the secret itself.
DESCRIPTIVE_WORDS = frozenset(
    "name id type path file dir url uri endpoint header field label prompt hint length size count ttl expiry".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"(?is)(.)\1{2,}+|<.*>|\[.*]|%\(?\w+\)?[s%]?|(your|example|dummy|change.?me|todo|redacted).*"
)
_PLAIN_WORD = re.compile(r"(?:[^\W\d]|[.-])*+[.:!?]*|[\d.]{1,7}")
_FULL_SCORE_BITS = 32

_SPAN_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "kind": pa.string(),
    "score": pa.float64(),
}
_PREFILTER_PATTERN = "|".join([ASSIGNMENT_SIGNS, *PATTERNS.values()])


class Secret(NamedTuple):
    """A detected secret's span, in code points. The range ``[value_start, end)`` must be redacted."""

    start: int
    end: int
    kind: str
    score: float
    value_start: int


def find_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add ``output_col`` with the ``start``, ``end``, ``kind`` and ``score`` of each secret in the full text.

    Matches of ``PATTERNS`` score 1. Code and configuration are also lexed into assignments, followed by constant
    propagation (see ``assignments``). Each value is scored as identifier sensitivity times value randomness. If the
    score is at least ``min_score``, its literals are reported: as ``literal`` if they appear in the assignment
    itself, or as ``propagated`` if they come from other variables. Spans are end-exclusive code point offsets,
    sorted by start with ties broken by ``KINDS`` order.

    Null or empty text yields no spans, and runtime is linear in text length. Duplicate rows get identical results,
    and an empty DataFrame stays empty. An existing ``output_col`` is overwritten and other columns are unchanged.
    No shuffle is required.
    """
    ddl = "array<struct<start: int, end: int, kind: string, score: double>>"
    return docs.withColumn(
        output_col,
        map_column(
            docs.sparkSession,
            partial(_find_secret_spans, min_score),
            sanitize_text(text_col),
            ddl,
        ),
    )


def redact_secrets(
    docs: DataFrame,
    mark: str = "[SECRET]",
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``mark``, merging overlapping spans.

    The identifier a secret is assigned to is preserved, as are all rows, other columns and null texts.
    """
    redact = partial(_redact_texts, mark, min_score)
    return docs.withColumn(
        text_col,
        map_column(docs.sparkSession, redact, make_valid_utf8(text_col), "string"),
    )


def scan_text(text: str, min_score: float) -> list[Secret]:
    """Return the secrets in ``text``, skipping literals already covered by a pattern match or enclosing literal."""
    secrets, covered = [], bytearray(len(text))
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= _MIN_SECRET_CHARS:
                secrets.append(Secret(*match.span(), kind, 1.0, match.start(1)))
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    for secret in _find_assigned_secrets(text, min_score):
        if 0 in covered[secret.start : secret.end]:
            secrets.append(secret)
            covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def score_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely an identifier is to hold a secret, regardless of naming convention."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in (*words, *map(str.__add__, words, words[1:]))
    )


def score_randomness(value: Constant) -> float:
    """Score a value from 0 to 1 by estimated entropy, discounting values that resemble natural language."""
    entropy_bits = value.length * math.log2(max(len(value.alphabet), 1))
    has_digit = any(char.isdigit() for char in value.alphabet)
    return min(entropy_bits / _FULL_SCORE_BITS, 1) * (
        1 if has_digit else 0.4 if " " in value.alphabet else 0.75
    )


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Secret]:
    assignments = lex_assignments(text)
    visited: set[Constant | Term] = set()
    for assignment, value in zip(assignments, propagate_constants(text, assignments)):
        score = score_sensitivity(assignment.name) * score_randomness(value)
        stack = [value] if score >= min_score else []
        while stack:
            constant = stack.pop()
            if (constant.literal or constant) in visited:
                continue
            visited.add(constant.literal or constant)
            stack += constant.parts
            if (term := constant.literal) and not _is_harmless(
                text[term.start : term.end], term.quoted
            ):
                is_inline = (
                    assignment.terms[0].start <= term.start < assignment.terms[-1].end
                )
                yield Secret(
                    term.start,
                    term.end,
                    "literal" if is_inline else "propagated",
                    score,
                    term.start,
                )


def _is_harmless(literal: str, quoted: bool) -> bool:
    """Return whether a literal is a placeholder or looks like an unquoted word, unresolved variable or small number."""
    return bool(
        _PLACEHOLDER.fullmatch(literal)
        or (not quoted and _PLAIN_WORD.fullmatch(literal))
    )


def _scan_column(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[int, str, list[Secret]]]:
    """Scan rows that match a single-pass regex prefilter, so the rest are never converted to Python objects."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        yield row_idx, text, scan_text(text, min_score)


def _find_secret_spans(min_score: float, texts: pa.Array) -> pa.Array:
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for row_idx, _, secrets in _scan_column(texts, min_score):
        spans[row_idx] = [secret._asdict() for secret in secrets]
    return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))


def _redact_texts(mark: str, min_score: float, texts: pa.Array) -> pa.Array:
    redacted = texts.to_pylist()
    for row_idx, text, secrets in _scan_column(texts, min_score):
        segments, pos = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in secrets
        ):
            if start >= pos:
                segments.append(text[pos:start])
            pos = max(pos, end)
        redacted[row_idx] = mark.join([*segments, text[pos:]])
    return pa.array(redacted, pa.string())
