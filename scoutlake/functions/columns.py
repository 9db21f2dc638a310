"""SQL expression builders for scalar cleaning and arithmetic."""

from __future__ import annotations

from scoutlake.functions.sql import sql_text

# Decimal places used to compare scores and rates, so that floating-point summation order never breaks a tie.
COMPARED_DECIMALS = 9

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def clean_display(text: str) -> str:
    """Trim leading and trailing spaces from display text, preserving case and tabs."""
    return f"trim({text})"


def clean_key(text: str) -> str:
    """Lowercase and trim text for use as a filter or grouping key, preserving accents."""
    return f"trim(lower({text}))"


def slug(text: str) -> str:
    """Lowercase text and replace spaces with underscores, for use in directory names."""
    return f"replace(lower({text}), ' ', '_')"


def cast_numeric(value: str, sql_type: str = "INT") -> str:
    """Cast ``value`` to a numeric type, returning null on invalid input or overflow, even in ANSI mode."""
    return f"try_cast({value} AS {sql_type})"


def finite_number(text: str) -> str:
    """Parse a decimal string as a double. Infinities, NaN and formats such as ``6,85`` or ``6.5d`` return null."""
    number = f"IF({text} RLIKE {sql_text(_DECIMAL_NUMBER)}, {cast_numeric(text, 'DOUBLE')}, NULL)"
    return f"get(filter(array({number}), number -> abs(number) < double('inf')), 0)"


def extract_number(text: str) -> str:
    """Extract the first digit sequence: ``185 cm`` returns 185, ``1.85 m`` returns 1 and ``n/a`` returns null."""
    return cast_numeric(f"regexp_extract({text}, '[0-9]+', 0)")


def safe_ratio(numerator: str, denominator: str, scale: int = 1) -> str:
    """Return a scaled ratio, or null unless the denominator is positive: a rate with no attempts is undefined."""
    return f"IF(({denominator}) > 0, ({numerator}) / ({denominator}) * {scale}, NULL)"


def zero_if_null(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def add_measures(first: str, *others: str) -> str:
    """Sum 32-bit counters as BIGINT to avoid overflow."""
    return f"({' + '.join([f'bigint({first})', *others])})"


def uniform_hash(*values: str) -> str:
    """Hash ``values`` to a uniform number from 0 to 1. Deterministic, so task retries produce the same result."""
    return f"(xxhash64({', '.join(values)}) / pow(2, 64) + 0.5)"


def round_for_comparison(value: str) -> str:
    """Round a double to remove floating-point error before sorting or detecting ties."""
    return f"round({value}, {COMPARED_DECIMALS})"


def round_metric(value: str, decimals: int) -> str:
    """Round ``value`` half up after removing floating-point error, so 2.4999999999999996 is treated as 2.5."""
    return f"round({round_for_comparison(value)}, {decimals})"


def safe_max(max_value: str) -> str:
    """Return the upper bound for normalization, defaulting to 1 if the maximum is 0 or null."""
    return f"double(coalesce(nullif({max_value}, 0), 1))"


def safe_range(min_value: str, max_value: str) -> str:
    """Return the denominator for min-max normalization. It is never 0, so a constant column normalizes to 0."""
    return f"coalesce(nullif({safe_max(max_value)} - {zero_if_null(min_value)}, 0), 1D)"
