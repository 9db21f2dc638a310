"""Run stamp conversion and TIMESTAMP_NTZ arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from scoutlake.functions.sql import sql_text

# Run stamps use the format yyyyMMdd_HHmmss.
STAMP_PATTERN = r"\d{8}_\d{6}"
_STAMP_PARTS = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def sql_time(timestamp: datetime) -> str:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def format_stamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as a run stamp, appending any fractional seconds."""
    return f"translate(string({timestamp}), ' -:', '_')"


def parse_stamp(stamp: str) -> str:
    """Return SQL that parses a run stamp into a timestamp, or null if it is invalid."""
    return f"try_cast(regexp_replace({stamp}, {sql_text(_STAMP_PARTS)}, '$1-$2-$3 $4:$5:') AS TIMESTAMP_NTZ)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def epoch_micros(timestamp: str) -> str:
    """Return SQL that converts a timestamp to microseconds since the Unix epoch."""
    return f"bigint({seconds_between(sql_time(datetime(1970, 1, 1)), timestamp)} * 1000000)"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return SQL for the index of the fixed-width time bucket that contains a timestamp."""
    return f"floor({seconds_between(sql_time(datetime(1970, 1, 1)), timestamp)} / {bucket_seconds})"
