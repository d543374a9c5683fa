"""Timestamp arithmetic based on the Unix epoch. Durations are in seconds."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The vendor's formats: yyyy-MM-dd, and yyyy-MM-dd HH:mm:ss with an optional +HH:MM or -HH:MM.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:[+-]\d\d:\d\d)?"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> str:
    """Format `dt` as a constant timestamp expression that supports predicate pushdown."""
    return f"timestamp_micros({(as_utc(dt) - _EPOCH) // timedelta(microseconds=1)}L)"


def shift(ts: str, seconds: int | str) -> str:
    """Shift `ts` by elapsed seconds, regardless of local clock changes such as DST."""
    return f"timestamp_micros(unix_micros({ts}) + 1000000L * ({seconds}))"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def bucket_number(ts: str, seconds: int) -> str:
    """Return the index of the bucket containing `ts`, counting buckets of width `seconds` from the epoch."""
    return f"floor(unix_seconds({ts}) / {seconds})"


def bucket_start(ts: str, seconds: int) -> str:
    """Truncate `ts` to the start of its bucket of width `seconds`."""
    return f"timestamp_seconds({bucket_number(ts, seconds)} * {seconds})"


def next_boundary_number(ts: str, seconds: int) -> str:
    """Return the index of the first bucket that starts at or after `ts`."""
    previous_microsecond = f"timestamp_micros(unix_micros({ts}) - 1)"
    return f"({bucket_number(previous_microsecond, seconds)} + 1)"


def utc_date(ts: str) -> str:
    """Return the UTC date of `ts`. `to_date` would use the session time zone."""
    return f"date_from_unix_date(CAST({bucket_number(ts, DAY)} AS INT))"


def parse_bar_time(text: str) -> str:
    """Parse a vendor timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    with_zone = f"IF(length({text}) = 19, concat({text}, 'Z'), {text})"
    return rf"IF({text} RLIKE r'\A{_TIMESTAMP_PATTERN}\z', try_cast({with_zone} AS TIMESTAMP), NULL)"


def parse_bar_date(text: str) -> str:
    """Parse a vendor date as midnight UTC. Invalid input yields null."""
    return rf"IF({text} RLIKE r'\A{_DATE_PATTERN}\z', try_cast(concat({text}, ' 00:00:00Z') AS TIMESTAMP), NULL)"
