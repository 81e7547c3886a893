"""Helpers for epoch-millisecond timestamps. Results are UTC regardless of the session time zone."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsignal.config import HOUR_MS
from wardsignal.functions import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# year:month:day, optionally followed by :hour and :minute.
_TIMESTAMP_PATTERN = (
    r"([0-9]{4}):([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?::([0-9]{1,2}))?)?"
)


def to_epoch_seconds(epoch_ms: ColumnOrName) -> Column:
    return F.floor(as_column(epoch_ms) / 1000)


def to_utc(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ``, truncated to whole seconds."""
    return F.timestamp_add("SECOND", to_epoch_seconds(epoch_ms), F.expr(_EPOCH))


def format_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``."""
    return to_utc(epoch_ms).cast("string")


def format_month(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as ``yyyy-MM``."""
    return F.substring_index(format_timestamp(epoch_ms), "-", 2)


def age_years(birth_ms: ColumnOrName, at_ms: ColumnOrName) -> Column:
    """Return the difference in calendar years, which can exceed the completed years by one."""
    return F.year(to_utc(at_ms)) - F.year(to_utc(birth_ms))


def hours_between(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    return (as_column(end_ms) - as_column(start_ms)) / HOUR_MS


def midpoint(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """Return the midpoint of two timestamps, rounded up to a whole millisecond."""
    start = as_column(start_ms)
    return start + F.shiftright(as_column(end_ms) - start + 1, 1)


def ordinal_hour(epoch_ms: ColumnOrName, start_ms: ColumnOrName) -> Column:
    """Return the 1-based hour of a stay.

    The result is truncated toward zero, so hour 0 covers the two hours before the start.
    """
    return ((to_epoch_seconds(epoch_ms) - to_epoch_seconds(start_ms)) / 3600 + 1).cast(
        "long"
    )


def to_epoch_ms(text: ColumnOrName) -> Column:
    """Reads a column of texts such as ``2016:8:5:12:45``; anything else gives null."""
    parts = [
        F.regexp_extract(text, rf"\A{_TIMESTAMP_PATTERN}\z", group).try_cast("int")
        for group in range(1, 6)
    ]
    time_parts = [F.coalesce(part, F.lit(0)) for part in parts[3:]]
    timestamp = F.try_make_timestamp(*parts[:3], *time_parts, F.lit(0), F.lit("UTC"))
    return F.unix_millis(timestamp)


def instant_ms(text: str) -> int:
    """Reads one job parameter such as ``2016:8:5:12:45``, and refuses anything else."""
    match = re.fullmatch(_TIMESTAMP_PATTERN, text)
    if match is None:
        raise ValueError(f"{text!r} is not of the form year:month:day[:hour[:minute]]")
    parts = [int(part) for part in match.groups("0")]
    return int(datetime(*parts, tzinfo=UTC).timestamp()) * 1000
