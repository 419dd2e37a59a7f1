"""Durations and event-time columns.

Event times travel as Spark ``timestamp`` columns.  Window arithmetic runs on
their epoch microseconds, so it stays in generated code and never depends on
the session time zone.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1, "millisecond": 1_000, "ms": 1_000, "second": 1_000_000, "s": 1_000_000,
    "minute": 60_000_000, "min": 60_000_000, "hour": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "d": 86_400_000_000,
}


def micros(d) -> int:
    """Duration in microseconds from a timedelta, seconds, or text like '10 minutes'."""
    if isinstance(d, timedelta):
        return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(d, (int, float)):
        return round(d * 1_000_000)
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]+?)s?\s*", str(d))
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {d!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_micros(ts) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(col_of(ts).cast("timestamp"))


def from_micros(us) -> Column:
    return F.timestamp_micros(col_of(us))


def from_millis(ms) -> Column:
    """UTC timestamp from epoch milliseconds; null stays null."""
    return F.timestamp_millis(col_of(ms))


def from_seconds(s) -> Column:
    return F.timestamp_seconds(col_of(s))


def floor_to(us: Column, step_us: int, offset_us: int = 0) -> Column:
    """Round epoch microseconds down to a multiple of ``step_us`` (plus offset)."""
    return us - F.pmod(us - F.lit(offset_us), F.lit(step_us))


WHITE_SPACE = " \t\n\r\u000b\f"


def strip_ws(c) -> Column:
    """Text with surrounding white space (spaces, tabs, line ends) removed."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def clean_label(c) -> Column:
    """Lower-case text with surrounding white space removed."""
    return F.lower(strip_ws(c))
