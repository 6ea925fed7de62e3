"""Event time: attribute lookup, epoch-ms / RFC 3339 parsing, tumbling windows.

Windows are epoch-aligned and half-open ``[start, start + size)``; an event
exactly on a window end belongs to the next window.  Bounds are UTC wall-clock
``timestamp_ntz`` values computed from epoch microseconds, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# RFC 3339 date-time with a zone: date, 'T' (or 't' or a blank), time,
# optional fraction, then 'Z' or a numeric offset.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# The greatest millisecond count whose microseconds fit a 64-bit number.
MAX_MILLIS = (2**63 - 1) // 1000
# That time in microseconds: the last one a message can have.
LAST_MICROS = MAX_MILLIS * 1000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attribute(attributes, name: str) -> Column:
    """Value of the first attribute whose name equals ``name`` exactly, else null."""
    matches = F.filter(_c(attributes), lambda a: a["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(1))["value"]


def parse_event_time(value) -> Column:
    """Event time of an attribute value.

    Only digits: that many milliseconds after the epoch.  RFC 3339 text with a
    zone: that instant.  Anything else, or null: null.
    """
    v = _c(value)
    count = F.when(v.rlike(DIGITS_PATTERN), v).try_cast("bigint")
    millis = F.timestamp_millis(F.when(count <= MAX_MILLIS, count))
    rfc = F.when(v.rlike(RFC3339_PATTERN), F.try_to_timestamp(F.upper(F.regexp_replace(v, "^(.{10}) ", "$1T"))))
    return F.coalesce(millis, rfc)


def epoch_micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def ntz_from_micros(micros) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an epoch-microsecond count."""
    return F.timestamp_add("MICROSECOND", _c(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def window_start_micros(ts, seconds: int) -> Column:
    size = seconds * MICROS
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(size))


def window_end_micros(start, seconds: int) -> Column:
    """End of a window from its start; windows that would end after ``LAST_MICROS`` end there."""
    size = seconds * MICROS
    return F.least(_c(start), F.lit(LAST_MICROS - size)) + size


def window_bounds(ts, seconds: int, start: str = "window_start", end: str = "window_end") -> list[Column]:
    """``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    ws = window_start_micros(ts, seconds)
    return [ntz_from_micros(ws).alias(start), ntz_from_micros(window_end_micros(ws, seconds)).alias(end)]


def window_start(ts, seconds: int) -> Column:
    return ntz_from_micros(window_start_micros(ts, seconds))
