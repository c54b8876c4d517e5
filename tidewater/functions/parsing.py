"""Strict parsing of reading fields, as JVM-side Column expressions.

Nothing here is a Python UDF: every function returns a Column that stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of an event time: zero-padded fields, one space, no zone.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Java patterns: \z is the absolute end, where $ would also match before a
# trailing line break.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An optionally signed whole number written with ASCII digits only.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null if it does not match.

    The shape test rejects unpadded fields, surrounding spaces and other
    separators; the cast then rejects impossible dates and times such as
    second 61 or 30 February. An explicit ``Z`` zone makes the result
    independent of the session time zone.  The built-in string cast is a
    hand-written parser, cheaper per row than a pattern formatter.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_SHAPE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def parse_integer(c, type_name: str = "int") -> Column:
    """Parse an optionally signed ASCII-digit integer that fits ``type_name``; else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast(type_name))


def split_fields(c, sep: str = ",") -> Column:
    """Split text on a literal separator, keeping trailing empty fields."""
    import re
    return F.split(_col(c), re.escape(sep), -1)


def field(arr, i: int) -> Column:
    """Zero-based array element, null when the array is shorter."""
    return F.get(_col(arr), i)


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp (fraction of a millisecond dropped)."""
    return F.unix_millis(_col(ts))


def window_start(ts, size_seconds: float, offset_seconds: float = 0.0) -> Column:
    """Start of the epoch-aligned tumbling window ``[k*size + offset, ...)`` holding ``ts``.

    Integer arithmetic on microseconds keeps the boundaries exact.
    """
    size = int(round(size_seconds * 1_000_000))
    off = int(round(offset_seconds * 1_000_000))
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros - F.lit(off), F.lit(size)))


def add_seconds(ts, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(round(seconds * 1_000_000))))


def int_div(a: str, b: str) -> Column:
    """Integer quotient of two columns, truncated toward zero (``-7 div 2`` is ``-3``)."""
    return F.expr(f"`{a}` div `{b}`")
