"""Zone-free timestamps (``timestamp_ntz``) and the instants streaming watermarks need.

Watermarks and time windows work on ``timestamp`` values. A wall-clock
``timestamp_ntz`` is mapped to the instant with the same reading in UTC and back,
by microsecond arithmetic, so the session time zone (and its daylight saving
changes) never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), c)


def ntz_to_instant(c: Column) -> Column:
    """The ``timestamp`` whose UTC reading equals the wall-clock value ``c``."""
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c: Column) -> Column:
    """Inverse of ``ntz_to_instant``: the UTC reading of an instant, without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (rounded down), both without zone."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)).cast("bigint")
