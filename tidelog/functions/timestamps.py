"""Epoch numbers to wall-clock ``TIMESTAMP_NTZ`` and back.

Change events carry row timestamps as epoch microseconds and event times as
epoch milliseconds, both meaning UTC wall-clock time.  Adding them to the NTZ
epoch keeps the result independent of ``spark.sql.session.timeZone``; going
through ``timestamp_micros`` and a cast would shift by the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_ts(c: Column | str) -> Column:
    """Epoch microseconds to a wall-clock timestamp; null stays null."""
    return F.timestamp_add("MICROSECOND", _col(c), _epoch())


def millis_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a wall-clock timestamp; null stays null."""
    return F.timestamp_add("MILLISECOND", _col(c), _epoch())


def digits_to_ts(c: Column | str) -> Column:
    """Epoch microseconds written as text; anything but a digit string gives null."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), micros_to_ts(c.try_cast("bigint")))


def ts_to_micros(c: Column | str) -> Column:
    """Wall-clock timestamp (NTZ) to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(c).cast("timestamp_ntz"))


def ts_to_millis(c: Column | str) -> Column:
    """Wall-clock timestamp (NTZ) to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch(), _col(c).cast("timestamp_ntz"))
