"""Landing-folder labels for topic records.

Files land as ``<topic>/<yyyy-MM-dd>/<HH>/<partition>-<first offset>.json``
with the partition padded to 10 digits and the offset to 20, date and hour
taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_DIGITS = 10
OFFSET_DIGITS = 20


def utc_wall_clock(df: DataFrame, name: str) -> Column:
    """A record time as UTC wall clock, whatever the session zone.

    A topic reader returns an instant (``TIMESTAMP``); a stored copy may
    already hold UTC wall-clock time (``TIMESTAMP_NTZ``).
    """
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.col(name)
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(name).cast("timestamp_ntz"))


def landing_date(wall_clock: Column) -> Column:
    return F.date_format(wall_clock, "yyyy-MM-dd")


def landing_hour(wall_clock: Column) -> Column:
    return F.date_format(wall_clock, "HH")


def pad_partition(partition: Column) -> Column:
    return F.lpad(partition.cast("string"), PARTITION_DIGITS, "0")


def pad_offset(offset: Column) -> Column:
    return F.lpad(offset.cast("string"), OFFSET_DIGITS, "0")


def file_stem(partition: Column, offset: Column) -> Column:
    return F.concat_ws("-", pad_partition(partition), pad_offset(offset))
