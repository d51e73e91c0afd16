"""Scalar column functions: timestamp decoding, op codes and landing labels."""

from tidelog.functions.landing import (
    file_stem,
    landing_date,
    landing_hour,
    pad_offset,
    pad_partition,
    utc_wall_clock,
)
from tidelog.functions.ops import CHANGE_OPS, change_rank, normalize_op
from tidelog.functions.timestamps import (
    digits_to_ts,
    micros_to_ts,
    millis_to_ts,
    ts_to_micros,
    ts_to_millis,
)

__all__ = [
    "CHANGE_OPS",
    "change_rank",
    "digits_to_ts",
    "file_stem",
    "landing_date",
    "landing_hour",
    "micros_to_ts",
    "millis_to_ts",
    "normalize_op",
    "pad_offset",
    "pad_partition",
    "ts_to_micros",
    "ts_to_millis",
    "utc_wall_clock",
]
