"""Tables stored for tools outside the lake, in the file format that the caller names.

Text formats need care to give back what was stored.  CSV tells null (nothing) from
empty text (two quotes) and quotes line breaks and quotes inside text by doubling the
quote, as spreadsheets and databases do; JSON writes nulls out.  Timestamps are
wall-clock times with all six decimals, so no session's time zone changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
CSV = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
#: Stands for a missing value while CSV is read, so that empty text stays text; no file holds it.
MISSING = "\0missing\0"
WRITING = {"parquet": {}, "orc": {}, "json": {**MICROSECONDS, "ignoreNullFields": "false"}, "csv": {**CSV, **MICROSECONDS}}
READING = {
    **WRITING,
    "json": {**MICROSECONDS, "mode": "FAILFAST"},
    "csv": {**CSV, **MICROSECONDS, "nullValue": MISSING, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"},
}


def _options(known: dict[str, dict[str, str]], fmt: str) -> dict[str, str]:
    if fmt not in known:
        raise ValueError(f"no such file format: {fmt}; there are {', '.join(known)}")
    return known[fmt]


def export_table(df: DataFrame, path: str, fmt: str) -> str:
    """Replace the files at ``path`` with ``df``, a table of plain columns, in the given format."""
    df.write.format(fmt).options(**_options(WRITING, fmt)).mode("overwrite").save(path)
    return path


def read_export(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """The table as it was exported; a file that doesn't fit the schema is an error."""
    return spark.read.format(fmt).options(**_options(READING, fmt)).schema(schema).load(path)
