"""Landed change lines.

Change files land as JSON lines under ``<topic>/<date>/<hour>/<name>.json``.
Two readers give the same frame of ``file_path`` (relative to the landing
root) and ``line`` (raw text):

* :func:`read_change_lines` opens a stored table of lines (one row per line
  with its path and line number), as a landing catalog keeps them;
* :func:`scan_landing` reads the files themselves as text, only those exactly
  two folders below a topic folder, as the two-level pattern does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.sources.files import files_in, hour_folders, read_lines, spread
from tidelog.spec import SALES_TABLES, TableSpec


def read_change_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of landed lines: ``file_path``, ``line_number``, ``line``."""
    return spark.read.parquet(path).select("file_path", "line_number", "line")


def scan_landing(
    spark: SparkSession,
    root: str,
    specs: tuple[TableSpec, ...] = SALES_TABLES,
    prefix: str = "cdc",
) -> DataFrame:
    """Landed files read as text lines with their path relative to ``root``."""
    root = root.rstrip("/")
    folders = set().union(*(hour_folders(spark, root, s.topic(prefix)) for s in specs))
    return read_lines(spread(files_in(spark, root, folders)), root)
