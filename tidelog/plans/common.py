"""Shared first steps of the jobs: open the change log and parse it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators.envelope import parse_change_lines
from tidelog.sinks.bronze import read_bronze
from tidelog.sources.lines import read_change_lines
from tidelog.sources.tables import table_path
from tidelog.spec import SALES_TABLES, TableSpec

CHANGE_LINES = "change_lines"


def change_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_change_lines(spark, table_path(root, CHANGE_LINES))


def parsed_log(
    spark: SparkSession,
    root: str,
    specs: tuple[TableSpec, ...] = SALES_TABLES,
    raw_after: bool = False,
    bronze: str | None = None,
) -> DataFrame:
    """The stored change log of ``root``, one parsed row per line.

    With ``bronze``, the rows come from the bronze tables in that warehouse
    folder, which were parsed when they were loaded.
    """
    if bronze:
        return read_bronze(spark, bronze, specs)
    return parse_change_lines(change_lines(spark, root), specs, raw_after=raw_after)


# Expected-result SQL (DuckDB): the change log parsed into one row per line, as CTE
# ``p``; ``v`` keeps the readable lines (read file, valid JSON, non-null value).
LOG_SQL_PRELUDE = """
WITH raw AS (
  SELECT file_path, line_number, line, json_valid(line) AS ok,
         len(string_split(file_path, '/')) AS segments
  FROM change_lines
), p AS (
  SELECT file_path, line_number, line, segments,
    CASE split_part(file_path, '/', 1)
      WHEN 'cdc.sales.orders' THEN 'orders' WHEN 'cdc.sales.users' THEN 'users'
      WHEN 'cdc.sales.products' THEN 'products' END AS table_name,
    segments = 4 AND file_path LIKE '%.json' AS depth_ok,
    NOT ok AS is_corrupt,
    CASE WHEN ok THEN coalesce(json_type(line, '$.value'), 'NULL') = 'NULL' ELSE false END
      AS is_null_record,
    CASE WHEN ok THEN json_extract_string(line, '$.value.op') END AS op,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.value.source.lsn') AS BIGINT) END AS lsn,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.value.source.txId') AS BIGINT) END AS tx_id,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.value.source.ts_ms') AS BIGINT) END AS source_ts_ms,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.value.ts_ms') AS BIGINT) END AS ts_ms,
    CASE WHEN ok THEN json_extract_string(line, '$.value.source.table') END AS source_table,
    CASE WHEN ok THEN coalesce(
      TRY_CAST(json_extract_string(line, '$.value.after.id') AS BIGINT),
      TRY_CAST(json_extract_string(line, '$.value.before.id') AS BIGINT)) END AS key_id,
    CASE WHEN ok THEN json_extract(line, '$.value.before') END AS before_j,
    CASE WHEN ok THEN json_extract(line, '$.value.after') END AS after_j
  FROM raw
), v AS (
  SELECT *, make_timestamp(source_ts_ms * 1000) AS commit_ts
  FROM p WHERE depth_ok AND table_name IS NOT NULL AND NOT is_corrupt AND NOT is_null_record
)
"""
