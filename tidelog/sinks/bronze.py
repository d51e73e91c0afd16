"""Bronze tables: the raw change history of each source table.

One table per source table at ``<root>/bronze/<schema>/<table>``, one row per
landed line, with every field of the envelope and corrupt lines as raw text.
Row images are kept twice: typed, so that queries need no JSON parsing, and as
text, with the fields that the table's schema lacks.  Each load replaces the
table, so a rerun gives the same contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.ops import change_rank, normalize_op
from tidelog.operators.envelope import path_columns
from tidelog.sinks.tables import read_back, replace_table
from tidelog.spec import SALES_TABLES, TableSpec

PASSWORD = "password"
# From the first member named password on, plain or inside JSON held as text.  Where a
# damaged line's value ends cannot be told safely, so nothing after it is kept.
PASSWORD_MEMBER = r'(?s)\\*"password\\*"\s*:.*$'


def bronze_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/bronze/{spec.schema}/{spec.name}"


def _lines_of(parsed: DataFrame, spec: TableSpec, prefix: str) -> DataFrame:
    """Lines of the table's read files; the scan can skip other folders."""
    in_folder = F.col("file_path").startswith(f"{spec.topic(prefix)}/")
    return parsed.where(in_folder & F.col("in_scope") & (F.col("table_name") == spec.name))


def bronze_rows(parsed: DataFrame, spec: TableSpec, prefix: str = "cdc") -> DataFrame:
    """Every line of the table's read files; ``parsed`` must hold the images as text too."""
    return _lines_of(parsed, spec, prefix).select(
        "table_name",
        "file_path",
        "line_number",
        "key_id",
        "op",
        "ts_ms",
        "transaction",
        "source",
        "before",
        "after",
        "before_json",
        "after_json",
        "is_corrupt",
        "is_null_record",
        F.when(F.col("is_corrupt"), F.col("line")).alias("corrupt_line"),
    )


def write_bronze(parsed: DataFrame, root: str, specs: tuple[TableSpec, ...], fmt: str = "parquet") -> list[str]:
    """Replace each table's bronze table with its lines; one write job per table."""
    return [replace_table(bronze_rows(parsed, s), bronze_path(root, s), fmt) for s in specs]


def read_bronze(
    spark: SparkSession,
    root: str,
    specs: tuple[TableSpec, ...] = SALES_TABLES,
    prefix: str = "cdc",
    fmt: str = "parquet",
) -> DataFrame:
    """The stored bronze tables as one parsed log, with the columns that parsing the lines gives.

    Only ``line`` differs: it holds the text of corrupt lines alone.
    """
    stored = reduce(DataFrame.unionByName, [read_back(spark, bronze_path(root, s), fmt) for s in specs])
    return stored.withColumnRenamed("corrupt_line", "line").withColumns(
        {
            **path_columns(F.col("file_path"), specs, prefix),
            "lsn": F.col("source.lsn"),
            "tx_id": F.col("source.txId"),
            "source_ts_ms": F.col("source.ts_ms"),
            "snapshot": F.col("source.snapshot"),
            "source_table": F.col("source.table"),
            "source_schema": F.col("source.schema"),
            "merge_op": normalize_op(F.col("op")),
            "change_rank": change_rank(F.col("op")),
        }
    )


def redact_passwords(text: Column) -> Column:
    """Damaged JSON text up to its first password member, whose value is replaced by null."""
    return F.regexp_replace(text, PASSWORD_MEMBER, '"password":null')


def users_bronze_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Users bronze without any password value, in images or raw text."""
    lines = _lines_of(parsed, spec, "cdc")
    has_password = F.coalesce(F.col("after.password").isNotNull(), F.lit(False)) | F.coalesce(
        F.col("before.password").isNotNull(), F.lit(False)
    )
    return lines.select(
        "table_name",
        "file_path",
        "line_number",
        "op",
        "lsn",
        "key_id",
        F.col("after").dropFields(PASSWORD).alias("after"),
        F.col("before").dropFields(PASSWORD).alias("before"),
        has_password.alias("has_password"),
        "is_corrupt",
        "is_null_record",
        F.when(F.col("is_corrupt"), redact_passwords(F.col("line"))).alias("corrupt_line"),
    )
