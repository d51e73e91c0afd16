"""Plain table writes: replace, append, or create if missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df``; a rerun gives the same contents.

    ``df`` must not read ``path`` itself (write elsewhere first, or version).
    """
    df.write.format(fmt).mode("overwrite").save(path)
    return path


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Add ``df``'s rows to the table at ``path``, creating it if missing."""
    df.write.format(fmt).mode("append").save(path)
    return path


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
