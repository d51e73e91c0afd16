"""Creating the source tables in the session catalog, repeatably.

``CREATE SCHEMA IF NOT EXISTS`` and ``CREATE TABLE IF NOT EXISTS`` make a
second run a no-op; an existing table is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.spec import TableSpec


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}{where}")


def create_tables(
    spark: SparkSession, specs: tuple[TableSpec, ...], namespace: str, location: str | None = None, fmt: str = "parquet"
) -> None:
    """Create the namespace and an empty typed table per spec, where missing."""
    create_namespace(spark, namespace, location)
    for s in specs:
        where = f" LOCATION '{location.rstrip('/')}/{s.name}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{s.name} ({s.ddl()}) USING {fmt}{where}")


def register_existing(
    spark: SparkSession, namespace: str, locations: dict[str, str], location: str | None = None, fmt: str = "parquet"
) -> None:
    """Register tables already stored at ``locations`` (name to path) in the catalog."""
    create_namespace(spark, namespace, location)
    for name, path in locations.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING {fmt} LOCATION '{path}'")


def describe_tables(spark: SparkSession, specs: tuple[TableSpec, ...], namespace: str) -> DataFrame:
    """One row per table column: table, column, SQL type and position from 1."""
    rows = []
    for s in specs:
        for pos, c in enumerate(spark.catalog.listColumns(f"{namespace}.{s.name}"), start=1):
            rows.append((s.name, c.name, c.dataType.upper(), pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")
