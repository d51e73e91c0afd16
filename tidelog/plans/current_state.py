"""Current state of the sales tables rebuilt from their change logs.

For every key the newest applicable event wins (greatest log position; on
equal positions a live change beats a snapshot read); keys whose newest event
is a delete are absent.  Redelivered lines, line order and file split do not
change the result, and neither does the session time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.envelope import events_of
from tidelog.operators.merge import batch_winners, change_rows, live_rows
from tidelog.plans.common import parsed_log
from tidelog.session import new_work_dir
from tidelog.sinks.exports import READING, export_table, read_export
from tidelog.sinks.tables import read_back, replace_table
from tidelog.spec import ORDERS, PRODUCTS, SALES_TABLES, USERS, TableSpec


def current_state(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Live rows of one table from its parsed change log."""
    changes = change_rows(events_of(parsed, spec), spec)
    return live_rows(batch_winners(changes, spec), spec)


def orders_current_state(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Orders as they stand after the whole orders change log."""
    return current_state(parsed_log(spark, root, (ORDERS,), bronze=bronze), ORDERS)


def users_current_state(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Users as they stand after the whole users change log."""
    return current_state(parsed_log(spark, root, (USERS,), bronze=bronze), USERS)


def products_current_state(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Products as they stand after the whole products change log."""
    return current_state(parsed_log(spark, root, (PRODUCTS,), bronze=bronze), PRODUCTS)


def state_in_file_formats(
    spark: SparkSession, root: str, out: str | None = None, formats: tuple[str, ...] = tuple(READING)
) -> DataFrame:
    """The current tables stored under ``<out>/<format>/<table>`` and read back, one row per format, table and key."""
    out = out or new_work_dir(spark, "exports")
    found = []
    for spec in SALES_TABLES:
        # Built once, then stored in each format.
        now = read_back(spark, replace_table(current_state(parsed_log(spark, root, (spec,)), spec), f"{out}/current/{spec.name}"))
        for fmt in formats:
            path = export_table(now, f"{out}/{fmt}/{spec.name}", fmt)
            stored = read_export(spark, path, fmt, spec.table_schema())
            found.append(stored.select(F.lit(fmt).alias("format"), F.lit(spec.name).alias("table_name"), "*"))
    columns = ("format", "table_name", "id", "user_id", "product_id", "quantity", "name", "email", "password", "price")
    tables = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return tables.select(*columns, "created_at", "updated_at", "deleted_at")


def _events_sql(table: str, columns: str) -> str:
    return f"""
WITH l AS (
  SELECT line FROM change_lines
  WHERE len(string_split(file_path, '/')) = 4
    AND split_part(file_path, '/', 1) = 'cdc.sales.{table}'
    AND file_path LIKE '%.json' AND json_valid(line)
), e AS (
  SELECT
    coalesce(CAST(json_extract_string(line, '$.value.after.id') AS BIGINT),
             CAST(json_extract_string(line, '$.value.before.id') AS BIGINT)) AS id,
    json_extract_string(line, '$.value.op') AS op,
    CAST(json_extract_string(line, '$.value.source.lsn') AS BIGINT) AS lsn,
    {columns}
  FROM l
  WHERE json_type(line, '$.value') = 'OBJECT'
), w AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY lsn DESC, CASE WHEN op = 'r' THEN 0 ELSE 1 END DESC) AS rn
  FROM e WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL AND lsn IS NOT NULL
)
"""


def _audit_sql() -> str:
    return """make_timestamp(CAST(json_extract_string(line, '$.value.after.created_at') AS BIGINT)) AS created_at,
    make_timestamp(CAST(json_extract_string(line, '$.value.after.updated_at') AS BIGINT)) AS updated_at,
    CASE WHEN regexp_full_match(json_extract_string(line, '$.value.after.deleted_at'), '[0-9]+')
         THEN make_timestamp(CAST(json_extract_string(line, '$.value.after.deleted_at') AS BIGINT))
    END AS deleted_at"""


# Expected-result SQL (DuckDB) for the orders current state.
ORDERS_CURRENT_STATE_SQL = (
    _events_sql(
        "orders",
        """CAST(json_extract_string(line, '$.value.after.user_id') AS BIGINT) AS user_id,
    CAST(json_extract_string(line, '$.value.after.product_id') AS BIGINT) AS product_id,
    CAST(json_extract_string(line, '$.value.after.quantity') AS INTEGER) AS quantity,
    """
        + _audit_sql(),
    )
    + """SELECT id, user_id, product_id, quantity, created_at, updated_at, deleted_at
FROM w WHERE rn = 1 AND op <> 'd'"""
)

# Expected-result SQL (DuckDB) for the users current state.
USERS_CURRENT_STATE_SQL = (
    _events_sql(
        "users",
        """json_extract_string(line, '$.value.after.name') AS name,
    json_extract_string(line, '$.value.after.email') AS email,
    json_extract_string(line, '$.value.after.password') AS password,
    """
        + _audit_sql(),
    )
    + """SELECT id, name, email, password, created_at, updated_at, deleted_at
FROM w WHERE rn = 1 AND op <> 'd'"""
)

# Expected-result SQL (DuckDB) for the products current state.
PRODUCTS_CURRENT_STATE_SQL = (
    _events_sql(
        "products",
        """json_extract_string(line, '$.value.after.name') AS name,
    CAST(json_extract_string(line, '$.value.after.price') AS DOUBLE) AS price,
    """
        + _audit_sql(),
    )
    + """SELECT id, name, price, created_at, updated_at, deleted_at
FROM w WHERE rn = 1 AND op <> 'd'"""
)
