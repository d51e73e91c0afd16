"""Jobs over a key's history: versions, past states and price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import millis_to_ts
from tidelog.operators import envelope as env
from tidelog.operators.sequence import with_neighbour
from tidelog.plans.common import LOG_SQL_PRELUDE, parsed_log
from tidelog.plans.current_state import current_state
from tidelog.spec import ORDERS, PRODUCTS, SALES_TABLES

DEFAULT_AS_OF = dt.datetime(2026, 3, 16, 0, 0, 0)
BAD_SINCE, BAD_UNTIL = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 11)
#: Columns of all tables beside the key, in the order in which rows to undo show them.
UNDO_COLUMNS = ("user_id", "product_id", "quantity", "name", "email", "password", "price", "created_at", "updated_at", "deleted_at")


def _distinct_events(events: DataFrame) -> DataFrame:
    """Redelivered copies of an event collapse to one."""
    return events.dropDuplicates(["table_name", "key_id", "lsn", "op"])


def key_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every order with the log interval it was current in.

    A type-2 history: each non-delete event opens a version that the key's
    next event closes.  Neighbours come from the skew-safe operator, so a key
    that owns a large share of the log is still spread over many tasks.
    """
    events = _distinct_events(env.events_of(parsed_log(spark, root, (ORDERS,)), ORDERS)).select(
        "key_id",
        "lsn",
        "change_rank",
        "op",
        F.col("after.user_id").alias("user_id"),
        F.col("after.product_id").alias("product_id"),
        F.col("after.quantity").cast("int").alias("quantity"),
    )
    linked = with_neighbour(events, ["key_id"], ["lsn", "change_rank", "op"], ["lsn", "op"], "next")
    return linked.where(F.col("op") != "d").select(
        F.col("key_id").alias("id"),
        "user_id",
        "product_id",
        "quantity",
        F.col("lsn").alias("valid_from_lsn"),
        F.col("next_lsn").alias("valid_to_lsn"),
        F.coalesce(F.col("next_op") == "d", F.lit(False)).alias("ended_by_delete"),
        (~F.col("has_next")).alias("is_current"),
    )


def state_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The orders table as it stood at ``as_of`` (UTC wall clock, inclusive)."""
    parsed = parsed_log(spark, root, (ORDERS,))
    before = parsed.where(millis_to_ts(F.col("source_ts_ms")) <= F.lit(as_of).cast("timestamp_ntz"))
    return current_state(before, ORDERS)


def undo_bad_window(
    spark: SparkSession, root: str, since: dt.datetime = BAD_SINCE, until: dt.datetime = BAD_UNTIL
) -> DataFrame:
    """The rows to insert, update or delete so that every table is again as it was at ``since``.

    Undoes what was committed from ``since`` to ``until`` (UTC wall clock, the end excluded).
    ``changed_since`` warns of rows that later changes have altered again.  A key's rows at both
    moments and at the end of the log come from one aggregation, which each task starts
    on its own events, so a hot key costs little.
    """
    parsed = parsed_log(spark, root)
    decoded = {}
    for spec in SALES_TABLES:
        for column, value in zip(spec.columns, env.decode_image(F.col("after"), spec), strict=True):
            own = F.when(F.col("table_name") == spec.name, value)
            decoded[column.name] = F.coalesce(decoded[column.name], own) if column.name in decoded else own
    events = parsed.where(env.applicable() & F.col("source_ts_ms").isNotNull()).select(
        "table_name",
        F.col("key_id").alias("id"),
        millis_to_ts(F.col("source_ts_ms")).alias("committed"),
        F.struct("lsn", "change_rank").alias("position"),
        F.struct((F.col("op") == "d").alias("gone"), F.struct(*[decoded[c].alias(c) for c in UNDO_COLUMNS]).alias("row")).alias("event"),
    )

    def row_before(moment: dt.datetime | None) -> Column:
        counts = F.lit(True) if moment is None else F.col("committed") < F.lit(moment).cast("timestamp_ntz")
        # Copies of one event may differ in their row.
        newest = F.max(F.when(counts, F.struct("position", "event")))["event"]
        return F.when(~newest["gone"], newest["row"])

    rows = events.groupBy("table_name", "id").agg(
        row_before(since).alias("good"), row_before(until).alias("bad"), row_before(None).alias("now")
    )
    action = F.when(F.col("bad").isNull(), "insert").when(F.col("good").isNull(), "delete").otherwise("update")
    return rows.where(~F.col("good").eqNullSafe(F.col("bad"))).select(
        "table_name",
        "id",
        action.alias("action"),
        (~F.col("bad").eqNullSafe(F.col("now"))).alias("changed_since"),
        *[F.col(f"good.{c}").alias(c) for c in UNDO_COLUMNS],
    )


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a product's price, in log order, with old and new price."""
    events = (
        _distinct_events(env.events_of(parsed_log(spark, root, (PRODUCTS,)), PRODUCTS))
        .where(F.col("op").isin("r", "c", "u"))
        .select("key_id", "lsn", "change_rank", "op", "source_ts_ms", F.col("after.price").alias("price"))
    )
    linked = with_neighbour(events, ["key_id"], ["lsn", "change_rank", "op"], ["price"], "prev")
    return linked.where(F.col("has_prev") & ~F.col("price").eqNullSafe(F.col("prev_price"))).select(
        F.col("key_id").alias("product_id"),
        "lsn",
        millis_to_ts(F.col("source_ts_ms")).alias("changed_at"),
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


# Expected-result SQL (DuckDB) for the history jobs.
KEY_VERSION_HISTORY_SQL = LOG_SQL_PRELUDE + """
, e AS (
  SELECT DISTINCT ON (key_id, lsn, op) key_id, lsn, op,
    CASE WHEN op = 'r' THEN 0 ELSE 1 END AS rk,
    TRY_CAST(json_extract_string(after_j, '$.user_id') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(after_j, '$.product_id') AS BIGINT) AS product_id,
    TRY_CAST(json_extract_string(after_j, '$.quantity') AS INTEGER) AS quantity
  FROM v WHERE table_name = 'orders' AND op IN ('r', 'c', 'u', 'd') AND key_id IS NOT NULL AND lsn IS NOT NULL
), n AS (
  SELECT *, lead(lsn) OVER (PARTITION BY key_id ORDER BY lsn, rk, op) AS next_lsn,
    lead(op) OVER (PARTITION BY key_id ORDER BY lsn, rk, op) AS next_op
  FROM e
)
SELECT key_id AS id, user_id, product_id, quantity, lsn AS valid_from_lsn, next_lsn AS valid_to_lsn,
  coalesce(next_op = 'd', false) AS ended_by_delete, next_lsn IS NULL AS is_current
FROM n WHERE op <> 'd'"""

STATE_AS_OF_SQL = LOG_SQL_PRELUDE + """
, w AS (
  SELECT key_id AS id, op,
    TRY_CAST(json_extract_string(after_j, '$.user_id') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(after_j, '$.product_id') AS BIGINT) AS product_id,
    TRY_CAST(json_extract_string(after_j, '$.quantity') AS INTEGER) AS quantity,
    make_timestamp(TRY_CAST(json_extract_string(after_j, '$.created_at') AS BIGINT)) AS created_at,
    make_timestamp(TRY_CAST(json_extract_string(after_j, '$.updated_at') AS BIGINT)) AS updated_at,
    CASE WHEN regexp_full_match(json_extract_string(after_j, '$.deleted_at'), '[0-9]+')
      THEN make_timestamp(CAST(json_extract_string(after_j, '$.deleted_at') AS BIGINT)) END AS deleted_at,
    row_number() OVER (PARTITION BY key_id
      ORDER BY lsn DESC, CASE WHEN op = 'r' THEN 0 ELSE 1 END DESC) AS rn
  FROM v WHERE table_name = 'orders' AND op IN ('r', 'c', 'u', 'd') AND key_id IS NOT NULL
    AND lsn IS NOT NULL AND commit_ts <= TIMESTAMP '2026-03-16 00:00:00'
)
SELECT id, user_id, product_id, quantity, created_at, updated_at, deleted_at FROM w WHERE rn = 1 AND op <> 'd'"""

PRODUCT_PRICE_HISTORY_SQL = LOG_SQL_PRELUDE + """
, e AS (
  SELECT DISTINCT ON (key_id, lsn, op) key_id, lsn, op, commit_ts,
    CASE WHEN op = 'r' THEN 0 ELSE 1 END AS rk,
    TRY_CAST(json_extract_string(after_j, '$.price') AS DOUBLE) AS price
  FROM v WHERE table_name = 'products' AND op IN ('r', 'c', 'u') AND key_id IS NOT NULL AND lsn IS NOT NULL
), n AS (
  SELECT *, lag(price) OVER (PARTITION BY key_id ORDER BY lsn, rk, op) AS old_price,
    row_number() OVER (PARTITION BY key_id ORDER BY lsn, rk, op) AS pos
  FROM e
)
SELECT key_id AS product_id, lsn, commit_ts AS changed_at, old_price, price AS new_price
FROM n WHERE pos > 1 AND price IS DISTINCT FROM old_price"""
