"""Change events derived from reads of the orders table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators import capture as cap
from tidelog.operators import merge as mg
from tidelog.operators import ranges
from tidelog.session import checkpoint_root
from tidelog.sources.tables import read_table
from tidelog.sources.topics import sales_topics
from tidelog.spec import ORDERS

# Snapshot position and capture time used when none is given.
SNAPSHOT_LSN = 0
SNAPSHOT_TS_MS = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)


def capture_snapshot_orders(
    spark: SparkSession, root: str, lsn: int = SNAPSHOT_LSN, ts_ms: int = SNAPSHOT_TS_MS
) -> DataFrame:
    """One snapshot event per stored order, all at one position."""
    return cap.capture_snapshot(read_table(spark, root, "shop_orders"), ORDERS, lsn, ts_ms)


def capture_changes_orders(spark: SparkSession, root: str) -> DataFrame:
    """Net insert, update and delete events between two reads of orders."""
    old = read_table(spark, root, "shop_orders")
    new = read_table(spark, root, "shop_orders_later")
    return cap.capture_changes(old, new, ORDERS)


def capture_changed_ranges_orders(spark: SparkSession, root: str) -> DataFrame:
    """The same events as :func:`capture_changes_orders`, joining only key ranges that changed."""
    old = read_table(spark, root, "shop_orders")
    new = read_table(spark, root, "shop_orders_later")
    return ranges.capture_changed_ranges(old, new, ORDERS)


def changed_order_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of order ids in which two reads of the table differ, with the rows of either read."""
    checkpoint_root(spark)
    old, new = (
        ranges.checksum_tree(read_table(spark, root, name), ORDERS).checkpoint()
        for name in ("shop_orders", "shop_orders_later")
    )
    return ranges.changed_ranges(old, new)


def changes_as_merge_rows(changes: DataFrame, lsn: int = 1) -> DataFrame:
    """Net change events as replay change rows, all at one position above the base."""
    is_delete = F.col("op") == "d"
    cols = [F.col("key_id").alias("id")] + [
        F.when(is_delete, F.lit(None)).otherwise(F.col(f"after_{c}")).alias(c)
        for c in ORDERS.column_names
        if c != "id"
    ]
    return changes.select(
        *cols,
        F.lit(lsn).cast("bigint").alias(mg.SEQ),
        F.lit(1).alias(mg.RANK),
        is_delete.alias(mg.DELETED),
    )


def capture_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Differences between (older read + derived changes, replayed) and the newer read.

    A correct capture gives no rows.
    """
    old = read_table(spark, root, "shop_orders")
    new = read_table(spark, root, "shop_orders_later")
    changes = changes_as_merge_rows(cap.capture_changes(old, new, ORDERS))
    merged = mg.live_rows(mg.merge_replay(mg.base_state(old, ORDERS), changes, ORDERS), ORDERS)
    cols = ORDERS.column_names
    a = merged.select("id", F.struct(*cols).alias("m"))
    b = new.select("id", F.struct(*cols).alias("l"))
    side = (
        F.when(F.col("l").isNull(), F.lit("merged_only"))
        .when(F.col("m").isNull(), F.lit("later_only"))
        .when(~F.col("m").eqNullSafe(F.col("l")), F.lit("different"))
    )
    return a.join(b, "id", "full_outer").select("id", side.alias("side")).where(F.col("side").isNotNull())


def route_topics(
    spark: SparkSession,
    root: str,
    prefix: str = "cdc",
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Snapshot events of orders serialized as envelopes and routed to their topic."""
    snap = capture_snapshot_orders(spark, root)
    after = F.struct(*[F.col(f"after_{c}").alias(c) for c in ORDERS.column_names])
    value = cap.envelope_json(
        F.col("op"), F.lit(None), after, ORDERS, F.col("lsn"), F.col("ts_ms"), F.col("snapshot"), prefix
    )
    events = snap.select("key_id", value.alias("value"))
    routed = cap.route_topics(events, ORDERS, prefix, topics or sales_topics(prefix))
    return routed.select("topic", "key_id", "value")


# Expected-result SQL (DuckDB) for the capture jobs.
CAPTURE_CHANGES_ORDERS_SQL = """
SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  coalesce(n.id, o.id) AS key_id,
  o.user_id AS before_user_id, o.product_id AS before_product_id, o.quantity AS before_quantity,
  o.created_at AS before_created_at, o.updated_at AS before_updated_at, o.deleted_at AS before_deleted_at,
  n.user_id AS after_user_id, n.product_id AS after_product_id, n.quantity AS after_quantity,
  n.created_at AS after_created_at, n.updated_at AS after_updated_at, n.deleted_at AS after_deleted_at
FROM shop_orders o FULL OUTER JOIN shop_orders_later n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR (o.user_id, o.product_id, o.quantity, o.created_at, o.updated_at, o.deleted_at)
      IS DISTINCT FROM (n.user_id, n.product_id, n.quantity, n.created_at, n.updated_at, n.deleted_at)"""

CAPTURE_SNAPSHOT_ORDERS_SQL = f"""
SELECT 'r' AS op, id AS key_id, id AS after_id, user_id AS after_user_id, product_id AS after_product_id,
  quantity AS after_quantity, epoch_us(created_at) AS after_created_at,
  epoch_us(updated_at) AS after_updated_at, epoch_us(deleted_at) AS after_deleted_at,
  'sales' AS source_schema, 'orders' AS source_table, 'true' AS snapshot,
  CAST({SNAPSHOT_LSN} AS BIGINT) AS lsn, CAST({SNAPSHOT_TS_MS} AS BIGINT) AS ts_ms
FROM shop_orders"""

CHANGED_ORDER_RANGES_SQL = """
WITH o AS (SELECT id >> 12 AS node, count(*) AS n, list(shop_orders ORDER BY id) AS held FROM shop_orders GROUP BY ALL),
l AS (SELECT id >> 12 AS node, count(*) AS n, list(shop_orders_later ORDER BY id) AS held
      FROM shop_orders_later GROUP BY ALL)
SELECT node * 4096 AS first_key, node * 4096 + 4095 AS last_key, coalesce(o.n, 0) AS old_rows, coalesce(l.n, 0) AS new_rows
FROM o FULL OUTER JOIN l USING (node) WHERE o.held IS DISTINCT FROM l.held"""
