"""Business views over the current state of orders, users and products.

Each table's current state is rebuilt from its own change log.  Orders are
aggregated before they meet the product table, so the join carries one row
per product instead of one per order; joins of full tables are left to
adaptive execution, which picks broadcast or sort-merge from measured sizes
and splits skewed partitions of hot users and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.operators.envelope import events_of
from tidelog.operators.versions import daily_versions, join_versions
from tidelog.plans.common import parsed_log
from tidelog.plans.current_state import (
    ORDERS_CURRENT_STATE_SQL,
    PRODUCTS_CURRENT_STATE_SQL,
    USERS_CURRENT_STATE_SQL,
    current_state,
)
from tidelog.spec import ORDERS, PRODUCTS, SALES_TABLES, USERS


def _current(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    parsed = parsed_log(spark, root, SALES_TABLES)
    return current_state(parsed, ORDERS), current_state(parsed, USERS), current_state(parsed, PRODUCTS)


def orders_enriched_current(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with their current user's name, product name, price and amount."""
    orders, users, products = _current(spark, root)
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price")
    return (
        orders.join(u, "user_id", "left")
        .join(p, "product_id", "left")
        .select(
            F.col("id").alias("order_id"),
            "user_id",
            "user_name",
            "product_id",
            "product_name",
            "price",
            "quantity",
            (F.col("quantity") * F.col("price")).alias("amount"),
        )
    )


def enriched_orders_delta(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the enriched orders that its changes touched, also through their user or product.

    Applied day after day to an empty table, the rows give the enriched orders as they stand now.
    """
    parsed = parsed_log(spark, root).where(F.col("source_ts_ms").isNotNull())
    orders = daily_versions(events_of(parsed, ORDERS), ["user_id", "product_id", "quantity"])
    orders = orders.select("*", "row.user_id", "row.product_id")
    users = daily_versions(events_of(parsed, USERS), ["name"])
    products = daily_versions(events_of(parsed, PRODUCTS), ["name", "price"])
    views = join_versions(join_versions(orders, users, "user_id", "user"), products, "product_id", "product")
    view = F.struct(
        "user_id",
        F.col("user.name").alias("user_name"),
        "product_id",
        F.col("product.name").alias("product_name"),
        F.col("product.price").alias("price"),
        F.col("row.quantity").alias("quantity"),
        (F.col("row.quantity") * F.col("product.price")).alias("amount"),
    )
    shown = views.select("key_id", "first_day", F.when(F.col("row").isNotNull(), view).alias("now"))
    before = F.lag("now").over(Window.partitionBy("key_id").orderBy("first_day"))
    touched = shown.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    action = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return touched.select(F.col("first_day").alias("day"), F.col("key_id").alias("order_id"), action.alias("action"), "now.*")


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per referenced product: current orders, units and revenue at the current price."""
    orders, _, products = _current(spark, root)
    per_product = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units")
    )
    p = products.select(F.col("id").alias("product_id"), "price")
    return per_product.join(p, "product_id", "left").select(
        "product_id", "orders", "units", (F.col("units") * F.col("price")).alias("revenue")
    )


def top_users_by_quantity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most units over their current orders."""
    orders = current_state(parsed_log(spark, root, (ORDERS,)), ORDERS)
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units")
    )
    top = per_user.orderBy(F.desc("units"), "user_id").limit(k)
    # Only the k rows of the top-k reach this unpartitioned window.
    rank = Window.orderBy(F.desc("units"), "user_id")
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "user_id", "orders", "units")



# Expected-result SQL (DuckDB) for the business views.
ORDERS_ENRICHED_CURRENT_SQL = f"""
SELECT o.id AS order_id, o.user_id, u.name AS user_name, o.product_id, p.name AS product_name,
  p.price, o.quantity, o.quantity * p.price AS amount
FROM ({ORDERS_CURRENT_STATE_SQL}) o
LEFT JOIN ({USERS_CURRENT_STATE_SQL}) u ON o.user_id = u.id
LEFT JOIN ({PRODUCTS_CURRENT_STATE_SQL}) p ON o.product_id = p.id"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT o.product_id, count(*) AS orders, sum(o.quantity) AS units, sum(o.quantity * p.price) AS revenue
FROM ({ORDERS_CURRENT_STATE_SQL}) o
LEFT JOIN ({PRODUCTS_CURRENT_STATE_SQL}) p ON o.product_id = p.id
GROUP BY o.product_id"""

TOP_USERS_BY_QUANTITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, user_id) AS INTEGER) AS rank,
  user_id, count(*) AS orders, sum(quantity) AS units
FROM ({ORDERS_CURRENT_STATE_SQL}) o
GROUP BY user_id ORDER BY units DESC, user_id LIMIT 10"""
