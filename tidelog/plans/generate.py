"""Synthetic rows that extend the stored sales tables, repeatably."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators import generate as gen
from tidelog.sources.tables import read_table

DEFAULT_SEED = 42


def _after_max(spark: SparkSession, root: str, table: str, n: int) -> DataFrame:
    top = read_table(spark, root, table).select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    return gen.with_ids(spark.range(1, n + 1), top)


def _count(spark: SparkSession, root: str, table: str) -> Column:
    return read_table(spark, root, table).select(F.count(F.lit(1))).scalar()


def generate_users(spark: SparkSession, root: str, n: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` invented users with ids after the highest stored user id."""
    return gen.generate_users(_after_max(spark, root, "shop_users", n), seed)


def generate_products(spark: SparkSession, root: str, n: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` invented products with ids after the highest stored product id."""
    return gen.generate_products(_after_max(spark, root, "shop_products", n), seed)


def generate_orders(
    spark: SparkSession,
    root: str,
    n: int = 50,
    n_users: int | None = None,
    n_products: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``n`` orders after the highest stored order id.

    Parents are drawn from the given counts; by default, the numbers of
    stored users and products.
    """
    users = n_users if n_users is not None else _count(spark, root, "shop_users")
    products = n_products if n_products is not None else _count(spark, root, "shop_products")
    return gen.generate_orders(_after_max(spark, root, "shop_orders", n), seed, users, products)


# Expected-result SQL (DuckDB) for generated orders with 100 users, 40 products and seed 42.
GENERATE_ORDERS_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS m FROM shop_orders),
r AS (SELECT m + i AS id FROM m, range(1, 51) t(i))
SELECT id,
  1 + (('0x' || substr(md5('42:user_id:' || id), 1, 8))::BIGINT % 100) AS user_id,
  1 + (('0x' || substr(md5('42:product_id:' || id), 1, 8))::BIGINT % 40) AS product_id,
  CAST(1 + (('0x' || substr(md5('42:quantity:' || id), 1, 8))::BIGINT % 5) AS INTEGER) AS quantity
FROM r"""
