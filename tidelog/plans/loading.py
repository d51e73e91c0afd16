"""Loading candidate rows into the source tables, and reading those tables.

A load appends only candidates whose natural key is not stored yet, with
fresh ids above every stored id and the audit timestamps filled in; rows
that break a NOT NULL or 255-character rule are refused and reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidelog.operators import envelope as env
from tidelog.operators import keymaps
from tidelog.operators import loading as ld
from tidelog.plans.common import parsed_log
from tidelog.session import checkpoint_root, new_work_dir
from tidelog.sinks.tables import append_table, read_back
from tidelog.sources.tables import read_table
from tidelog.spec import ORDERS, PRODUCTS, USERS, TableSpec

# Load time used when none is given, so a load is repeatable.
DEFAULT_NOW = dt.datetime(2026, 4, 1, 0, 0, 0)

INPUT_ORDER = "_input_order"


def with_input_order(df: DataFrame) -> DataFrame:
    """Tag rows with their position in the input (file order, then row order)."""
    return df.withColumn(INPUT_ORDER, F.monotonically_increasing_id())


def select_unstamped_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders whose created_at is null, with the columns the loader compares."""
    orders = read_table(spark, root, "shop_orders")
    return orders.where(F.col("created_at").isNull()).select("id", "user_id", "product_id", "quantity")


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """The natural keys (name, email, password) present in the stored users."""
    return ld.distinct_keys(read_table(spark, root, "shop_users"), USERS.natural_key)


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored users sharing one natural key under several ids."""
    users = read_table(spark, root, "shop_users")
    return (
        users.groupBy(*USERS.natural_key)
        .agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("ids") >= 2)
    )


def new_users(spark: SparkSession, root: str) -> DataFrame:
    """Candidate users whose (name, email, password) is not stored."""
    return ld.new_rows(
        read_table(spark, root, "user_candidates"), read_table(spark, root, "shop_users"), USERS.natural_key
    )


def new_users_by_key_map(spark: SparkSession, root: str) -> DataFrame:
    """The same rows as :func:`new_users`; a bitmap of stored keys tells most of them without a join."""
    stored = read_table(spark, root, "shop_users")
    pages = keymaps.pages_for(stored.count())
    held = keymaps.key_map(stored, USERS.natural_key, pages)
    return keymaps.new_rows_by_map(read_table(spark, root, "user_candidates"), stored, USERS.natural_key, held, pages)


def _plain_spelling(text: Column) -> Column:
    """Lower case, each run of white space as one space, none at either end; both as Unicode defines them."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def respelled_users(spark: SparkSession, root: str) -> DataFrame:
    """Candidates that a load would insert although a stored user differs only in case or white space.

    One row for each such candidate and stored user.  Passwords must be equal; a candidate
    with a null name, email or password matches nobody.
    """
    stored = read_table(spark, root, "shop_users")
    offered = read_table(spark, root, "user_candidates").select("batch_no", *USERS.natural_key)
    unknown = offered.join(stored.select(*USERS.natural_key), list(USERS.natural_key), "left_anti")
    spelling = {"plain_name": _plain_spelling(F.col("name")), "plain_email": _plain_spelling(F.col("email"))}
    known = stored.withColumns(spelling).select(
        "password",
        *spelling,
        F.col("id").alias("stored_id"),
        F.col("name").alias("stored_name"),
        F.col("email").alias("stored_email"),
    )
    matches = unknown.withColumns(spelling).join(known, ["password", *spelling])
    return matches.select("batch_no", "name", "email", "password", "stored_id", "stored_name", "stored_email")


def new_products(spark: SparkSession, root: str) -> DataFrame:
    """Candidate products whose (name, price) is not stored (exact double equality)."""
    return ld.new_rows(
        read_table(spark, root, "product_candidates"),
        read_table(spark, root, "shop_products"),
        PRODUCTS.natural_key,
    )


def unstamped() -> Column:
    """The stored orders that can block an order candidate: created_at is null."""
    return F.col("created_at").isNull()


def new_orders(spark: SparkSession, root: str, existing_filter: Column | None = None) -> DataFrame:
    """Candidate orders whose (user_id, product_id) is among no stored order passing the filter."""
    return ld.new_rows(
        read_table(spark, root, "order_candidates"),
        read_table(spark, root, "shop_orders"),
        ORDERS.natural_key,
        unstamped() if existing_filter is None else existing_filter,
    )


def apply_defaults(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Order candidates with the audit timestamps the table would default."""
    return ld.apply_defaults(read_table(spark, root, "order_candidates"), ORDERS, now)


def _max_id(table: DataFrame) -> Column:
    return table.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order candidates numbered after the highest stored order id."""
    candidates = read_table(spark, root, "order_candidates")
    order = [F.col(c) for c in ("batch_no", "user_id", "product_id", "quantity")]
    out = ld.assign_ids(candidates, order, _max_id(read_table(spark, root, "shop_orders")))
    return out.select("id", "batch_no", "user_id", "product_id", "quantity")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Candidate users breaking NOT NULL or the 255-character limit, one row per rule."""
    candidates = read_table(spark, root, "user_candidates")
    return ld.constraint_violations(candidates, USERS).select("batch_no", "name", "email", "password", "rule")


def load_increment_counted(
    spark: SparkSession,
    candidates: DataFrame,
    table_path: str,
    spec: TableSpec,
    rejects_path: str,
    now: dt.datetime = DEFAULT_NOW,
    existing_filter: Column | None = None,
) -> dict[str, int]:
    """Load as :func:`load_increment` does, and report what became of the candidates.

    Returns how many were ``offered``, ``known`` (their natural key is stored), ``rejected`` (they
    break a rule) and ``inserted``.  The counts are taken while the sorted-out candidates are
    written, so neither they nor the table are read again for them.
    """
    stored = spark.read.parquet(table_path)
    known = ld.with_known(with_input_order(candidates), stored, spec.natural_key, existing_filter)
    fate = F.when(F.col(ld.KNOWN), "known").when(ld.passes_constraints(spec), "inserted").otherwise("rejected")
    counts = Observation()
    judged = known.withColumn("_fate", fate).observe(
        counts,
        F.count(F.lit(1)).alias("offered"),
        *(F.count_if(F.col("_fate") == f).alias(f) for f in ("known", "rejected", "inserted")),
    )
    staged = new_work_dir(spark, f"load-{spec.name}")
    judged.where("_fate != 'known'").drop(ld.KNOWN).write.parquet(staged)
    fresh = spark.read.parquet(staged)
    refused = fresh.where("_fate = 'rejected'").drop("_fate", INPUT_ORDER)
    append_table(ld.constraint_violations(refused, spec), rejects_path)
    rows = number_rows(fresh.where("_fate = 'inserted'"), stored, spec, now)
    append_table(rows, table_path)
    return {name: counts.get[name] for name in ("offered", "known", "rejected", "inserted")}


def number_rows(accepted: DataFrame, stored: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Accepted candidates as rows of the table, with ids above the stored ones and default timestamps."""
    business = [c for c in spec.business_names if c != spec.key[0]]
    order = [F.col(c) for c in ("batch_no", INPUT_ORDER) if c in accepted.columns]
    numbered = ld.assign_ids(accepted, order, _max_id(stored))
    return ld.apply_defaults(numbered.select("id", *business), spec, now).select(*spec.column_names)


def prepare_increment(
    candidates: DataFrame,
    stored: DataFrame,
    spec: TableSpec,
    now: dt.datetime,
    existing_filter: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (ids, defaults) and rejected rows (with ``rule``) of one load.

    Candidates must carry :data:`INPUT_ORDER`.  Ids rise with
    ``(batch_no, input order)`` above the highest stored id.
    """
    fresh = ld.new_rows(candidates, stored, spec.natural_key, existing_filter)
    ok = ld.passes_constraints(spec)
    accepted = fresh.where(ok)
    rejected = ld.constraint_violations(fresh.where(~ok), spec)
    return number_rows(accepted, stored, spec, now), rejected.drop(INPUT_ORDER)


def load_increment(
    spark: SparkSession,
    candidates: DataFrame,
    table_path: str,
    spec: TableSpec,
    rejects_path: str,
    now: dt.datetime = DEFAULT_NOW,
    existing_filter: Column | None = None,
) -> DataFrame:
    """Append the new, valid candidates to the table at ``table_path``.

    Rejected rows are appended to ``rejects_path`` with the rule they break.
    Returns the rows this load appended.  Loading the same candidates again
    appends nothing, since they are then stored.
    """
    stored = spark.read.parquet(table_path)
    accepted, rejected = prepare_increment(with_input_order(candidates), stored, spec, now, existing_filter)
    # Materialize once: the appended rows and the returned rows must agree.
    staged = accepted.checkpoint(eager=True)
    append_table(rejected, rejects_path)
    append_table(staged, table_path)
    return staged


def append_rows(df: DataFrame, table_path: str) -> DataFrame:
    """Append ``df`` to the stored table and return the table as it then stands."""
    append_table(df, table_path)
    return read_back(df.sparkSession, table_path)


def deleted_orders(spark: SparkSession, root: str) -> DataFrame:
    """The last known row of every order whose newest change is a delete."""
    events = env.events_of(parsed_log(spark, root, (ORDERS,)), ORDERS)
    position = F.struct("lsn", "change_rank")
    is_delete = F.col("op") == "d"
    # Copies of a delete may hold the whole old row or only its key.
    whole = F.coalesce(F.size(F.json_object_keys("before_json")) > 1, F.lit(False))
    found = events.groupBy("key_id").agg(
        F.max_by("op", position).alias("newest"),
        F.max_by("after", F.when(~is_delete, position)).alias("after"),
        F.max_by("before", F.when(is_delete, F.struct("lsn", whole))).alias("before"),
    )
    image = F.coalesce("after", "before")
    row = [F.col("key_id").alias("id") if c.name == "id" else d for c, d in zip(ORDERS.columns, env.decode_image(image, ORDERS))]
    return found.where("newest = 'd'").select(*row)


def restore_deleted_orders(spark: SparkSession, root: str, table_path: str) -> DataFrame:
    """Put deleted orders back into the stored table under their old ids.

    Returns every deleted order with the rules it breaks; only rows that break none are
    appended.  A second run finds their ids stored and appends nothing.
    """
    checkpoint_root(spark)
    rows = ld.with_broken_rules(deleted_orders(spark, root), spark.read.parquet(table_path), ORDERS).checkpoint()
    append_table(rows.where(F.size("broken") == 0).drop("broken"), table_path)
    return rows


def read_live_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders that are not soft-deleted."""
    return read_table(spark, root, "shop_orders").where(F.col("deleted_at").isNull())


def orphan_order_refs(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders whose user or product has no row (soft-deleted parents count as present)."""
    orders = read_table(spark, root, "shop_orders").select(F.col("id").alias("order_id"), "user_id", "product_id")
    users = read_table(spark, root, "shop_users").select(F.col("id").alias("user_id"))
    products = read_table(spark, root, "shop_products").select(F.col("id").alias("product_id"))
    missing_user = orders.join(users, "user_id", "left_anti").select(
        "order_id", F.lit("users").alias("ref_table"), F.col("user_id").alias("ref_id")
    )
    missing_product = orders.join(products, "product_id", "left_anti").select(
        "order_id", F.lit("products").alias("ref_table"), F.col("product_id").alias("ref_id")
    )
    return missing_user.unionByName(missing_product)


def preview_rows(spark: SparkSession, root: str, n: int = 20, order_by: str | None = "id") -> DataFrame:
    """The first ``n`` stored orders in ``order_by`` order (any ``n`` rows without one)."""
    orders = read_table(spark, root, "shop_orders")
    return (orders.orderBy(order_by) if order_by else orders).limit(n)


# Expected-result SQL (DuckDB) for the loading and stored-table jobs.
SELECT_UNSTAMPED_ORDERS_SQL = (
    "SELECT id, user_id, product_id, quantity FROM shop_orders WHERE created_at IS NULL"
)
DISTINCT_KEYS_SQL = "SELECT DISTINCT name, email, password FROM shop_users"
DUPLICATE_NATURAL_KEYS_SQL = """
SELECT name, email, password, count(*) AS ids, min(id) AS min_id, max(id) AS max_id
FROM shop_users GROUP BY name, email, password HAVING count(*) >= 2"""
NEW_USERS_SQL = """
SELECT * FROM user_candidates c WHERE NOT EXISTS (
  SELECT 1 FROM shop_users s WHERE s.name IS NOT DISTINCT FROM c.name
    AND s.email IS NOT DISTINCT FROM c.email AND s.password IS NOT DISTINCT FROM c.password)"""
NEW_PRODUCTS_SQL = """
SELECT * FROM product_candidates c WHERE NOT EXISTS (
  SELECT 1 FROM shop_products s WHERE s.name IS NOT DISTINCT FROM c.name
    AND s.price IS NOT DISTINCT FROM c.price)"""
NEW_ORDERS_SQL = """
SELECT * FROM order_candidates c WHERE NOT EXISTS (
  SELECT 1 FROM shop_orders s WHERE s.created_at IS NULL
    AND s.user_id IS NOT DISTINCT FROM c.user_id AND s.product_id IS NOT DISTINCT FROM c.product_id)"""
APPLY_DEFAULTS_SQL = """
SELECT batch_no, user_id, product_id, quantity, TIMESTAMP '2026-04-01 00:00:00' AS created_at,
  TIMESTAMP '2026-04-01 00:00:00' AS updated_at, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM order_candidates"""
ASSIGN_IDS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM shop_orders)
    + row_number() OVER (ORDER BY batch_no NULLS FIRST, user_id NULLS FIRST,
                         product_id NULLS FIRST, quantity NULLS FIRST) AS id,
  batch_no, user_id, product_id, quantity
FROM order_candidates"""
CHECK_CONSTRAINTS_SQL = """
SELECT batch_no, name, email, password, rule FROM (
  SELECT *, unnest([
    CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN length(name) > 255 THEN 'max_length:name' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN length(email) > 255 THEN 'max_length:email' END,
    CASE WHEN password IS NULL THEN 'not_null:password' END,
    CASE WHEN length(password) > 255 THEN 'max_length:password' END]) AS rule
  FROM user_candidates) WHERE rule IS NOT NULL"""
READ_LIVE_ORDERS_SQL = "SELECT * FROM shop_orders WHERE deleted_at IS NULL"
ORPHAN_ORDER_REFS_SQL = """
SELECT o.id AS order_id, 'users' AS ref_table, o.user_id AS ref_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)
UNION ALL
SELECT o.id, 'products', o.product_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = o.product_id)"""
PREVIEW_ROWS_SQL = "SELECT * FROM shop_orders ORDER BY id LIMIT 20"

# Unicode's white space, as a class of its own since the engine's \\s knows only ASCII's.
RESPELLED_USERS_SQL = r"""
WITH s AS (
  SELECT *, trim(regexp_replace(lower(name), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS n,
    trim(regexp_replace(lower(email), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS e FROM shop_users
), c AS (
  SELECT *, trim(regexp_replace(lower(name), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS n,
    trim(regexp_replace(lower(email), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS e FROM user_candidates
)
SELECT c.batch_no, c.name, c.email, c.password, s.id AS stored_id, s.name AS stored_name, s.email AS stored_email
FROM c JOIN s ON c.password = s.password AND c.n = s.n AND c.e = s.e
WHERE NOT EXISTS (SELECT 1 FROM shop_users k
  WHERE k.name = c.name AND k.email = c.email AND k.password = c.password)"""
