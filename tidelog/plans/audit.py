"""Jobs that prove the change log complete, and facts joined to the rows of their time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import millis_to_ts
from tidelog.operators.envelope import applicable, events_of
from tidelog.operators.latest import latest_per_key
from tidelog.operators.sequence import with_max_before, with_neighbour
from tidelog.plans.common import parsed_log
from tidelog.plans.current_state import (
    ORDERS_CURRENT_STATE_SQL,
    PRODUCTS_CURRENT_STATE_SQL,
    USERS_CURRENT_STATE_SQL,
    current_state,
)
from tidelog.sources.tables import read_table
from tidelog.spec import ORDERS, PRODUCTS, SALES_TABLES, USERS, TableSpec


def _differing(left: str, right: str, spec: TableSpec) -> Column:
    """Sorted names of the table's columns that differ between two row structs; null equals null."""
    names = sorted(spec.column_names)
    return F.array_compact(
        F.array(*[F.when(~F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{n}")), F.lit(n)) for n in names])
    )


def _compare(log: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    row = F.struct(*[F.col(c.name).cast(c.table_type).alias(c.name) for c in spec.columns])
    joined = log.select("id", row.alias("l")).join(stored.select("id", row.alias("s")), "id", "full_outer")
    side = (
        F.when(F.col("s").isNull(), "log_only")
        .when(F.col("l").isNull(), "stored_only")
        .when(~F.col("l").eqNullSafe(F.col("s")), "different")
    )
    none = F.array().cast("array<string>")
    return joined.select(
        F.lit(spec.name).alias("table_name"),
        "id",
        side.alias("side"),
        F.when(side == "different", _differing("l", "s", spec)).otherwise(none).alias("differing"),
    ).where(F.col("side").isNotNull())


def reconcile_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows on which the stored source tables and the state rebuilt from the log disagree; none for a perfect copy."""
    return reduce(
        DataFrame.unionByName,
        [
            _compare(current_state(parsed_log(spark, root, (s,)), s), read_table(spark, root, f"shop_{s.name}"), s)
            for s in SALES_TABLES
        ],
    )


def lost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates and deletes that don't follow from the key's previous event, so a change between them was lost.

    ``no_start``: the key had no row to change.  ``gap``: a full before image
    differs from the row that the previous event left.
    """
    # A delete may carry its key alone; if any copy of an event has the whole row, that one counts.
    full = F.coalesce(F.size(F.array_remove(F.json_object_keys("before_json"), "id")) > 0, F.lit(False))
    events = (
        parsed_log(spark, root)
        .where(applicable())
        .groupBy("table_name", "key_id", "lsn", "op", "change_rank")
        .agg(F.max(F.struct(full.alias("full"), "before")).alias("image"), F.max("after").alias("after"))
        .select("*", "image.full", "image.before")
        .drop("image")
    )
    linked = with_neighbour(
        events, ["table_name", "key_id"], ["lsn", "change_rank", "op"], ["lsn", "op", "after"], "prev"
    )
    differing = F.array().cast("array<string>")
    for s in SALES_TABLES:
        differing = F.when(F.col("table_name") == s.name, _differing("before", "prev_after", s)).otherwise(differing)
    no_start = ~F.col("has_prev") | (F.col("prev_op") == "d")
    checked = linked.where(F.col("op").isin("u", "d")).withColumn(
        "differing", F.when(~no_start & F.col("full"), differing).otherwise(F.array().cast("array<string>"))
    )
    reason = F.when(no_start, "no_start").when(F.size("differing") > 0, "gap")
    return checked.select(
        "table_name", "key_id", "lsn", "op", reason.alias("reason"), F.col("prev_lsn").alias("previous_lsn"), "differing"
    ).where(F.col("reason").isNotNull())


def _with_version(facts: DataFrame, parsed: DataFrame, spec: TableSpec, key: str, out: str) -> DataFrame:
    """Add as ``out`` the event of ``spec`` that was the newest for the fact's ``key`` at ``entered_lsn``.

    Facts and events are put in one order by key and log position, and each
    fact takes the greatest event before it.  No pairs are made, and a key that
    most facts share is spread over many tasks.
    """
    events = events_of(parsed, spec).dropDuplicates(["key_id", "lsn", "op"])
    versions = events.select(
        F.col("key_id").alias("_key"),
        F.col("lsn").alias("_at"),
        F.lit(-1).cast("bigint").alias("_fact_id"),
        "change_rank",
        "op",
        F.struct("lsn", "change_rank", "op", "after").alias("_version"),
    )
    asked = facts.select(
        F.col(key).alias("_key"),
        F.col("entered_lsn").alias("_at"),
        F.lit(2).alias("change_rank"),  # after every event at the same position
        F.col("order_id").alias("_fact_id"),
        F.struct(*facts.columns).alias("_fact"),
    )
    both = versions.unionByName(asked, allowMissingColumns=True)
    placed = with_max_before(both, ["_key"], ["_at", "change_rank", "op", "_fact_id"], "_version", out)
    return placed.where(F.col("_fact").isNotNull()).select("_fact.*", F.when(F.col(f"{out}.op") != "d", F.col(out)).alias(out))


def order_facts_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its user and product as they stood when it entered the log."""
    entries = events_of(parsed_log(spark, root, (ORDERS,)), ORDERS).where(F.col("op").isin("r", "c"))
    first = latest_per_key(
        entries, ["key_id"], [F.col("lsn").asc(), F.col("change_rank").desc(), F.xxhash64("after").asc()]
    )
    facts = first.select(
        F.col("key_id").alias("order_id"),
        F.col("lsn").alias("entered_lsn"),
        millis_to_ts(F.col("source_ts_ms")).alias("entered_at"),
        F.col("after.user_id").alias("user_id"),
        F.col("after.product_id").alias("product_id"),
        F.col("after.quantity").cast("int").alias("quantity"),
    )
    facts = _with_version(facts, parsed_log(spark, root, (USERS,)), USERS, "user_id", "user")
    facts = _with_version(facts, parsed_log(spark, root, (PRODUCTS,)), PRODUCTS, "product_id", "product")
    return facts.select(
        "order_id",
        "entered_lsn",
        "entered_at",
        "user_id",
        F.col("user.lsn").alias("user_lsn"),
        F.col("user.after.name").alias("user_name"),
        F.col("user.after.email").alias("user_email"),
        "product_id",
        F.col("product.lsn").alias("product_lsn"),
        F.col("product.after.name").alias("product_name"),
        F.col("product.after.price").alias("price"),
        "quantity",
        (F.col("quantity") * F.col("product.after.price")).alias("amount"),
    )


def _reconcile_sql(spec: TableSpec, state: str) -> str:
    names = ", ".join(f"CASE WHEN l.{n} IS DISTINCT FROM s.{n} THEN '{n}' END" for n in sorted(spec.column_names))
    return f"""
SELECT * FROM (
  SELECT '{spec.name}' AS table_name, coalesce(l.id, s.id) AS id,
    CASE WHEN s.id IS NULL THEN 'log_only' WHEN l.id IS NULL THEN 'stored_only' ELSE 'different' END AS side,
    CASE WHEN s.id IS NULL OR l.id IS NULL THEN [] ELSE list_filter([{names}], lambda x: x IS NOT NULL) END AS differing
  FROM ({state}) l FULL JOIN shop_{spec.name} s ON l.id = s.id
) WHERE side <> 'different' OR len(differing) > 0"""


# Expected-result SQL (DuckDB) for the comparison with the stored tables.
RECONCILE_SOURCE_TABLES_SQL = "\nUNION ALL".join(
    [
        _reconcile_sql(ORDERS, ORDERS_CURRENT_STATE_SQL),
        _reconcile_sql(USERS, USERS_CURRENT_STATE_SQL),
        _reconcile_sql(PRODUCTS, PRODUCTS_CURRENT_STATE_SQL),
    ]
)
