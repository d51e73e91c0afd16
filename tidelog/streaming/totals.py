"""Sales totals kept up to date while orders and prices change.

For each micro-batch only the orders that it touches are looked up in the stored
current state: what they counted before is taken off their product's totals and what they
count now is added.  So an edited, moved or deleted order corrects the totals, and
late, repeated and already known events add nothing.

A micro-batch first writes the totals, which need the state from before it, and
then the tables of orders and products.  Each of these writes bears the batch's name
and happens once, so a batch that is repeated after a stop finishes what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.envelope import events_of, parse_change_lines
from tidelog.operators.merge import DELETED, batch_winners, change_rows, live_rows, merge_replay
from tidelog.plans.current_state import ORDERS_CURRENT_STATE_SQL, PRODUCTS_CURRENT_STATE_SQL
from tidelog.sinks.state import apply_replay_batch, read_state, state_schema
from tidelog.sinks.versions import has_batch, latest_folders, read_latest, write_version
from tidelog.spec import ORDERS, PRODUCTS, TableSpec
from tidelog.streaming.changelog import batch_name, lists_of, stream_changelog

TOTALS = "product_id long, orders long, units long, price double, revenue double"
#: What merging needs of a parsed line.
EVENT = ("file_path", "table_name", "in_scope", "is_corrupt", "is_null_record", "op", "key_id", "lsn", "change_rank", "after")


def stored_rows_of(spark: SparkSession, root: str, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """The newest stored row of each of the given keys, delete markers included.

    Other keys are dropped before stored versions are compared.
    """
    folders = latest_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], state_schema(spec))
    stored = spark.read.schema(state_schema(spec)).parquet(*folders)
    return batch_winners(stored.join(keys, spec.key[0], "left_semi"), spec)


def _counted(orders: DataFrame, sign: int) -> DataFrame:
    live = orders.where(~F.col(DELETED) & F.col("product_id").isNotNull())
    units = F.coalesce("quantity", F.lit(0)).cast("long") * sign
    return live.select("product_id", F.lit(sign).cast("long").alias("orders"), units.alias("units"))


def corrected_totals(totals: DataFrame, before: DataFrame, after: DataFrame, products: DataFrame) -> DataFrame:
    """``totals`` once the orders of ``before`` have become those of ``after``, at the current ``products``' prices."""
    changes = _counted(before, -1).unionByName(_counted(after, 1))
    summed = (
        totals.select("product_id", "orders", "units")
        .unionByName(changes)
        .groupBy("product_id")
        .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))
        .where("orders > 0")
    )
    prices = products.select(F.col("id").alias("product_id"), "price")
    return summed.join(prices, "product_id", "left").select("*", (F.col("units") * F.col("price")).alias("revenue"))


def stream_sales_totals(
    spark: SparkSession, landing_root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Correct the totals in ``<out>/totals`` by newly landed order and product changes, then stop."""
    specs = (ORDERS, PRODUCTS)
    lines = stream_changelog(spark, landing_root, specs, max_files_per_trigger, listed=lists_of(checkpoint))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        name = batch_name(session, checkpoint, batch_id)
        parsed = parse_change_lines(batch, specs).select(*EVENT).persist()
        # Filled by a job of its own: the steps below start side by side, and each would read and parse the landed files.
        parsed.count()
        orders, products = (change_rows(events_of(parsed, s), s) for s in specs)
        if not has_batch(session, f"{out}/totals", name):
            before = stored_rows_of(session, f"{out}/orders", orders.select("id").distinct(), ORDERS)
            after = merge_replay(before, orders, ORDERS)
            prices = live_rows(merge_replay(read_state(session, f"{out}/products", PRODUCTS), products, PRODUCTS), PRODUCTS)
            write_version(corrected_totals(read_totals(session, out), before, after, prices), f"{out}/totals", name)
        apply_replay_batch(session, f"{out}/orders", orders, ORDERS, batch=name)
        apply_replay_batch(session, f"{out}/products", products, PRODUCTS, batch=name)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """Orders, units, price and revenue of each product that has current orders."""
    stored = read_latest(spark, f"{out}/totals")
    return spark.createDataFrame([], TOTALS) if stored is None else stored


# Expected-result SQL (DuckDB): the totals counted anew from the whole log.
SALES_TOTALS_SQL = f"""
WITH o AS ({ORDERS_CURRENT_STATE_SQL}), p AS ({PRODUCTS_CURRENT_STATE_SQL})
SELECT product_id, count(*) AS orders, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, any_value(p.price) AS price,
  sum(coalesce(quantity, 0)) * any_value(p.price) AS revenue
FROM o LEFT JOIN p ON p.id = o.product_id WHERE product_id IS NOT NULL GROUP BY product_id"""
