"""A source table carried end to end: capture, topic, landed files, bronze, current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.operators.capture import capture_changes, capture_snapshot, envelope_json, image_struct
from tidelog.operators.envelope import events_of, parse_change_lines
from tidelog.operators.merge import change_rows
from tidelog.plans.capture import SNAPSHOT_TS_MS
from tidelog.session import new_work_dir
from tidelog.sinks.bronze import read_bronze, write_bronze
from tidelog.sinks.landing import read_landed, write_landing
from tidelog.sinks.state import apply_replay_batch, read_current
from tidelog.sinks.tables import append_table
from tidelog.sources.tables import read_table
from tidelog.spec import ORDERS, TableSpec

WEEK_MS = 7 * 24 * 3600 * 1000


def topic_records(
    events: DataFrame, before: Column, after: Column, spec: TableSpec, lsn: int, ts_ms: int, start: int, partitions: int
) -> DataFrame:
    """Captured events (``op`` and ``key_id``) as topic records, keyed like the table, from offset ``start`` on."""
    snapshot = F.when(F.col("op") == "r", "true").otherwise("false")
    value = envelope_json(F.col("op"), before, after, spec, F.lit(lsn).cast("bigint"), F.lit(ts_ms).cast("bigint"), snapshot)
    partition = F.pmod(F.xxhash64("key_id"), F.lit(partitions)).cast("int")
    placed = events.select("key_id", value.cast("binary").alias("value"), partition.alias("partition"))
    place = F.row_number().over(Window.partitionBy("partition").orderBy("key_id"))
    return placed.select(
        F.to_json(F.struct(F.col("key_id").alias(spec.key[0]))).cast("binary").alias("key"),
        "value",
        F.lit(spec.topic()).alias("topic"),
        "partition",
        (place + F.lit(start - 1)).cast("bigint").alias("offset"),
        F.timestamp_millis(F.lit(ts_ms)).alias("timestamp"),
    )


def snapshot_records(table: DataFrame, spec: TableSpec, lsn: int, ts_ms: int, partitions: int = 64) -> DataFrame:
    """Every row of a table as a snapshot record."""
    events = capture_snapshot(table, spec, lsn, ts_ms)
    after = image_struct("after_", spec, micros=False)
    return topic_records(events, F.lit(None).cast("string"), after, spec, lsn, ts_ms, 0, partitions)


def change_records(
    old: DataFrame, new: DataFrame, spec: TableSpec, lsn: int, ts_ms: int, start: int, partitions: int = 64
) -> DataFrame:
    """The net changes between two reads of a table as change records."""
    key = F.col("key_id")
    events = capture_changes(old, new, spec).withColumns({f"{i}_{spec.key[0]}": key for i in ("before", "after")})
    before = F.when(F.col("op") != "c", image_struct("before_", spec))
    after = F.when(F.col("op") != "d", image_struct("after_", spec))
    return topic_records(events, before, after, spec, lsn, ts_ms, start, partitions)


def carry_records(records: DataFrame, root: str, spec: TableSpec, max_records: int = 10_000) -> DataFrame:
    """Land topic records under ``root``, load bronze, merge it into the current state and return that.

    Each step reads what the one before it stored.  Records carried again change nothing.
    """
    spark = records.sparkSession
    write_landing(records, f"{root}/landing", max_records)
    name = F.element_at(F.split("landed_file", "/"), -1)
    line = F.row_number().over(Window.partitionBy("landed_file").orderBy("offset"))
    lines = read_landed(spark, f"{root}/landing").select(
        F.concat_ws("/", "topic", "date", "hour", name).alias("file_path"),
        line.alias("line_number"),
        F.concat(F.lit('{"value":'), "value", F.lit("}")).alias("line"),
    )
    write_bronze(parse_change_lines(lines, (spec,), raw_after=True), root, (spec,))
    changes = change_rows(events_of(read_bronze(spark, root, (spec,)), spec), spec)
    apply_replay_batch(spark, f"{root}/current/{spec.name}", changes, spec)
    return read_current(spark, f"{root}/current/{spec.name}", spec)


def mirror_orders_end_to_end(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders mirrored from the source: first the whole table, then a week's changes."""
    out = out or new_work_dir(spark, "mirror")
    old, new = (read_table(spark, root, name) for name in ("shop_orders", "shop_orders_later"))
    topic = f"{out}/topic"
    append_table(snapshot_records(old, ORDERS, 1, SNAPSHOT_TS_MS), topic)
    carry_records(spark.read.parquet(topic), out, ORDERS)
    start = spark.read.parquet(topic).select(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    append_table(change_records(old, new, ORDERS, 2, SNAPSHOT_TS_MS + WEEK_MS, start), topic)
    return carry_records(spark.read.parquet(topic).where(F.col("offset") >= start), out, ORDERS)


# Expected-result SQL (DuckDB): the mirror equals the source's later state.
MIRROR_ORDERS_SQL = "SELECT * FROM shop_orders_later"
