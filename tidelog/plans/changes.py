"""Jobs that flatten, classify and rank individual change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import digits_to_ts, micros_to_ts, millis_to_ts
from tidelog.operators import envelope as env
from tidelog.operators import latest as lt
from tidelog.plans.common import LOG_SQL_PRELUDE, parsed_log
from tidelog.session import new_work_dir
from tidelog.sinks.tables import append_table, read_back
from tidelog.spec import ORDERS, SALES_TABLES


def unwrap_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Applicable orders events as flat rows with merge op, lsn and event time."""
    return env.unwrap_envelope(parsed_log(spark, root, (ORDERS,)), ORDERS)


def envelope_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Lines of read files that cannot be applied, appended to a quarantine table.

    Returns the quarantine table as written: table, file, first reason, raw line.
    """
    path = quarantine or new_work_dir(spark, "quarantine")
    append_table(env.envelope_rejects(parsed_log(spark, root)), path)
    return read_back(spark, path)


def decode_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Orders events with their epoch row and event times decoded to wall clock."""
    events = parsed_log(spark, root, (ORDERS,)).where(
        env.readable() & (F.col("table_name") == "orders") & F.col("after").isNotNull()
    )
    return events.select(
        F.col("after.id").alias("id"),
        "lsn",
        micros_to_ts(F.col("after.created_at")).alias("created_at"),
        micros_to_ts(F.col("after.updated_at")).alias("updated_at"),
        digits_to_ts(F.col("after.deleted_at")).alias("deleted_at"),
        millis_to_ts(F.col("ts_ms")).alias("event_ts"),
        millis_to_ts(F.col("source_ts_ms")).alias("source_ts"),
    )


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest orders event per key, deletes included."""
    events = env.events_of(parsed_log(spark, root, (ORDERS,)), ORDERS)
    newest = lt.latest_per_key(events, ["key_id"], lt.event_order(tie=F.xxhash64("line")))
    return newest.select(
        F.col("key_id").alias("id"), "op", "lsn", F.col("after.quantity").cast("int").alias("quantity")
    )


# Expected-result SQL (DuckDB) for the envelope jobs.
UNWRAP_ENVELOPE_SQL = LOG_SQL_PRELUDE + """
, e AS (
  SELECT *, CASE WHEN op = 'd' THEN before_j ELSE after_j END AS img FROM v
  WHERE table_name = 'orders' AND op IN ('r', 'c', 'u', 'd') AND key_id IS NOT NULL AND lsn IS NOT NULL
)
SELECT key_id AS id,
  TRY_CAST(json_extract_string(img, '$.user_id') AS BIGINT) AS user_id,
  TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
  TRY_CAST(json_extract_string(img, '$.quantity') AS INTEGER) AS quantity,
  make_timestamp(TRY_CAST(json_extract_string(img, '$.created_at') AS BIGINT)) AS created_at,
  make_timestamp(TRY_CAST(json_extract_string(img, '$.updated_at') AS BIGINT)) AS updated_at,
  CASE WHEN regexp_full_match(json_extract_string(img, '$.deleted_at'), '[0-9]+')
    THEN make_timestamp(CAST(json_extract_string(img, '$.deleted_at') AS BIGINT)) END AS deleted_at,
  CASE WHEN op IN ('r', 'c') THEN 'I' WHEN op = 'u' THEN 'U' ELSE 'D' END AS op,
  lsn,
  coalesce(json_extract_string(line, '$.value.source.snapshot') = 'true', false) AS is_snapshot,
  make_timestamp(ts_ms * 1000) AS event_ts
FROM e"""

ENVELOPE_REJECTS_SQL = LOG_SQL_PRELUDE + """
SELECT table_name, file_path,
  CASE WHEN is_corrupt THEN 'corrupt'
       WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
       WHEN key_id IS NULL THEN 'null_key'
       WHEN lsn IS NULL THEN 'null_sequence' END AS reason,
  line
FROM p
WHERE depth_ok AND table_name IS NOT NULL AND NOT is_null_record
  AND (is_corrupt OR op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') OR key_id IS NULL OR lsn IS NULL)"""

DECODE_TIMESTAMPS_SQL = LOG_SQL_PRELUDE + """
SELECT TRY_CAST(json_extract_string(after_j, '$.id') AS BIGINT) AS id, lsn,
  make_timestamp(TRY_CAST(json_extract_string(after_j, '$.created_at') AS BIGINT)) AS created_at,
  make_timestamp(TRY_CAST(json_extract_string(after_j, '$.updated_at') AS BIGINT)) AS updated_at,
  CASE WHEN regexp_full_match(json_extract_string(after_j, '$.deleted_at'), '[0-9]+')
    THEN make_timestamp(CAST(json_extract_string(after_j, '$.deleted_at') AS BIGINT)) END AS deleted_at,
  make_timestamp(ts_ms * 1000) AS event_ts,
  make_timestamp(source_ts_ms * 1000) AS source_ts
FROM v WHERE table_name = 'orders' AND json_type(after_j) = 'OBJECT'"""

LATEST_PER_KEY_SQL = LOG_SQL_PRELUDE + """
, w AS (
  SELECT *, row_number() OVER (PARTITION BY key_id
    ORDER BY lsn DESC, CASE WHEN op = 'r' THEN 0 ELSE 1 END DESC) AS rn
  FROM v WHERE table_name = 'orders' AND op IN ('r', 'c', 'u', 'd') AND key_id IS NOT NULL AND lsn IS NOT NULL
)
SELECT key_id AS id, op, lsn, TRY_CAST(json_extract_string(after_j, '$.quantity') AS INTEGER) AS quantity
FROM w WHERE rn = 1"""


def changed_columns(spark: SparkSession, root: str) -> DataFrame:
    """For each update with a full before image, the declared columns it changed.

    Copies of one update (same table, key and lsn) collapse to one, a copy
    with a full before image preferred.  Values compare null-safely in their
    image form; fields a table does not declare are ignored.
    """
    full_before = F.coalesce(F.size(F.json_object_keys("before_json")) > 1, F.lit(False))
    updates = (
        parsed_log(spark, root)
        .where(env.readable() & (F.col("op") == "u") & F.col("lsn").isNotNull())
        .withColumn("_full", full_before)
    )
    order = [F.col("_full").desc(), F.xxhash64("line").desc()]
    one = lt.latest_per_key(updates, ["table_name", "key_id", "lsn"], order).where(F.col("_full"))
    changed = F.lit(None).cast("array<string>")
    for spec in reversed(SALES_TABLES):
        names = [
            F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in spec.column_names
        ]
        diff = F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))
        changed = F.when(F.col("table_name") == spec.name, diff).otherwise(changed)
    return one.select("table_name", "key_id", "lsn", changed.alias("changed"))
