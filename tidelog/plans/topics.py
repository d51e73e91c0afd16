"""Jobs over the change topics: reading, decoding, gaps and landing labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.landing import (
    file_stem,
    landing_date,
    landing_hour,
    pad_offset,
    pad_partition,
    utc_wall_clock,
)
from tidelog.functions.timestamps import millis_to_ts
from tidelog.operators.sequence import with_neighbour
from tidelog.sources.tables import table_path
from tidelog.sources.topics import read_topics as read_topic_records
from tidelog.sources.topics import record_text, sales_topics, unwrap_records
from tidelog.spec import ORDERS

TOPIC_RECORDS = "topic_records"


def _records(spark: SparkSession, root: str, topics: Sequence[str] | None = None) -> DataFrame:
    if topics is None:
        return spark.read.parquet(table_path(root, TOPIC_RECORDS))
    return read_topic_records(spark, table_path(root, TOPIC_RECORDS), topics)


def read_topics(spark: SparkSession, root: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Records of the subscribed topics (default: the three sales topics) as text."""
    return record_text(_records(spark, root, topics or sales_topics()))


def landing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its landing folder date, hour and file labels (UTC)."""
    records = _records(spark, root)
    wall = utc_wall_clock(records, "timestamp")
    return records.select(
        "topic",
        "partition",
        "offset",
        landing_date(wall).alias("date"),
        landing_hour(wall).alias("hour"),
        pad_partition(F.col("partition")).alias("partition_label"),
        pad_offset(F.col("offset")).alias("offset_label"),
        file_stem(F.col("partition"), F.col("offset")).alias("file_stem"),
    )


def unwrap_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Orders change records decoded into flat events, bare or wrapped envelopes alike."""
    records = _records(spark, root, [ORDERS.topic()])
    events = unwrap_records(records, (ORDERS,))
    return events.select(
        "partition",
        "offset",
        "op",
        "lsn",
        "key_id",
        F.col("after.user_id").alias("user_id"),
        F.col("after.quantity").cast("int").alias("quantity"),
        millis_to_ts(F.col("ts_ms")).alias("event_ts"),
    )


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offsets per topic partition, between the first and last present offset.

    Uses the skew-safe neighbour operator: one partition of one topic may
    hold a large share of all records.
    """
    offsets = _records(spark, root).select("topic", "partition", "offset").distinct()
    linked = with_neighbour(offsets, ["topic", "partition"], ["offset"], ["offset"], "next")
    return linked.where(F.col("next_offset") > F.col("offset") + 1).select(
        "topic",
        "partition",
        F.col("offset").alias("after_offset"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


# Expected-result SQL (DuckDB) for the topic jobs.
READ_TOPICS_SQL = """
SELECT topic, partition, "offset", decode(value) AS value FROM topic_records
WHERE topic IN ('cdc.sales.orders', 'cdc.sales.users', 'cdc.sales.products')"""

LANDING_COLUMNS_SQL = """
SELECT topic, partition, "offset", strftime(timestamp, '%Y-%m-%d') AS date, strftime(timestamp, '%H') AS hour,
  lpad(CAST(partition AS VARCHAR), 10, '0') AS partition_label,
  lpad(CAST("offset" AS VARCHAR), 20, '0') AS offset_label,
  lpad(CAST(partition AS VARCHAR), 10, '0') || '-' || lpad(CAST("offset" AS VARCHAR), 20, '0') AS file_stem
FROM topic_records"""

TOPIC_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" AS after_offset, nxt - "offset" - 1 AS missing FROM n WHERE nxt > "offset" + 1"""

UNWRAP_TOPIC_RECORDS_SQL = """
WITH r AS (
  SELECT partition, "offset", CAST(decode(key) AS JSON) AS k,
    CASE WHEN json_exists(CAST(decode(value) AS JSON), '$.payload')
         THEN json_extract(CAST(decode(value) AS JSON), '$.payload')
         ELSE CAST(decode(value) AS JSON) END AS e
  FROM topic_records WHERE topic = 'cdc.sales.orders' AND value IS NOT NULL
)
SELECT partition, "offset", json_extract_string(e, '$.op') AS op,
  TRY_CAST(json_extract_string(e, '$.source.lsn') AS BIGINT) AS lsn,
  coalesce(TRY_CAST(json_extract_string(e, '$.after.id') AS BIGINT),
           TRY_CAST(json_extract_string(e, '$.before.id') AS BIGINT),
           TRY_CAST(json_extract_string(k, '$.id') AS BIGINT)) AS key_id,
  TRY_CAST(json_extract_string(e, '$.after.user_id') AS BIGINT) AS user_id,
  TRY_CAST(json_extract_string(e, '$.after.quantity') AS INTEGER) AS quantity,
  make_timestamp(TRY_CAST(json_extract_string(e, '$.ts_ms') AS BIGINT) * 1000) AS event_ts
FROM r"""
