"""Clean change topics rebuilt from landed files, for consumers that start after the broker dropped old records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import millis_to_ts
from tidelog.operators.envelope import events_of
from tidelog.operators.latest import latest_per_key
from tidelog.operators.loading import assign_ids
from tidelog.plans.common import LOG_SQL_PRELUDE, parsed_log
from tidelog.session import new_work_dir
from tidelog.sinks.tables import read_back, replace_table
from tidelog.spec import SALES_TABLES, TableSpec

# A line whose object has no other member than the envelope.
ENVELOPE_TEXT = r'(?s)^\s*\{\s*"value"\s*:\s*(.*\S)\s*\}\s*$'


def envelope_text(line: Column) -> Column:
    """The object under a line's ``value``, letter by letter where it is the line's only member."""
    alone = F.json_object_keys(line) == F.array(F.lit("value"))
    return F.when(alone, F.regexp_extract(line, ENVELOPE_TEXT, 1)).otherwise(F.get_json_object(line, "$.value"))


def topic_of_events(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """One table's events as topic records in log order, each event once, each delete with its tombstone.

    Of an event's copies the one landed last counts.  Offsets run from 0 without gaps
    and don't depend on how the lines landed.
    """
    copies = ["key_id", "lsn", "op"]
    events = latest_per_key(events_of(parsed, spec), copies, [F.col("file_path").desc(), F.col("line_number").desc()])
    tombstones = F.when(F.col("op") == "d", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    records = events.select(*copies, "change_rank", "ts_ms", "line", F.explode(tombstones).alias("tombstone"))
    order = [F.col(c) for c in ("lsn", "change_rank", "key_id", "op", "tombstone")]
    return assign_ids(records, order, -1, "offset").select(
        F.concat(F.lit('{"id":'), F.col("key_id").cast("string"), F.lit("}")).cast("binary").alias("key"),
        F.when(~F.col("tombstone"), envelope_text(F.col("line"))).cast("binary").alias("value"),
        F.lit(spec.topic()).alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        millis_to_ts(F.col("ts_ms")).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def republish_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the topics of all tables as records that topic readers and the topic merge take, and return them as text."""
    out = out or new_work_dir(spark, "topics")
    parsed = parsed_log(spark, root)
    topics = reduce(DataFrame.unionByName, [topic_of_events(parsed, s) for s in SALES_TABLES])
    stored = read_back(spark, replace_table(topics, out))
    text = {name: F.col(name).cast("string").alias(name) for name in ("key", "value")}
    return stored.select("topic", F.col("offset").alias("position"), *text.values())


# Expected-result SQL (DuckDB) for the rebuilt topics.
REPUBLISH_TOPICS_SQL = LOG_SQL_PRELUDE + r""", e AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, key_id, lsn, op ORDER BY file_path DESC, line_number DESC) AS copy
  FROM v WHERE op IN ('r', 'c', 'u', 'd') AND key_id IS NOT NULL AND lsn IS NOT NULL
), r AS (
  SELECT *, unnest(CASE WHEN op = 'd' THEN [0, 1] ELSE [0] END) AS tombstone FROM e WHERE copy = 1
)
SELECT 'cdc.sales.' || table_name AS topic,
  row_number() OVER (PARTITION BY table_name ORDER BY lsn, op <> 'r', key_id, op, tombstone) - 1 AS position,
  '{"id":' || key_id || '}' AS key,
  CASE WHEN tombstone = 0 THEN regexp_extract(line, '^\s*\{\s*"value"\s*:\s*(.*\S)\s*\}\s*$', 1, 's') END AS value
FROM r"""
