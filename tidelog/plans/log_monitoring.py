"""Monitoring jobs over the landed change log.

Volume, delay, duplicates, skew, file health and schema drift of the change
events, for the people who run the capture.  Every job parses the log once
with the declared envelope schema and aggregates with built-in functions;
approximate answers use mergeable sketches (``approx_count_distinct``,
``percentile_approx``) so they scale with partial aggregation.  Jobs that take
``bronze`` read the bronze tables in that warehouse folder instead of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.timestamps import millis_to_ts
from tidelog.operators.envelope import applicable, path_columns, readable
from tidelog.operators.latest import event_order, latest_per_key
from tidelog.operators.sequence import with_max_before
from tidelog.operators.sketches import daily_key_sketches, distinct_keys_of_last_days, distinct_keys_of_spans
from tidelog.plans.common import LOG_SQL_PRELUDE, change_lines, parsed_log
from tidelog.session import new_work_dir
from tidelog.sinks.tables import append_table, read_back
from tidelog.sources.shapes import field_kinds
from tidelog.spec import ORDERS, SALES_TABLES

PERCENTILE_ACCURACY = 10_000  # rank error about 1/10,000 of the group size
DISTINCT_RSD = 0.01  # relative standard deviation of approximate distinct counts


def _commit_ts() -> Column:
    return millis_to_ts(F.col("source_ts_ms"))


def _commit_day() -> Column:
    return F.to_date(_commit_ts())


def normalize_ops(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Events per table by raw capture op and the merge op it maps to."""
    return (
        parsed_log(spark, root, bronze=bronze)
        .where(readable())
        .groupBy(F.col("source_table").alias("table_name"), F.col("op").alias("raw_op"), "merge_op")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def change_counts_hourly(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Distinct applied events per table, commit hour and merge op."""
    events = (
        parsed_log(spark, root, bronze=bronze)
        .where(readable() & F.col("op").isin("r", "c", "u", "d"))
        .select("table_name", "key_id", "lsn", "op", "merge_op", "source_ts_ms")
        .dropDuplicates(["table_name", "key_id", "lsn", "op"])
    )
    return events.groupBy(
        "table_name",
        F.date_trunc("hour", _commit_ts()).alias("hour"),
        "merge_op",
    ).agg(F.count(F.lit(1)).alias("events"))


def capture_latency_percentiles(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Approximate p50/p95/p99 of capture delay (ms) per table and commit day."""
    events = parsed_log(spark, root, bronze=bronze).where(readable() & F.col("op").isNotNull())
    delay = F.col("ts_ms") - F.col("source_ts_ms")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        events.groupBy("table_name", _commit_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select(
            "table_name",
            "day",
            "events",
            F.col("q")[0].cast("bigint").alias("p50_ms"),
            F.col("q")[1].cast("bigint").alias("p95_ms"),
            F.col("q")[2].cast("bigint").alias("p99_ms"),
        )
    )


def active_orders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per commit day: order events, approx distinct orders and distinct users."""
    events = parsed_log(spark, root, (ORDERS,)).where(
        readable() & (F.col("table_name") == "orders") & F.col("op").isin("c", "u", "d")
    )
    return events.groupBy(_commit_day().alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("key_id", DISTINCT_RSD).alias("distinct_orders"),
        F.approx_count_distinct(F.col("after.user_id"), DISTINCT_RSD).alias("distinct_users"),
    )


def weekly_active_keys(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Per table and commit day: approx distinct keys changed in the seven days up to it, from daily sketches."""
    events = parsed_log(spark, root, bronze=bronze).where(readable() & F.col("op").isin("c", "u", "d"))
    sketches = daily_key_sketches(events.select("table_name", _commit_day().alias("day"), "key_id"))
    return distinct_keys_of_last_days(sketches, 7)


def changed_keys_any_span(
    spark: SparkSession, root: str, bronze: str | None = None, out: str | None = None
) -> DataFrame:
    """Per table and span of days: about how many keys changed, from the daily sketches stored in ``out``.

    A later run adds its events' sketches to that folder and leaves the stored ones as they are.
    """
    out = out or new_work_dir(spark, "daily-keys")
    events = parsed_log(spark, root, bronze=bronze).where(
        applicable() & (F.col("op") != "r") & F.col("source_ts_ms").isNotNull()
    )
    append_table(daily_key_sketches(events.select("table_name", _commit_day().alias("day"), "key_id")), out)
    return distinct_keys_of_spans(read_back(spark, out)).withColumnRenamed("distinct_keys", "changed_keys")


def changes_per_key_quantiles(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Per table: keys, the most changes of one key, and approx p50/p90/p99."""
    per_key = (
        parsed_log(spark, root, bronze=bronze)
        .where(readable() & F.col("op").isNotNull() & F.col("lsn").isNotNull() & F.col("key_id").isNotNull())
        .select("table_name", "key_id", "lsn", "op")
        .dropDuplicates()
        .groupBy("table_name", "key_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        per_key.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("keys"), F.max("n").alias("max_changes"), q.alias("q"))
        .select(
            "table_name",
            "keys",
            "max_changes",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def daily_new_keys(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Per table and commit day: distinct keys created, updated and deleted."""
    events = (
        parsed_log(spark, root, bronze=bronze)
        .where(readable() & F.col("key_id").isNotNull() & F.col("op").isin("c", "u", "d"))
        .select("table_name", "key_id", "op", _commit_day().alias("day"))
        .dropDuplicates()
    )
    def n(op: str) -> Column:
        return F.count(F.when(F.col("op") == op, F.lit(1)))

    return events.groupBy("table_name", "day").agg(
        n("c").alias("created"), n("u").alias("updated"), n("d").alias("deleted")
    )


def deleted_keys(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Keys whose newest event is a delete, with when and how it was deleted."""
    full_before = F.coalesce(F.size(F.json_object_keys("before_json")) > 1, F.lit(False))
    events = parsed_log(spark, root, bronze=bronze).where(applicable()).withColumn("had_full_before", full_before)
    # Copies of one delete may differ in their before image; any full copy counts.
    order = [*event_order(), F.col("had_full_before").desc(), F.xxhash64("before_json").desc()]
    newest = latest_per_key(events, ["table_name", "key_id"], order)
    return newest.where(F.col("op") == "d").select(
        "table_name", "key_id", "lsn", _commit_ts().alias("deleted_ts"), "had_full_before"
    )


def duplicate_deliveries(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Events seen on two or more lines, with copies and first/last file."""
    events = parsed_log(spark, root, bronze=bronze).where(readable() & F.col("lsn").isNotNull())
    return (
        events.groupBy(F.col("source_table").alias("table_name"), "key_id", "lsn", "op")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
        .where(F.col("copies") >= 2)
    )


def hot_keys_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most events, with their share of all events."""
    counted = (
        parsed_log(spark, root)
        .where(readable() & F.col("op").isNotNull())
        .groupBy(F.col("source_table").alias("table_name"), "key_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = counted.select(F.sum("events")).scalar()
    # orderBy + limit plans a per-partition top-k merged once: no full sort.
    top = counted.orderBy(F.desc("events"), "table_name", "key_id").limit(k)
    # Only the k rows of the top-k reach this unpartitioned window.
    rank = Window.orderBy(F.desc("events"), "table_name", "key_id")
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "table_name",
        "key_id",
        "events",
        (F.col("events") / total).alias("share"),
    )


def late_arrivals(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Events landed in an hour folder at least one hour after their commit."""
    events = parsed_log(spark, root, bronze=bronze).where(readable())
    commit = _commit_ts()
    return (
        events.where(F.col("landed_hour") >= commit + F.expr("INTERVAL 1 HOUR"))
        .select(
            "table_name",
            "file_path",
            "key_id",
            "lsn",
            commit.alias("commit_ts"),
            "landed_hour",
            F.timestamp_diff("HOUR", commit, F.col("landed_hour")).alias("delay_hours"),
        )
    )


def landing_file_audit(spark: SparkSession, root: str, flush_size: int = 20) -> DataFrame:
    """Per landed file: topic, depth, line count, corrupt and null lines."""
    lines = parsed_log(spark, root)
    return (
        lines.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("is_corrupt"), F.lit(1))).alias("corrupt"),
            F.count(F.when(F.col("is_null_record"), F.lit(1))).alias("null_records"),
        )
        .select(
            "file_path",
            F.split("file_path", "/")[0].alias("topic"),
            (F.size(F.split("file_path", "/")) == 4).alias("depth_ok"),
            "lines",
            "corrupt",
            "null_records",
            (F.col("lines") > flush_size).alias("over_flush"),
        )
    )


def misplaced_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files the two-level folder pattern never reads, and their events."""
    lines = parsed_log(spark, root)
    valid = ~F.col("is_corrupt") & ~F.col("is_null_record")
    return (
        lines.where(F.col("segments") != 4)
        .groupBy("file_path", F.col("segments").cast("int").alias("segments"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(valid, F.lit(1))).alias("valid_events"),
        )
    )


def schema_drift_fields(spark: SparkSession, root: str) -> DataFrame:
    """Row-image fields unknown to the table's schema, with counts and first sighting."""
    lines = parsed_log(spark, root, raw_after=True).where(readable())
    declared = F.create_map(
        *[x for s in SALES_TABLES for x in (F.lit(s.name), F.array(*[F.lit(c) for c in s.column_names]))]
    )
    keys = F.array_distinct(
        F.concat(
            F.coalesce(F.json_object_keys("after_json"), F.array().cast("array<string>")),
            F.coalesce(F.json_object_keys("before_json"), F.array().cast("array<string>")),
        )
    )
    unknown = F.array_except(keys, F.coalesce(declared[F.col("table_name")], F.array().cast("array<string>")))
    return (
        lines.select("table_name", "source_ts_ms", F.explode(unknown).alias("field"))
        .groupBy("table_name", "field")
        .agg(F.count(F.lit(1)).alias("lines"), millis_to_ts(F.min("source_ts_ms")).alias("first_seen"))
    )


def landed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the landed lines of each table hold, with its kind, found without a declared schema."""
    lines = change_lines(spark, root)
    scope = path_columns(F.col("file_path"), SALES_TABLES, "cdc")
    found = []
    for spec in SALES_TABLES:
        mine = F.col("file_path").startswith(f"{spec.topic()}/") & scope["in_scope"]
        kinds = field_kinds(lines.where(mine), "line")
        found += [(spec.name, path, kind) for path, kind in kinds.items()]
    return spark.createDataFrame(found, "table_name string, path string, kind string")


def transaction_sizes(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Per source transaction: distinct events, tables touched, first and last commit."""
    events = (
        parsed_log(spark, root, bronze=bronze)
        .where(readable() & F.col("op").isNotNull() & F.col("tx_id").isNotNull())
        .select("tx_id", "source_table", "key_id", "lsn", "op", "source_ts_ms")
        .dropDuplicates(["source_table", "key_id", "lsn", "op"])
    )
    return events.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("source_table").alias("tables"),
        millis_to_ts(F.min("source_ts_ms")).alias("first_commit"),
        millis_to_ts(F.max("source_ts_ms")).alias("last_commit"),
    )


def sequence_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Events that landed after an event of the same key with a higher lsn."""
    events = (
        parsed_log(spark, root)
        .where(readable() & F.col("key_id").isNotNull() & F.col("lsn").isNotNull())
        .select("table_name", "key_id", "lsn", "file_path", "line_number", "landed_hour")
    )
    marked = with_max_before(
        events,
        ["table_name", "key_id"],
        ["landed_hour", "file_path", "line_number"],
        "lsn",
        "max_earlier_lsn",
    )
    return marked.where(F.col("max_earlier_lsn") > F.col("lsn")).select(
        "table_name", "key_id", "lsn", "file_path", "line_number", "max_earlier_lsn"
    )


# Expected-result SQL (DuckDB) for the exact monitoring jobs.
NORMALIZE_OPS_SQL = LOG_SQL_PRELUDE + """
SELECT source_table AS table_name, op AS raw_op,
  CASE WHEN op IN ('r', 'c', 'I') THEN 'I' WHEN op IN ('u', 'U') THEN 'U'
       WHEN op IN ('d', 'D') THEN 'D' END AS merge_op,
  count(*) AS events
FROM v GROUP BY ALL"""

CHANGE_COUNTS_HOURLY_SQL = LOG_SQL_PRELUDE + """
, d AS (SELECT DISTINCT table_name, key_id, lsn, op, source_ts_ms FROM v WHERE op IN ('r', 'c', 'u', 'd'))
SELECT table_name, date_trunc('hour', make_timestamp(source_ts_ms * 1000)) AS hour,
  CASE WHEN op IN ('r', 'c') THEN 'I' WHEN op = 'u' THEN 'U' ELSE 'D' END AS merge_op,
  count(*) AS events
FROM (SELECT table_name, key_id, lsn, op, min(source_ts_ms) AS source_ts_ms FROM d GROUP BY ALL)
GROUP BY ALL"""

DAILY_NEW_KEYS_SQL = LOG_SQL_PRELUDE + """
SELECT table_name, CAST(commit_ts AS DATE) AS day,
  count(DISTINCT key_id) FILTER (WHERE op = 'c') AS created,
  count(DISTINCT key_id) FILTER (WHERE op = 'u') AS updated,
  count(DISTINCT key_id) FILTER (WHERE op = 'd') AS deleted
FROM v WHERE key_id IS NOT NULL AND op IN ('c', 'u', 'd')
GROUP BY ALL"""

DELETED_KEYS_SQL = LOG_SQL_PRELUDE + """
, w AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, key_id
    ORDER BY lsn DESC, CASE WHEN op = 'r' THEN 0 ELSE 1 END DESC, full_before DESC) AS rn
  FROM (SELECT *, coalesce(json_type(before_j) = 'OBJECT' AND len(json_keys(before_j)) > 1, false)
          AS full_before FROM v)
  WHERE op IN ('r', 'c', 'u', 'd') AND key_id IS NOT NULL AND lsn IS NOT NULL
)
SELECT table_name, key_id, lsn, commit_ts AS deleted_ts, full_before AS had_full_before
FROM w WHERE rn = 1 AND op = 'd'"""

DUPLICATE_DELIVERIES_SQL = LOG_SQL_PRELUDE + """
SELECT source_table AS table_name, key_id, lsn, op, count(*) AS copies,
  min(file_path) AS first_file, max(file_path) AS last_file
FROM v WHERE lsn IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

HOT_KEYS_TOPK_SQL = LOG_SQL_PRELUDE + """
, c AS (SELECT source_table AS table_name, key_id, count(*) AS events
        FROM v WHERE op IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, table_name, key_id) AS INTEGER) AS rank,
  table_name, key_id, events, events / (SELECT sum(events) FROM c) AS share
FROM c ORDER BY events DESC, table_name, key_id LIMIT 20"""

LATE_ARRIVALS_SQL = LOG_SQL_PRELUDE + """
, h AS (
  SELECT *, CAST(split_part(file_path, '/', 2) AS DATE)
              + to_hours(CAST(split_part(file_path, '/', 3) AS INTEGER)) AS landed_hour
  FROM v
)
SELECT table_name, file_path, key_id, lsn, commit_ts, landed_hour,
  CAST(floor(epoch_ms(landed_hour - commit_ts) / 3600000.0) AS BIGINT) AS delay_hours
FROM h WHERE landed_hour >= commit_ts + INTERVAL 1 HOUR"""

LANDING_FILE_AUDIT_SQL = LOG_SQL_PRELUDE + """
SELECT file_path, split_part(file_path, '/', 1) AS topic, any_value(segments) = 4 AS depth_ok,
  count(*) AS lines, count(*) FILTER (WHERE is_corrupt) AS corrupt,
  count(*) FILTER (WHERE is_null_record) AS null_records, count(*) > 20 AS over_flush
FROM p GROUP BY file_path"""

MISPLACED_FILES_SQL = LOG_SQL_PRELUDE + """
SELECT file_path, CAST(any_value(segments) AS INTEGER) AS segments, count(*) AS lines,
  count(*) FILTER (WHERE NOT is_corrupt AND NOT is_null_record) AS valid_events
FROM p WHERE segments <> 4 GROUP BY file_path"""

TRANSACTION_SIZES_SQL = LOG_SQL_PRELUDE + """
, d AS (
  SELECT source_table, key_id, lsn, op, min(tx_id) AS tx_id, min(source_ts_ms) AS source_ts_ms
  FROM v WHERE op IS NOT NULL AND tx_id IS NOT NULL GROUP BY ALL
)
SELECT tx_id, count(*) AS events, count(DISTINCT source_table) AS tables,
  make_timestamp(min(source_ts_ms) * 1000) AS first_commit,
  make_timestamp(max(source_ts_ms) * 1000) AS last_commit
FROM d GROUP BY tx_id"""

SEQUENCE_REGRESSIONS_SQL = LOG_SQL_PRELUDE + """
, e AS (
  SELECT table_name, key_id, lsn, file_path, line_number,
    CAST(split_part(file_path, '/', 2) AS DATE)
      + to_hours(CAST(split_part(file_path, '/', 3) AS INTEGER)) AS landed_hour
  FROM v WHERE key_id IS NOT NULL AND lsn IS NOT NULL
), m AS (
  SELECT *, max(lsn) OVER (PARTITION BY table_name, key_id ORDER BY landed_hour, file_path, line_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_lsn
  FROM e
)
SELECT table_name, key_id, lsn, file_path, line_number, max_earlier_lsn FROM m
WHERE max_earlier_lsn > lsn"""
