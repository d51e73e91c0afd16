"""Change topics: reading records and decoding their envelopes.

A topic reader returns ``key``, ``value`` (bytes), ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``.  With the Kafka connector on
the classpath :func:`read_topics` subscribes directly; otherwise it reads a
stored table of records in that shape (the same frame either way).  Nothing
is committed, so every read from the earliest offset returns the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.envelope import envelope_schema
from tidelog.spec import SALES_TABLES, TableSpec, union_image_schema

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def sales_topics(prefix: str = "cdc", specs: tuple[TableSpec, ...] = SALES_TABLES) -> list[str]:
    return [s.topic(prefix) for s in specs]


def read_topics(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of the subscribed topics from the earliest offset.

    ``fmt="kafka"`` subscribes through Spark's Kafka source with ``source``
    as the bootstrap servers; any other format reads a stored record table.
    """
    if fmt == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.format(fmt).load(source).where(F.col("topic").isin(*topics))


def record_text(records: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``offset`` and ``value`` decoded as UTF-8 text."""
    return records.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def topic_envelope_schema(specs: tuple[TableSpec, ...]) -> T.StructType:
    """A record value: the bare envelope, or ``{"schema": ..., "payload": envelope}``."""
    env = envelope_schema(union_image_schema(specs))
    return T.StructType([*env.fields, T.StructField("schema", T.StringType()), T.StructField("payload", env)])


def unwrap_records(records: DataFrame, specs: tuple[TableSpec, ...] = SALES_TABLES) -> DataFrame:
    """Decode record values into envelope columns, bare or schema-wrapped alike.

    Tombstones (null values) give no row.  Adds ``op``, ``lsn``, ``ts_ms``,
    ``source_ts_ms``, ``after``, ``before`` and ``key_id`` (after.id, else
    before.id, else the id in the record key).
    """
    image = union_image_schema(specs)
    parsed = F.from_json(F.col("value").cast("string"), topic_envelope_schema(specs))
    bare = F.struct(*[parsed[f.name].alias(f.name) for f in envelope_schema(image).fields])
    env = F.when(parsed["payload"].isNotNull(), parsed["payload"]).otherwise(bare)
    key_json = F.get_json_object(F.col("key").cast("string"), "$.id").try_cast("bigint")
    out = records.where(F.col("value").isNotNull()).withColumn("_env", env)
    before = F.from_json(F.col("_env.before"), image)
    return out.select(
        "*",
        F.col("_env.op").alias("op"),
        F.col("_env.source.lsn").alias("lsn"),
        F.col("_env.ts_ms").alias("ts_ms"),
        F.col("_env.source.ts_ms").alias("source_ts_ms"),
        F.col("_env.source.snapshot").alias("snapshot"),
        F.col("_env.after").alias("after"),
        before.alias("before"),
    ).withColumn("key_id", F.coalesce(F.col("after.id"), F.col("before.id"), key_json)).drop("_env")
