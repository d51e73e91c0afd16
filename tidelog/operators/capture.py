"""Deriving change events from table snapshots.

The capture service tails the database log; offline we derive the same
events by comparing what a table holds:

* :func:`capture_snapshot`: one ``r`` event per existing row, all at one
  snapshot position, as the capture emits before streaming changes;
* :func:`capture_changes`: insert, update and delete events between two
  reads of a table (net changes only: intermediate states are not seen);
* :func:`envelope_json` / :func:`route_topics`: the events serialized as
  envelopes and routed to ``<prefix>.<schema>.<table>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.timestamps import ts_to_micros
from tidelog.spec import TableSpec, topic_name


def image_struct(prefix: str, spec: TableSpec, micros: bool = True) -> Column:
    """A row image from ``<prefix><col>`` columns; timestamps as epoch micros.

    The image keeps the declared image types (deleted_at is written as a
    number, as the capture writes it).
    """
    fields = []
    for c in spec.columns:
        col = F.col(f"{prefix}{c.name}")
        if isinstance(c.table_type, T.TimestampNTZType) and micros:
            col = ts_to_micros(col)
        fields.append(col.alias(c.name))
    return F.struct(*fields)


def capture_snapshot(table: DataFrame, spec: TableSpec, lsn: int, ts_ms: int) -> DataFrame:
    """One snapshot event per row, soft-deleted rows included, flat columns."""
    key = spec.key[0]
    after = [
        (ts_to_micros(F.col(c.name)) if isinstance(c.table_type, T.TimestampNTZType) else F.col(c.name)).alias(
            f"after_{c.name}"
        )
        for c in spec.columns
    ]
    return table.select(
        F.lit("r").alias("op"),
        F.col(key).cast("bigint").alias("key_id"),
        *after,
        F.lit(spec.schema).alias("source_schema"),
        F.lit(spec.name).alias("source_table"),
        F.lit("true").alias("snapshot"),
        F.lit(lsn).cast("bigint").alias("lsn"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
    )


def capture_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Net change events between two reads of a table, matched on the key.

    ``c`` for keys only in ``new``, ``d`` for keys only in ``old``, ``u`` for
    keys whose row differs in any column (null equal to null).  Identical
    rows give no event.
    """
    key = spec.key[0]
    cols = spec.column_names
    o = old.select(F.col(key).alias("_k"), F.struct(*cols).alias("b"))
    n = new.select(F.col(key).alias("_k"), F.struct(*cols).alias("a"))
    j = o.join(n, "_k", "full_outer")
    op = (
        F.when(F.col("b").isNull(), F.lit("c"))
        .when(F.col("a").isNull(), F.lit("d"))
        .when(~F.col("b").eqNullSafe(F.col("a")), F.lit("u"))
    )
    non_key = [c for c in cols if c != key]
    return (
        j.withColumn("op", op)
        .where(F.col("op").isNotNull())
        .select(
            "op",
            F.col("_k").cast("bigint").alias("key_id"),
            *[F.col(f"b.{c}").alias(f"before_{c}") for c in non_key],
            *[F.col(f"a.{c}").alias(f"after_{c}") for c in non_key],
        )
    )


def envelope_json(
    op: Column,
    before: Column,
    after: Column,
    spec: TableSpec,
    lsn: Column,
    ts_ms: Column,
    snapshot: Column,
    prefix: str = "cdc",
) -> Column:
    """The change envelope as JSON text, null fields written as null."""
    source = F.struct(
        F.lit(prefix).alias("name"),
        ts_ms.alias("ts_ms"),
        snapshot.alias("snapshot"),
        F.lit(spec.schema).alias("schema"),
        F.lit(spec.name).alias("table"),
        lsn.alias("lsn"),
    )
    env = F.struct(
        before.alias("before"),
        after.alias("after"),
        source.alias("source"),
        op.alias("op"),
        ts_ms.alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"),
    )
    return F.to_json(env, {"ignoreNullFields": "false"})


def route_topics(
    events: DataFrame,
    spec: TableSpec,
    prefix: str = "cdc",
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Tag events with their topic and keep only subscribed topics."""
    topic = topic_name(prefix, spec.schema, spec.name)
    routed = events.withColumn("topic", F.lit(topic))
    return routed if topics is None else routed.where(F.col("topic").isin(*topics))
