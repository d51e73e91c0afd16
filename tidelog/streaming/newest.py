"""A merge stream that remembers each key's newest change and drops what is no news.

Redelivered and late events make up much of a busy log.  The plain merge stream writes them
to the table, where readers sort them out.  Here Spark's keyed state holds the newest
change of every key, so an event that is older, or known, is dropped before anything
is written, also after a restart: the state is kept with the stream's checkpoint.

Each task of a micro-batch first reduces its own events to one per key, so a hot key costs
its partition no more than any other.  The state is as large as the table; give large tables
the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.envelope import events_of, parse_change_lines
from tidelog.operators.merge import RANK, SEQ, change_rows
from tidelog.sinks.state import apply_replay_batch
from tidelog.spec import ORDERS, TableSpec
from tidelog.streaming.changelog import batch_name, lists_of, stream_changelog


def newest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Of a stream of change rows, those newer than all that came before for their key, one per key and micro-batch.

    The stream must be written in update mode.
    """
    # All rows of a micro-batch have its time, also when it is repeated after a failure.
    timed = changes.withColumn("_seen", F.current_timestamp())
    tie = F.xxhash64(*spec.column_names)
    # Among equal changes the one seen first stays, which is then not news.
    order = F.struct(SEQ, RANK, tie, -F.unix_micros("_seen"))
    newest = timed.groupBy(F.col(spec.key[0]).alias("_key")).agg(F.max_by(F.struct(*timed.columns), order).alias("newest"))
    return newest.select("newest.*", F.current_timestamp().alias("_now")).where("_seen = _now").drop("_seen", "_now")


def stream_merge_newest(
    spark: SparkSession,
    landing_root: str,
    state_root: str,
    checkpoint: str,
    spec: TableSpec = ORDERS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge the news of a table's newly landed files into its current-state table, then stop."""
    lines = stream_changelog(spark, landing_root, (spec,), max_files_per_trigger, listed=lists_of(checkpoint))
    changes = change_rows(events_of(parse_change_lines(lines, (spec,)), spec), spec)

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch.sparkSession, checkpoint, batch_id)
        apply_replay_batch(batch.sparkSession, state_root, batch, spec, batch=name)

    writer = newest_changes(changes, spec).writeStream.outputMode("update").foreachBatch(merge)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
