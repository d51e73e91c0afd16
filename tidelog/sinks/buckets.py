"""A current-state table stored in buckets of its key, so merges don't shuffle it.

Every version holds the whole table, dealt into a fixed number of buckets by the hash of
the key and sorted by it.  A merge shuffles only the batch's newest rows into
the same buckets and joins them with the stored rows where those lie.  That pays off for
tables far larger than their batches whose readers want plain files; the table in
:mod:`tidelog.sinks.state` makes merges cheaper still, but its readers merge.

Buckets are known to Spark through its catalog only.  The table's versions are therefore
registered under a name made from their folder, for the session; the files stay where
they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.merge import RANK, SEQ, base_state, batch_winners, live_rows
from tidelog.sinks.state import state_schema
from tidelog.sinks.versions import latest_folders, next_folder
from tidelog.spec import TableSpec

BUCKETS = 64


def _name(folder: str) -> str:
    return f"tidelog_buckets_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def write_buckets(state: DataFrame, root: str, spec: TableSpec, buckets: int = BUCKETS) -> None:
    """Write merge state as the next version, one file for each bucket."""
    key, folder = spec.key[0], next_folder(state.sparkSession, root)
    (
        state.repartition(buckets, key)  # no shuffle for rows that a merge has left in their buckets
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .option("path", folder)
        .saveAsTable(_name(folder))
    )


def read_buckets(spark: SparkSession, root: str, spec: TableSpec, buckets: int = BUCKETS) -> DataFrame | None:
    """The newest version as merge state, its buckets known to Spark; None before the first write."""
    folders = latest_folders(spark, root)
    if not folders:
        return None
    name, key = _name(folders[0]), spec.key[0]
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state_schema(spec))
        location = folders[0].replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
    return spark.table(name)


def _ranked(rows: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """The key and one struct that is the greater the newer the row is."""
    tie = F.xxhash64(*spec.column_names)
    fields: list[Column] = [F.col(SEQ), F.col(RANK), tie.alias("tie"), F.struct(*rows.columns).alias("row")]
    return rows.select(spec.key[0], F.struct(*fields).alias(name))


def merged_buckets(stored: DataFrame, changes: DataFrame, spec: TableSpec, buckets: int = BUCKETS) -> DataFrame:
    """New merge state: the newest of stored row and change per key, by a join on the key."""
    newest = _ranked(batch_winners(changes, spec), spec, "change").repartition(buckets, spec.key[0])
    # Broadcasting the batch is no choice for an outer join; a hash join would hold a whole bucket.
    joined = _ranked(stored, spec, "stored").hint("merge").join(newest, spec.key[0], "full_outer")
    return joined.select(F.greatest("stored", "change").alias("newest")).select("newest.row.*")


def merge_buckets(
    root: str, changes: DataFrame, spec: TableSpec, initial: DataFrame | None = None, buckets: int = BUCKETS
) -> None:
    """Merge one batch of change rows in replay mode and write the table's next version.

    The first batch creates the table, from ``initial`` if given.
    """
    spark = changes.sparkSession
    stored = read_buckets(spark, root, spec, buckets)
    if stored is None:
        stored = spark.createDataFrame([], state_schema(spec)) if initial is None else base_state(initial, spec)
    write_buckets(merged_buckets(stored, changes, spec, buckets), root, spec, buckets)


def read_current_buckets(spark: SparkSession, root: str, spec: TableSpec, buckets: int = BUCKETS) -> DataFrame:
    """The visible table: live keys, table columns only."""
    return live_rows(read_buckets(spark, root, spec, buckets), spec)
