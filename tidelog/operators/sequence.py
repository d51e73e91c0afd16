"""Neighbours in a key's ordered history, safe for hot keys.

Type-2 histories, price changes and out-of-order detection all need, for each
event, the previous or next event of the same key, or the greatest value seen
earlier.  A window partitioned by the key alone would put a hot key (one that
owns a third of the log) into a single task.

Here the rows are range-partitioned on ``(key, order)`` instead, so a hot key
is spread over several contiguous partitions.  Each ``(key, partition)`` slice
is handled by an ordinary window, and the slice edges are stitched with a
small per-slice summary (at most one row per key and partition), itself
windowed by key.  The result is exact.  The sliced rows are checkpointed, which
also cuts the lineage: a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root

PID = "_slice"


def _sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on ``(keys, order)`` and tagged with their slice.

    Range bounds come from a sample whose rows depend on the arrival order of
    shuffled input, so two evaluations could slice differently.  The tagged
    rows are therefore checkpointed once (to the shared checkpoint folder) and
    both the slice windows and the edge summary read that one copy.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *keys, *order).withColumn(PID, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def _asc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    direction: str = "next",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<direction>_<col>`` for each of ``cols`` and ``has_<direction>``.

    ``direction`` is ``next`` (the following row of the key in ``order``) or
    ``prev`` (the preceding one).  Rows must be unique in ``keys + order``
    for the neighbour to be well defined.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction is 'next' or 'prev'")
    sliced = _sliced(df, keys, order, partitions)
    within = Window.partitionBy(*keys, PID).orderBy(*_asc(order))
    shift = F.lead if direction == "next" else F.lag
    flag = f"has_{direction}"
    local = sliced.withColumns(
        {f"{direction}_{c}": shift(F.col(c)).over(within) for c in cols}
        | {"_local_hit": shift(F.lit(True)).over(within).isNotNull()}
    )
    # Slices follow each other in key and order, so a row without a neighbour in its own slice can
    # only have the nearest row of the slice beside it: one row for each slice.
    place = F.struct(*keys, *order)
    nearest = F.min_by if direction == "next" else F.max_by
    edges = sliced.groupBy(PID).agg(nearest(F.struct(*keys, *[F.col(c).alias(f"_carry_{c}") for c in cols]), place).alias("_edge"))
    beside = edges.select(PID, shift("_edge").over(Window.orderBy(PID)).alias("_edge")).where(F.col("_edge").isNotNull())
    carry = beside.select(PID, "_edge.*", F.lit(True).alias("_carry_hit"))
    joined = local.join(F.broadcast(carry), [*keys, PID], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_local_hit"), F.col(f"{direction}_{c}"))
            .otherwise(F.col(f"_carry_{c}"))
            .alias(f"{direction}_{c}")
            for c in cols
        ],
        (F.col("_local_hit") | F.coalesce(F.col("_carry_hit"), F.lit(False))).alias(flag),
    )


def with_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``col`` among the key's earlier rows in ``order``.

    Null when the row is the key's first.  Earlier means strictly before in
    ``order``; rows must be unique in ``keys + order``.
    """
    sliced = _sliced(df, keys, order, partitions)
    within = (
        Window.partitionBy(*keys, PID).orderBy(*_asc(order)).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = sliced.withColumn("_local_max", F.max(F.col(col)).over(within))
    slice_max = sliced.groupBy(*keys, PID).agg(F.max(F.col(col)).alias("_slice_max"))
    earlier = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = slice_max.select(*keys, PID, F.max("_slice_max").over(earlier).alias("_carry_max"))
    joined = local.join(carry, [*keys, PID], "left")
    return joined.select(*df.columns, F.greatest("_local_max", "_carry_max").alias(out))


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: dict[str, str],
    aggregate: str = "sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add running totals: each name in ``cols`` totals its column over the key's rows up to this one.

    ``aggregate`` is ``sum`` or ``bit_xor``.  Rows that tie in ``order`` are taken in any order.
    """
    total = {"sum": F.sum, "bit_xor": F.bit_xor}[aggregate]
    sliced = _sliced(df, keys, order, partitions)
    within = Window.partitionBy(*keys, PID).orderBy(*_asc(order)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, PID).agg(*(total(c).alias(out) for out, c in cols.items()))
    carry = slices.select(*keys, PID, *(total(out).over(earlier).alias(f"_carry_{out}") for out in cols))
    # Only a key cut by a slice's edge has something to carry: at most one for each slice.
    carry = carry.where(F.coalesce(*(F.col(f"_carry_{out}") for out in cols)).isNotNull())
    joined = sliced.withColumns({f"_local_{out}": total(c).over(within) for out, c in cols.items()}).join(
        F.broadcast(carry), [*keys, PID], "left"
    )

    def both(out: str) -> Column:
        local, carried = F.col(f"_local_{out}"), F.coalesce(F.col(f"_carry_{out}"), F.lit(0))
        return (local.bitwiseXOR(carried) if aggregate == "bit_xor" else local + carried).alias(out)

    return joined.select(*df.columns, *(both(out) for out in cols))
