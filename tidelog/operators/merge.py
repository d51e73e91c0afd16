"""Applying change events to a keyed table.

Two modes:

``replay`` (the default)
    The table remembers, per key, the log position of the change that wrote
    it and a hidden delete marker.  A batch is unioned with that state and the
    newest row per key wins, so batches may arrive split, reordered or twice
    and still give the same table; a late update cannot revive a deleted key.

``literal``
    The three classic merge clauses applied to the newest event per key of
    one batch, without comparing positions with the stored row: a delete on a
    stored key removes it, an update replaces or inserts, an insert only adds
    an unknown key.  Late events can overwrite newer rows.

Everything is an equi-join, a union or a key window; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.envelope import decode_image
from tidelog.operators.latest import event_order, latest_per_key
from tidelog.spec import TableSpec

SEQ = "_seq"
RANK = "_rank"
DELETED = "_deleted"
HIDDEN = (SEQ, RANK, DELETED)
BASE_RANK = -1  # rows loaded from a plain table sort below every event


def _tie(spec: TableSpec) -> Column:
    return F.xxhash64(*[F.col(c) for c in spec.column_names])


def change_rows(events: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Applicable events as table rows with their merge markers.

    The row comes from ``after``; a delete keeps only its key (from
    ``before`` when ``after`` is null) and sets the delete marker.  ``extra``
    columns of ``events`` (such as ``merge_op``) are passed through.
    """
    is_delete = F.col("op") == F.lit("d")
    key = spec.key[0]
    cols = [
        F.col("key_id").alias(key)
        if c.name == key
        else F.when(is_delete, F.lit(None)).otherwise(decoded).alias(c.name)
        for c, decoded in zip(spec.columns, decode_image(F.col("after"), spec))
    ]
    return events.select(
        *cols,
        F.col("lsn").alias(SEQ),
        F.col("change_rank").alias(RANK),
        is_delete.alias(DELETED),
        *extra,
    )


def base_state(table: DataFrame, spec: TableSpec) -> DataFrame:
    """A plain table as merge state: every row below any event, none deleted."""
    return table.select(
        *[F.col(c.name).cast(c.table_type).alias(c.name) for c in spec.columns],
        F.lit(None).cast("bigint").alias(SEQ),
        F.lit(BASE_RANK).alias(RANK),
        F.lit(False).alias(DELETED),
    )


def merge_replay(state: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """New merge state: the newest of stored row and changes per key.

    Both inputs carry the hidden columns (see :func:`change_rows`,
    :func:`base_state`).  Delete markers stay in the state.
    """
    both = state.unionByName(changes)
    return latest_per_key(both, spec.key, event_order(SEQ, RANK, _tie(spec)))


def live_rows(state: DataFrame, spec: TableSpec) -> DataFrame:
    """The visible table: delete markers and hidden columns removed."""
    return state.where(~F.col(DELETED)).select(*spec.column_names)


def batch_winners(changes: DataFrame, spec: TableSpec, by: tuple[str, ...] = ()) -> DataFrame:
    """Newest change per key (and per ``by`` columns, e.g. a batch id)."""
    return latest_per_key(changes, (*spec.key, *by), event_order(SEQ, RANK, _tie(spec)))


def merge_literal(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One batch with the three literal clauses.

    ``changes`` carries ``merge_op`` (I, U, D, or null for an unknown op) next
    to the row and markers.  Per key the newest change decides:

    ====  ==============  =================
    op    key stored      key not stored
    ====  ==============  =================
    D     removed         nothing
    U     replaced        inserted
    I     kept as stored  inserted
    null  kept as stored  nothing
    ====  ==============  =================
    """
    key = spec.key[0]
    winners = batch_winners(changes, spec).select(
        F.col(key), F.struct(*spec.column_names).alias("w"), F.col("merge_op").alias("w_op")
    )
    stored = target.select(F.col(key), F.struct(*spec.column_names).alias("t"))
    joined = stored.join(winners, key, "full_outer")
    w_op = F.col("w_op")
    has_t = F.col("t").isNotNull()
    keep_t = has_t & (F.col("w").isNull() | w_op.isNull() | (w_op == F.lit("I")))
    take_w = (w_op == F.lit("U")) | ((w_op == F.lit("I")) & ~has_t)
    row = F.when(keep_t, F.col("t")).when(take_w, F.col("w"))
    return joined.select(row.alias("r")).where(F.col("r").isNotNull()).select("r.*")


def literal_fold(changes: DataFrame, spec: TableSpec, batch: str) -> DataFrame:
    """Literal clauses applied batch after batch to an empty table, in one job.

    ``changes`` holds row, markers, ``merge_op`` and a sortable ``batch``
    column.  Folding the clauses over a key's batch winners in order leaves:
    the row of the last U if the last U/D is a U; otherwise (last is a D, or
    there is none) the first I after it, if any.  That closed form needs one
    window per key instead of one job per batch.
    """
    winners = batch_winners(changes, spec, by=(batch,))
    per_key = Window.partitionBy(*spec.key)
    ud = F.col("merge_op").isin("U", "D")
    last_ud = F.max(F.when(ud, F.col(batch))).over(per_key)
    last_op = F.max_by(F.when(ud, F.col("merge_op")), F.when(ud, F.col(batch))).over(per_key)
    marked = winners.withColumns({"_last_ud": last_ud, "_last_op": last_op})
    pick_u = (F.col("_last_op") == F.lit("U")) & (F.col(batch) == F.col("_last_ud"))
    after_d = F.col("_last_ud").isNull() | (F.col(batch) > F.col("_last_ud"))
    candidates = marked.where(
        (pick_u | (after_d & (F.col("_last_op").isNull() | (F.col("_last_op") == F.lit("D")))))
        & F.col("merge_op").isin("U", "I")
    )
    chosen = latest_per_key(candidates, spec.key, [F.col(batch).asc()])
    return chosen.select(*spec.column_names)
