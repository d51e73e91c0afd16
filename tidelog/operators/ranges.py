"""Finding the key ranges in which two reads of a table differ.

A table's checksum tree has one row for each range of 4,096 neighbouring keys,
one for each 256 of those, and so on upwards.  A node counts its rows and sums
their hashes, so the order of rows does not matter, and a tree takes about a
thousandth of the table's rows.  It can be stored beside a snapshot: a later
comparison then reads the snapshot itself only where something changed.

Two trees are compared from the top.  As long as few nodes of a level differ,
their key intervals limit what is read of the next level and, in the end, of
the tables, as filters that reach the files.

Keys are whole numbers.  Rows without a key belong to no range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.capture import capture_changes
from tidelog.session import checkpoint_root
from tidelog.spec import TableSpec

#: Levels of a tree from the leaves up: a node of level ``b`` covers 2**b keys.
LEVELS = (12, 20, 28, 36)
#: Most intervals that one filter lists.
MAX_INTERVALS = 256

_SUMS = ("rows", "high_a", "low_a", "high_b", "low_b")


def checksum_tree(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Nodes ``(level, node, rows, checksums)`` over the key ranges of ``table``."""
    columns = [F.col(c) for c in spec.column_names]
    # Hashes skip nulls, so the places of nulls are hashed as well.
    values = [*columns, *(c.isNull() for c in columns)]
    halves = []
    for name, salt in (("a", 0), ("b", 1)):
        row = F.xxhash64(F.lit(salt), *values)
        halves += [F.shiftright(row, 32).alias(f"high_{name}"), row.bitwiseAND(F.lit(0xFFFFFFFF)).alias(f"low_{name}")]
    key = F.col(spec.key[0]).cast("bigint")
    leaves = (
        table.where(key.isNotNull())
        .select(F.shiftright(key, LEVELS[0]).alias("leaf"), F.lit(1).cast("bigint").alias("rows"), *halves)
        .groupBy("leaf")
        .agg(*(F.sum(c).alias(c) for c in _SUMS))
    )
    levels = F.explode(F.array(*(F.lit(b) for b in LEVELS)))
    # A shift by a column needs SQL: the function takes plain numbers only.
    node = F.expr(f"shiftright(leaf, level - {LEVELS[0]})")
    return (
        leaves.select("*", levels.alias("level"))
        .groupBy("level", node.alias("node"))
        .agg(*(F.sum(c).alias(c) for c in _SUMS))
    )


def _within(column: Column, intervals: list[tuple[int, int]] | None) -> Column:
    """Whether a value lies in one of the intervals, both ends included; None stands for all values."""
    if intervals is None:
        return F.lit(True)
    return reduce(lambda a, b: a | b, (column.between(low, high) for low, high in intervals), F.lit(False))


def _differing(old: DataFrame, new: DataFrame, level: int, keys: list[tuple[int, int]] | None) -> DataFrame:
    """Nodes of one level that are not the same in both trees, inside the key intervals."""
    nodes = None if keys is None else [(low >> level, high >> level) for low, high in keys]
    sides = [
        tree.where((F.col("level") == level) & _within(F.col("node"), nodes)).select("node", F.struct(*_SUMS).alias(name))
        for tree, name in ((old, "old"), (new, "new"))
    ]
    return sides[0].join(sides[1], "node", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))


def changed_intervals(old_tree: DataFrame, new_tree: DataFrame) -> list[tuple[int, int]] | None:
    """At most ``MAX_INTERVALS`` key intervals outside which both tables hold the same rows.

    None if even the widest ranges differ in more places; then any key may have changed.
    """
    keys = None
    for level in reversed(LEVELS):
        found = _differing(old_tree, new_tree, level, keys).select("node").limit(MAX_INTERVALS + 1).collect()
        if len(found) > MAX_INTERVALS:
            break
        keys = []
        for (node,) in sorted(found):
            low, high = node << level, ((node + 1) << level) - 1
            if keys and keys[-1][1] + 1 == low:
                low = keys.pop()[0]
            keys.append((low, high))
    return keys


def changed_ranges(old_tree: DataFrame, new_tree: DataFrame) -> DataFrame:
    """The smallest key ranges whose rows differ: first and last key, and rows in either table."""
    leaf = LEVELS[0]
    first = F.shiftleft("node", leaf)
    return _differing(old_tree, new_tree, leaf, changed_intervals(old_tree, new_tree)).select(
        first.alias("first_key"),
        (first + F.lit((1 << leaf) - 1)).alias("last_key"),
        F.coalesce("old.rows", F.lit(0)).alias("old_rows"),
        F.coalesce("new.rows", F.lit(0)).alias("new_rows"),
    )


def capture_changed_ranges(
    old: DataFrame, new: DataFrame, spec: TableSpec, old_tree: DataFrame | None = None, new_tree: DataFrame | None = None
) -> DataFrame:
    """The events of :func:`capture_changes`, joining only ranges whose checksums differ.

    Trees that were stored with a snapshot can be passed; others are built here, in one pass over
    their table.  Keys must be unique.  If a table does repeat a key with different rows, ranges that
    did not change give no events for it, where a join of everything would pair those rows.
    """
    checkpoint_root(old.sparkSession)
    old_tree = checksum_tree(old, spec).checkpoint() if old_tree is None else old_tree
    new_tree = checksum_tree(new, spec).checkpoint() if new_tree is None else new_tree
    intervals = changed_intervals(old_tree, new_tree)
    nodes = _differing(old_tree, new_tree, LEVELS[0], intervals).select("node").checkpoint()
    key = F.col(spec.key[0])

    def changed(table: DataFrame) -> DataFrame:
        near = table.where(_within(key, intervals))
        keyed = near.join(nodes, F.shiftright(key.cast("bigint"), LEVELS[0]) == nodes["node"], "left_semi")
        return keyed.unionByName(table.where(key.isNull()))

    return capture_changes(changed(old), changed(new), spec)
