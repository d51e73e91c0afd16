"""Prefix trie of conversations, built from digests of fixed-length blocks of turns.

1. Each turn is hashed with its place, so the hashes of any turns can be combined in any
   order; four turns in a row are a block.  A conversation's prefix up to each block is
   known by the combined digest of its blocks, and conversations are grouped by
   successive prefixes first.  All copies of a prefix are one group from there on.
2. A group without siblings (no other group continues the same prefix) shares all turns
   of its block, so its turns are nodes as they stand.  Only where siblings diverge are the
   turn boundaries inside the block compared, and equal ones merged.
3. For totals over subtrees, every node belongs to one of its conversations, picked by a
   random but fixed order.  The nodes of one conversation form a path, and totals move from
   path to path towards the root; a node lies below a few paths only, whatever the ids.

Turns are shuffled as hashes, never as texts.  A conversation of any length and a prefix
that any number of conversations share are split over tasks.

Defined results: conversations are ordered by turn, null first, ties by content; null roles
and texts count as empty; rows that repeat are turns of their own; rows without a
conversation id are left out.  An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, map_batches
from tidelog.operators.sequence import with_running
from tidelog.session import checkpoint_root

BLOCK = 4
#: Parents with more children are handed to every task: one row for each so many nodes at most.
MANY_CHILDREN = 100_000
#: Members' ids are joined in pieces of this many characters.
PIECE = 65_536
#: A node: its depth and the digest of the turns down to it.
NODE = ("depth", "a", "b")
PARENT = ("parent_depth", "parent_a", "parent_b")


def _turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, place ``at`` from 1, two hashes of place and content, and the text's size in bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(text, F.lit("second"), role).alias("y"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.lit(1).alias("one"),
    )
    placed = with_running(rows, ["conv_id"], ["turn", "x", "y"], {"at": "one"})
    return placed.select("conv_id", "at", F.xxhash64("at", "x").alias("a"), F.xxhash64("at", "y").alias("b"), "bytes")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each block: its turns, and the digest of its conversation up to its end."""
    blocks = turns.groupBy("conv_id", ((F.col("at") - 1) / BLOCK).cast("long").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "a", "b", "bytes"))).alias("turns"),
        F.bit_xor("a").alias("own_a"),
        F.bit_xor("b").alias("own_b"),
    )
    return with_running(blocks, ["conv_id"], ["block"], {"a": "own_a", "b": "own_b"}, "bit_xor").withColumns(
        {
            "depth": F.col("block") * BLOCK + F.size("turns"),
            "before_a": F.col("a").bitwiseXOR(F.col("own_a")),
            "before_b": F.col("b").bitwiseXOR(F.col("own_b")),
        }
    )


#: Aggregates of the conversations that share a node.
def _members(n: Column, conv_id: Column, owner: Column) -> list[Column]:
    return [F.sum(n).alias("n_convs"), F.min(conv_id).alias("conv_id"), F.min(owner).alias("owner")]


def _owner() -> Column:
    return F.struct(F.xxhash64("conv_id").alias("order"), F.col("conv_id").alias("id"))


def _turn_nodes(groups: DataFrame) -> DataFrame:
    """A node for each turn of each group's block."""

    def up_to(part: str, end: Column) -> Column:
        before = F.col(f"before_{part}")
        return F.aggregate(F.slice("turns", 1, end), before, lambda digest, turn: digest.bitwiseXOR(turn[part]))

    nodes = F.transform(
        "turns",
        lambda turn, i: F.struct(
            turn["at"].alias("depth"),
            up_to("a", i + 1).alias("a"),
            up_to("b", i + 1).alias("b"),
            (turn["at"] - 1).alias("parent_depth"),
            up_to("a", i).alias("parent_a"),
            up_to("b", i).alias("parent_b"),
            turn["bytes"].alias("bytes"),
        ),
    )
    return groups.select(F.inline(nodes), "n_convs", "conv_id", "owner")


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes with their members' number, smallest id and owner, the root included."""
    groups = prefixes.groupBy("block", *NODE, "before_a", "before_b").agg(
        F.first("turns").alias("turns"), *_members(F.lit(1), F.col("conv_id"), _owner())
    )
    groups = groups.checkpoint()
    alone = (
        groups.groupBy("block", "before_a", "before_b")
        .agg(F.count("*").alias("siblings"), F.min(F.struct(*groups.columns)).alias("group"))
        .where("siblings = 1")
        .select("group.*")
    )
    diverging = groups.join(alone.select(*NODE), list(NODE), "left_anti")
    merged = (
        _turn_nodes(diverging)
        .groupBy(*NODE, *PARENT, "bytes")
        .agg(*_members(F.col("n_convs"), F.col("conv_id"), F.col("owner")))
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = conversations.agg(*_members(F.lit(1), F.col("conv_id"), _owner())).where("conv_id IS NOT NULL")
    root = root.select(
        *(zero.alias(c) for c in NODE), *(none.alias(c) for c in PARENT), zero.alias("bytes"), "n_convs", "conv_id", "owner"
    )
    return _turn_nodes(alone).unionByName(merged).unionByName(root).withColumn("owner", F.col("owner.id"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with ``n_children``, ``parent_conv_id`` and ``parent_owner``."""
    children = nodes.groupBy(*(F.col(p).alias(c) for p, c in zip(PARENT, NODE, strict=True))).agg(
        F.count("*").alias("n_children")
    )
    counted = nodes.join(children, list(NODE), "left").fillna(0, ["n_children"]).checkpoint()
    parents = counted.where("n_children > 0").select(
        *(F.col(c).alias(p) for p, c in zip(PARENT, NODE, strict=True)),
        F.col("conv_id").alias("parent_conv_id"),
        F.col("owner").alias("parent_owner"),
        "n_children",
    )
    many, few = (parents.where(f"n_children {sign} {MANY_CHILDREN}").drop("n_children") for sign in (">", "<="))
    known = counted.join(F.broadcast(many), list(PARENT), "left")
    rest = known.where("parent_owner IS NULL").drop("parent_conv_id", "parent_owner").join(few, list(PARENT), "left")
    return known.where("parent_owner IS NOT NULL").unionByName(rest).checkpoint()


def _with_subtrees(nodes: DataFrame) -> DataFrame:
    """The nodes with ``n_leaves`` and ``saved_tokens``, totals over each node and all below it."""
    values = ["leaves", "saved"]
    nodes = nodes.withColumns(
        {"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}
    )
    totals = [F.sum(v).alias(v) for v in values]
    tops = nodes.where("owner <> parent_owner").select("owner", F.col("parent_owner").alias("to"), F.col("parent_depth").alias("at"))
    flow = nodes.groupBy("owner").agg(*totals).join(tops, "owner").groupBy("to", "at").agg(*totals).checkpoint()
    arrived = flow
    while not flow.isEmpty():
        passed = flow.groupBy(F.col("to").alias("owner")).agg(*totals)
        flow = passed.join(tops, "owner").groupBy("to", "at").agg(*totals).checkpoint()
        arrived = arrived.union(flow)
    below = arrived.groupBy(F.col("to").alias("owner"), F.col("at").alias("depth")).agg(*(F.sum(v).alias(f"{v}_below") for v in values))
    own = nodes.join(below, ["owner", "depth"], "left").withColumns(
        {v: F.col(v) + F.coalesce(f"{v}_below", F.lit(0)) for v in values} | {"up": -F.col("depth")}
    )
    return with_running(own, ["owner"], ["up"], {"n_leaves": "leaves", "saved_tokens": "saved"})


def _pieces(batches: Batches) -> Batches:
    """Ids of each node's members in order, joined by commas, in pieces."""
    schema = pa.schema([*((c, pa.int64()) for c in NODE), ("first", pa.int64()), ("ids", pa.string())])
    node, ids, size = None, [], 0
    for batch in batches:
        rows = []
        for *at, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ids and (at != node or size > PIECE):
                rows.append((*node, ids[0], ",".join(map(str, ids))))
                ids, size = [], 0
            node = at
            ids.append(conv_id)
            size += len(str(conv_id)) + 1
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
    if ids:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, ids[0], ",".join(map(str, ids))), strict=True))], schema)


def _digests(batches: Batches) -> Batches:
    """SHA-256 of each node's joined pieces, which arrive in order."""
    schema = pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        rows = []
        for *at, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at == node:
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest()), strict=True))], schema)


def _ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    ends = conversations.join(last, "conv_id", "left").select(*(F.coalesce(c, F.lit(0)).alias(c) for c in NODE), "conv_id")
    spread = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = ends.repartitionByRange(spread, *NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    node = ", ".join(f"{c} long" for c in NODE)
    pieces = map_batches(placed, _pieces, f"{node}, first long, ids string")
    placed = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return map_batches(placed, _digests, f"{node}, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns that conversations share, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists ids that
    count even without turns.  Returns ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``, the parent's smallest member; ``n_convs`` members and ``n_children``;
    ``n_leaves`` and ``saved_tokens`` of the subtree, the latter being bytes of last texts
    that sharing saves; and ``ends_sha256``, the digest of the ids that end here.
    """
    checkpoint_root(turns.sparkSession)
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    ids = ids.where("conv_id IS NOT NULL").distinct().checkpoint()
    prefixes = _prefixes(_turns(turns)).checkpoint()
    nodes = _with_subtrees(_with_parents(_nodes(prefixes, ids)))
    none = hashlib.sha256().hexdigest()
    return nodes.join(_ends(prefixes, ids), list(NODE), "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
