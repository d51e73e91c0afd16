"""Similarity join of documents on their five-word shingles.

1. Documents with the same set of shingles are one class of copies; one of them
   stands for all.
2. Candidates come from a MinHash LSH forest.  Each tree sorts the documents by
   a few minimum hashes, and documents that share a prefix are candidates.  The
   prefix is shortened from its full depth until pairs at the threshold are found
   with the target probability.
3. Documents linked by candidates form groups, which are cut into blocks.  Two
   blocks that hold candidates for each other are a unit of work of bounded size,
   in which every pair is verified exactly on whole shingle sets.  So no group has
   to fit one task, a long chain of loosely similar documents costs no more than
   its candidates, and no pair is ever written out: a unit returns a count for
   each document and the edges of a spanning forest.

Defined results: a text of one to four words is one shingle; texts without words
(null and empty ones too) have the same, empty, set and are copies of each other;
rows that repeat count as documents of their own.  A null id is kept, and its row
is never the one that names a class while another has an id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.text import Batches, WordHashes, as_bytes, map_batches, slices, words
from tidelog.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
DEPTH = 8
RECALL = 0.9999
#: Documents in a block of a large group.
BLOCK = 64


def prefix_depth(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of this similarity still meet in some tree as often as asked."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    ids = hashes.of(words(text))
    if not len(ids):
        return ids
    width = min(SHINGLE_WORDS, len(ids))
    count = len(ids) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ ids[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    return random.integers(0, 2**32, count, np.uint32) | np.uint32(1), random.integers(0, 2**32, count, np.uint32)


def _minimums(found: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over the shingles."""
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    small = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(small), 1024):
        part = small[at : at + 1024]
        np.minimum(low, (factors[:, None] * part + offsets[:, None]).min(1), out=low)
    return low


def _signatures(documents: DataFrame, similarity: float) -> DataFrame:
    """Per document: ``key`` of its row, ``copies_of`` (its set's digest) and the prefix it takes in each tree."""
    depth = prefix_depth(similarity)

    def sign(batches: Batches) -> Batches:
        hashes = WordHashes()
        factors, offsets = _multipliers(TREES * depth)
        for batch in slices(batches):
            digests, prefixes = [], []
            for text in as_bytes(batch.column(2)).to_pylist():
                found = shingles(text or b"", hashes)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                lows = _minimums(found, factors, offsets).reshape(TREES, depth)
                prefixes.append([xxhash.xxh3_64_intdigest(row.tobytes(), t) - 2**63 for t, row in enumerate(lows)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["key", "doc_id", "copies_of", "prefixes"],
            )

    rows = documents.select(_row_key().alias("key"), F.col("doc_id").cast("long"), "text")
    return map_batches(rows, sign, "key long, doc_id long, copies_of binary, prefixes array<long>")


def _row_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``key`` of each class that has candidates, and its group."""
    placed = classes.select("key", F.explode("prefixes").alias("prefix"))
    shared = placed.groupBy("prefix").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    edges = placed.join(shared, "prefix").where("key > low").select("key", "low").distinct()
    return connected_components(edges).select(F.col("node").alias("key"), F.col("root").alias("pool"))


def _verify(similarity: float):
    """Counts links and joins linked documents inside each unit, whose rows arrive together."""

    def unit(rows: list[tuple]) -> pa.RecordBatch:
        sides = np.array([r[3] for r in rows])
        keys = np.array([r[4] for r in rows], np.int64)
        copies = np.array([r[5] for r in rows], np.int64)
        sets = [r[6] for r in rows]
        sizes = np.array([len(s) for s in sets])
        # Shingles that only one document has cannot be shared.
        values, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        column = np.cumsum(seen > 1) - 1
        owner = np.repeat(np.arange(len(sets)), sizes)
        common = seen[place] > 1
        owner, column = owner[common], column[place[common]]
        shared = np.zeros((len(sets), len(sets)), np.float64)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        columns = int(column[-1]) + 1 if len(column) else 0
        for start in range(0, columns, 8192):
            a, b = np.searchsorted(column, (start, start + 8192))
            holds = np.zeros((len(sets), min(8192, columns - start)), np.float32)
            holds[owner[a:b], column[a:b] - start] = 1
            shared += holds @ holds.T
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
        np.fill_diagonal(linked, False)
        if sides.any():  # two blocks: pairs inside one block belong to its own unit
            linked &= sides[:, None] != sides
        links = linked @ copies
        # Each document's first link in order of keys: enough, with those of the others, to join what is linked.
        root = np.arange(len(sets))
        for i in range(len(sets)):
            near = np.flatnonzero(linked[i, :i])
            if len(near):
                tops = np.unique(root[near])
                root[np.isin(root, tops)] = tops[0]
                root[i] = tops[0]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(links), pa.array(keys[root])], ["key", "links", "linked_to"]
        )

    def run(batches: Batches) -> Batches:
        at, rows = None, []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:6]]
            sets = batch.column(6)
            for i, row in enumerate(zip(*columns, strict=True)):
                if row[:3] != at:
                    if len(rows) > 1:
                        yield unit(rows)
                    at, rows = row[:3], []
                rows.append((*row, np.frombuffer(sets[i].as_py(), np.uint64)))
        if len(rows) > 1:
            yield unit(rows)

    return run


def _shingle_sets(batches: Batches) -> Batches:
    hashes = WordHashes()
    for batch in slices(batches):
        sets = [shingles(t or b"", hashes).tobytes() for t in as_bytes(batch.column(5)).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(sets, pa.binary())], ["key", "pool", "copies", "own", "others", "shingles"]
        )


def _blocks_to_compare(members: DataFrame, classes: DataFrame) -> DataFrame:
    """For each ``own`` block of a ``pool`` the ``others``, itself included, that hold a candidate for one of its documents."""
    placed = members.where("blocks > 1").join(classes.select("key", "prefixes"), "key")
    together = (
        placed.select("pool", "own", F.explode("prefixes").alias("prefix"))
        .groupBy("pool", "prefix")
        .agg(F.array_sort(F.collect_set("own")).alias("others"))
        # The trees of one large group mostly name the same blocks.
        .select("pool", "others")
        .distinct()
    )
    pairs = together.select("pool", "others", F.explode("others").alias("own"))
    pairs = pairs.select("pool", "own", F.explode("others").alias("other")).distinct()
    return pairs.groupBy("pool", "own").agg(F.collect_list("other").alias("others"))


def _links(documents: DataFrame, classes: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``key``, ``links`` and ``linked_to`` from every unit of work; a class may come from several."""
    blocks = groups.groupBy("pool").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = groups.join(blocks, "pool").withColumn("own", F.expr("pmod(xxhash64(key), blocks)"))
    placed = (
        members.join(_blocks_to_compare(members, classes), ["pool", "own"], "left")
        .join(classes.select("key", "copies"), "key")
        .select("key", "pool", "copies", "own", F.coalesce("others", F.array("own")).alias("others"))
    )
    texts = (
        documents.select(_row_key().alias("key"), "text")
        .join(placed, "key")
        .select("key", "pool", "copies", "own", "others", "text")
        .dropDuplicates(["key"])
    )
    sets = map_batches(
        texts, _shingle_sets, "key long, pool long, copies long, own long, others array<long>, shingles binary"
    )
    own, other = F.col("own"), F.col("other")
    work = (
        sets.select("pool", "key", "copies", "shingles", "own", F.explode("others").alias("other"))
        .select(
            "pool",
            F.least(own, other).alias("low"),
            F.greatest(own, other).alias("high"),
            F.when(own > other, 2).when(own < other, 1).otherwise(0).alias("side"),
            "key",
            "copies",
            "shingles",
        )
        .repartition("pool", "low", "high")
        .sortWithinPartitions("pool", "low", "high", "key")
    )
    return map_batches(work, _verify(similarity), "key long, links long, linked_to long")


def _grouped(documents: DataFrame, similarity: float) -> DataFrame:
    """The rows of :func:`jaccard_join`, and ``kept``: the ``key`` of the document that stands for each class."""
    checkpoint_root(documents.sparkSession)
    signed = _signatures(documents, similarity).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    classes = signed.groupBy("copies_of").agg(
        F.min(first).alias("first"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")
    )
    classes = classes.select("copies_of", "first.key", "first.doc_id", "copies", "prefixes").checkpoint()
    links = _links(documents, classes, _candidate_groups(classes), similarity).checkpoint()
    joined = connected_components(links.where("key <> linked_to").select("key", "linked_to"))
    per_class = (
        classes.join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(joined.select(F.col("node").alias("key"), "root"), "key", "left")
        .select("copies_of", first.alias("first"), "copies", F.coalesce("links", F.lit(0)).alias("links"),
                F.coalesce("root", "key").alias("root"))
        .checkpoint()
    )
    names = per_class.groupBy("root").agg(F.min("first").alias("class"))
    result = per_class.join(names, "root").select("copies_of", "class", "copies", "links")
    return signed.select("key", "doc_id", "copies_of").join(result, "copies_of").select(
        "key",
        "doc_id",
        F.col("class.doc_id").alias("class_id"),
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.col("copies").alias("n_copies"),
        F.col("class.key").alias("kept"),
    )


def jaccard_join(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its class of near-duplicates and its number of links.

    ``class_id`` is the smallest document id among all documents connected by
    links, ``n_links`` the number of other documents at ``similarity`` or more,
    copies included, and ``n_copies`` those with the same shingles.
    """
    return _grouped(documents, similarity).drop("kept")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates, all columns kept.

    Exactly one row of each class stays: one with the smallest id, or any one if no row has an id.
    """
    keep = _grouped(documents, similarity).where("key = kept").select("key").distinct()
    rows = documents.select(_row_key().alias("key"), F.expr("struct(*)").alias("document"))
    return rows.join(keep, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
