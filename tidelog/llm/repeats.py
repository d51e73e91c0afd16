"""Removes byte strings that occur earlier in the corpus, by merging shards of sorted suffixes.

A byte is removed if some string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.

1. Where a text could repeat is found by its anchors.  The smallest hash of any
   ``GRAM`` bytes inside a string is the same wherever the string stands, so
   neighbouring string starts share an anchor, and only anchors seen twice matter:
   in two runs of starts, or at two places of one run, as in periodic text.
2. Each task holds a shard of documents.  Its suffixes at those places are put in
   order by interleave refinement, and only the first of equal strings goes on.
3. The shards' remaining suffixes meet by anchor, where the same refinement merges
   them: it starts from the shards one after another and, round by round, orders
   each interval of equal prefixes by one more symbol.  Symbols are ``SYMBOL`` bytes
   wide, so five rounds give the common prefix of neighbours up to 100 bytes and with
   it the repeated intervals.  No other suffix of the corpus is sorted.

A string that thousands of documents share would bring all of them to one anchor;
beyond ``HOT`` occurrences an anchor's suffixes travel one by one, as two symbols of
64 bits for the whole string, and are dealt out by the first.

Defined results: null and empty texts, and those shorter than a string, lose
nothing; rows with equal ids are one document, in which the same start is not
earlier; a document without an id comes after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidelog.llm.text import Batches, as_bytes, map_batches, slices

LENGTH = 100
GRAM = 20
SYMBOL = 20
ROUNDS = LENGTH // SYMBOL
#: Runs of one anchor that a task may get together: about 3 MB.
HOT = 20_000
#: String starts ordered together, at most, unless one anchor has more.
STARTS = 400_000
_LAST = 2**63 - 1
_PLACE = np.uint64(0xFFFF)

_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_PIECES = "route long, document long, key long, start int, n int, bytes binary"
_PIECE_NAMES = ["route", "document", "key", "start", "n", "bytes"]
# A key that may not be null lets both joins use one shuffle of the texts.
_TEXTS = StructType(
    [StructField("key", LongType(), False), StructField("doc_id", LongType()), StructField("packed", BinaryType())]
)


def _hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of the ``width`` bytes from every position, by doubling."""
    powers, size = _BYTES[text], 1
    total, done = None, 0
    while True:
        if width & size:
            if total is None:
                total = powers
            else:
                n = len(text) - done - size + 1
                total = total[:n] * np.uint64(pow(_FACTOR, size, 2**64)) + powers[done : done + n]
            done += size
        if done == width:
            return total
        powers = powers[:-size] * np.uint64(pow(_FACTOR, size, 2**64)) + powers[size:]
        size *= 2


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: first start, number of starts, anchor, and whether it may repeat within."""
    if len(text) < LENGTH:
        return (*(np.empty(0, np.int64),) * 3, np.empty(0, bool))
    low = _hashes(np.frombuffer(text, np.uint8), GRAM)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    low ^= low >> np.uint64(32)
    # 48 bits are enough to tell where to look, and shuffle smaller; the others tell which of equal hashes comes first.
    low &= ~_PLACE
    low |= np.arange(len(low), dtype=np.uint64) & _PLACE
    window, size = LENGTH - GRAM + 1, 1
    while size < window:
        step = min(size, window - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    # Equal strings of one run have their anchors at different places.
    moves = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    anchor = (low[moves] >> np.uint64(16)).view(np.int64)
    new = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    first = moves[new]
    count = np.diff(np.append(first, len(low)))
    # Where places start again from 0, the first of equal hashes is not known.
    restarts = first >> 16 != (first + count + window - 2) >> 16
    return first, count, anchor[new], (np.diff(np.append(new, len(moves))) > 1) | restarts


def _anchor_rows(batches: Batches) -> Batches:
    for batch in slices(batches):
        found = [anchors(t or b"") for t in as_bytes(batch.column(1)).to_pylist()]
        sizes = [len(f[0]) for f in found]
        first, count, anchor, again = (np.concatenate([f[i] for f in found]) for i in range(4))
        keys = np.repeat(batch.column(0).to_numpy(), sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(keys), pa.array(first << 32 | count), pa.array(again)],
            ["anchor", "key", "starts", "again"],
        )


def earliest_equal(symbol: Callable[[int, np.ndarray], np.ndarray], rounds: int, count: int) -> np.ndarray:
    """For each suffix the first one, in the given order, that has the same symbols in all rounds.

    Each round refines the interleave by one more symbol.  An interval that holds
    one suffix is final and is left out of later rounds.
    """
    first = np.arange(count)
    left, interval = first, np.zeros(count, np.int64)
    for at in range(rounds):
        symbols = symbol(at, left)
        order = np.argsort(symbols, kind="stable")
        if at:
            order = order[np.argsort(interval[order], kind="stable")]
        left, symbols, interval = left[order], symbols[order], interval[order]
        new = np.ones(len(left), bool)
        new[1:] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        sizes = np.diff(np.append(np.flatnonzero(new), len(new)))
        shared = np.repeat(sizes > 1, sizes)
        left, interval = left[shared], np.cumsum(new)[shared]
    begins = np.flatnonzero(np.diff(interval, prepend=-1))
    first[left] = np.repeat(left[begins], np.diff(np.append(begins, len(left))))
    return first


def _repeated(
    symbol: Callable[[int, np.ndarray], np.ndarray], rounds: int, documents: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Which strings also start earlier, by document and start."""
    order = np.lexsort((starts, documents))
    earliest = order[earliest_equal(lambda at, some: symbol(at, order[some]), rounds, len(order))]
    out = np.empty(len(order), bool)
    out[order] = (documents[order] != documents[earliest]) | (starts[order] != starts[earliest])
    return out


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edge[::2], edge[1::2] - edge[::2]


def _rows(route, document, key, start, n, data) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    columns = [pa.nulls(len(key), k) if c is None else pa.array(c, k) for c, k in
               zip((route, document, key, start, n, data), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, _PIECE_NAMES)


def _repeat_rows(flags: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Rows for the repeated strings, one for each run of neighbouring starts."""
    at = np.flatnonzero(flags)
    new = np.ones(len(at), bool)
    new[1:] = (keys[at][1:] != keys[at][:-1]) | (starts[at][1:] != starts[at][:-1] + 1)
    begins = np.flatnonzero(new)
    return _rows(keys[at][begins], None, keys[at][begins], starts[at][begins], np.diff(np.append(begins, len(at))), None)


def _merge_shard(batches: Batches, limit: int) -> Batches:
    """Order a shard's suffixes; repeats come out without bytes, first occurrences with them."""

    def finish(rows: list[tuple]) -> Batches:
        text = b"".join(r[2] for r in rows)
        offsets = np.cumsum([0, *(len(r[2]) for r in rows[:-1])])
        runs = [len(r[3]) for r in rows]
        key, document, offset = (np.repeat(c, runs) for c in ([r[0] for r in rows], [r[1] for r in rows], offsets))
        packed, anchor, hot = (np.concatenate([r[i] for r in rows]) for i in (3, 4, 5))
        first, count = packed >> 32, packed & 0xFFFFFFFF
        run = np.repeat(np.arange(len(first)), count)
        starts = first[run] + _spread(count)
        places = offset[run] + starts
        symbols = _hashes(np.frombuffer(text, np.uint8), SYMBOL)
        repeated = _repeated(lambda at, some: symbols[places[some] + at * SYMBOL], ROUNDS, document[run], starts)
        yield _repeat_rows(repeated, key[run], starts)
        # First occurrences: a run keeps its bytes in one piece, but those of a hot anchor go one by one as digests.
        at = np.flatnonzero(~repeated & ~hot[run])
        new = np.ones(len(at), bool)
        new[1:] = (run[at][1:] != run[at][:-1]) | (at[1:] != at[:-1] + 1)
        begins = np.flatnonzero(new)
        n, at = np.diff(np.append(begins, len(at))), at[begins]
        data = [text[a:b] for a, b in zip(places[at].tolist(), (places[at] + n + LENGTH - 1).tolist(), strict=True)]
        yield _rows(anchor[run[at]], document[run[at]], key[run[at]], starts[at], n, data)
        at = np.flatnonzero(~repeated & hot[run])
        digests = np.zeros((2, len(at)), np.uint64)
        for back in range(ROUNDS):
            digests ^= symbols[places[at] + back * SYMBOL]
            digests *= np.array([[_FACTOR], [0xC2B2AE3D27D4EB4F]], np.uint64)
            digests ^= digests >> np.uint64(29)
        data = [d.tobytes() for d in digests[1]]
        yield _rows(digests[0].view(np.int64), document[run[at]], key[run[at]], starts[at], np.ones(len(at), int), data)

    rows, size = [], 0
    for batch in slices(batches, 50):
        columns = batch.column(0).to_pylist(), batch.column(1).to_pylist(), _unpacked(batch.column(2))
        for key, document, text, runs in zip(*columns, batch.column(3), strict=True):
            starts, anchor, hot = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            order = np.argsort(starts)
            rows.append((key, document, text, starts[order], anchor[order], hot[order]))
            size += max(int((starts & 0xFFFFFFFF).sum()), len(text) // 4)
            if size >= limit:
                yield from finish(rows)
                rows, size = [], 0
    if rows:
        yield from finish(rows)


def _merge_shards(batches: Batches, limit: int) -> Batches:
    """Merge the first occurrences of all shards, one group of anchors after another."""

    def finish(table: pa.Table) -> Batches:
        digest = pc.equal(pc.binary_length(table["bytes"]), 8)
        for part, coded in ((table.filter(digest), True), (table.filter(pc.invert(digest)), False)):
            route, document, key, start, n = (part[c].to_numpy() for c in _PIECE_NAMES[:5])
            text = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8)
            if not len(n):
                continue
            if coded:
                second = text.view(np.uint64)
                flags = _repeated(lambda at, some: (route, second)[at][some], 2, document, start)
                yield _repeat_rows(flags, key, start)
                continue
            within = _spread(n)
            places = np.repeat(np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1), n) + within
            symbols = _hashes(text, SYMBOL)
            starts = np.repeat(start, n) + within
            flags = _repeated(lambda at, some: symbols[places[some] + at * SYMBOL], ROUNDS, np.repeat(document, n), starts)
            yield _repeat_rows(flags, np.repeat(key, n), starts)

    held, size = [], 0
    for batch in batches:
        known = pc.is_null(batch.column(5))
        yield batch.filter(known)
        held.append(batch.filter(pc.invert(known)))
        size += pc.sum(held[-1].column(4)).as_py() or 0
        if size >= limit:
            table = pa.Table.from_batches(held)
            routes = table["route"].to_numpy()
            done = np.flatnonzero(routes != routes[-1])
            if len(done):
                yield from finish(table[: done[-1] + 1])
                held = table[done[-1] + 1 :].to_batches()
                size = pc.sum(table["n"][done[-1] + 1 :]).as_py()
    if held:
        yield from finish(pa.Table.from_batches(held))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_strings(documents: DataFrame) -> DataFrame:
    """``key`` (of a document's id and text) and ``repeats``: runs of starts of strings that also start earlier."""
    keyed = documents.select(_row_key().alias("key"), "text")
    runs = map_batches(keyed, _anchor_rows, "anchor long, key long, starts long, again boolean")
    shared = (
        runs.groupBy("anchor").agg(F.count("*").alias("seen"), F.bool_or("again").alias("again")).where("seen > 1 OR again")
    )
    places = (
        runs.drop("again")
        .join(shared.select("anchor", (F.col("seen") > HOT).alias("hot")), "anchor")
        .groupBy("key")
        .agg(F.collect_set(F.struct("starts", "anchor", "hot")).alias("runs"))
    )
    texts = _texts(documents).join(places, "key").select(
        "key", F.coalesce("doc_id", F.lit(_LAST)).alias("document"), "packed", "runs"
    )
    firsts = map_batches(texts, partial(_merge_shard, limit=STARTS), _PIECES).repartition("route").sortWithinPartitions("route")
    merged = map_batches(firsts, partial(_merge_shards, limit=STARTS), _PIECES)
    return merged.groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("repeats"))


def _pack_texts(batches: Batches) -> Batches:
    pack = zstandard.ZstdCompressor().compress
    for batch in slices(batches):
        packed = pa.array([pack(t or b"") for t in as_bytes(batch.column(2)).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], _TEXTS.names)


def _unpacked(column: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def _texts(documents: DataFrame) -> DataFrame:
    """Whole texts, compressed for the shuffle."""
    return map_batches(documents.select(_row_key().alias("key"), F.col("doc_id").cast("long"), "text"), _pack_texts, _TEXTS)


def cut_repeats(text: bytes, repeats: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of the text, and the removed spans as start and length."""
    change = np.zeros(len(text) + 1, np.int64)
    for run in repeats:
        change[run["start"]] += 1
        change[run["start"] + run["n"] + LENGTH - 1] -= 1
    gone = np.cumsum(change[:-1]) > 0
    starts, sizes = _runs(gone)
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), list(zip(starts.tolist(), sizes.tolist(), strict=True))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``kept`` bytes, their ``kept_sha256`` and the removed ``spans`` of every document."""
    joined = _texts(documents).join(repeated_strings(documents), "key", "left").select("doc_id", "packed", "repeats")

    def cut(batches: Batches) -> Batches:
        for batch in slices(batches):
            out = [[], [], [], []]
            for text, repeats in zip(_unpacked(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                kept, spans = cut_repeats(text, repeats or [])
                values = len(text), kept, hashlib.sha256(kept).hexdigest(), [{"start": a, "n": n} for a, n in spans]
                for column, value in zip(out, values, strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.binary(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("n", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(out, kinds, strict=True))],
                ["doc_id", "n_bytes", "kept", "kept_sha256", "spans"],
            )

    schema = "doc_id long, n_bytes long, kept binary, kept_sha256 string, spans array<struct<start:long,n:long>>"
    return map_batches(joined, cut, schema)
