"""Judges page addresses by rules and block lists held as sorted digest arrays.

A list entry is a host and the start of a path, like ``example.org/en/``; it fits
that host and its subdomains.  Entries are stored as an array of 64-bit digests in
order beside the entries themselves.  Every executor gets the files once and maps
them into memory, so a list may be larger than a worker's memory.  For a batch of
addresses all digests that could match are looked up in one vectorised binary
search, and a hit counts only if the stored entry equals the text looked up.

Defined results: a null address, or one without ``://``, has an empty host and
path and fits no entry; among fitting entries the longest wins; entries that
repeat count once, a blocking one before an allowing one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, map_batches, slices

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().translate(_LOWER).decode(), slash + path


@dataclass
class DigestArray:
    """Entries in order of their digests, in files that executors map into memory."""

    name: str
    count: int
    #: Lengths of host and path that occur together; only these are looked up.
    shapes: list[tuple[int, int]]

    @classmethod
    def build(cls, entries: DataFrame) -> DigestArray:
        """From ``entry`` (host and start of a path) and ``verdict`` (allow or block)."""

        def digest(batches: Batches) -> Batches:
            for batch in batches:
                keys = [xxhash.xxh64_intdigest(e) for e in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(keys, np.uint64).view(np.int64)), *batch.columns], ["key", "entry", "verdict"]
                )

        distinct = entries.where("instr(entry, '/') > 0").groupBy("entry").agg(F.max("verdict").alias("verdict"))
        shapes = distinct.select(
            (F.instr("entry", "/") - 1).alias("host"), (F.length("entry") - F.instr("entry", "/") + 1).alias("path")
        )
        shapes = sorted(map(tuple, shapes.distinct().collect()), key=lambda s: (-sum(s), -s[0]))
        array, count, end = cls(f"digests-{uuid.uuid4().hex}", 0, shapes), 0, 0
        folder = tempfile.mkdtemp(prefix="tidelog-digests-")
        paths = [os.path.join(folder, f"{array.name}.{part}") for part in ("keys", "ends", "text")]
        with open(paths[0], "wb") as keys, open(paths[1], "wb") as ends, open(paths[2], "wb") as text:
            rows = map_batches(distinct, digest, "key long, entry string, verdict string").orderBy("key")
            for key, entry, verdict in rows.toLocalIterator():
                stored = (("+" if verdict == "allow" else "-") + entry).encode()
                count, end = count + 1, end + len(stored)
                keys.write(key.to_bytes(8, "little", signed=True))
                ends.write(end.to_bytes(8, "little"))
                text.write(stored)
        array.count = count
        for path in paths if count else ():
            entries.sparkSession.sparkContext.addFile(path)
        return array

    def open(self) -> DigestArray:
        """Map the files of this executor into memory."""
        if self.count:
            files = [SparkFiles.get(f"{self.name}.{part}") for part in ("keys", "ends", "text")]
            self.keys, self.ends, self.text = (
                np.memmap(f, kind, "r") for f, kind in zip(files, ("<i8", "<i8", "u1"), strict=True)
            )
        return self

    def longest(self, addresses: list[tuple[str, str]]) -> list[tuple[str, bool] | None]:
        """For each address the longest entry that fits, and whether it allows."""
        found: list[tuple[str, bool] | None] = [None] * len(addresses)
        if not self.count:
            return found
        owners, texts = [], []
        for i, (host, path) in enumerate(addresses):
            for h, p in self.shapes:
                if len(path) >= p and (len(host) == h or len(host) > h and host[-h - 1 : len(host) - h] == "."):
                    owners.append(i)
                    texts.append((host[len(host) - h :] + path[:p]).encode())
        keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64).view(np.int64)
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        for at in np.flatnonzero(first < last):
            if found[owners[at]] is None:
                for row in range(first[at], last[at]):
                    stored = bytes(self.text[self.ends[row - 1] if row else 0 : self.ends[row]])
                    if stored[1:] == texts[at]:
                        found[owners[at]] = stored[1:].decode(), stored[:1] == b"+"
        return found


def judge_addresses(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits best, ``verdict``, and the ``listed`` entry that fits.

    Rules decide first.  An address that no rule fits is blocked if a listed entry fits it.
    """
    rule_array = DigestArray.build(rules)
    list_array = DigestArray.build(listed.select("entry", F.lit("block").alias("verdict")))
    names = ["page_id", "host", "path", "rule", "verdict", "listed"]

    def judge(batches: Batches) -> Batches:
        rule_files, list_files = rule_array.open(), list_array.open()
        for batch in slices(batches, 5_000):
            addresses = [split_address(url) for url in batch.column(1).to_pylist()]
            out = []
            for address, rule, entry in zip(
                addresses, rule_files.longest(addresses), list_files.longest(addresses), strict=True
            ):
                allowed = rule[1] if rule else entry is None
                out.append((*address, rule and rule[0], "allow" if allowed else "block", entry and entry[0]))
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)], names)

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return map_batches(rows, judge, "page_id long, host string, path string, rule string, verdict string, listed string")
