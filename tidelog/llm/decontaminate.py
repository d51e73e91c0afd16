"""Benchmark decontamination with a generalised suffix automaton.

All benchmark items go into one suffix automaton over words.  A document's
words are streamed through it; the automaton's state gives, after every word,
the longest run ending there that occurs inside some item.  A run of
``window`` words or more marks its words as hit; an item shorter than the
window counts only as a whole.

Defined results: a null or empty text has no words and is clean; items without
words never match; items that share an id count as one; items without an id
mark words but are not listed.  Rows that repeat give rows that repeat.  Texts of
any length are scanned whole, and empty tables give empty results.
"""

from __future__ import annotations

import pickle
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, as_bytes, map_batches, slices, word_bounds, words
from tidelog.session import new_work_dir, ship_package
from tidelog.sinks.landing import open_store

WINDOW = 10
#: Words of benchmark text in one automaton (about 100 MB); a larger benchmark gets several.
PART_WORDS = 200_000
#: A word, as a pattern for counting.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_FOUND = (
    "doc_id long, n_words long, n_hit long, longest long, item_ids array<string>, "
    "spans array<struct<start:long,end:long>>"
)


class ItemAutomaton:
    """Generalised suffix automaton of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in ws]) for i, ws in items if ws]
        for _, ids in coded:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self.shortest = min((min(len(ids), window) for _, ids in coded), default=window)
        self._index_items(coded)

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.edges.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the prefix that ends in ``last``; returns the new prefix's state."""
        known = self.edges[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.edges[at]:
            self.edges[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.edges[at][word]
            whole = self.length[target] == self.length[at] + 1
            self.link[new] = target if whole else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter strings of ``target`` a state of their own."""
        copy = self._state(self.length[at] + 1, dict(self.edges[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.edges[at].get(word) == target:
            self.edges[at][word] = copy
            at = self.link[at]
        return copy

    def _index_items(self, coded: list[tuple[str | None, list[int]]]) -> None:
        """Which items hold the window, or are the whole short item, that a state stands for."""
        count = len(self.length)
        self.window_state = [0] * count
        self.window_items: dict[int, set] = {}
        self.short_items: dict[int, list[tuple[int, str | None]]] = {}
        order = sorted(range(1, count), key=self.length.__getitem__)
        for state in order:
            up = self.link[state]
            self.window_state[state] = self.window_state[up] if self.length[up] >= self.window else state
        for item, ids in coded:
            state = 0
            for n, word in enumerate(ids, 1):
                state = self.edges[state][word]
                if n >= self.window:
                    self.window_items.setdefault(self.window_state[state], set()).add(item)
            if len(ids) < self.window:
                self.short_items.setdefault(state, []).append((len(ids), item))
        for state in order:
            if inherited := self.short_items.get(self.link[state]):
                self.short_items[state] = self.short_items.get(state, []) + inherited

    def scan(self, found: list[bytes], hit: np.ndarray, items: set) -> int:
        """Mark hit words, add the matched items, and return the length of the longest hit."""
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))
        # Only stretches of benchmark words that are long enough can hold a window.
        edge = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        enough = ends - starts >= self.shortest
        longest = 0
        for start, end in zip(starts[enough].tolist(), ends[enough].tolist(), strict=True):
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                while (after := self.edges[state].get(word)) is None:
                    state = self.link[state]
                    matched = self.length[state]
                state, matched = after, matched + 1
                if matched >= self.window:
                    hit[at - matched : at] = True
                    longest = max(longest, matched)
                    items |= self.window_items[self.window_state[state]]
                for length, item in self.short_items.get(state, ()):
                    if length <= matched:
                        hit[at - length : at] = True
                        longest = max(longest, length)
                        items.add(item)
        return longest


def benchmark_automata(items: DataFrame, window: int = WINDOW, part_words: int = PART_WORDS) -> list[str]:
    """The items' automata, built by tasks and stored in the shared checkpoint folder; returns their files.

    Items are dealt out by hash, so that an automaton holds ``part_words`` words on average, or one
    longer item.
    """
    spark = items.sparkSession
    ship_package(spark)
    rows = items.select(F.col("item_id").cast("string"), F.col("text")).where("text IS NOT NULL").distinct()
    total = rows.select(F.coalesce(F.sum(F.regexp_count("text", F.lit(WORD))), F.lit(0))).first()[0]
    part = F.pmod(F.xxhash64("text"), F.lit(-(-total // part_words) or 1)).alias("part")

    def build(table: pa.Table) -> pa.Table:
        texts = as_bytes(table["text"]).to_pylist()
        automaton = ItemAutomaton([(i, words(t)) for i, t in zip(table["item_id"].to_pylist(), texts, strict=True)], window)
        return pa.table({"part": table["part"][:1], "automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    path = new_work_dir(spark, "benchmark-automata")
    built = rows.select(part, "*").groupBy("part").applyInArrow(build, "part long, automaton binary")
    built.write.partitionBy("part").parquet(path)
    return sorted(spark.read.schema("automaton binary").parquet(path).inputFiles())


@lru_cache(maxsize=1)
def _automaton(file: str) -> ItemAutomaton:
    """A stored automaton; a worker keeps the one that it used last."""
    store, path = open_store(file)
    return pickle.loads(pq.ParquetFile(path, filesystem=store).read(["automaton"])["automaton"][0].as_py())


def _scan(parts: list[str], texts: list[bytes | None]) -> list[tuple[np.ndarray, set, int]]:
    """For each text: which words are hit, the items found, and the length of the longest hit.

    All texts pass through one automaton before the next is loaded.
    """
    hits = [np.zeros(len(words(text or b"")), bool) for text in texts]
    items: list[set] = [set() for _ in texts]
    longest = [0] * len(texts)
    for part in parts:
        automaton = _automaton(part)
        for at, text in enumerate(texts):
            longest[at] = max(longest[at], automaton.scan(words(text or b""), hits[at], items[at]))
    return list(zip(hits, items, longest, strict=True))


def _portions(batches: Batches, parts: list[str]) -> Batches:
    """Batches to scan at once: larger ones if automata have to be loaded again for each."""
    return slices(batches, 500 if len(parts) < 2 else 10_000)


def _hit_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Byte spans of the runs of hit words."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    if not edge.size:
        return []
    bounds = word_bounds(text)
    return list(zip(bounds[edge[::2], 0].tolist(), bounds[edge[1::2] - 1, 1].tolist(), strict=True))


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, hit words, longest hit, ids of the items found, and hit byte spans."""
    parts = benchmark_automata(items, window)

    def scan(batches: Batches) -> Batches:
        for batch in _portions(batches, parts):
            out: list[list] = [[], [], [], [], []]
            texts = as_bytes(batch.column(1)).to_pylist()
            for text, (hit, found, longest) in zip(texts, _scan(parts, texts), strict=True):
                spans = [{"start": a, "end": b} for a, b in _hit_spans(text or b"", hit)]
                for column, value in zip(
                    out, (hit.size, int(hit.sum()), longest, sorted(i for i in found if i is not None), spans), strict=True
                ):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(out, kinds, strict=True))],
                ["doc_id", "n_words", "n_hit", "longest", "item_ids", "spans"],
            )

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), scan, _FOUND)


def remove_contamination(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5
) -> DataFrame:
    """The documents with benchmark passages cut out, all columns kept.

    Runs of hit words are removed from ``text``.  A document of which more than
    ``max_coverage`` of the words are hit is dropped as a whole.
    """
    parts = benchmark_automata(items, window)
    at = documents.columns.index("text")

    def clean(batches: Batches) -> Batches:
        for batch in _portions(batches, parts):
            kept, texts = [], []
            found = as_bytes(batch.column(at)).to_pylist()
            for text, (hit, _, _) in zip(found, _scan(parts, found), strict=True):
                kept.append(hit.sum() <= max_coverage * hit.size)
                if text and hit.any():
                    cuts = _hit_spans(text, hit)
                    ends = [0, *(b for _, b in cuts)]
                    text = b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in cuts), len(text)], strict=True))
                texts.append(text)
            column = pa.array(texts, pa.large_binary()).cast(batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), column).filter(pa.array(kept))

    return map_batches(documents, clean, documents.schema)
