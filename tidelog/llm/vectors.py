"""Exact top-k search by inner product with vector-approximation files.

Every component is turned into the integer floor(scale * x).  The search runs in
units: a block of queries against a block of vectors.  In a unit each component is
also stored as the number of its cell, one of a few equal slices of its range.
Scanning the cells bounds every inner product from above; exact vectors are then
read for the highest bounds, and after them for every bound that reaches the k-th best
result so far, so that nothing unread can enter.  The units' best results are
merged for each query.

Vectors with components so large that a score might not fit 64 bits are compared with
exact arithmetic instead, without cells.

Defined results: vectors that are null or hold a null or non-finite component take no
part, all others do; a score that does not fit 64 bits is null, and ranked in double
precision; missing components of shorter vectors count as zero; equal scores are ranked by the smaller id; rows that repeat an id are
vectors of their own, and each query has every other row as a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, map_batches, slices
from tidelog.session import checkpoint_root

CELLS = 32
VECTOR_BLOCK = 2_048
QUERY_BLOCK = 2_048
#: Queries whose bounds are held at the same time.
QUERIES_AT_ONCE = 128
#: Components that are copied at once for exact products.
COMPONENTS = 1 << 16


_FOUND = pa.schema(
    {"row": pa.int64(), "query_id": pa.int64(), "vec_id": pa.int64(), "near": pa.float64(), "score": pa.int64()}
)


def _whole(scale: int):
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, 5_000):
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            values = lists.values[ends[0] : ends[-1]].fill_null(np.nan).to_numpy()
            ends = ends - ends[0]
            unusable = np.concatenate(([0], np.cumsum(~np.isfinite(values))))[ends]
            keep = (unusable[1:] == unusable[:-1]) & lists.is_valid().to_numpy(zero_copy_only=False)
            # A whole number of any size that is floor(scale * x) is a double too.
            whole = np.floor(scale * values).astype("<f8")
            vectors = [whole[start:end].tobytes() for start, end in pairwise(ends)]
            columns = [*batch.columns[:2], pa.array(vectors, pa.binary()), *batch.columns[3:]]
            yield pa.RecordBatch.from_arrays(columns, ["row", "vec_id", "vector", "query"]).filter(pa.array(keep))

    return run


def _matrix(vectors: list[bytes]) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors)) // 8))
    for i, v in enumerate(vectors):
        out[i, : len(v) // 8] = np.frombuffer(v, "<f8")
    return out


def _exact_scores(query: np.ndarray, vectors: np.ndarray) -> list[int]:
    query = [int(x) for x in query]
    return [sum(a * int(b) for a, b in zip(query, v, strict=True)) for v in vectors]


def _as_double(score: int) -> float:
    try:
        return float(score)
    except OverflowError:
        return math.copysign(math.inf, score)


def _scores(queries: np.ndarray, vectors: np.ndarray, asked: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Exact products of the queries numbered ``asked`` with the vectors at ``places``, pair by pair."""
    out = np.empty(len(asked), np.int64)
    step = max(1, COMPONENTS // (vectors.shape[1] or 1))
    for at in range(0, len(asked), step):
        part = slice(at, at + step)
        np.einsum("ij,ij->i", queries.take(asked[part], 0), vectors.take(places[part], 0), out=out[part])
    return out


def best_in_block(
    queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best vectors, as numbers of queries, places and scores; ``own`` holds a query's own place or -1."""
    low, high = vectors.min(0), vectors.max(0)
    width = (high - low) // CELLS + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    floor = (low + cells * width).T.astype(float)
    reach = np.abs(vectors).max(0)
    first = min(2 * k, len(vectors))
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some, self_ = queries[at : at + QUERIES_AT_ONCE], own[at : at + QUERIES_AT_ONCE]
        # From a cell's lower end to its upper end a product grows only where the query is positive.
        bounds = some.astype(float) @ floor + (np.maximum(some, 0) @ (width - 1))[:, None]
        bounds[self_ >= 0, self_[self_ >= 0]] = -np.inf
        near = np.argpartition(bounds, -first, 1)[:, -first:]
        asked, places = np.repeat(np.arange(len(some)), first), near.ravel()
        scores = _scores(some, vectors, asked, places)
        scores[places == self_[asked]] = np.iinfo(np.int64).min
        kth = np.partition(scores.reshape(-1, first), -k, 1)[:, -k] if first >= k else np.full(len(some), np.iinfo(np.int64).min)
        # Read what may still enter: an equal score may win by its id, and bounds are rounded.
        rounding = 0.5 + 2.0**-40 * (np.abs(some) @ reach)
        np.put_along_axis(bounds, near, -np.inf, 1)
        more, left = np.nonzero(bounds >= (kth - rounding)[:, None])
        asked, places = np.concatenate((asked, more)), np.concatenate((places, left))
        scores = np.concatenate((scores, _scores(some, vectors, more, left)))
        fits = np.flatnonzero((scores >= kth[asked]) & (places != self_[asked]))
        fits = fits[np.lexsort((ids[places[fits]], -scores[fits], asked[fits]))]
        rank = np.arange(len(fits)) - np.searchsorted(asked[fits], asked[fits])
        best = fits[rank < k]
        yield at + asked[best], places[best], scores[best]


def _search(k: int):
    def unit(rows: list[tuple]) -> Batches:
        queries, others = [r for r in rows if r[2]], [r for r in rows if not r[2]]
        if not queries or not others:
            return
        matrix = _matrix([r[5] for r in [*queries, *others]])
        fits = np.abs(matrix).max(1, initial=0) < 2.0**31 / math.sqrt(matrix.shape[1] or 1)
        near, far = fits[: len(queries)], fits[len(queries) :]
        ids = np.array([r[4] for r in others])
        out = []

        def add(query: int, places: Iterable[int], scores: Iterable[int]) -> None:
            _, _, _, row, query_id, _ = queries[query]
            out.extend(
                (row, query_id, int(ids[p]), _as_double(s), s if -(2**63) <= s < 2**63 else None)
                for p, s in zip(places, map(int, scores), strict=True)
            )

        if near.any() and far.any():
            small = np.flatnonzero(far)
            place = {others[i][3]: at for at, i in enumerate(small)}
            asked = np.flatnonzero(near)
            own = np.array([place.get(queries[q][3], -1) for q in asked])
            whole = matrix[len(queries) :][far].astype(np.int64)
            asked_rows, asked_ids = (np.array([queries[q][c] for q in asked]) for c in (3, 4))
            for query, places, scores in best_in_block(matrix[asked].astype(np.int64), whole, own, ids[far], k):
                columns = asked_rows[query], asked_ids[query], ids[small[places]], scores.astype(float), scores
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_FOUND)
        for query in range(len(queries)) if not far.all() else np.flatnonzero(~near):
            left = [i for i in (np.flatnonzero(~far) if near[query] else range(len(others))) if others[i][3] != queries[query][3]]
            scores = _exact_scores(matrix[query], matrix[len(queries) :][left])
            best = sorted(range(len(left)), key=lambda i: (-scores[i], ids[left[i]]))[:k]
            add(query, [left[i] for i in best], [scores[i] for i in best])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(_FOUND.types)], schema=_FOUND)

    def run(batches: Batches) -> Batches:
        at, rows = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] != at:
                    yield from unit(rows)
                    at, rows = row[:2], []
                rows.append(row)
        yield from unit(rows)

    return run


def top_k(embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's best ``k`` other vectors."""
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.where("vec_id IS NOT NULL").select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
        is_query.alias("query"),
    )
    vectors = map_batches(rows, _whole(scale), "row long, vec_id long, vector binary, query boolean").checkpoint()
    total, queries = vectors.agg(F.count("*"), F.count_if("query")).first()
    vector_blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = ["row", "vec_id", "vector"]
    units = vectors.select(
        block(vector_blocks).alias("a"), every(query_blocks).alias("b"), F.lit(False).alias("query"), *columns
    ).union(
        vectors.where("query").select(
            every(vector_blocks).alias("a"), block(query_blocks).alias("b"), F.lit(True).alias("query"), *columns
        )
    )
    placed = units.repartition("a", "b").sortWithinPartitions("a", "b")
    found = map_batches(placed, _search(k), "row long, query_id long, vec_id long, near double, score long")
    order = W.partitionBy("row").orderBy(F.desc("near"), F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
