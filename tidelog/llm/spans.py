"""Labelled character spans in texts, shared by the scanners for secrets and personal data."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, map_batches, slices

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_spans(documents: DataFrame, scanner: Callable[[], Callable[[str], list[Span]]]) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; ``scanner`` makes the function that scans a text, once a task."""

    def run(batches: Batches) -> Batches:
        scan = scanner()
        for batch in slices(batches):
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in scan(text)] if text else []
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], ["doc_id", "spans"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def spans_text(*kinds: str) -> Column:
    """The spans of these kinds (all, if none is named) as ``kind:start:end``, comma-joined."""
    chosen = F.filter("spans", lambda s: s["kind"].isin(*kinds)) if kinds else F.col("spans")
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
