"""Words and text columns, shared by the corpus operators.

A word is a run of digits, letters a-z (after lower-casing A-Z) and characters
outside ASCII.  Texts are handled as UTF-8 bytes: mapping every other byte to
a blank and splitting is several times faster than a regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidelog.session import ship_package

Batches = Iterator[pa.RecordBatch]

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_RUN = re.compile(rb"[^ ]+")
_MAX_CACHED_WORDS = 1_000_000


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def word_bounds(text: bytes) -> np.ndarray:
    """Start and end byte of every word, one row each."""
    spans = [m.span() for m in _RUN.finditer(text.translate(_WORD_BYTES))]
    return np.array(spans, dtype=np.int64).reshape(-1, 2)


class WordHashes(dict):
    """64-bit hash of a word, remembered for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def as_bytes(column: pa.Array) -> pa.Array:
    """A text column as its UTF-8 bytes."""
    return column.cast(pa.large_binary())


def slices(batches: Batches, rows: int = 500) -> Batches:
    """Smaller record batches, so that work arrays stay small beside the texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    if any("." in name for name in df.columns):  # mapInArrow would read such a name as a field of a column
        df = df.toDF(*(f"column{i}" for i in range(len(df.columns))))
    return df.mapInArrow(function, schema)
