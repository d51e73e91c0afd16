"""Bitmaps of stored keys, which tell most new rows without looking at the table.

Every stored key sets one bit, at a place given by its hash, in pages of 32,768
bits.  A row whose bit is not set is new for certain.  The few others, which are
stored or share a bit with a stored key, are compared with the table itself.

A map takes about two bytes for each key it was sized for.  Keep it beside the
table and add the keys of each load with :func:`joined`; a map that holds more
keys than it was sized for stays right and rules out fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.loading import new_rows
from tidelog.session import checkpoint_root

PAGE_BITS = 1 << 15
#: Bits for each key; about one new row in this many is compared without need.
BITS_PER_KEY = 16
#: Up to this many keys are sent to where the stored rows lie; more are shuffled.
MAX_SENT = 500_000


def pages_for(keys: int) -> int:
    """How many pages a map of this many keys takes."""
    return max(1, -(-keys * BITS_PER_KEY // PAGE_BITS))


def _bit(keys: Sequence[str], pages: int) -> Column:
    """The bit of a row's key; null is a value like any other."""
    columns = [F.col(k) for k in keys]
    return F.pmod(F.xxhash64(*columns, *(c.isNull() for c in columns)), F.lit(pages * PAGE_BITS))


def key_map(stored: DataFrame, keys: Sequence[str], pages: int) -> DataFrame:
    """The map of a table's keys: one row ``(page, bits)`` for each page that holds any."""
    bit = _bit(keys, pages)
    places = stored.select(F.shiftright(bit, 15).alias("page"), bit.bitwiseAND(F.lit(PAGE_BITS - 1)).alias("place"))
    # Places are shuffled, once each: a task's own pages would take 4 KB for every key it met.
    return places.distinct().repartition("page").groupBy("page").agg(F.bitmap_construct_agg("place").alias("bits"))


def joined(*maps: DataFrame) -> DataFrame:
    """One map of all keys of several maps of the same number of pages."""
    return reduce(DataFrame.unionByName, maps).groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits"))


def with_possibly_stored(rows: DataFrame, keys: Sequence[str], held: DataFrame, pages: int, name: str) -> DataFrame:
    """Rows with a column ``name``: false if the map rules out that their key is stored."""
    bit = _bit(keys, pages)
    place = bit.bitwiseAND(F.lit(PAGE_BITS - 1))
    byte = F.conv(F.hex(F.substring(held["bits"], F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10)
    found = F.getbit(byte.cast("int"), place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(held, F.shiftright(bit, 15) == held["page"], "left").select(
        *(rows[c] for c in rows.columns), F.coalesce(found, F.lit(False)).alias(name)
    )


def new_rows_by_map(
    candidates: DataFrame, stored: DataFrame, keys: Sequence[str], held: DataFrame, pages: int
) -> DataFrame:
    """The rows that :func:`~tidelog.operators.loading.new_rows` gives, comparing only those the map can't tell.

    If few keys are left to compare, they are sent to the stored rows, which then aren't shuffled.
    """
    for k in keys:
        if candidates.schema[k].dataType != stored.schema[k].dataType:
            raise TypeError(f"{k} has different types in the two tables, so its hashes would differ")
    checkpoint_root(candidates.sparkSession)
    told = with_possibly_stored(candidates, keys, held, pages, "_possible").checkpoint()
    possible = told.where("_possible").drop("_possible")
    asked = possible.select(*(F.col(k).alias(f"_a_{k}") for k in keys)).distinct()
    few = asked.count() <= MAX_SENT
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_a_{k}")) for k in keys))
    met = stored.join(F.broadcast(asked) if few else asked, same, "left_semi")
    return told.where("NOT _possible").drop("_possible").unionByName(new_rows(possible, met, keys))
