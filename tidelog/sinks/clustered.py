"""Tables laid out in blocks that a reader can skip by key and by time.

Files written in order of arrival each hold some rows of most keys, so finding
one key's history reads them all.  Here the rows are cut into slabs of
neighbouring keys and each slab into slices of time, as square a grid as the
number of blocks allows.  A block is one file; its Parquet statistics tell a
reader with a filter on the key, the time or both whether to open it.

The grid comes from one pass for the quantiles of the keys and one range
partitioning.  Every second slab runs backwards in time, so a block on the
border of two slabs still covers a short stretch of time.  A hot key widens its
slab, which then gets more slices; equal rows are spread by their hash.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.sinks.tables import replace_table

#: Rows of a block in a large table.
BLOCK_ROWS = 1_000_000
#: A smaller table is still cut into this many blocks, unless they would hold fewer rows than given here.
MIN_BLOCKS, MIN_BLOCK_ROWS = 64, 64
#: Key quantiles taken in the first pass, of which the slabs use as many as they need.
QUANTILES = 1024
ACCURACY = 20_000


def block_count(rows: int, block_rows: int = BLOCK_ROWS) -> int:
    """How many blocks a table of so many rows gets."""
    return max(1, math.ceil(rows / block_rows), min(MIN_BLOCKS, rows // MIN_BLOCK_ROWS))


def in_blocks(rows: DataFrame, key: str, time: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` dealt into partitions that each hold neighbouring keys and times.

    ``key`` and ``time`` name numeric columns.  Rows in which either is null come
    first among their neighbours and are kept.  ``rows`` is read three times: pass a stored table.
    """
    steps = [i / QUANTILES for i in range(1, QUANTILES)]
    count, found = rows.agg(F.count(F.lit(1)), F.percentile_approx(key, steps, ACCURACY)).first()
    blocks = block_count(count, block_rows)
    slabs = min(QUANTILES, round(math.sqrt(blocks)))
    borders = sorted({float(found[i * QUANTILES // slabs - 1]) for i in range(1, slabs)}) if found else []
    columns = rows.columns
    placed = rows.withColumns({"_key": F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))), "_slab": F.lit(0.0)})
    if borders:
        edges = [float("-inf"), *borders, float("inf")]
        placed = Bucketizer(splits=edges, inputCol="_key", outputCol="_slab").transform(placed.drop("_slab"))
    onwards = F.when(F.col("_slab") % 2 == 0, F.col(time)).otherwise(-F.col(time))
    spread = F.xxhash64(*columns)
    return placed.repartitionByRange(blocks, "_slab", onwards, spread).sortWithinPartitions(key, time).select(*columns)


def write_clustered(rows: DataFrame, path: str, key: str, time: str, block_rows: int = BLOCK_ROWS) -> str:
    """Replace the Parquet table at ``path`` with ``rows``, one file for each block."""
    return replace_table(in_blocks(rows, key, time, block_rows), path)


def describe_blocks(table: DataFrame, key: str, time: str) -> DataFrame:
    """Rows and ranges of each block of a stored table, numbered as written."""
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint")
    return table.groupBy(number.alias("block")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.min(time).alias("min_time"),
        F.max(time).alias("max_time"),
    )
