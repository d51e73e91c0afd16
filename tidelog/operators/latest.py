"""Newest row per key.

``row_number() = 1`` over a key window lets Catalyst plan a partial
``WindowGroupLimit`` before the shuffle: every map task keeps only its newest
row per key, so a key that owns a third of the log still ships at most one
row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first in ``order_by`` (use descending columns)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def event_order(seq: str = "lsn", rank: str = "change_rank", tie: Column | None = None) -> list[Column]:
    """Newest first: greatest log position, then a change before a snapshot.

    Rows without a position rank lowest.  ``tie`` makes the choice among
    remaining ties (identical redeliveries) deterministic.
    """
    order = [F.col(seq).desc_nulls_last(), F.col(rank).desc_nulls_last()]
    if tie is not None:
        order.append(tie.desc_nulls_last())
    return order
