"""Distinct keys over any span of days, from one small sketch for each day.

Distinct counts of single days can't be added up, but their sketches can be
united.  Store the daily sketches (at most 16 KB for each table and day) and
the log need not be read again for a week's or a month's count.  Events that
arrive later only add sketches: unite them with the stored ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers; counts have a relative standard error of about 0.8 %.
REGISTERS = 14


def daily_key_sketches(events: DataFrame) -> DataFrame:
    """Sketches ``keys`` of the ``key_id`` of events, by ``table_name`` and ``day``; null keys don't count."""
    return (
        events.where("key_id IS NOT NULL")
        .groupBy("table_name", "day")
        .agg(F.hll_sketch_agg("key_id", REGISTERS).alias("keys"))
    )


def united(*sketches: DataFrame) -> DataFrame:
    """One sketch for each table and day from several sets of them."""
    return reduce(DataFrame.unionByName, sketches).groupBy("table_name", "day").agg(F.hll_union_agg("keys").alias("keys"))


def distinct_keys_of_last_days(sketches: DataFrame, days: int) -> DataFrame:
    """For each table and day that has events: about how many keys had any in the ``days`` days up to it."""
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    spans = sketches.select("table_name", later, "keys").groupBy("table_name", "day").agg(F.hll_union_agg("keys").alias("keys"))
    present = sketches.select("table_name", "day").distinct()
    return spans.join(present, ["table_name", "day"]).select(
        "table_name", "day", F.hll_sketch_estimate("keys").alias("distinct_keys")
    )


def distinct_keys_of_spans(sketches: DataFrame) -> DataFrame:
    """About how many keys had an event in every span between two days that have events, both included.

    Spans that start on one day are united one day after the other, so each costs one union.
    """
    daily = sketches.groupBy("table_name", "day").agg(F.hll_union_agg("keys").alias("keys"))
    starts = daily.select("table_name", F.col("day").alias("first_day"))
    spans = starts.join(daily.withColumnRenamed("day", "last_day"), "table_name").where("first_day <= last_day")
    so_far = Window.partitionBy("table_name", "first_day").orderBy("last_day")
    return spans.select(
        "table_name",
        "first_day",
        "last_day",
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(so_far)).alias("distinct_keys"),
    )
