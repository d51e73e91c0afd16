"""What tables held at the end of each day, as versions with the days on which they stood.

A key has at most one version for each day on which it changed, however many events it had:
each task first reduces its events to the newest one of a day.  Versions of several
tables can then be joined where their days overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.timestamps import millis_to_ts

ALWAYS, NEVER = "0001-01-01", "9999-12-31"


def daily_versions(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Versions of each ``key_id``: ``first_day``, ``until`` (its end, excluded) and ``row``, null while deleted.

    ``events`` are applicable events with a commit time; of those up to a day's end the greatest log
    position wins.  ``columns`` are read from the row after the change.
    """
    row = F.struct(*[F.col(f"after.{c}").alias(c) for c in columns])
    newest = F.max(F.struct("lsn", "change_rank", (F.col("op") == "d").alias("gone"), row.alias("row")))
    daily = events.groupBy("key_id", F.to_date(millis_to_ts(F.col("source_ts_ms"))).alias("first_day")).agg(newest.alias("newest"))
    by_day = Window.partitionBy("key_id").orderBy("first_day")
    so_far = daily.withColumn("newest", F.max("newest").over(by_day))
    # Days on which only older events were committed change nothing.
    changed = so_far.withColumn("before", F.lag("newest").over(by_day)).where(~F.col("newest").eqNullSafe(F.col("before")))
    return changed.select(
        "key_id",
        "first_day",
        F.coalesce(F.lead("first_day").over(by_day), F.lit(NEVER).cast("date")).alias("until"),
        F.when(~F.col("newest.gone"), F.col("newest.row")).alias("row"),
    )


def join_versions(left: DataFrame, versions: DataFrame, key: str, name: str) -> DataFrame:
    """``left``'s versions, split where the row that ``key`` refers to changes; that row is added as ``name``.

    It is null on days without such a row.
    """
    first = versions.groupBy("key_id").agg(F.min("first_day").alias("until"))
    no_row = F.lit(None).cast(versions.schema["row"].dataType)
    missing = first.select("key_id", F.lit(ALWAYS).cast("date").alias("first_day"), "until", no_row.alias("row"))
    known = versions.unionByName(missing).select(
        F.col("key_id").alias("_key"), F.col("first_day").alias("_first"), F.col("until").alias("_until"), F.col("row").alias(name)
    )
    overlap = (F.col(key) == F.col("_key")) & (F.col("_first") < F.col("until")) & (F.col("_until") > F.col("first_day"))
    joined = left.join(known, overlap, "left")
    days = {"first_day": F.greatest("first_day", "_first"), "until": F.least("until", "_until")}
    return joined.withColumns(days).drop("_key", "_first", "_until")
