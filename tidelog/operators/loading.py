"""Loading new rows into keyed source tables.

A load keeps only candidates whose natural key is not stored yet, fills the
audit timestamps the table would default, checks the table's constraints and
gives the accepted rows fresh ids above every id used so far.

Natural keys compare exactly (case, white space and Unicode as they are) and
null equals null, so the anti-join uses null-safe equality.  Repeats inside a
batch are kept, as a tuple-membership test would keep them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.spec import AUDIT_COLUMNS, TableSpec

KNOWN = "_known"


def new_rows(
    candidates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    existing_filter: Column | None = None,
) -> DataFrame:
    """Candidates whose ``keys`` match no stored row (null equals null).

    ``existing_filter`` restricts which stored rows can block a candidate.
    Only the distinct stored keys take part in the join.
    """
    stored, same = _stored_keys(existing, keys, existing_filter)
    return candidates.join(stored, same, "left_anti")


def with_known(
    candidates: DataFrame, existing: DataFrame, keys: Sequence[str], existing_filter: Column | None = None
) -> DataFrame:
    """All candidates, with :data:`KNOWN` telling whether a stored row has their ``keys``."""
    stored, same = _stored_keys(existing, keys, existing_filter)
    found = candidates.join(stored.withColumn(KNOWN, F.lit(True)), same, "left")
    return found.select(*candidates.columns, F.coalesce(KNOWN, F.lit(False)).alias(KNOWN))


def _stored_keys(existing: DataFrame, keys: Sequence[str], existing_filter: Column | None) -> tuple[DataFrame, Column]:
    """The distinct keys that can block a candidate, and the condition that matches them."""
    stored = existing if existing_filter is None else existing.where(existing_filter)
    stored = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).distinct()
    return stored, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys])


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The set of natural keys present in a table."""
    return df.select(*columns).distinct()


def apply_defaults(df: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Add the audit columns a row omits: created_at = updated_at = ``now``, deleted_at null.

    A column the rows already carry is kept as it is, even when null.
    """
    defaults = {
        "created_at": F.lit(now).cast("timestamp_ntz"),
        "updated_at": F.lit(now).cast("timestamp_ntz"),
        "deleted_at": F.lit(None).cast("timestamp_ntz"),
    }
    missing = {c: defaults[c] for c in AUDIT_COLUMNS if c not in df.columns}
    return df.withColumns(missing)


def _row_rules(spec: TableSpec, columns: Sequence[str] | None = None) -> Column:
    """The rules on single values that a row breaks, as an array."""
    rules = []
    for c in spec.business:
        if c.name == spec.key[0] or (columns is not None and c.name not in columns):
            continue
        if not c.nullable:
            rules.append(F.when(F.col(c.name).isNull(), F.lit(f"not_null:{c.name}")))
        if c.max_length is not None:
            rules.append(F.when(F.length(c.name) > c.max_length, F.lit(f"max_length:{c.name}")))
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def with_broken_rules(rows: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that bring their own keys, with ``broken``: all rules of the table that each would break, sorted.

    ``primary_key`` is broken by a null key, one that is stored already, and one that several of the
    rows have.
    """
    key = spec.key[0]
    repeated = rows.groupBy(key).count().where("count > 1").select(key)
    taken = stored.select(key).union(repeated).distinct().withColumn("_taken", F.lit(True))
    unusable = F.col("_taken").isNotNull() | F.col(key).isNull()
    broken = F.concat(_row_rules(spec), F.when(unusable, F.array(F.lit("primary_key"))).otherwise(F.array().cast("array<string>")))
    return rows.join(taken, key, "left").select(*rows.columns, F.array_sort(broken).alias("broken"))


def constraint_violations(df: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, broken rule): ``not_null:<col>`` or ``max_length:<col>``.

    Lengths count characters, not bytes.  Rows breaking nothing are absent.
    """
    return df.withColumn("rule", F.explode(_row_rules(spec, columns)))


def passes_constraints(spec: TableSpec, columns: Sequence[str] | None = None) -> Column:
    """True for a row that breaks none of the table's NOT NULL or length rules."""
    checked = [c for c in spec.business if c.name != spec.key[0] and (columns is None or c.name in columns)]
    ok = F.lit(True)
    for c in checked:
        if not c.nullable:
            ok = ok & F.col(c.name).isNotNull()
        if c.max_length is not None:
            ok = ok & F.coalesce(F.length(c.name) <= c.max_length, F.lit(True))
    return ok


def assign_ids(df: DataFrame, order_by: Sequence[Column], start_after: Column | int, id_col: str = "id") -> DataFrame:
    """Dense ids ``start_after + 1 .. start_after + n`` in ``order_by`` order.

    A global ``row_number`` would run in one task.  Instead the rows are
    range-partitioned on the order, each partition is counted, and every row
    gets its partition's running offset plus its rank inside the partition:
    one small aggregate (one row per partition) and no single-task window.
    The tagged rows are checkpointed so counts and ranks see the same split.
    """
    from tidelog.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [c.alias(f"_o{i}") for i, c in enumerate(order_by)]
    keys = [f"_o{i}" for i in range(len(order_by))]
    tagged = (
        df.select("*", *ordered, F.xxhash64(*df.columns).alias("_tie"), F.monotonically_increasing_id().alias("_row"))
        # The row number lets equal rows, however many, fall into several ranges.
        .repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], "_tie", "_row")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    within = Window.partitionBy("_part").orderBy(*[F.col(k).asc_nulls_first() for k in keys], "_tie")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    ranked = tagged.withColumn("_rn", F.row_number().over(within)).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(
        id_col, (base + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("bigint")
    ).drop("_part", "_rn", "_off", "_tie", "_row", *keys)
