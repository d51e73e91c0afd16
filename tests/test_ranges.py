import datetime as dt

import pytest

from tests.helpers import assert_same_rows, duck, rows
from tidelog.operators import ranges
from tidelog.operators.capture import capture_changes
from tidelog.plans import capture as cj
from tidelog.spec import ORDERS

STAMP = dt.datetime(2026, 3, 2)


def orders(spark, found):
    return spark.createDataFrame(found, ORDERS.table_schema())


def order(key, quantity=1, created=STAMP, updated=None):
    return (key, 7, 3, quantity, created, updated, None)


def test_events_match_expected_sql(spark, sf_mid):
    expected = duck(cj.CAPTURE_CHANGES_ORDERS_SQL, sf_mid)
    assert_same_rows(rows(cj.capture_changed_ranges_orders(spark, sf_mid)), expected)


def test_changed_ranges_match_expected_sql(spark, sf_mid):
    expected = duck(cj.CHANGED_ORDER_RANGES_SQL, sf_mid)
    assert expected
    assert_same_rows(rows(cj.changed_order_ranges(spark, sf_mid)), expected)


@pytest.fixture
def stored(spark, tmp_path):
    """200,000 orders in key order, and the same orders after five changes."""
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    base = spark.range(0, 200_000, 1, 8).selectExpr(
        "id", "id % 97 AS user_id", "id % 31 AS product_id", "1 AS quantity",
        "TIMESTAMP_NTZ'2026-03-02 00:00:00' AS created_at", "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS deleted_at",
    )
    base.write.parquet(old)
    changed = base.where("id != 70000").selectExpr(
        "id", "user_id", "product_id", "IF(id IN (5, 70001), 2, quantity) AS quantity",
        # One value moves from one column to the other.
        "IF(id = 150000, updated_at, created_at) AS created_at",
        "IF(id = 150000, created_at, updated_at) AS updated_at", "deleted_at",
    )
    changed.union(orders(spark, [order(10**12)])).write.parquet(new)
    return spark.read.parquet(old), spark.read.parquet(new)


def test_reads_only_ranges_that_changed(spark, stored, tmp_path):
    old, new = stored
    path = str(tmp_path / "tree")
    ranges.checksum_tree(old, ORDERS).write.parquet(path)
    tree = spark.read.parquet(path)
    found = ranges.capture_changed_ranges(old, new, ORDERS, old_tree=tree)
    assert sorted((r.op, r.key_id) for r in found.collect()) == [
        ("c", 10**12), ("d", 70000), ("u", 5), ("u", 70001), ("u", 150000)
    ]
    assert_same_rows(rows(found), rows(capture_changes(old, new, ORDERS)))
    intervals = ranges.changed_intervals(tree, ranges.checksum_tree(new, ORDERS))
    assert len(intervals) == 4 and all(high - low == 4095 for low, high in intervals)
    report = ranges.changed_ranges(tree, ranges.checksum_tree(new, ORDERS)).orderBy("first_key").collect()
    assert [(r.old_rows, r.new_rows) for r in report] == [(4096, 4096), (4096, 4095), (4096, 4096), (0, 1)]


def test_equal_and_empty_tables_give_no_events(spark, stored):
    old, _ = stored
    none = orders(spark, [])
    assert ranges.capture_changed_ranges(old, old, ORDERS).count() == 0
    assert ranges.capture_changed_ranges(none, none, ORDERS).count() == 0
    assert ranges.capture_changed_ranges(none, orders(spark, [order(1)]), ORDERS).first().op == "c"


def test_negative_missing_and_scattered_keys(spark):
    old = [order(-1), order(-5000, 2), order(None), order(2**62)] + [order(i << 40) for i in range(1, 400)]
    new = [order(-1), order(-5000, 3), order(2**62, 4)] + [order(i << 40, 5) for i in range(1, 400)]
    a, b = orders(spark, old), orders(spark, new)
    assert ranges.changed_intervals(ranges.checksum_tree(a, ORDERS), ranges.checksum_tree(b, ORDERS)) is None
    assert_same_rows(rows(ranges.capture_changed_ranges(a, b, ORDERS)), rows(capture_changes(a, b, ORDERS)))
