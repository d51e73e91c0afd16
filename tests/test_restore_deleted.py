from tidelog.operators.loading import with_broken_rules
from tidelog.plans import loading
from tidelog.spec import USERS


def test_deleted_orders_return_once_under_their_ids(spark, sf_mid, tmp_path):
    table = str(tmp_path / "orders")
    spark.read.parquet(f"{sf_mid}/shop_orders.parquet").write.parquet(table)
    before = {r.id for r in spark.read.parquet(table).collect()}
    found = loading.restore_deleted_orders(spark, sf_mid, table).collect()
    restored = {r.id for r in found if not r.broken}
    assert restored and all(("primary_key" in r.broken) == (r.id in before) for r in found)
    assert all(r.broken == sorted(r.broken) for r in found)
    after = {r.id: r for r in spark.read.parquet(table).collect()}
    assert set(after) == before | restored
    assert all(tuple(after[r.id]) == tuple(r)[:-1] for r in found if not r.broken)
    again = loading.restore_deleted_orders(spark, sf_mid, table).collect()
    assert len(again) == len(found) and all(r.broken for r in again)
    assert spark.read.parquet(table).count() == len(after)


def test_every_rule_is_reported(spark):
    schema = "id long, name string, email string, password string"
    rows = spark.createDataFrame([(1, "a", "a", "a"), (2, None, "x" * 256, "a"), (3, "a", "a", "a"), (3, "b", "b", None), (None, "a", "a", "a")], schema)
    stored = spark.createDataFrame([(1, "z", "z", "z")], schema)
    found = sorted((r.id or 0, r.name or "", r.broken) for r in with_broken_rules(rows, stored, USERS).collect())
    assert found == [
        (0, "a", ["primary_key"]),
        (1, "a", ["primary_key"]),
        (2, "", ["max_length:email", "not_null:name"]),
        (3, "a", ["primary_key"]),
        (3, "b", ["not_null:password", "primary_key"]),
    ]
