from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import mirror
from tidelog.spec import ORDERS


def test_mirror_equals_source_after_each_round(spark, sf_small, tmp_path):
    old = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    records = mirror.snapshot_records(old, ORDERS, 1, 1_772_409_600_000)
    for _ in range(2):
        assert_same_rows(rows(mirror.carry_records(records, str(tmp_path / "first"), ORDERS)), rows(old))
    whole = mirror.mirror_orders_end_to_end(spark, sf_small, str(tmp_path / "both"))
    assert_same_rows(rows(whole), duck(mirror.MIRROR_ORDERS_SQL, sf_small))
