from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import generate as gj


def test_orders_match_expected_draws(spark, sf_mid):
    out = gj.generate_orders(spark, sf_mid, n=50, n_users=100, n_products=40, seed=42)
    assert_same_rows(rows(out), duck(gj.GENERATE_ORDERS_SQL, sf_mid))


def test_independent_of_partitioning(spark, sf_small):
    a = rows(gj.generate_users(spark, sf_small, n=300, seed=7))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows(gj.generate_users(spark, sf_small, n=300, seed=7).repartition(5))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(a, b)
    assert rows(gj.generate_users(spark, sf_small, n=300, seed=8)) != a


def test_value_rules(spark, sf_small):
    stored_max = spark.read.parquet(f"{sf_small}/shop_users.parquet").agg({"id": "max"}).first()[0]
    users = gj.generate_users(spark, sf_small, n=500).collect()
    assert [u.id for u in sorted(users)] == list(range(stored_max + 1, stored_max + 501))
    assert all(u.name and u.password and u.email.count("@") == 1 for u in users)
    prices = [p.price for p in gj.generate_products(spark, sf_small, n=3000).collect()]
    assert min(prices) >= 10.0 and max(prices) <= 100.0
    assert all(round(p * 100) == p * 100 or abs(round(p * 100) - p * 100) < 1e-6 for p in prices)
    orders = gj.generate_orders(spark, sf_small, n=2000, n_users=7, n_products=3).collect()
    assert {o.user_id for o in orders} == set(range(1, 8))
    assert {o.product_id for o in orders} == {1, 2, 3}
    assert {o.quantity for o in orders} == {1, 2, 3, 4, 5}
