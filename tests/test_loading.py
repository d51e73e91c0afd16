import datetime as dt

import pytest

from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import loading as lj
from tidelog.spec import ORDERS, PRODUCTS, USERS

CASES = [
    (lj.select_unstamped_orders, lj.SELECT_UNSTAMPED_ORDERS_SQL),
    (lj.distinct_keys, lj.DISTINCT_KEYS_SQL),
    (lj.duplicate_natural_keys, lj.DUPLICATE_NATURAL_KEYS_SQL),
    (lj.new_users, lj.NEW_USERS_SQL),
    (lj.new_products, lj.NEW_PRODUCTS_SQL),
    (lj.new_orders, lj.NEW_ORDERS_SQL),
    (lj.apply_defaults, lj.APPLY_DEFAULTS_SQL),
    (lj.assign_ids, lj.ASSIGN_IDS_SQL),
    (lj.check_constraints, lj.CHECK_CONSTRAINTS_SQL),
    (lj.read_live_orders, lj.READ_LIVE_ORDERS_SQL),
    (lj.orphan_order_refs, lj.ORPHAN_ORDER_REFS_SQL),
    (lj.preview_rows, lj.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    expected = duck(sql, sf_mid)
    assert expected or job is lj.orphan_order_refs, "expected-result SQL returned nothing"
    assert_same_rows(rows(job(spark, sf_mid)), expected)


def test_orphans_on_odd_rows(spark, odd_dir):
    assert_same_rows(rows(lj.orphan_order_refs(spark, odd_dir)), duck(lj.ORPHAN_ORDER_REFS_SQL, odd_dir))


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_assign_ids_dense_and_ordered(spark, request, data):
    root = request.getfixturevalue(data)
    out = lj.assign_ids(spark, root).orderBy("id").collect()
    ids = [r.id for r in out]
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    keys = [(r.batch_no, r.user_id, r.product_id, r.quantity) for r in out]
    null_first = [tuple((v is not None, v if v is not None else 0) for v in k) for k in keys]
    assert null_first == sorted(null_first)


def test_load_increment_users_twice_adds_nothing(spark, sf_small, tmp_path):
    table = str(tmp_path / "users")
    spark.read.parquet(f"{sf_small}/shop_users.parquet").write.parquet(table)
    candidates = spark.read.parquet(f"{sf_small}/user_candidates.parquet")
    now = dt.datetime(2026, 5, 1)
    first = lj.load_increment(spark, candidates, table, USERS, str(tmp_path / "rejects"), now)
    n_first = first.count()
    assert n_first > 0
    stored_max = spark.read.parquet(f"{sf_small}/shop_users.parquet").agg({"id": "max"}).first()[0]
    assert first.agg({"id": "min"}).first()[0] == stored_max + 1
    again = lj.load_increment(spark, candidates, table, USERS, str(tmp_path / "rejects2"), now)
    assert again.count() == 0
    assert spark.read.parquet(table).count() == spark.read.parquet(f"{sf_small}/shop_users.parquet").count() + n_first
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects.where("rule IS NULL").count() == 0


@pytest.mark.parametrize("spec", [USERS, PRODUCTS, ORDERS], ids=lambda s: s.name)
def test_counted_load_equals_plain_load(spark, odd_dir, tmp_path, spec):
    blocks = lj.unstamped() if spec is ORDERS else None
    stored = spark.read.parquet(f"{odd_dir}/shop_{spec.name}.parquet")
    candidates = spark.read.parquet(f"{odd_dir}/{spec.name[:-1]}_candidates.parquet")
    plain, counted = str(tmp_path / "plain"), str(tmp_path / "counted")
    for path in (plain, counted):
        stored.write.parquet(path)
    inserted = lj.load_increment(spark, candidates, plain, spec, plain + "-rejects", existing_filter=blocks).count()
    report = lj.load_increment_counted(spark, candidates, counted, spec, counted + "-rejects", existing_filter=blocks)
    assert_same_rows(rows(spark.read.parquet(counted)), rows(spark.read.parquet(plain)))
    assert_same_rows(rows(spark.read.parquet(counted + "-rejects")), rows(spark.read.parquet(plain + "-rejects")))
    assert report["offered"] == candidates.count() and report["inserted"] == inserted > 0
    assert report["offered"] == report["known"] + report["rejected"] + report["inserted"]
    nothing = lj.load_increment_counted(spark, candidates.limit(0), counted, spec, counted + "-rejects")
    assert nothing == {"offered": 0, "known": 0, "rejected": 0, "inserted": 0}
