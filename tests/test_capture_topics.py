import json

import pytest

from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import capture as cj
from tidelog.plans import topics as tj

CASES = [
    (cj.capture_changes_orders, cj.CAPTURE_CHANGES_ORDERS_SQL),
    (cj.capture_snapshot_orders, cj.CAPTURE_SNAPSHOT_ORDERS_SQL),
    (tj.read_topics, tj.READ_TOPICS_SQL),
    (tj.landing_columns, tj.LANDING_COLUMNS_SQL),
    (tj.topic_offset_gaps, tj.TOPIC_OFFSET_GAPS_SQL),
    (tj.unwrap_topic_records, tj.UNWRAP_TOPIC_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    expected = duck(sql, sf_mid)
    assert expected, "expected-result SQL returned nothing"
    assert_same_rows(rows(job(spark, sf_mid)), expected)


def test_capture_roundtrip_is_empty(spark, sf_mid, odd_dir):
    assert cj.capture_roundtrip_check(spark, sf_mid).count() == 0
    assert cj.capture_roundtrip_check(spark, odd_dir).count() == 0


def test_route_topics_parses_back_to_rows(spark, sf_small):
    out = cj.route_topics(spark, sf_small).collect()
    snap = {r.key_id: r for r in cj.capture_snapshot_orders(spark, sf_small).collect()}
    assert len(out) == len(snap)
    for r in out[:200]:
        assert r.topic == "cdc.sales.orders"
        env = json.loads(r.value)
        assert env["before"] is None and env["op"] == "r"
        s = snap[r.key_id]
        assert env["after"] == {
            "id": s.after_id, "user_id": s.after_user_id, "product_id": s.after_product_id,
            "quantity": s.after_quantity, "created_at": s.after_created_at,
            "updated_at": s.after_updated_at, "deleted_at": s.after_deleted_at,
        }
    assert cj.route_topics(spark, sf_small, topics=["cdc.sales.users"]).count() == 0
