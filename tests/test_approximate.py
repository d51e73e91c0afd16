"""Approximate monitoring jobs checked against exact answers."""

from tests.helpers import duck
from tidelog.plans import log_monitoring as lm
from tidelog.plans.common import LOG_SQL_PRELUDE


def test_active_orders_within_five_percent(spark, sf_mid):
    exact = {
        r[0]: r[1:]
        for r in duck(LOG_SQL_PRELUDE + """
        SELECT CAST(commit_ts AS DATE), count(*), count(DISTINCT key_id),
          count(DISTINCT TRY_CAST(json_extract_string(after_j, '$.user_id') AS BIGINT))
        FROM v WHERE table_name = 'orders' AND op IN ('c', 'u', 'd') GROUP BY 1""", sf_mid)
    }
    got = {r.day: (r.events, r.distinct_orders, r.distinct_users) for r in lm.active_orders_approx(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for day, (events, orders, users) in got.items():
        e_events, e_orders, e_users = exact[day]
        assert events == e_events
        assert abs(orders - e_orders) <= 0.05 * e_orders
        assert abs(users - e_users) <= 0.05 * max(e_users, 1)


def _rank_ok(values, q, answer):
    values = sorted(values)
    n = len(values)
    lo = sum(v < answer for v in values)
    hi = sum(v <= answer for v in values)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_latency_percentiles_within_rank_error(spark, sf_mid):
    delays = {}
    for t, day, d in duck(LOG_SQL_PRELUDE + """
        SELECT table_name, CAST(commit_ts AS DATE), ts_ms - source_ts_ms FROM v WHERE op IS NOT NULL""", sf_mid):
        delays.setdefault((t, day), []).append(d)
    out = lm.capture_latency_percentiles(spark, sf_mid).collect()
    assert {(r.table_name, r.day) for r in out} == set(delays)
    for r in out:
        values = delays[(r.table_name, r.day)]
        assert r.events == len(values)
        assert _rank_ok(values, 0.5, r.p50_ms) and _rank_ok(values, 0.95, r.p95_ms) and _rank_ok(values, 0.99, r.p99_ms)


def test_changes_per_key_quantiles(spark, sf_mid):
    counts = {}
    for t, n in duck(LOG_SQL_PRELUDE + """
        SELECT table_name, count(*) FROM (SELECT DISTINCT table_name, key_id, lsn, op FROM v
          WHERE op IS NOT NULL AND lsn IS NOT NULL AND key_id IS NOT NULL) GROUP BY table_name, key_id""", sf_mid):
        counts.setdefault(t, []).append(n)
    for r in lm.changes_per_key_quantiles(spark, sf_mid).collect():
        values = counts[r.table_name]
        assert r.keys == len(values) and r.max_changes == max(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.9, r.p90) and _rank_ok(values, 0.99, r.p99)


def test_schema_drift_fields(spark, sf_mid):
    expected = duck(LOG_SQL_PRELUDE + """
        SELECT table_name, k, count(*), make_timestamp(min(source_ts_ms) * 1000) FROM (
          SELECT DISTINCT file_path, line_number, table_name, source_ts_ms, unnest(
            list_concat(coalesce(CASE WHEN json_type(after_j) = 'OBJECT' THEN json_keys(after_j) END, []),
                        coalesce(CASE WHEN json_type(before_j) = 'OBJECT' THEN json_keys(before_j) END, []))) AS k
          FROM v)
        WHERE NOT list_contains(CASE table_name
          WHEN 'orders' THEN ['id','user_id','product_id','quantity','created_at','updated_at','deleted_at']
          WHEN 'users' THEN ['id','name','email','password','created_at','updated_at','deleted_at']
          ELSE ['id','name','price','created_at','updated_at','deleted_at'] END, k)
        GROUP BY 1, 2""", sf_mid)
    got = [tuple(r) for r in lm.schema_drift_fields(spark, sf_mid).collect()]
    assert sorted(got) == sorted(expected)
