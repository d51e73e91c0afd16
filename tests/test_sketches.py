import datetime as dt

from tests.helpers import duck
from tidelog.operators import sketches
from tidelog.plans import log_monitoring as lm
from tidelog.plans.common import LOG_SQL_PRELUDE


def test_weekly_active_keys_within_five_percent(spark, sf_mid):
    exact = {(t, d): n for t, d, n in duck(LOG_SQL_PRELUDE + """
        , e AS (SELECT DISTINCT table_name, CAST(commit_ts AS DATE) AS day, key_id FROM v
                WHERE op IN ('c', 'u', 'd') AND key_id IS NOT NULL)
        SELECT a.table_name, a.day, count(DISTINCT b.key_id) FROM (SELECT DISTINCT table_name, day FROM e) a
        JOIN e b ON a.table_name = b.table_name AND b.day BETWEEN a.day - 6 AND a.day GROUP BY 1, 2""", sf_mid)}
    found = {(r.table_name, r.day): r.distinct_keys for r in lm.weekly_active_keys(spark, sf_mid).collect()}
    assert exact and set(found) == set(exact)
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_late_events_are_united_with_stored_sketches(spark):
    day = dt.date(2026, 3, 2)
    events = [("orders", day + dt.timedelta(i % 3), i % 50) for i in range(200)] + [("users", day, None)]
    table = spark.createDataFrame(events, "table_name string, day date, key_id long")
    early, late = table.where("key_id < 20"), table.where("key_id >= 15")
    both = sketches.united(sketches.daily_key_sketches(early), sketches.daily_key_sketches(late))
    found = {r.day: r.distinct_keys for r in sketches.distinct_keys_of_last_days(both, 3).collect()}
    assert len(found) == 3 and found[day + dt.timedelta(2)] == 50
    assert sketches.distinct_keys_of_last_days(sketches.daily_key_sketches(table.limit(0)), 7).count() == 0


def test_spans_of_days_within_five_percent_from_stored_summaries(spark, sf_mid, tmp_path):
    exact = {(t, a, b): n for t, a, b, n in duck(LOG_SQL_PRELUDE + """
        , e AS (SELECT DISTINCT table_name, CAST(commit_ts AS DATE) AS day, key_id FROM v
                WHERE op IN ('c', 'u', 'd') AND key_id IS NOT NULL AND lsn IS NOT NULL AND source_ts_ms IS NOT NULL),
        d AS (SELECT DISTINCT table_name, day FROM e)
        SELECT a.table_name, a.day, b.day, count(DISTINCT e.key_id)
        FROM d a JOIN d b ON a.table_name = b.table_name AND a.day <= b.day
        JOIN e ON e.table_name = a.table_name AND e.day BETWEEN a.day AND b.day GROUP BY 1, 2, 3""", sf_mid)}
    once = lm.changed_keys_any_span(spark, sf_mid, out=str(tmp_path / "daily")).collect()
    found = {(r.table_name, r.first_day, r.last_day): r.changed_keys for r in once}
    assert exact and set(found) == set(exact)
    assert all(abs(found[k] - n) <= max(0.5, 0.05 * n) for k, n in exact.items())
    # Events that are loaded again count once.
    again = lm.changed_keys_any_span(spark, sf_mid, out=str(tmp_path / "daily")).collect()
    assert sorted(again) == sorted(once)
