import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows
from tidelog.functions.timestamps import millis_to_ts
from tidelog.operators.envelope import applicable
from tidelog.plans import analytics
from tidelog.plans.common import parsed_log


def views_by_day(events):
    """The enriched orders at each day's end, from all events up to it."""
    newest, found = {}, {}
    for day in sorted({e.day for e in events}):
        for e in (e for e in events if e.day == day):
            at = e.table_name, e.key_id
            if at not in newest or (e.lsn, e.change_rank) > (newest[at].lsn, newest[at].change_rank):
                newest[at] = e
        live = {at: e.after for at, e in newest.items() if e.op != "d"}
        view = {}
        for (table, key), o in live.items():
            if table == "orders":
                user, product = live.get(("users", o.user_id)), live.get(("products", o.product_id))
                amount = o.quantity * product.price if product and product.price is not None and o.quantity is not None else None
                view[key] = (o.user_id, user and user.name, o.product_id, product and product.name, product and product.price,
                             o.quantity, amount)
        found[day] = view
    return found


def test_each_day_changes_just_the_orders_it_touched(spark, sf_mid):
    committed = parsed_log(spark, sf_mid).where(applicable() & F.col("source_ts_ms").isNotNull())
    day = F.to_date(millis_to_ts(F.col("source_ts_ms"))).alias("day")
    events = committed.select("table_name", "key_id", "lsn", "change_rank", "op", "after", day).collect()
    expected, before = [], {}
    for moment, view in views_by_day(events).items():
        for key in before.keys() | view.keys():
            old, new = before.get(key), view.get(key)
            if old != new:
                action = "insert" if old is None else "delete" if new is None else "update"
                expected.append((moment, key, action, *(new or (None,) * 7)))
        before = view
    found = rows(analytics.enriched_orders_delta(spark, sf_mid))
    assert isinstance(found[0][0], dt.date) and {r[2] for r in found} == {"insert", "update", "delete"}
    assert_same_rows(found, expected)
    applied = {}
    for r in sorted(found, key=lambda r: r[0]):
        applied[r[1]] = r[3:]
    assert {k: v for k, v in applied.items() if v != (None,) * 7} == before
