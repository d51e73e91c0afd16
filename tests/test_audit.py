import datetime as dt
import json

from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import audit
from tidelog.spec import SALES_TABLES

COLUMNS = {s.name: sorted(s.column_names) for s in SALES_TABLES}


def logged_events(root):
    """Applicable events as (table, key, lsn, rank, op) with all copies of their envelope, by plain parsing."""
    out = {}
    for path, line in duck("SELECT file_path, line FROM change_lines", root):
        parts = path.split("/")
        table = parts[0].removeprefix("cdc.sales.")
        if len(parts) != 4 or table not in COLUMNS or not path.endswith(".json"):
            continue
        try:
            value = json.loads(line)["value"]
        except ValueError:
            continue
        if not value or value["op"] not in ("r", "c", "u", "d") or value["source"].get("lsn") is None:
            continue
        key = (value.get("after") or {}).get("id", (value.get("before") or {}).get("id"))
        if key is not None:
            event = (table, key, value["source"]["lsn"], int(value["op"] != "r"), value["op"])
            out.setdefault(event, []).append(value)
    return dict(sorted(out.items()))


def test_reconcile_matches_expected_sql(spark, sf_mid):
    expected = duck(audit.RECONCILE_SOURCE_TABLES_SQL, sf_mid)
    assert expected
    assert_same_rows(rows(audit.reconcile_source_tables(spark, sf_mid)), expected)


def test_lost_changes_match_plain_replay(spark, sf_mid):
    expected, previous = [], None
    for event, copies in logged_events(sf_mid).items():
        table, key, lsn, _, op = event
        before = next((c["before"] for c in copies if len(c.get("before") or {}) > 1), None)
        follows = previous and previous[0][:2] == event[:2]
        if op in "ud":
            at = previous[0][2] if follows else None
            if not follows or previous[0][4] == "d":
                expected.append((table, key, lsn, op, "no_start", at, []))
            elif before:
                names = [c for c in COLUMNS[table] if before.get(c) != (previous[1] or {}).get(c)]
                if names:
                    expected.append((table, key, lsn, op, "gap", at, names))
        previous = event, copies[0].get("after")
    assert expected
    assert_same_rows(rows(audit.lost_changes(spark, sf_mid)), expected)


def test_order_facts_match_plain_replay(spark, sf_mid):
    events = logged_events(sf_mid)
    history, entered = {}, {}
    for (table, key, lsn, rank, op), copies in events.items():
        history.setdefault((table, key), []).append((lsn, rank, op, copies[0].get("after")))
        if table == "orders" and op in "rc":
            entered.setdefault(key, (lsn, copies[0]))

    def in_force(table, key, lsn):
        found = [v for v in history.get((table, key), []) if v[0] <= lsn]
        return (found[-1][0], found[-1][3]) if found and found[-1][2] != "d" else (None, {})

    expected = []
    for key, (lsn, event) in entered.items():
        row = event["after"]
        at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=event["source"]["ts_ms"])
        user_lsn, user = in_force("users", row["user_id"], lsn)
        product_lsn, product = in_force("products", row["product_id"], lsn)
        price = product.get("price")
        expected.append(
            (key, lsn, at, row["user_id"], user_lsn, user.get("name"), user.get("email"), row["product_id"],
             product_lsn, product.get("name"), price, row["quantity"], price and price * row["quantity"])
        )
    assert expected
    assert_same_rows(rows(audit.order_facts_as_of(spark, sf_mid)), expected)
