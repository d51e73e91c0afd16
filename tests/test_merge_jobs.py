import pytest

from tests.helpers import  rows
from tidelog.plans import changes as ch
from tidelog.plans.current_state import ORDERS_CURRENT_STATE_SQL, USERS_CURRENT_STATE_SQL


def test_changed_columns_brute_force(spark, sf_small):
    import json

    declared = {
        "orders": ["id", "user_id", "product_id", "quantity", "created_at", "updated_at", "deleted_at"],
        "users": ["id", "name", "email", "password", "created_at", "updated_at", "deleted_at"],
        "products": ["id", "name", "price", "created_at", "updated_at", "deleted_at"],
    }
    expected = {}
    for path, line in spark.read.parquet(f"{sf_small}/change_lines.parquet").select("file_path", "line").collect():
        parts = path.split("/")
        table = parts[0].removeprefix("cdc.sales.")
        if len(parts) != 4 or table not in declared or not path.endswith(".json"):
            continue
        try:
            v = json.loads(line)["value"]
        except (ValueError, KeyError):
            continue
        if not v or v.get("op") != "u" or v["source"].get("lsn") is None:
            continue
        before, after = v.get("before"), v.get("after") or {}
        if not isinstance(before, dict) or len(before) <= 1:
            continue
        key = (table, after.get("id", before.get("id")), v["source"]["lsn"])
        expected[key] = sorted(c for c in declared[table] if before.get(c) != after.get(c))
    got = {(r.table_name, r.key_id, r.lsn): list(r.changed) for r in ch.changed_columns(spark, sf_small).collect()}
    assert got == expected
