"""Totals stay right through edits, deletes, repeats and stops; all events are made up for the test."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from tidelog.spec import ORDERS, PRODUCTS
from tidelog.streaming import totals


def event(table, key, lsn, op, **row):
    image = {"id": key, **row}
    before, after = ({"id": key}, None) if op == "d" else (None, image)
    source = {"lsn": lsn, "table": table, "ts_ms": 1}
    return table, lsn, op, image, json.dumps({"value": {"before": before, "after": after, "op": op, "ts_ms": 1, "source": source}})


def expected(events):
    newest = {}
    for table, lsn, op, image, _ in events:
        newest[table, image["id"]] = max(newest.get((table, image["id"]), (-1,)), (lsn, op, json.dumps(image)))
    rows = {(t, k): json.loads(image) for (t, k), (_, op, image) in newest.items() if op != "d"}
    found = {}
    for (table, _), row in rows.items():
        if table == "orders" and row["product_id"] is not None:
            n, units = found.get(row["product_id"], (0, 0))
            found[row["product_id"]] = n + 1, units + (row["quantity"] or 0)
    prices = {k: row["price"] for (t, k), row in rows.items() if t == "products"}
    return {p: (n, u, prices.get(p), u * prices[p] if p in prices else None) for p, (n, u) in found.items()}


def made_up_log(pick):
    events = []
    for lsn in range(1, 160):
        op = pick.choice("cuuud")
        if pick.random() < 0.8:
            events.append(event("orders", pick.randrange(25), lsn, op, user_id=1, product_id=pick.choice([1, 2, 3, 9, None]),
                                quantity=pick.choice([1, 2, 5, None])))
        else:
            events.append(event("products", pick.choice([1, 2, 3]), lsn, op, name="thing", price=pick.randrange(10, 99) / 4))
    events += pick.sample(events, 30)
    pick.shuffle(events)
    return events


def test_totals_are_right_after_every_run_and_after_a_stop(spark, tmp_path, monkeypatch):
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    log = made_up_log(random.Random(5))
    merge = totals.apply_replay_batch
    for part in range(3):
        for spec in (ORDERS, PRODUCTS):
            folder = landing / spec.topic("cdc") / "2026-03-02" / "00"
            folder.mkdir(parents=True, exist_ok=True)
            lines = [e[4] for e in log[part * 64 : part * 64 + 64] if e[0] == spec.name]
            (folder / f"{part}.json").write_text("\n".join([*lines, '{"value": null}', '{"value']) + "\n")
        if part in (1, 2):
            # Stopped after the totals, or between the two tables.
            def stop(session, root, *args, stopped="orders" if part == 1 else "products", **named):
                if root.endswith(stopped):
                    raise RuntimeError("stopped")
                merge(session, root, *args, **named)

            monkeypatch.setattr(totals, "apply_replay_batch", stop)
            with pytest.raises(StreamingQueryException):
                totals.stream_sales_totals(spark, str(landing), out, checkpoint)
            monkeypatch.setattr(totals, "apply_replay_batch", merge)
        totals.stream_sales_totals(spark, str(landing), out, checkpoint)
        found = {r.product_id: tuple(r)[1:] for r in totals.read_totals(spark, out).collect()}
        assert found == expected(log[: part * 64 + 64])


def test_landed_files_are_read_once_for_all_steps_of_a_batch(spark, tmp_path, monkeypatch):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    bought = event("orders", 1, 1, "c", user_id=1, product_id=7, quantity=2)
    no_key = event("orders", None, 2, "c", user_id=1, product_id=7, quantity=5)
    priced = event("products", 7, 3, "c", name="thing", price=1.5)
    for spec, events in ((ORDERS, [bought, bought, no_key]), (PRODUCTS, [priced])):
        folder = landing / spec.topic("cdc") / "2026-03-02" / "00"
        folder.mkdir(parents=True)
        # An empty and a damaged line, made up for the test like the events.
        (folder / "0.json").write_text("\n".join(["", "{", *(e[4] for e in events)]) + "\n")

    stored = []
    look_up = totals.stored_rows_of

    def stored_rows_of(session, *args):
        # Steps that start before all parsed lines are stored would read the files again.
        stored.extend((r.numCachedPartitions(), r.numPartitions()) for r in session.sparkContext._jsc.sc().getRDDStorageInfo())
        return look_up(session, *args)

    spark.catalog.clearCache()
    monkeypatch.setattr(totals, "stored_rows_of", stored_rows_of)
    totals.stream_sales_totals(spark, str(landing), out, str(tmp_path / "checkpoint"))
    assert stored and all(cached == parts for cached, parts in stored)
    assert [tuple(r) for r in totals.read_totals(spark, out).collect()] == [(7, 1, 2, 1.5, 3.0)]
