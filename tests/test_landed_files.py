"""Many small landed files must not each take room on the driver; all events are made up."""

import json

import pytest
from pyspark.sql import functions as F
from tidelog.sinks.landing import read_landed, write_landing
from tidelog.sources.changelog import inferred_field_kinds, scan_inferred
from tidelog.sources.lines import scan_landing
from tidelog.spec import ORDERS
from tidelog.streaming.totals import read_totals, stream_sales_totals

FILES = 30


@pytest.fixture
def landing(tmp_path):
    """A landing folder with one order in each of its files."""
    root = tmp_path / "landing"
    for order in range(FILES):
        image = {"id": order, "user_id": 1, "product_id": 1, "quantity": 2}
        source = {"lsn": order + 1, "table": "orders", "ts_ms": 1}
        event = {"before": None, "after": image, "op": "c", "ts_ms": 1, "source": source}
        folder = root / ORDERS.topic() / "2026-03-02" / f"{order % 3:02}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{order}.json").write_text(json.dumps({"value": event}) + "\n")
    return str(root)


def entries(checkpoint):
    """The files that Spark's own log of a stream names one by one."""
    logs = [p for p in checkpoint.glob("sources/*/*") if not p.name.startswith(".")]
    return sum(len(p.read_text().splitlines()) - 1 for p in logs)


def test_sales_totals_keep_no_entry_for_each_file(spark, landing, tmp_path):
    stream_sales_totals(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert [(r.product_id, r.orders, r.units) for r in read_totals(spark, str(tmp_path / "out")).collect()] == [(1, 30, 60)]
    assert 1 <= entries(tmp_path / "checkpoint") <= 3


def test_inferring_fields_plans_no_file_on_the_driver(spark, landing):
    assert dict(inferred_field_kinds(spark, landing, ORDERS).collect())["value.after.quantity"] == "integer"
    assert scan_inferred(spark, landing, ORDERS).inputFiles() == []


def test_lines_end_as_in_any_text_file(spark, tmp_path):
    folder = tmp_path / ORDERS.topic() / "2026-03-02" / "00"
    folder.mkdir(parents=True)
    (folder / "a.json").write_bytes(b"one\r\ntwo\n\nth\xc3\xa9\rfour")
    (folder / "_hidden.json").write_bytes(b"five\n")
    (folder / "b.json").write_bytes(b"")
    lines = scan_landing(spark, str(tmp_path), (ORDERS,)).collect()
    assert sorted(r.line for r in lines) == ["", "four", "one", "thé", "two"]
    assert {r.file_path for r in lines} == {f"{ORDERS.topic()}/2026-03-02/00/a.json"}


def test_landed_topics_are_read_without_planning_files_on_the_driver(spark, tmp_path):
    records = spark.range(FILES).select(
        F.lit(None).cast("binary").alias("key"),
        F.when(F.col("id") > 0, F.concat(F.lit("v"), "id")).cast("binary").alias("value"),
        F.lit(ORDERS.topic()).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.lit("2026-03-02 05:00:00").cast("timestamp").alias("timestamp"),
    )
    assert write_landing(records, str(tmp_path), 1) == FILES
    landed = read_landed(spark, str(tmp_path))
    assert {r.offset: r.value for r in landed.collect()} == {0: None} | {i: f"v{i}" for i in range(1, FILES)}
    assert landed.inputFiles() == []
