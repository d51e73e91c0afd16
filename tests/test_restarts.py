"""Restarts and repeated work must neither drop nor double anything; all rows are made up."""

import json

import pytest
from pyspark.sql import functions as F
from tidelog.sinks.bronze import redact_passwords
from tidelog.sinks.landing import read_landed, write_landing
from tidelog.spec import ORDERS


def land_order(landing, order, lsn):
    image = {"id": order, "user_id": 1, "product_id": 1, "quantity": 2}
    event = {"before": None, "after": image, "op": "c", "ts_ms": 1, "source": {"lsn": lsn, "table": "orders", "ts_ms": 1}}
    folder = landing / ORDERS.topic("cdc") / "2026-03-02" / "00"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{order}.json").write_text(json.dumps({"value": event}) + "\n")
    deeper = folder / "deeper"
    deeper.mkdir(exist_ok=True)
    (deeper / f"{order}.json").write_text(json.dumps({"value": event | {"after": image | {"id": -order}}}) + "\n")


def test_landing_a_batch_again_adds_only_what_is_missing(spark, tmp_path):
    records = spark.range(130).select(
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.lit("v"), "id").cast("binary").alias("value"),
        F.lit("cdc.sales.orders").alias("topic"),
        (F.col("id") % 3).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        F.lit("2026-03-02 05:00:00").cast("timestamp").alias("timestamp"),
    )
    root = str(tmp_path / "landing")
    files = write_landing(records, root)
    assert write_landing(records, root) == 0
    landed = sorted((tmp_path / "landing").glob("cdc*/*/*/*.json"))
    assert len(landed) == files == 9
    (tmp_path / "elsewhere").mkdir()
    landed[4].rename(tmp_path / "elsewhere" / "file.json")
    assert write_landing(records, root) == 1
    assert sorted(r.offset for r in read_landed(spark, root).collect()) == list(range(130))


@pytest.mark.parametrize("text_image", [False, True])
def test_no_cut_of_a_line_keeps_a_password(spark, text_image):
    secret = 'pa"}, ss\\word'
    image = {"id": 1, "password": secret, "name": "x"}
    line = json.dumps({"value": {"before": json.dumps(image) if text_image else image, "after": image}})
    cuts = spark.createDataFrame([(line[:n],) for n in range(len(line))], "line string")
    kept = [r[0] for r in cuts.select(redact_passwords(F.col("line"))).collect()]
    assert not any("pa\\" in k or k.endswith(': "pa') for k in kept)
    assert kept[10] == line[:10]


def _records(spark, ids):
    """Made-up topic records, one a second."""
    return ids.select(
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.lit("v"), "id").cast("binary").alias("value"),
        F.lit("cdc.sales.orders").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(1_772_420_000) + F.col("id")).alias("timestamp"),
    )


def test_landing_a_topic_that_grows_keeps_each_record_once(spark, tmp_path):
    root = str(tmp_path / "landing")

    def landed():
        return sorted(r.offset for r in read_landed(spark, root).collect())

    write_landing(_records(spark, spark.range(7)), root)
    first = {p: p.read_text() for p in (tmp_path / "landing").glob("cdc*/*/*/*.json")}
    write_landing(_records(spark, spark.range(27)), root)
    assert landed() == list(range(27))
    write_landing(_records(spark, spark.range(25, 60)), root)
    assert landed() == list(range(60))
    # Records between those that are there already, as when a reader skipped some.
    write_landing(_records(spark, spark.range(70, 90, 2)), root)
    write_landing(_records(spark, spark.range(60, 95)), root)
    assert landed() == list(range(95))
    assert all(p.read_text() == text for p, text in first.items())


def test_a_stopped_landing_run_shows_nothing_and_can_be_repeated(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_landing(_records(spark, spark.range(30)), root)
    bad = F.when(F.col("offset") < 150, F.col("value")).otherwise(F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        write_landing(_records(spark, spark.range(200)).withColumn("value", bad), root)
    # A run that died without a chance to tidy up: its mark and its files are still there.
    hour = next((tmp_path / "landing").glob("cdc*/*/*"))
    (tmp_path / "landing" / "_writing" / "dead").touch()
    (hour / "0000000000-00000000000000000900.dead.json").write_text('{"partition":0,"offset":900,"value":"x"}\n')
    assert sorted(r.offset for r in read_landed(spark, root).collect()) == list(range(30))
    write_landing(_records(spark, spark.range(200)), root)
    assert sorted(r.offset for r in read_landed(spark, root).collect()) == list(range(200))
