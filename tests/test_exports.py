import datetime as dt

import pytest

from tests.helpers import assert_same_rows, rows
from tidelog.plans import current_state as cs
from tidelog.sinks.exports import READING, export_table, read_export
from tidelog.spec import USERS


@pytest.mark.parametrize("fmt", READING)
def test_odd_values_come_back_unaltered(spark, tmp_path, fmt):
    # Names and other values are made up for this test.
    texts = [None, "", " ", '"', '""', "a,b", "a\nb", "a\r\nb", "\r", "\\", '\\"', "\\N", "null", "  x\t", "Żółć 🐟", '",\n"', "'", "#x", "x\\"]
    moment = dt.datetime(2026, 3, 29, 2, 30, 0, 123456)  # a time that some time zones skip
    data = [(2**62 + i, t, t, texts[-i - 1], moment, None, moment.replace(microsecond=0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(data, USERS.table_schema())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        path = export_table(table, str(tmp_path / fmt), fmt)
        spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
        assert_same_rows(rows(read_export(spark, path, fmt, USERS.table_schema())), data)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unknown_format_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="no such file format"):
        export_table(spark.range(1), str(tmp_path), "xls")


def test_current_tables_in_every_format(spark, sf_small):
    stored = cs.state_in_file_formats(spark, sf_small).cache()
    for table, job in (("users", cs.users_current_state), ("products", cs.products_current_state), ("orders", cs.orders_current_state)):
        now = job(spark, sf_small)
        for fmt in READING:
            mine = stored.where((stored.format == fmt) & (stored.table_name == table)).select(*now.columns)
            assert_same_rows(rows(mine), rows(now))
