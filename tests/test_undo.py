import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelog.functions.timestamps import millis_to_ts
from tidelog.plans import history
from tidelog.plans.common import parsed_log
from tidelog.plans.current_state import current_state
from tidelog.spec import SALES_TABLES


@pytest.mark.parametrize("until", [history.BAD_UNTIL, history.BAD_SINCE, dt.datetime(2026, 4, 20)])
def test_undoing_a_window_restores_every_table(spark, sf_mid, until):
    parsed = parsed_log(spark, sf_mid).cache()
    undo = {}
    for row in history.undo_bad_window(spark, sf_mid, until=until).collect():
        undo[row.table_name, row.id] = row
    checked = 0
    for spec in SALES_TABLES:

        def table(moment):
            events = parsed.where(millis_to_ts(F.col("source_ts_ms")) < F.lit(moment).cast("timestamp_ntz"))
            return {r.id: r for r in current_state(events, spec).collect()}

        good, bad, now = table(history.BAD_SINCE), table(until), table(dt.datetime(2100, 1, 1))
        changed = {k for k in good.keys() | bad.keys() if good.get(k) != bad.get(k)}
        assert {k for t, k in undo if t == spec.name} == changed
        for key in changed:
            row, old = undo[spec.name, key], good.get(key)
            assert row.action == ("insert" if key not in bad else "update" if old else "delete")
            assert row.changed_since == (bad.get(key) != now.get(key))
            assert all(row[c] == (old[c] if old and c in spec.column_names else None) for c in history.UNDO_COLUMNS)
        checked += len(changed)
    assert (checked > 0) == (until > history.BAD_SINCE)
    parsed.unpersist()
