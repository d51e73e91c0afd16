import json

import pytest

from tidelog.operators.envelope import envelope_rejects, parse_change_lines

EVENT = {"op": "c", "after": {"id": 1, "quantity": 2}, "source": {"lsn": 5, "ts_ms": 7}}
LINE = json.dumps({"value": EVENT})

# Made-up lines: text, whether it is corrupt, whether it is a record without an envelope.
LINES = [
    (LINE, False, False),
    (f"  {LINE} ", False, False),
    (f"{LINE} trailing", True, False),
    (f"{LINE}{LINE}", True, False),
    (f"{LINE},{LINE}", True, False),
    (f"{LINE}]", True, False),
    (LINE[:-1], True, False),
    ("", True, False),
    ("   ", True, False),
    ("not json", True, False),
    ('{"value":null}', False, True),
    ("null", False, True),
    ("[]", False, True),
    ("123", False, True),
    (json.dumps({"value": {**EVENT, "ts_ms": "text"}}), False, False),
]


@pytest.mark.parametrize("raw_after", [False, True])
def test_a_line_is_exactly_one_json_value(spark, raw_after):
    lines = spark.createDataFrame(
        [("cdc.sales.orders/2026-03-02/05/0-0.json", i, line) for i, (line, *_) in enumerate(LINES)],
        "file_path string, line_number int, line string",
    )
    parsed = parse_change_lines(lines, raw_after=raw_after)
    rows = parsed.orderBy("line_number").select("is_corrupt", "is_null_record", "op", "lsn").collect()
    assert [(r.is_corrupt, r.is_null_record) for r in rows] == [(corrupt, null) for _, corrupt, null in LINES]
    assert all((r.op, r.lsn) == (None, None) for r in rows if r.is_corrupt)
    rejected = {r.line for r in envelope_rejects(parsed).collect() if r.reason == "corrupt"}
    assert rejected == {line for line, corrupt, _ in LINES if corrupt}
