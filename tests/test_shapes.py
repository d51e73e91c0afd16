from tidelog.plans import log_monitoring as lm
from tidelog.sources.changelog import leaf_kinds
from tidelog.sources.shapes import field_kinds


def test_fields_of_the_log_equal_those_that_reading_the_files_finds(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/change_lines.parquet").where("file_path LIKE 'cdc.sales.orders/%/%/%.json'")
    inferred = dict(leaf_kinds(spark.read.json(lines.select("line").rdd.map(lambda r: r.line)).schema))
    inferred.pop("_corrupt_record", None)
    found = {r.path: r.kind for r in lm.landed_fields(spark, sf_small).where("table_name = 'orders'").collect()}
    # Reading files names fields that are always null as text; those are left out here.
    assert {p: k for p, k in inferred.items() if p in found} == found
    assert all(inferred[p] == "string" for p in set(inferred) - set(found))
    assert found["value.after.quantity"] == "integer" and "value.after.coupon_code" in found


def test_mixed_fields_odd_names_and_damaged_rows(spark):
    texts = ['{"a": 1, "b": {"c": 1}, "x y": true}', '{"a": 2.5, "b": "text"}', '{"b": {"c": "t", "d.e": {"`f`": 1}}}',
             '{"b": {"d.e": 7}, "n": null}', '{"a": 1', "null", "5", "", None, '{"OBJECT<": [1, "OBJECT<"]}']
    found = field_kinds(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    assert found == {"a": "double", "b": "string", "x y": "boolean", "b.c": "string", "b.d.e": "string",
                     "b.d.e.`f`": "integer", "OBJECT<": "string"}
    assert field_kinds(spark.createDataFrame([], "t string"), "t") == {}
