from pyspark.sql import functions as F

from tests.helpers import  rows
from tidelog.plans import republish
from tidelog.plans.current_state import ORDERS_CURRENT_STATE_SQL


def test_envelope_text_is_kept_letter_by_letter(spark):
    lines = ['{"value": {"a" : 1.50,  "b":"}"} }', '{"value":{"a":1},"other":2}', '{ "value" :{"é":"\\u00e9"}}']
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(republish.envelope_text(F.col("line")))
    assert [r[0] for r in found.collect()] == ['{"a" : 1.50,  "b":"}"}', '{"a":1}', '{"é":"\\u00e9"}']
