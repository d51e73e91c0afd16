import pytest

from tests.helpers import assert_same_rows, duck, rows
from tidelog.operators import keymaps
from tidelog.operators.loading import new_rows
from tidelog.plans import loading as lj

KEYS = ("name", "n")


def table(spark, found):
    return spark.createDataFrame(found, "name string, n long")


def test_new_users_match_expected_sql(spark, sf_mid):
    assert_same_rows(rows(lj.new_users_by_key_map(spark, sf_mid)), duck(lj.NEW_USERS_SQL, sf_mid))


def test_map_rules_out_most_new_rows_and_no_stored_one(spark):
    stored = spark.range(20_000).selectExpr("concat('u', id) AS name", "id AS n")
    fresh = spark.range(20_000).selectExpr("concat('v', id) AS name", "id AS n")
    pages = keymaps.pages_for(20_000)
    held = keymaps.key_map(stored, KEYS, pages)
    assert held.count() == pages

    def possible(df):
        return keymaps.with_possibly_stored(df, KEYS, held, pages, "possible").where("possible").count()

    assert possible(stored) == 20_000
    assert possible(fresh) < 20_000 / 10
    halves = [keymaps.key_map(stored.where(w), KEYS, pages) for w in ("n < 9000", "n >= 9000")]
    assert_same_rows(rows(keymaps.joined(*halves)), rows(held))


@pytest.mark.parametrize("most_sent", [0, 10])
def test_odd_rows(spark, monkeypatch, most_sent):
    monkeypatch.setattr(keymaps, "MAX_SENT", most_sent)
    stored = table(spark, [("a", 1), ("a", 1), (None, 1), ("b", None), (None, None)])
    offered = table(spark, [("a", 1), ("a", None), ("a", None), (None, 1), ("b", None), ("B", None), (None, None), ("1", 1)])
    for held_rows in (stored, stored.limit(0)):
        # One page, and also one that other keys have filled: the result stays the same.
        held = keymaps.key_map(held_rows, KEYS, 1)
        full = keymaps.joined(held, keymaps.key_map(spark.range(300_000).selectExpr("'x' AS name", "id AS n"), KEYS, 1))
        for one in (held, full):
            found = keymaps.new_rows_by_map(offered, held_rows, KEYS, one, 1)
            assert_same_rows(rows(found), rows(new_rows(offered, held_rows, KEYS)))
    assert keymaps.new_rows_by_map(offered.limit(0), stored, KEYS, keymaps.key_map(stored, KEYS, 1), 1).count() == 0


def test_keys_of_different_types_are_refused(spark):
    stored = table(spark, [("a", 1)])
    offered = spark.createDataFrame([("a", 1)], "name string, n int")
    with pytest.raises(TypeError):
        keymaps.new_rows_by_map(offered, stored, KEYS, keymaps.key_map(stored, KEYS, 1), 1)
