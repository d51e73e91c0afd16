import pytest

from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import current_state as cs

CASES = [
    (cs.orders_current_state, cs.ORDERS_CURRENT_STATE_SQL),
    (cs.users_current_state, cs.USERS_CURRENT_STATE_SQL),
    (cs.products_current_state, cs.PRODUCTS_CURRENT_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_same_rows(rows(job(spark, sf_mid)), duck(sql, sf_mid))


def test_independent_of_session_time_zone(spark, sf_small):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        shifted = rows(cs.orders_current_state(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert_same_rows(shifted, duck(cs.ORDERS_CURRENT_STATE_SQL, sf_small))
