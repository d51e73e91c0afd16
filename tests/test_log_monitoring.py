import pytest

from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import log_monitoring as lm

CASES = [
    (lm.normalize_ops, lm.NORMALIZE_OPS_SQL),
    (lm.change_counts_hourly, lm.CHANGE_COUNTS_HOURLY_SQL),
    (lm.daily_new_keys, lm.DAILY_NEW_KEYS_SQL),
    (lm.deleted_keys, lm.DELETED_KEYS_SQL),
    (lm.duplicate_deliveries, lm.DUPLICATE_DELIVERIES_SQL),
    (lm.hot_keys_topk, lm.HOT_KEYS_TOPK_SQL),
    (lm.late_arrivals, lm.LATE_ARRIVALS_SQL),
    (lm.landing_file_audit, lm.LANDING_FILE_AUDIT_SQL),
    (lm.misplaced_files, lm.MISPLACED_FILES_SQL),
    (lm.transaction_sizes, lm.TRANSACTION_SIZES_SQL),
    (lm.sequence_regressions, lm.SEQUENCE_REGRESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    expected = duck(sql, sf_mid)
    assert expected, "expected-result SQL returned nothing"
    assert_same_rows(rows(job(spark, sf_mid)), expected)
