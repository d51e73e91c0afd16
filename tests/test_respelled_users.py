import pytest

from tests.helpers import assert_same_rows, duck, rows
from tidelog.plans import loading as lj


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_expected_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    expected = duck(lj.RESPELLED_USERS_SQL, root)
    assert expected or folder == "odd_dir"
    assert_same_rows(rows(lj.respelled_users(spark, root)), expected)


def test_white_space_case_and_exact_matches(spark, tmp_path):
    # Names, addresses and passwords are made up for this test.
    stored = [(1, "Éva  Berg", "eva@example.com", "p1"), (2, "Eva Berg", "eva@example.com", "p1"),
              (3, "éva berg", "EVA@example.com", "p1"), (4, "Tom", "tom@example.com", "p2")]
    offered = [(1, " ÉVA Berg\t", "eva@example.com", "p1"), (1, "tom", "tom@example.com", "P2"),
               (2, "Tom", "tom@example.com", "p2"), (2, None, "tom@example.com", "p2"), (3, "T om", "tom@example.com", "p2")]
    spark.createDataFrame(stored, "id long, name string, email string, password string").write.parquet(f"{tmp_path}/shop_users.parquet")
    spark.createDataFrame(offered, "batch_no int, name string, email string, password string").write.parquet(
        f"{tmp_path}/user_candidates.parquet")
    found = lj.respelled_users(spark, str(tmp_path)).collect()
    assert sorted((r.name, r.stored_id) for r in found) == [(offered[0][1], 1), (offered[0][1], 3)]
