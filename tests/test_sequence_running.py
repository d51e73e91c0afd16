import random

from tidelog.operators.sequence import with_neighbour, with_running


def test_running_totals_of_a_hot_key(spark):
    pick = random.Random(3)
    rows = [(pick.choice((1, 1, 1, 2, 3)), i, pick.randrange(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, at int, v long").repartition(7)
    sums = {(r.k, r.at): r.total for r in with_running(df, ["k"], ["at"], {"total": "v"}, partitions=6).collect()}
    mixed = {(r.k, r.at): r.total for r in with_running(df, ["k"], ["at"], {"total": "v"}, "bit_xor").collect()}
    for key in (1, 2, 3):
        total = digest = 0
        for k, at, v in rows:
            if k == key:
                total, digest = total + v, digest ^ v
                assert (sums[k, at], mixed[k, at]) == (total, digest)


def test_running_totals_without_rows(spark):
    df = spark.createDataFrame([], "k int, at int, v long")
    assert with_running(df, ["k"], ["at"], {"total": "v"}).count() == 0


def test_neighbours_across_slices_take_one_shuffle_of_the_rows(spark):
    # One key owns most rows, so it fills whole slices; others have a row or two, or none beside them.
    rows = [("hot", at, at % 7 or None) for at in range(300)] + [(f"k{i % 40}", i, i) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(5)
    for direction, step in (("next", 1), ("prev", -1)):
        linked = with_neighbour(df, ["k"], ["at"], ["at", "v"], direction, partitions=8)
        assert linked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(k") == 1
        expected = {}
        for k in {r[0] for r in rows}:
            own = sorted((at, v) for key, at, v in rows if key == k)
            beside = dict(enumerate(own))
            expected |= {(k, at): (*beside.get(i + step, (None, None)), i + step in beside) for i, (at, _) in enumerate(own)}
        assert {(r[0], r[1]): tuple(r)[3:] for r in linked.collect()} == expected


def test_neighbours_of_null_keys_and_without_rows(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 1)], "k string, at long")
    linked = with_neighbour(df, ["k"], ["at"], ["at"], "prev", partitions=1)
    assert sorted(map(tuple, linked.collect()), key=str) == [("a", 1, None, False), (None, 1, None, False), (None, 2, 1, True)]
    assert with_neighbour(df.where("at > 9"), ["k"], ["at"], ["at"]).count() == 0
