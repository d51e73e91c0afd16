from collections import Counter
from tidelog.sinks import clustered


def share_read(blocks, low, high, ranges):
    """The mean share of blocks whose range touches each of the given ranges."""
    touched = [sum(b[low] <= last and b[high] >= first for b in blocks) for first, last in ranges]
    return sum(touched) / len(touched) / len(blocks)


def test_hot_keys_equal_rows_nulls_and_empty_tables(spark, tmp_path):
    # Key 7 owns a third of the rows and half of all rows share one moment.
    rows = spark.range(12_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 1000 = 1 THEN NULL ELSE id END AS k",
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 1000 = 3 THEN NULL ELSE pmod(xxhash64(id), 100000) END AS t",
        "id % 50 AS other",
    )
    path = clustered.write_clustered(rows, str(tmp_path / "hot"), "k", "t")
    stored = spark.read.parquet(path)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, rows.collect()))
    blocks = clustered.describe_blocks(stored, "k", "t").collect()
    assert len(blocks) == 64 and max(b.rows for b in blocks) <= 2 * 12_000 / 64
    empty = clustered.write_clustered(rows.limit(0), str(tmp_path / "empty"), "k", "t")
    assert spark.read.parquet(empty).count() == 0


def test_large_tables_get_blocks_of_bounded_size():
    assert clustered.block_count(10**10) == 10_000
    assert clustered.block_count(5000) == 64
    assert clustered.block_count(0) == 1
