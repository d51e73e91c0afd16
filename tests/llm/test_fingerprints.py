import random

from pyspark.sql import functions as F

from tests.llm.corpus import documents, sentence
from tidelog.llm import fingerprints as fp


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}


def prints(spark, texts):
    return [r.fingerprint for r in fp.add_fingerprints(documents(spark, texts)).orderBy("doc_id").collect()]


def test_estimates_follow_the_share_of_common_shingles(spark):
    pick = random.Random(1)
    pairs = []
    for n in range(240):
        length = (12, 60, 300, 1500)[n % 4]
        words = sentence(n, length).split()
        share = pick.random()
        pairs.append((" ".join(words), " ".join([*words[: int(share * length)], *sentence(10_000 + n, length).split()[int(share * length) :]])))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "*", fp.similarity(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("found")
    )
    errors = {12: [], 60: [], 300: [], 1500: []}
    for r in rows.collect():
        a, b = shingles(r.a), shingles(r.b)
        errors[len(r.a.split())].append(r.found - len(a & b) / len(a | b))
    for found in errors.values():
        assert abs(sum(found) / len(found)) < 0.03  # no bias
    assert sum(e * e for e in errors[1500]) / 60 < 0.04**2
    assert sum(e * e for e in errors[300]) / 60 < 0.05**2


def test_every_bin_keeps_the_smallest_hash_or_borrows_one(spark):
    text = sentence(4, 100)
    row = spark.createDataFrame([(text,)], "text string").select(
        fp._shingles(F.col("text")).alias("hashes"), fp.fingerprint(F.col("text")).alias("found")
    ).first()
    bins = {}
    for h in row.hashes:
        number, value = (h >> 56) + 128, h & (2**56 - 1)
        bins[number] = min(value, bins.get(number, value))
    steps = [step * 167 % 256 for step in range(256)]
    borrowed = [next(bins[n ^ s] for s in steps if n ^ s in bins) for n in range(256)]
    mixed = spark.createDataFrame(list(enumerate(borrowed)), "n int, value long").select("n", F.xxhash64("value", "n")).collect()
    digits = "".join(f"{h & 15:x}" for _, h in sorted(map(tuple, mixed)))
    assert [int(digits[i : i + 16], 16) for i in range(0, 256, 16)] == [n % 2**64 for n in row.found]


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "One two", "one\n two ", "one three", sentence(5, 200_000), sentence(5, 200_000), "x" * 1_000_000]
    found = prints(spark, texts)
    assert found[0] == found[1] == found[2] and found[3] == found[4] and found[6] == found[7]
    assert len({tuple(f) for f in found}) == 5 and all(len(f) == 16 for f in found)
    pairs = spark.createDataFrame([(found[a], found[b]) for a, b in ((0, 1), (0, 3), (3, 5), (6, 7))], "a array<long>, b array<long>")
    near = [r[0] for r in pairs.select(fp.similarity(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[3] == 1 and max(near[1:3]) < 0.15


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f"], [None, None]).withColumn("fingerprint", F.lit("old")).withColumn("x.y", F.lit(1))
    rows = fp.add_fingerprints(docs)
    assert rows.columns == docs.columns and len({tuple(r.fingerprint) for r in rows.collect()}) == 1
    assert fp.add_fingerprints(documents(spark, [])).count() == 0
    assert rows.select(fp.as_hex(F.col("fingerprint")).alias("h")).where("length(h) = 256").count() == 2
