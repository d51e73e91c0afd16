import math
import random

import xxhash
from pyspark.sql import functions as F

from tidelog.llm import jobs, urls
from tidelog.llm.vectors import top_k

RULES = [("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/1", "allow"), ("com/", "block")]


def plain(url):
    rest = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [
        (len(e), e, v) for e, v in RULES
        if path.startswith(e[e.index("/") :]) and ("." + host).endswith("." + e[: e.index("/")])
    ]
    _, rule, verdict = max(fits, default=(0, None, "block" if ("." + host).endswith(".spam.net") and path else "allow"))
    return host, path, rule, verdict


def test_addresses_match_plain_rules(spark):
    pick = random.Random(1)
    parts = ["http", "://", "A.ORG", "a.org", "b.a.org", "xa.org", "x.com", "spam.net", ".", "/", "/x/", "/x/1", "?q=/x/", "#", "é"]
    addresses = [None, "", "x", "https://spam.net/", "http://b.spam.net/a?b", "http://nospam.net/"]
    addresses += ["http://" + "".join(pick.choice(parts) for _ in range(pick.randint(0, 5))) for _ in range(3000)]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string").withColumn("host", F.lit(1))
    rules = spark.createDataFrame([*RULES, RULES[0]], "entry string, verdict string")
    listed = spark.createDataFrame([("spam.net/",)], "entry string")
    rows = urls.judge_addresses(pages, rules, listed).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: plain(u) for i, u in enumerate(addresses)}


def test_unwanted_sites_are_blocked_under_all_their_domains(spark, tmp_path):
    sites = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
    hosts = [f"{sub}{site}.example.{domain}" for sub in ("", "m.") for site in sites for domain in ("com", "net", "org")]
    rows = [(i, f"https://{host}/a") for i, host in enumerate([*hosts, "my-spam-farm.example.com"])]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.host: (r.listed, r.verdict) for r in jobs.judged_addresses(spark, str(tmp_path)).collect()}
    assert found.pop("my-spam-farm.example.com")[0] is None
    for host, (listed, verdict) in found.items():
        assert listed == host.removeprefix("m.") + "/"
        # A rule allows all of org, and rules come first.
        assert verdict == ("allow" if host.endswith(".org") else "block")


def test_digests_that_collide_are_told_apart(spark, monkeypatch):
    array = urls.DigestArray.build(spark.createDataFrame([("a.org/", "block")], "entry string, verdict string")).open()
    key = xxhash.xxh64_intdigest(b"a.org/")
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda text: key)
    assert array.longest([("a.org", "/"), ("b.org", "/")]) == [("a.org/", False), None]


def test_empty_lists_and_pages(spark):
    none = spark.createDataFrame([], "entry string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert urls.judge_addresses(pages, none, none).first().verdict == "allow"
    assert urls.judge_addresses(pages.limit(0), none, none).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    from tidelog.llm import vectors

    monkeypatch.setattr(vectors, "VECTOR_BLOCK", 200)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 20)
    pick = random.Random(6)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(8)]) for i in range(900)]
    rows += [(i, [0.5] * 8) for i in range(900, 1000)] + [(20, [0.5] * 8), (1001, None), (1002, [None] * 8)]
    rows += [(1020, [math.nan] * 8), (1040, [math.inf] * 8), (1060, [0.25] * 3), (None, [1.0] * 8), (1080, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(table, F.col("vec_id") % 20 == 0, k=5).collect()
    valid = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    expected = []
    for at, (query, q) in enumerate(valid):
        if query % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), i) for n, (i, v) in enumerate(valid) if n != at]
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_large_components_take_part_and_never_overflow(spark):
    from tidelog.llm import vectors

    pick = random.Random(2)
    sizes = (1.0, 2.0**20, 2.0**23, 2.0**26, 2.0**60)
    rows = [(i, [pick.uniform(-1, 1) * sizes[i % 5] for _ in range(32)]) for i in range(60)]
    found = vectors.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), k=4).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    expected = []
    for query, q in whole.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole.items() if i != query)[:4]
        expected += [(query, rank, i, -s if -s < 2**63 else None) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_near_ties_of_long_vectors_are_told_apart(spark):
    # Scores near 2**60 that differ by less than a double can hold, beside vectors without components.
    pick = random.Random(4)
    rows = []
    for i in range(600):
        a, b = pick.randrange(16), pick.randrange(16)
        rows.append((i, [2**29 + a, 2**29 + b, 2**29 + 31 - a - b]))
    table = spark.createDataFrame([(i, [x / 64 for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    expected = []
    for query, q in rows[::20]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query)[:2]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(table, F.col("vec_id") % 20 == 0, k=2).collect())) == sorted(expected)
    empty = spark.createDataFrame([(2, []), (1, []), (3, [])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k(empty, F.col("vec_id") == 1, k=5).collect())) == [(1, 1, 2, 0), (1, 2, 3, 0)]


def test_vectors_out_of_reach_are_not_read(monkeypatch):
    import numpy as np

    from tidelog.llm import vectors

    read = []
    scores = vectors._scores
    monkeypatch.setattr(vectors, "_scores", lambda *args: read.append(len(args[3])) or scores(*args))
    table = np.repeat(np.arange(1024), 4).reshape(-1, 4)
    queries, own = table[[1000, 1023, 7]], np.array([1000, 1023, -1])
    found = vectors.best_in_block(queries, table, own, np.arange(1024), 3)
    best = [(q, p, s) for group in found for q, p, s in zip(*map(np.ndarray.tolist, group), strict=True)]
    assert best == [(q, p, 4 * queries[q][0] * p) for q, places in enumerate([(1023, 1022, 1021), (1022, 1021, 1020), (1023, 1022, 1021)]) for p in places]
    # A cell holds 32 of the 1024 vectors: all of the best cell are read and none below it.
    assert sum(read) <= 3 * 32
