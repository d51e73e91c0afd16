import hashlib
import random

import pytest

from tidelog.llm.tries import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows, extra=()):
    found = {}
    for conv_id, *turn in rows:
        if conv_id is not None:
            found.setdefault(conv_id, []).append(turn)
    for conv_id in extra:
        found.setdefault(conv_id, [])
    paths = {
        c: [(r or "", t or "") for _, r, t, _ in sorted(turns, key=lambda x: (x[0] is not None, x[0]))]
        for c, turns in found.items()
    }
    nodes = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(c)
    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in members if tuple(paths[c]) == node)))
        parent = min(nodes[node[:-1]]) if node else None
        out.append((min(members), len(node), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, rows, extra=None):
    extra = extra and spark.createDataFrame([(i,) for i in extra], "conv_id long")
    return sorted(map(tuple, conversation_trie(spark.createDataFrame(rows, TURNS), extra).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    pick = random.Random(seed)
    rows = []
    for conv_id in range(160):
        length = pick.choice((0, 1, 2, 4, 5, 8, 9, 13))
        rows += [(conv_id, turn, pick.choice("ua"), "é" * pick.choice((3, 3, 3, 5)), "x") for turn in range(length)]
    # One conversation that many others repeat, whole or in part, and one far longer than the rest.
    whole = [("ua"[t % 2], f"turn {t}") for t in range(11)]
    rows += [(c, t, *whole[t], "x") for c in range(1000, 1100) for t in range(11 - c % 3)]
    rows += [(5000, t, "u", str(t % 7), "x") for t in range(400)]
    pick.shuffle(rows)
    assert trie(spark, rows, range(5, 9)) == brute_force(rows, range(5, 9))


def test_nulls_repeated_turns_and_missing_ids(spark):
    rows = [(1, 0, "u", "a", None), (1, None, None, None, None), (2, None, "", "", None), (2, 5, "u", "a", None)]
    rows += [(3, 1, "u", "a", None), (3, 1, "u", "a", None), (None, 0, "u", "a", None)]
    assert trie(spark, rows) == brute_force(rows)


def test_snapshots_taken_after_every_turn(spark):
    rows = [(c, t, "u", f"turn {t}", None) for c in range(1, 60) for t in range(c)]
    assert trie(spark, rows) == brute_force(rows)


def test_empty_tables(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [7, 3]) == brute_force([], [7, 3])
