import hashlib
import random

import pytest

from tests.llm.corpus import documents, sentence
from tidelog.llm import repeats


def plain(texts, ids):
    """What each document keeps, by looking every string up."""
    last = 2**63 - 1
    data = [(last if i is None else i, (t or "").encode()) for i, t in zip(ids, texts, strict=True)]
    first = {}
    for i, text in data:
        for s in range(len(text) - 99):
            string = text[s : s + 100]
            first[string] = min(first.get(string, (i, s)), (i, s))
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for s in range(len(text) - 99):
            if first[text[s : s + 100]] < (i, s):
                gone[s : s + 100] = b"\1" * 100
        runs = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        out.append((len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("hot", "starts"), [(1000, 400_000), (3, 700)])
def test_matches_plain_lookup(spark, monkeypatch, hot, starts):
    monkeypatch.setattr(repeats, "HOT", hot)
    monkeypatch.setattr(repeats, "STARTS", starts)
    pick = random.Random(8)
    passages = [sentence(s, 25 + s) for s in range(6)]
    texts = [None, "", "é" * 49, "é" * 50, "é" * 51, "é" * 120, "ab" * 200, "ba" * 90, "x" * 99]
    for i in range(120):
        parts = [sentence(100 + i, pick.randint(0, 30))]
        parts += [pick.choice(passages)[pick.randint(0, 40) :] for _ in range(pick.randint(0, 3))]
        pick.shuffle(parts)
        texts.append(pick.choice([" ", "", "\n"]).join(parts))
    texts += texts[20:30]
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    ids[-1] = None
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts, ids)).collect()}
    assert len(rows) == len(texts)
    for i, (size, removed, runs, kept) in zip(ids, plain(texts, ids), strict=True):
        r = rows[i]
        assert (r.n_bytes, sum(s.n for s in r.spans), len(r.spans), bytes(r.kept)) == (size, removed, runs, kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_periodic_text_that_no_other_document_shares(spark):
    texts = [sentence(1, 40) + "Orre " * 300, sentence(2, 13) * 9, sentence(3, 19000) + sentence(4, 9) * 6, sentence(5, 90)]
    texts += ["q" * n for n in (100, 101)] + [sentence(6, 12) + "z" * 65_600]
    rows = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, (*_, kept) in enumerate(plain(texts, range(len(texts)))):
        assert rows[i] == kept


def test_equal_strings_of_one_run_are_found_where_places_restart():
    for before in range(65_536 - 260, 65_536 + 20, 7):
        text = sentence(before, 20_000).encode()[:before] + sentence(7, 9).encode()[:40] * 5
        strings = {}
        for start in range(before, len(text) - repeats.LENGTH + 1):
            strings.setdefault(text[start : start + repeats.LENGTH], []).append(start)
        first, count, anchor, again = repeats.anchors(text)
        for starts in strings.values():
            runs = {int(r) for r in first.searchsorted(starts, "right") - 1}
            assert len(starts) == 1 or len(runs) > 1 or again[runs.pop()]
        assert count.sum() == len(text) - repeats.LENGTH + 1 and len(anchor) == len(first)


def test_repeated_rows_and_empty_table(spark):
    text = sentence(1, 60)
    rows = repeats.remove_repeats(documents(spark, [text, text, text], [3, 3, 4])).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in rows) == [(3, len(text)), (3, len(text)), (4, 0)]
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
