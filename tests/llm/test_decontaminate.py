import re

from tests.llm.corpus import documents, sentence
from tidelog.llm.decontaminate import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    found = lower_words(text)
    hit, ids = set(), set()
    for item, item_text in items:
        words = lower_words(item_text)
        size = min(window, len(words))
        for a in range(len(words) - size + 1 if words else 0):
            for b in range(len(found) - size + 1):
                if found[b : b + size] == words[a : a + size]:
                    hit |= set(range(b, b + size))
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


def cases():
    passage = sentence(1, 30)
    items = [(1, passage), (2, "The ONE-word"), (3, sentence(2, 14) + " " + passage[:60]), (4, None), (5, "--"), (2, "é ü")]
    words = passage.split()
    texts = [
        None,
        "",
        "!!!",
        sentence(3, 50) + " " + " ".join(words[4:16]).upper() + ", " + sentence(4, 9),
        " ".join(words[:9]),
        " ".join(words[5:15] * 3),
        "x the one word É é ü",
        passage + "\n" + passage,
        sentence(5, 4000) + " " + " ".join(words[20:]),
        sentence(2, 14),
    ]
    return texts, items


def test_matches_brute_force_with_any_number_of_automata(spark, monkeypatch):
    texts, items = cases()
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(documents(spark, texts), table, 10).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == [expected(t, items, 10) for t in texts]
    # The same from automata that hold few items each.
    from tidelog.llm import decontaminate

    parts = decontaminate.benchmark_automata
    monkeypatch.setattr(decontaminate, "benchmark_automata", lambda i, w: parts(i, w, part_words=20))
    assert find_contamination(documents(spark, texts), table, 10).collect() == rows


def test_small_alphabet_matches_brute_force(spark):
    import random

    pick = random.Random(5)
    items = [(i, " ".join(pick.choice("ab") for _ in range(pick.randint(1, 9)))) for i in range(12)]
    texts = [" ".join(pick.choice("abc") for _ in range(40)) for _ in range(60)]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(documents(spark, texts), table, 6).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == [expected(t, items, 6) for t in texts]


def test_cuts_passages_and_keeps_clean_rows(spark):
    texts, items = cases()
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    kept = {r.doc_id: r for r in remove_contamination(docs, table).collect()}
    assert kept[3].text == sentence(3, 50) + " , " + sentence(4, 9)
    assert kept[0].text is None and kept[1].text == "" and kept[4].text == texts[4]
    assert 7 not in kept and 5 not in kept
    assert kept[8].text == sentence(5, 4000) + " "
    assert remove_contamination(docs, table).columns == docs.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents(spark, ["a b"]), none).first().n_hit == 0
    assert find_contamination(documents(spark, []), none).count() == 0
