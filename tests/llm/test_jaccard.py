import random

from tests.llm.corpus import documents, sentence
from tidelog.llm import jaccard
from tidelog.llm.components import connected_components
from tidelog.llm.text import words


def brute_force(texts, ids):
    sets = []
    for text in texts:
        found = words((text or "").encode())
        width = min(5, len(found))
        sets.append({tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set())
    n = len(texts)
    linked = [
        [i != j and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for j in range(n)]
        for i in range(n)
    ]
    names = list(range(n))
    for i in range(n):
        for j in range(n):
            if linked[i][j]:
                names = [min(names[i], names[j]) if x in (names[i], names[j]) else x for x in names]
    return {ids[i]: (ids[names[i]], sum(linked[i])) for i in range(n)}


def near_copy(text, seed, edits):
    pick, found = random.Random(seed), text.split()
    for _ in range(edits):
        found[pick.randrange(len(found))] = "edit" + str(pick.randrange(10**6))
    return " ".join(found)


def corpus():
    base, other = sentence(1, 200), sentence(2, 120)
    texts = [base, base.upper() + "!", other, None, "", "one two", "One, two", "one two three", sentence(9, 3000)]
    texts += [near_copy(base, s, s % 5) for s in range(150)]
    texts += [near_copy(other, s, 1 + s % 3) for s in range(20)]
    return texts + [sentence(100 + s, 40) for s in range(60)]


def test_links_and_classes_match_brute_force(spark):
    texts = corpus()
    rows = jaccard.jaccard_join(documents(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == brute_force(texts, list(range(len(texts))))


def test_a_chain_of_loosely_similar_documents_compares_few_blocks(spark):
    stream = sentence(4, 12_000).split()
    texts = [" ".join(stream[at : at + 100]) for at in range(0, 11_900, 20)]
    texts += [near_copy(texts[300], s, 1) for s in range(3)]
    docs = documents(spark, texts)
    rows = jaccard.jaccard_join(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == brute_force(texts, list(range(len(texts))))
    signed = jaccard._signatures(docs, 0.8)
    members = signed.selectExpr("key", "0L AS pool", "500L AS blocks", "pmod(xxhash64(key), 500L) AS own")
    compared = jaccard._blocks_to_compare(members, signed).selectExpr("sum(size(others))").first()[0]
    assert compared < 500 * 500 / 20


def test_keeps_one_of_each_class_with_all_columns(spark):
    texts = corpus()
    docs = documents(spark, texts)
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in brute_force(texts, list(range(len(texts)))).values()})


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = sentence(3, 30)
    rows = jaccard.jaccard_join(documents(spark, [text, text, text, "other words"], [4, 4, None, None])).collect()
    found = sorted((r.doc_id or -1, r.class_id or -1, r.n_links) for r in rows)
    assert found == [(-1, -1, 0), (-1, 4, 2), (4, 4, 2), (4, 4, 2)]
    assert jaccard.jaccard_join(documents(spark, [])).count() == 0


def test_prefix_shortens_to_the_target():
    assert jaccard.prefix_depth(0.8, trees=20, depth=8, recall=0.9999) == 4
    assert jaccard.prefix_depth(0.95, trees=20, depth=8, recall=0.9999) == 8


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted([(i, 0) for i in range(41)] + [(100 + i, 100) for i in range(30)])


def test_one_row_of_each_class_stays(spark):
    base = sentence(8, 100)
    texts = [base, base, near_copy(base, 1, 1), near_copy(base, 2, 1), sentence(9, 50), sentence(9, 50), "alone"]
    docs = documents(spark, texts, [4, 4, None, 7, None, None, 1])
    docs = docs.selectExpr("*", "1 AS key", "2 AS `a.b`", "3 AS document")
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == sorted([(4, base), (-1, texts[4]), (1, "alone")])
