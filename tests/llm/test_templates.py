from pyspark.sql import functions as F

from tests.llm.corpus import documents, sentence
from tidelog.llm.templates import drop_recurring_lines


def test_recurring_templates_stay_in_their_first_document_only(spark):
    passage = sentence(1, 60).split()
    changed = [*passage]
    changed[30] = "other"
    shuffled = [*passage[:3], *sentence(2, 57).split()]
    texts = [
        "own line one here\nLicensed under the terms of version 2.0",
        "Licensed under the terms of version 4.17\nown line two here\n\nthe end",
        " ".join(passage),
        " ".join(changed) + "\n" + " ".join(shuffled) + "\nthe end",
        None,
        "",
        "Licensed under the terms of version 9",
        "a b c d\na b c d",
    ]
    docs = documents(spark, texts)
    out = {r.doc_id: r for r in drop_recurring_lines(docs, counts=True).collect()}
    assert out[0].text == texts[0] and out[2].text == texts[2] and out[7].text == texts[7]
    assert out[1].text == "own line two here\n\nthe end" and (out[1].n_lines, out[1].n_dropped) == (4, 1)
    assert out[3].text == " ".join(shuffled) + "\nthe end"
    assert out[4].text is None and out[5].text == ""
    assert drop_recurring_lines(docs).columns == docs.columns


def test_short_notices_recur_whatever_name_they_hold(spark):
    names = [sentence(s, 2).title() for s in range(100, 140)]
    texts = [
        f"{sentence(i, 9)}\nCopyright {1990 + i} {name}. All rights reserved.\nPosted by {name} in Sports\nPosted by {name.split()[0]}"
        for i, name in enumerate(names)
    ]
    # Too few documents hold these.
    texts += [f"seen near {name} last night" for name in names[:5]]
    out = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, texts)).collect()}
    assert out[0] == texts[0]
    assert all(out[i] == sentence(i, 9) for i in range(1, 40))
    assert all(out[i] == texts[i] for i in range(40, 45))


def test_shared_lines_of_many_documents_against_a_plain_count(spark):
    pool = [sentence(s, 6 + s % 5) for s in range(40)]
    texts = ["\n".join(pool[(i * 7 + j * j) % 40] for j in range(i % 6)) for i in range(200)]
    seen: dict[str, int] = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            seen.setdefault(line, i)
    expected = ["\n".join(x for x in t.split("\n") if not x or seen[x] == i) for i, t in enumerate(texts)]
    out = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == expected


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["one two three", "one two three", "one two three"], [3, 3, None]).withColumn("dropped", F.lit(1))
    assert sorted(r.text for r in drop_recurring_lines(docs).collect()) == ["", "one two three", "one two three"]
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_rows_of_numbers_are_dropped_only_as_exact_copies(spark):
    tables = [
        "year month day\n2019 12 7\n| 3 | 4 | 5 |\nBerlin 3.4 12",
        "1987 3 55\n2020 1 1\n| 8 | 4 | 5 |\nBerlin 17 9\n2019 12 7",
        "2024 6 30\n12 1 1",
    ]
    out = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, tables)).collect()}
    assert out == {0: tables[0], 1: tables[1].removesuffix("\n2019 12 7"), 2: tables[2]}


def test_very_long_texts_and_columns_of_any_name(spark):
    text = "\n".join(sentence(s, 8) for s in range(40_000))
    docs = documents(spark, [text, text + "\nown words of this one"]).withColumns({"key": F.lit(1), "a.b": F.lit(2), "document": F.lit(3)})
    out = drop_recurring_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {0: text, 1: "own words of this one"}
