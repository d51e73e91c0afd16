import random

import numpy as np

from tests.llm.corpus import documents, sentence
from tidelog.llm.quality import THRESHOLD, FactorisationMachine, fit_quality, held_out, score_quality


def made_up_corpus():
    """Good prose, and shouting or repetition marked as bad."""
    pick = random.Random(3)
    texts, labels = [], []
    for i in range(600):
        text = sentence(i, pick.randint(10, 120))
        bad = i % 4 == 0
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 8 else " ".join(text.split()[:2] * 30)
        texts.append(text)
        labels.append((i, 0 if bad else 1))
    return texts, labels


def test_held_out_accuracy_and_odd_rows(spark):
    texts, labels = made_up_corpus()
    table = spark.createDataFrame([*labels, (None, 1), (5, None), (10**6, 0)], "doc_id long, quality int")
    docs = documents(spark, [*texts, None, ""], [*range(len(texts)), None, 10**6 + 1])
    model = fit_quality(docs, table)
    scored = score_quality(docs, model)
    assert scored.columns == [*docs.columns, "quality_score"]
    rows = scored.withColumn("held", held_out()).collect()
    assert len(rows) == len(texts) + 2 and all(0 <= r.quality_score <= 1 for r in rows)
    truth = dict(labels)
    right = [(r.quality_score >= THRESHOLD) == truth[r.doc_id] for r in rows if r.held and r.doc_id in truth]
    assert len(right) > 80 and np.mean(right) > 0.95


def test_linear_time_score_equals_all_pairs():
    random_ = np.random.default_rng(1)
    model = FactorisationMachine(0.2, random_.normal(size=50), random_.normal(size=(50, 4)) / 5)
    index, value = np.array([3, 8, 20, 41]), np.array([0.5, 1.0, -0.3, 0.7])
    z = 0.2 + model.linear[index] @ value
    for a in range(4):
        for b in range(a):
            z += model.factors[index[a]] @ model.factors[index[b]] * value[a] * value[b]
    assert np.isclose(model.scores([(index, value)])[0], 1 / (1 + np.exp(-z)))


def test_without_labels_every_score_is_a_half(spark):
    docs = documents(spark, ["a b", None])
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.quality_score for r in score_quality(docs, model).collect()] == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).count() == 0
