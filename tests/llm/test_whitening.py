import math
import random

import numpy as np
import pytest

from tidelog.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<double>, n int, whitened string"


def whole(vector, width):
    return [math.floor(1024 * c) + 100_000 for c in [*vector, *[0.0] * (width - len(vector))]]


def vectors(count, width, seed=3):
    pick = random.Random(seed)
    return [[pick.gauss(j, 1 + j / 3) for j in range(width)] for _ in range(count)]


def table(spark, rows, partitions=5):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(partitions)


def test_roots_of_the_secular_equation_give_exact_eigenvalues():
    random_ = np.random.default_rng(5)
    for width in (1, 2, 7, 40):
        spectrum = whitening.Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))
        rows = random_.normal(size=(90, width)) * np.logspace(0, -6, width)
        rows[:, width // 2] = rows[:, 0]  # an axis without variance
        rows[50:60] = rows[3]
        for row in rows:
            spectrum = whitening.absorb(spectrum, 1, row, np.zeros((0, width)))
        scatter = np.cov(rows.T, bias=True).reshape(width, width) * len(rows)
        top = max(spectrum.values[-1], 1e-300)
        assert np.abs(spectrum.values - np.linalg.eigvalsh(scatter)).max() < 1e-12 * top
        assert np.abs(spectrum.axes.T @ spectrum.axes - np.eye(width)).max() < 1e-12
        assert np.abs(spectrum.axes * spectrum.values @ spectrum.axes.T - scatter).max() < 1e-12 * top


def test_whitened_vectors_match_a_plain_eigendecomposition(spark):
    found = vectors(700, 12)
    rows = [*enumerate(found), (None, found[0]), (5, found[5]), (900, [1.5, 2.5])]
    odd = [(901, None), (902, [1.0, None]), (903, [math.nan]), (904, [math.inf] * 12)]
    out = whitening.whiten(table(spark, rows + odd)).collect()
    x = np.array([whole(v, 12) for _, v in rows])
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    deviation = {int(((n * row - sums) ** 2).sum()): i for i, row in enumerate(x)}
    assert len(out) == n and {r.n for r in out} == {n}
    got = np.array([r.whitened for r in out])
    expected = expected[[deviation[r.deviation] for r in out]]
    signs = np.sign((got * expected).sum(0))
    assert np.abs(got - signs * expected).max() < 1e-9
    assert np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-9 and out[0].identity_error < 1e-9
    assert np.allclose(out[0].explained, values[:-9:-1] / values.sum(), rtol=1e-9)
    assert sorted(r.vec_id or -1 for r in out) == sorted(i if i else -1 for i, _ in rows)


@pytest.mark.parametrize("count", [1, 2, 3])
def test_axes_without_variance_are_null(spark, count):
    out = whitening.whiten(table(spark, [(i, [float(i), 7.0, -float(i)]) for i in range(count)])).collect()
    assert all((r.whitened[0] is None) == (count == 1) and r.whitened[1:] == [None, None] for r in out)
    assert len(out) == count and out[0].identity_error < 1e-9


def test_large_components_are_summed_exactly(spark):
    rows = [(i, [float(i) * 2.0**70, i * 3.0]) for i in range(4)] + [(9, [2.0**31, 1.0])]
    out = {r.vec_id: r for r in whitening.whiten(table(spark, rows)).collect()}
    assert [out[i].deviation for i in range(4)] == [None] * 4
    x = [whole(v, 2) for v in ([2.0**31, 1.0], [2.0**31 + 1, 5.0])]
    small = {r.vec_id: r for r in whitening.whiten(table(spark, [(0, [2.0**31, 1.0]), (1, [2.0**31 + 1, 5.0])])).collect()}
    assert small[0].deviation == sum((2 * a - a - b) ** 2 for a, b in zip(*x, strict=True))


def test_empty_table(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None), (2, [])])).count() == 0


def test_job_returns_one_row_for_each_axis(spark, sf_small):
    rows = jobs.whitened_vectors(spark, sf_small).collect()
    assert {r.component for r in rows} == set(range(1, 9)) and len(rows) == 8 * rows[0].n
    assert rows[0].identity_error < 1e-4 and 0 < sum({r.explained for r in rows}) < 1
