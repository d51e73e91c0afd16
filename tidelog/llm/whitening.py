"""Whitening of embeddings by an incremental eigendecomposition.

Every component c becomes the whole number floor(scale * c) + offset.  The covariance of
these vectors is never summed up directly; its eigenvalues and eigenvectors (a
spectrum) are kept up to date instead:

1. Each partition centres its rows a block at a time.  A triangular factor turns the
   block into at most one direction for each dimension, with the same scatter, and the
   shift of the mean adds one more.  Each direction is a rank-one update: the new
   eigenvalues are the roots of the secular equation, after deflation of directions
   that don't change and of equal eigenvalues.
2. The partitions' spectra are merged a few at a time, each axis of one being a
   rank-one update of the other.
3. A last pass projects all rows on the axes found (Rayleigh-Ritz), which removes
   what rounding left, and another one measures how white the result is.

Only spectra and sums of the size of the dimensions squared ever leave a task.

Defined results: rows whose vector is null or holds a null or non-finite component are
left out; missing components of shorter vectors count as zero; null ids and rows that
repeat are rows of their own.  A component along which the vectors don't vary can't be
whitened and is null.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, map_batches, slices
from tidelog.session import checkpoint_root

#: Rows centred and reduced together; the result does not depend on it.
BLOCK = 4_096
#: Partial results merged in one task.
FAN_IN = 32
#: Whole numbers below this are summed and squared as 64-bit ones, others as Python's.
_SMALL = 2.0**40
_EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    """Count, mean and scatter of some vectors, the scatter as rising eigenvalues and their unit vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray


class Fit(NamedTuple):
    """What whitening needs: exact count and sums, axes by falling variance, and their variances."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``poles[i] - root[j]`` for the roots of 1 + sum(weights / (poles - t)) = 0.

    One root lies between each pole and the next, the last one within the sum of weights
    above the last pole.  Each is sought from its nearer pole, which keeps small distances exact.
    """
    span = np.append(np.diff(poles), weights.sum() * (1 + 4 * _EPS))
    half = span / 2
    left = 1 + (weights[:, None] / (poles[:, None] - poles - half)).sum(0) > 0
    left[-1] = True
    gaps = poles[:, None] - np.where(left, poles, np.append(poles[1:], 0))
    near, far = np.where(left, 0, -span), np.where(left, span, 0)
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    high[-1] = span[-1]
    below = np.tri(len(poles), dtype=bool).T  # poles at or below each root
    at = (low + high) / 2
    for _ in range(100):
        distance = gaps - at
        terms = weights[:, None] / distance
        value = 1 + terms.sum(0)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Next guess: the root of the function with one pole on each side that has the same value and slopes.
        slopes = terms / distance
        slope_below = (slopes * below).sum(0)
        slope_above = slopes.sum(0) - slope_below
        to_near, to_far = near - at, far - at
        a = (to_near + to_far) * value - to_near * to_far * (slope_below + slope_above)
        b = to_near * to_far * value
        c = value - to_near * slope_below - to_far * slope_above
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        guess = at + step
        done = (np.abs(value) <= 8 * _EPS * (1 + np.abs(terms).sum(0))) | (np.abs(step) <= 2 * _EPS * np.abs(at))
        if done.all():
            break
        at = np.where(done, at, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
    return gaps - at


def rank_one_update(values: np.ndarray, axes: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and axes after adding the outer product of ``direction`` with itself."""
    z = axes.T @ direction
    size = z @ z
    tolerance = 8 * _EPS * max(values[-1], size)
    values, axes = values.copy(), axes.copy()
    # Deflation: of equal eigenvalues' axes only one need point along the direction...
    for i in np.flatnonzero(np.diff(values) <= tolerance):
        length = math.hypot(z[i], z[i + 1])
        if length:
            cos, sin = z[i + 1] / length, z[i] / length
            turned = cos * axes[:, i] - sin * axes[:, i + 1]
            axes[:, i + 1] = sin * axes[:, i] + cos * axes[:, i + 1]
            axes[:, i], z[i], z[i + 1] = turned, 0, length
    # ... and axes across it stay as they are.
    moved = np.flatnonzero(np.abs(z) * math.sqrt(size) > tolerance)
    if len(moved):
        poles = values[moved]
        distance = secular_roots(poles, z[moved] ** 2)
        between = poles[:, None] - poles
        np.fill_diagonal(between, -1)
        # The direction for which the computed roots are exact keeps the new axes at right angles.
        exact = np.sqrt(np.abs((distance / between).prod(1)))
        turn = np.copysign(exact, z[moved])[:, None] / distance
        axes[:, moved] = axes[:, moved] @ (turn / np.sqrt((turn * turn).sum(0)))
        values[moved] = poles - np.diag(distance)
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


def absorb(spectrum: Spectrum, n: int, mean: np.ndarray, directions: np.ndarray) -> Spectrum:
    """The spectrum with ``n`` more vectors, given by their mean and by rows with the same scatter around it."""
    shift = mean - spectrum.mean
    total = spectrum.n + n
    values, axes = spectrum.values, spectrum.axes
    for direction in (*directions, shift * math.sqrt(spectrum.n * n / total)):
        if direction.any():
            values, axes = rank_one_update(values, axes, direction)
    return Spectrum(total, spectrum.mean + shift * (n / total), values, axes)


def _vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows take part, and their components."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), width))
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(1)
    return usable, out[usable]


def _whole(vectors: np.ndarray, scale: int, offset: int) -> np.ndarray:
    """floor(scale * c) + offset, exactly."""
    if (np.abs(vectors) * scale < _SMALL).all():
        return np.floor(vectors * scale).astype(np.int64) + offset
    exact = [[int(c) * scale if abs(c) >= 2**52 else math.floor(c * scale) for c in row] for row in vectors.tolist()]
    return np.array(exact, object).reshape(vectors.shape) + offset


def _centred(whole: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - S, exactly."""
    if whole.dtype != object and n * _SMALL < 2.0**62:
        return n * whole - np.array(sums, np.int64)
    return whole.astype(object) * n - np.array(sums, object)


def _squares(centred: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row, or None where it does not fit 64 bits."""
    if centred.dtype != object and centred.size:
        if float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2.0**62:
            return (centred * centred).sum(1).tolist()
    exact = (sum(c * c for c in row) for row in centred.tolist())
    return [value if value < 2**63 else None for value in exact]


def _merged(rows: DataFrame, partial: Callable[[Batches], object], merge: Callable):
    """The partial results of all partitions as one, merged in a tree; None without rows."""

    def start(batches: Batches) -> Batches:
        yield _state(partial(batches))

    def join(batches: Batches) -> Batches:
        found = None
        for batch in batches:
            for state in map(pickle.loads, batch.column(0).to_pylist()):
                found = state if found is None else merge(found, state)
        yield _state(found)

    def _state(found) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([] if found is None else [pickle.dumps(found)], pa.binary())], ["state"])

    parts = map_batches(rows, start, "state binary").checkpoint()
    while (count := parts.count()) > 1:
        parts = map_batches(parts.repartition(-(-count // FAN_IN)), join, "state binary").checkpoint()
    last = parts.first()
    return last and pickle.loads(last[0])


def _add(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b, strict=True))


def fit_whitening(embeddings: DataFrame, scale: int = 1024, offset: int = 100_000) -> Fit | None:
    """Axes and variances of all vectors; None if no vector takes part."""
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("embedding").cast("array<double>").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if width < 1:
        return None

    def update(batches: Batches):
        sums, spectrum = None, None
        for batch in slices(batches, BLOCK):
            whole = _whole(_vectors(batch.column(0), width)[1], scale, offset)
            if not len(whole):
                continue
            total = np.array(whole.sum(0).tolist(), object)
            vectors = whole.astype(float)
            mean = vectors.mean(0)
            if spectrum is None:
                sums, spectrum = 0, Spectrum(0, mean, np.zeros(width), np.eye(width))
            sums = sums + total
            spectrum = absorb(spectrum, len(whole), mean, np.linalg.qr(vectors - mean, mode="r"))
        return spectrum and (sums, spectrum)

    def merge(a: tuple, b: tuple) -> tuple:
        other = b[1]
        directions = np.sqrt(np.maximum(other.values, 0))[:, None] * other.axes.T
        return a[0] + b[0], absorb(a[1], other.n, other.mean, directions)

    found = _merged(rows, update, merge)
    if found is None:
        return None
    sums, (n, _, _, axes) = found[0].tolist(), found[1]
    axes = np.linalg.qr(axes)[0]

    def project(batches: Batches):
        scatter = np.zeros((width, width))
        for batch in slices(batches, BLOCK):
            whole = _whole(_vectors(batch.column(0), width)[1], scale, offset)
            along = (_centred(whole, n, sums) / n).astype(float) @ axes
            scatter += along.T @ along
        return (scatter,)

    variances, turn = np.linalg.eigh(_merged(rows, project, _add)[0] / n)
    return Fit(n, sums, (axes @ turn)[:, ::-1], variances[::-1], float(variances.sum()))


def whiten(embeddings: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """One row for each vector that takes part, whitened on the axes of largest variance.

    Returns ``vec_id``; ``n``, the number of vectors; ``deviation``, the exact sum over
    dimensions of (n * x - S)^2 for the sums S, null if it does not fit 64 bits;
    ``whitened``, at most ``components`` values; ``explained``, each component's share of
    the variance; and ``identity_error``, the largest entry by which the covariance of the
    whitened vectors misses the identity.
    """
    fit = fit_whitening(embeddings, scale, offset)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    n, sums, axes, variances, total = fit
    axes, variances = axes[:, :components], variances[:components]
    width = len(sums)
    varies = variances > width * _EPS * total
    spread = np.where(varies, np.sqrt(np.where(varies, variances, 1)), np.nan)

    def rows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        usable, vectors = _vectors(column, width)
        centred = _centred(_whole(vectors, scale, offset), n, sums)
        return usable, centred, (centred / n).astype(float) @ axes / spread

    def measure(batches: Batches):
        total, products = np.zeros(len(spread)), np.zeros((len(spread), len(spread)))
        for batch in slices(batches, BLOCK):
            white = rows_of(batch.column(1))[2]
            total, products = total + white.sum(0), products + white.T @ white
        return total, products

    def transform(batches: Batches) -> Batches:
        for batch in slices(batches, BLOCK):
            usable, centred, white = rows_of(batch.column(1))
            values = pa.array(white.ravel(), from_pandas=True)
            starts = pa.array(np.arange(len(white) + 1) * len(spread), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).filter(pa.array(usable)),
                    pa.array(_squares(centred), pa.int64()),
                    pa.ListArray.from_arrays(starts, values),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    mean, products = (part / n for part in _merged(rows, measure, _add))
    off = np.abs(products - np.outer(mean, mean) - np.eye(len(spread)))[np.ix_(varies, varies)]
    return map_batches(rows, transform, "vec_id long, deviation long, whitened array<double>").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*(F.lit(float(v / total if total else 0)) for v in variances)).alias("explained"),
        F.lit(float(off.max(initial=0))).alias("identity_error"),
    )
