"""Gradient-boosted trees over dense features of any number of examples.

Spark keeps the examples in blocks.  For each level of a tree, tasks add up how the
loss changes with every feature, and only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidelog.session import ship_package

_BINS = 17
_BLOCK_ROWS = 50_000
#: Fewer rows than this are not worth a task of their own.
_TASK_ROWS = 1000


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; each node compares one feature with a threshold."""

    depth: int = 3
    bias: float = 0.0
    #: For each tree: feature and threshold of every inner node, value of every leaf.
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _nodes(self, rows: np.ndarray, features: np.ndarray, limits: np.ndarray, level: int) -> np.ndarray:
        """The node of this level that each row comes to, counted from the level's first."""
        node = np.zeros(len(rows), np.int64)
        for _ in range(level):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
        return node - (2**level - 1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        z = np.full(len(rows), self.bias)
        for features, limits, values in self.trees:
            z += values[self._nodes(rows, features, limits, self.depth)]
        return 1 / (1 + np.exp(-z))

    @classmethod
    def fit(cls, examples: DataFrame, trees: int = 40, depth: int = 3, step: float = 0.3) -> BoostedTrees:
        """Newton steps on the logistic loss; thresholds lie halfway between quantiles of each feature.

        ``examples`` has ``features`` (array of doubles), ``label`` (boolean) and ``count``, the
        number of examples that are alike.  It is read several times, so it should be persisted.
        """
        ship_package(examples.sparkSession)
        width = len(examples.first().features)
        marks = [i / (_BINS - 1) for i in range(_BINS)]
        different, total, right, *quantiles = examples.agg(
            F.count("*"),
            F.sum("count"),
            F.sum(F.col("label").cast("long") * F.col("count")),
            *(F.percentile(F.col("features")[i], marks, F.col("count")) for i in range(width)),
        ).first()
        quantiles = [np.unique(q) for q in quantiles]
        limits = [(q[1:] + q[:-1]) / 2 if len(q) > 1 else q for q in quantiles]

        def blocks_of(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for some in batched(rows, _BLOCK_ROWS):
                columns = np.array([r.features for r in some], float).T
                bins = [np.searchsorted(cut, c, "left") for cut, c in zip(limits, columns, strict=True)]
                labels, counts = np.array([(r.label, r["count"]) for r in some]).T
                yield np.stack(bins, 1).astype(np.uint8), labels, counts

        tasks = min(examples.sparkSession.sparkContext.defaultParallelism, different // _TASK_ROWS + 1)
        blocks = examples.select("features", "label", "count").rdd.coalesce(tasks).mapPartitions(blocks_of).persist()
        share = np.clip(right / total, 1e-3, 1 - 1e-3)
        # Fitted on bins: a row lies above a feature's threshold k if its bin does.
        model = cls(depth, float(np.log(share / (1 - share))))
        for _ in range(trees):
            features, chosen = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
            for level in range(depth):
                sums = blocks.map(model._summing(features, chosen, level)).reduce(np.add)
                values = []
                for at, (g, h) in enumerate(sums.swapaxes(0, 1), 2**level - 1):
                    all_g, all_h = g[0].sum(), h[0].sum()
                    left_g, left_h = np.cumsum(g, 1)[:, :-1], np.cumsum(h, 1)[:, :-1]
                    right_g, right_h = all_g - left_g, all_h - left_h
                    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - all_g**2 / (all_h + 1)
                    f, k = np.unravel_index(gain.argmax(), gain.shape)
                    if gain[f, k] > 1e-6:
                        features[at], chosen[at] = f, k
                        values += [left_g[f, k] / (left_h[f, k] + 1), right_g[f, k] / (right_h[f, k] + 1)]
                    else:
                        values += [all_g / (all_h + 1), 0.0]
            model.trees.append((features, chosen, step * np.array(values)))
        blocks.unpersist()
        real = [np.array([limits[f][int(k)] if k < np.inf else k for f, k in zip(*t[:2], strict=True)]) for t in model.trees]
        return cls(depth, model.bias, [(f, cut, v) for (f, _, v), cut in zip(model.trees, real, strict=True)])

    def _summing(self, features: np.ndarray, limits: np.ndarray, level: int):
        """Slope and curvature of the loss in a block, by node of the level, feature and bin."""

        def sums(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
            bins, labels, counts = block
            p = self.probabilities(bins)
            width, nodes = bins.shape[1], self._nodes(bins, features, limits, level)
            cells = ((nodes[:, None] * width + np.arange(width)) * _BINS + bins).ravel()
            shape = (2**level, width, _BINS)
            both = (counts * (labels - p), counts * p * (1 - p))
            return np.stack([np.bincount(cells, np.repeat(w, width), np.prod(shape)).reshape(shape) for w in both])

        return sums
