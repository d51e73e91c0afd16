"""Text quality classifier: a factorisation machine over words and structure.

A text becomes a sparse vector: its distinct words hashed to buckets, the share
of punctuation, capitals, digits, repeats and so on in logarithmic bins, and its
length and line count as metadata.  The machine scores

    w0 + sum(w_i x_i) + 1/2 sum_f((sum(v_if x_i))^2 - sum((v_if x_i)^2))

so all pairwise interactions cost time linear in the number of features.

Defined results: a null or empty text has only structure features and gets a
score like any other; rows that repeat get the same score; without any labelled
row every score is 0.5.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Batches, as_bytes, map_batches, slices, words

BUCKETS = 1 << 16
BINS = 24
FACTORS = 8
#: Labelled rows used for fitting, at most; chosen by a hash of their ids.
TRAINING_ROWS = 8_000
#: Documents scoring below are rejected.
THRESHOLD = 0.3

_MARKS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
_N_SHARES = 11
_STRUCTURE = _N_SHARES * BINS
_MAX_CACHED_WORDS = 500_000


class _Buckets(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = _STRUCTURE + zlib.crc32(word) % BUCKETS
        return value


def _structure(text: bytes) -> list[int]:
    """One bin for each structure statistic of the text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    tokens = text.split()
    n, chars = max(len(tokens), 1), max(int(counts[33:].sum()), 1)
    letters = max(int(counts[65:91].sum() + counts[97:123].sum()), 1)
    shares = (
        counts[_MARKS].sum() / chars,
        counts[ord("!")] / chars,
        counts[ord("|")] / n,
        counts[65:91].sum() / letters,
        counts[48:58].sum() / chars,
        (counts[ord(".")] + counts[ord(",")]) / n,
        sum(map(eq, tokens, tokens[1:])) / n,
        len(set(tokens)) / n,
        chars / n / 64,
        counts[10] / n,
    )
    bins = [min(BINS - 1, int(-2 * np.log2(s))) if s > 0 else BINS - 1 for s in map(float, shares)]
    bins.append(min(BINS - 1, int(np.log2(len(text) + 1))))
    return [i * BINS + max(b, 0) for i, b in enumerate(bins)]


def features(text: bytes, buckets: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; word features share a norm of one."""
    shape = _structure(text)
    found = set(words(text))
    index = np.fromiter((*shape, *map(buckets.__getitem__, found)), np.int32, len(shape) + len(found))
    value = np.full(len(index), 1 / np.sqrt(max(len(found), 1)), np.float32)
    value[: len(shape)] = 1 / np.sqrt(len(shape))
    return index, value


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of good quality for each row of features."""
        starts = np.cumsum([0, *(len(i) for i, _ in rows[:-1])])
        index = np.concatenate([i for i, _ in rows])
        value = np.concatenate([v for _, v in rows])
        scaled = self.factors[index] * value[:, None]
        pairs = np.add.reduceat(scaled, starts) ** 2 - np.add.reduceat(scaled**2, starts)
        z = self.bias + np.add.reduceat(self.linear[index] * value, starts) + 0.5 * pairs.sum(1)
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    @classmethod
    def fit(
        cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, step: float = 0.1
    ) -> FactorisationMachine:
        """Logistic loss, minimised by AdaGrad over small batches in a fixed random order."""
        random = np.random.default_rng(7)
        size = _STRUCTURE + BUCKETS
        model = cls(0.0, np.zeros(size, np.float32), random.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
        if not rows:
            model.factors[:] = 0
            return model
        seen_bias, seen_linear = 1e-6, np.full(size, 1e-6, np.float32)
        seen_factors = np.full((size, FACTORS), 1e-6, np.float32)
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), 64):
                picked = order[at : at + 64]
                some = [rows[i] for i in picked]
                error = (model.scores(some) - labels[picked]).astype(np.float32) / len(some)
                lengths = [len(i) for i, _ in some]
                starts = np.cumsum([0, *lengths[:-1]])
                index = np.concatenate([i for i, _ in some])
                value = np.concatenate([v for _, v in some])
                pull = np.repeat(error, lengths) * value
                own = model.factors[index] * value[:, None]
                totals = np.repeat(np.add.reduceat(own, starts), lengths, axis=0)
                used, place = np.unique(index, return_inverse=True)
                linear = np.bincount(place, pull, len(used)) + 1e-5 * model.linear[used]
                factors = np.zeros((len(used), FACTORS), np.float32)
                np.add.at(factors, place, pull[:, None] * (totals - own))
                factors += 1e-5 * model.factors[used]
                seen_linear[used] += linear**2
                seen_factors[used] += factors**2
                seen_bias += float(error.sum()) ** 2
                model.linear[used] -= step * linear / np.sqrt(seen_linear[used])
                model.factors[used] -= 0.5 * step * factors / np.sqrt(seen_factors[used])
                model.bias -= step * float(error.sum()) / seen_bias**0.5
        return model


def held_out() -> F.Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``training_rows`` labelled documents that are not held out."""
    sample = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training_rows)
    )

    def extract(batches: Batches) -> Batches:
        buckets = _Buckets()
        for batch in slices(batches):
            found = [features(t or b"", buckets) for t in as_bytes(batch.column(2)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([i for i, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))],
                ["doc_id", "label", "index", "value"],
            )

    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    rows = map_batches(labelled, extract, "doc_id long, label int, index array<int>, value array<float>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    sparse = [
        (i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(rows.column("index"), rows.column("value"), strict=True)
    ]
    return FactorisationMachine.fit(sparse, rows.column("label").to_numpy())


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """All columns of ``documents`` and ``quality_score``, from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")
    schema = documents.select("*", F.lit(0.0).alias("quality_score")).schema

    def score(batches: Batches) -> Batches:
        buckets = _Buckets()
        for batch in slices(batches):
            rows = [features(t or b"", buckets) for t in as_bytes(batch.column(at)).to_pylist()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(shared.value.scores(rows))], [*batch.schema.names, "quality_score"]
                )

    return map_batches(documents, score, schema)
