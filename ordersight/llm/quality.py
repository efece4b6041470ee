"""Scoring the quality of texts by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm import text as tx
from ordersight.llm.training import labelled_sample

BITS = 18
MODEL = "feature int, weight float"
SCORES = "doc_id long, score double"

#: Letters, digits and all bytes beyond ASCII make up words; other marks make up tokens of their own.
KIND = np.full(256, 2, dtype=np.uint8)
KIND[tx.SPACES] = 0
KIND[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = 1


def features(column: pa.Array, roll: tx.RollingHash) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: number of rows, then row, feature and value of what is not zero.

    Features are hashed tokens and pairs of neighbours. The second of two equal
    neighbours reads as "again", so repetition looks alike whatever is repeated.
    Values are damped counts, scaled to a length of 1 for each text.
    """
    for first, stop, data, bounds in tx.slices(column):
        kind = KIND[data]
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[bounds] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        ink = kind[starts] > 0
        starts, ends = starts[ink], ends[ink]
        rows = np.searchsorted(bounds, starts, "right") - 1
        codes = roll.words(data, starts, ends)
        follows = rows[1:] == rows[:-1]
        second = np.where(codes[1:] == codes[:-1], np.uint64(1), codes[1:])
        before = np.where(second == 1, np.uint64(1), codes[:-1])
        pairs = tx.mix(before * np.uint64(3) + second)[follows]
        row = np.r_[rows, rows[1:][follows]]
        key = (row.astype(np.uint64) << np.uint64(BITS)) | (np.r_[codes, pairs] >> np.uint64(64 - BITS))
        key, n = np.unique(key, return_counts=True)
        row = (key >> np.uint64(BITS)).astype(np.int64)
        value = 1 + np.log(n)
        length = np.sqrt(np.bincount(row, value * value, stop - first))
        yield stop - first, row, (key & np.uint64((1 << BITS) - 1)).astype(np.int64), value / length[row]


class FollowTheLeader:
    """Logistic regression by follow-the-regularised-leader updates, with a step for each weight."""

    def __init__(self, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> None:
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
        step = (np.sqrt(self.n[at] + slope * slope) - np.sqrt(self.n[at])) / self.rate
        self.z[at] += slope - step * w
        self.n[at] += slope * slope


def train(sample: DataFrame, rounds: int = 4) -> np.ndarray:
    """Weights of all features, the constant last, from texts with a ``label``.

    The updates depend on their order, so one task makes them, over a sample
    whose size the caller bounds.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, model, seen = tx.RollingHash(), FollowTheLeader(), []
        for b in batches:
            labels = iter(b.column("label").to_pylist())
            for size, row, at, value in features(b.column("text"), roll):
                ends = np.searchsorted(row, np.arange(size + 1))
                for a, z in zip(ends, ends[1:]):
                    seen.append((np.r_[at[a:z], 1 << BITS].astype(np.int32), np.r_[value[a:z], 1.0].astype(np.float32), next(labels)))
        order = np.random.default_rng(0)
        for _ in range(rounds):
            for i in order.permutation(len(seen)):
                model.learn(*seen[i])
        w = model.weights(slice(None))
        at = np.flatnonzero(w)
        yield tx.batch(MODEL, at.astype(np.int32), w[at].astype(np.float32))

    rows = sample.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(fit, MODEL).toArrow()
    weights = np.zeros((1 << BITS) + 1)
    weights[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = 12_000) -> DataFrame:
    """The probability that each text is of good quality: ``doc_id`` and ``score``, one row per row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); only labels of ids
    for which ``learn_from`` holds are used, and about ``most`` of them at most.
    Only the text counts. Null and empty texts get the score of the constant
    alone, and without any labels every score is 0.5.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(docs, labels, "quality", learn_from, most)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, w = tx.RollingHash(), weights.value
        for b in batches:
            sums = [np.bincount(row, w[at] * value, size) for size, row, at, value in features(b.column("text"), roll)]
            if sums:
                yield tx.batch(SCORES, b.column("doc_id"), 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + w[-1], -30, 30))))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORES)
