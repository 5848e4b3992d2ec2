"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

#: ASCII bytes that stand inside words; bytes from 0x80 on belong to other letters.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class WordHashes(dict):
    """Hash of each word seen lately; emptied before it takes more than a few tens of MB."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh32_intdigest(word)
        return value


def features(text: str | None, hashes: WordHashes, bits: int) -> np.ndarray:
    """Buckets of the text's words, neighbouring word pairs and pairs with one word between; repeats included."""
    words = (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES).split()
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    skips = one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]
    mixed = np.concatenate([one, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Ftrl:
    """Settings of the fit.  ``alpha`` and ``beta`` set each coordinate's rate, ``l1`` how many weights stay zero."""
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0
    epochs: int = 3
    #: At most so many labelled rows are learned from: those whose ids hash lowest.
    max_rows: int = 15_000


@dataclass(frozen=True)
class Model:
    """The non-zero weights: small enough to go to every task."""
    bits: int
    bias: float
    buckets: np.ndarray
    weights: np.ndarray


def fit_rows(rows: list[tuple[np.ndarray, int]], s: Ftrl) -> Model:
    """Learn from (distinct buckets, label) pairs in the given order, ``epochs`` times.

    Every coordinate keeps its own sum of squared gradients, so rare words
    learn fast and common ones slowly.  The last bucket is the bias, without L1.
    """
    z, n = np.zeros((1 << s.bits) + 1), np.zeros((1 << s.bits) + 1)
    l1 = np.full(len(z), s.l1)
    l1[-1] = 0

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1[at], (np.sign(z[at]) * l1[at] - z[at]) / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2), 0.0)

    for _ in range(s.epochs):
        for buckets, label in rows:
            at = np.append(buckets, len(z) - 1)
            w = weights(at)
            g = sigmoid(w.sum()) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / s.alpha * w
            n[at] += g * g
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return Model(s.bits, float(w[-1]), kept, w[kept])


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def fit(labelled: DataFrame, settings: Ftrl = Ftrl()) -> Model:
    """Fit on ``id``, ``text``, ``label`` rows (label 0 or 1; others are left out).

    Features are computed where the texts are; one task then learns from at
    most ``max_rows`` rows of bucket numbers.  Without any row the model
    has no weights and scores every text 0.5.
    """
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                rows = [np.unique(features(t, hashes, settings.bits)).astype(np.int32) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(rows, pa.list_(pa.int32())), part["label"]], ["id", "buckets", "label"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for b in batches:
            values, ends = b["buckets"].flatten().to_numpy(), np.cumsum(b["buckets"].value_lengths().to_numpy())
            rows += zip(np.split(values, ends[:-1]), b["label"].to_pylist())
        if rows:
            model = fit_rows(rows, settings)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(model.buckets, -1)), pa.array(np.append(model.weights, model.bias))], ["bucket", "weight"])

    wanted = labelled.filter("label in (0, 1)").select("id", "text", F.col("label").cast("int"))
    buckets = wanted.mapInArrow(hashed, "id long, buckets array<int>, label int")
    order = F.xxhash64("id"), "id", "label"
    found = buckets.repartition(1).sortWithinPartitions(*order).mapInArrow(learn, "bucket long, weight double").collect()
    weights = {r.bucket: r.weight for r in found}
    bias = weights.pop(-1, 0.0)
    return Model(settings.bits, bias, np.array(list(weights), np.int64), np.array(list(weights.values())))


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """The ``max_rows`` rows (``id``, ``label``) whose ids hash lowest, as a stored table."""
    known = labels.filter("id is not null and label in (0, 1)").select("id", "label")
    return stored(known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows), "label-sample")


def fit_on_documents(docs: DataFrame, labels: DataFrame, settings: Ftrl = Ftrl()) -> Model:
    """Fit on the documents (``id``, ``text``) that a bounded sample of ``labels`` (``id``, ``label``) names."""
    return fit(docs.join(sample_labels(labels, settings.max_rows), "id"), settings)


def scorer(model: Model):
    """A function from a text to its score between 0 and 1; null and empty texts score the bias alone."""
    dense = np.zeros(1 << model.bits, dtype=np.float32)
    dense[model.buckets] = model.weights
    hashes = WordHashes()

    def score(text: str | None) -> float:
        at = features(text, hashes, model.bits)
        hit = at[dense[at] != 0]
        return sigmoid(model.bias + float(dense[np.unique(hit)].sum(dtype=np.float64)))
    return score


def toxicity_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) of every row, from its whole text alone."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                scores = np.array([score(t) for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], ["id", "score", "predicted"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        run, "id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, all columns as they are; rows stay where they are.

    A model that has learned nothing, for want of labels, rejects nothing.
    """
    if not len(model.buckets):
        return docs
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                yield part.filter(pa.array([score(t) < 0.5 for t in part.column(at).to_pylist()], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
