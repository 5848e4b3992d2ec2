"""Whitening of embeddings: principal components by spectral divide and conquer, applied to every vector."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import matrix

#: A component c is measured as the whole number floor(SCALE * c) + OFFSET, so that sums over all vectors are exact.
SCALE, OFFSET = 64, 1_000_000
#: Vectors with a component of this size or more are left out like infinite ones: their sums would pass 64 bits.
LARGEST = 2.0 ** 24


class Fit(NamedTuple):
    """What whitening needs of all vectors of one length."""

    n: int
    totals: np.ndarray        # exact sum of each dimension
    directions: np.ndarray    # a column per component, divided by the root of its variance
    explained: np.ndarray     # share of the total variance


def whitened_vectors(table: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on the first ``components`` principal components of all vectors, each scaled to variance 1.

    A row per vector and component: ``id``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit),
    ``deviation`` (sum over the dimensions of (n * x - total)^2, exact; null where it passes 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (largest difference between the covariance of the whitened vectors and the identity, measured on all of them).

    Left out are null and empty vectors and those with null, non-finite or huge components.  Rows without id and repeated
    rows count like others.  Vectors of different lengths are fitted apart.  Directions without variance can't be scaled
    and give no rows, so equal vectors, a single one and an empty table have an empty result.
    """
    v = F.col("vector")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(v.isNotNull()).filter(usable & (F.size(v) > 0))
    fits = {}
    for size, (n, totals) in _totals(rows).items():
        zero = Fit(n, totals, np.eye(size), np.ones(size))
        fits[size] = zero
    spread = _moments(rows, fits)
    for size, fit in fits.items():
        values, vectors = spectral_components(spread[size] / fit.n)
        whole = values.sum()
        kept = min(components, int((values > size * np.finfo(float).eps * values[0]).sum()))
        fits[size] = fit._replace(directions=vectors[:, :kept] / np.sqrt(values[:kept]), explained=values[:kept] / whole if kept else values[:0])
    after = _moments(rows, fits)
    errors = {size: float(np.abs(after[size] / fit.n - np.eye(len(fit.explained))).max(initial=0)) for size, fit in fits.items()}
    return _projected(rows, fits, errors)


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of one length at a time, as whole numbers, with their ids."""
    for batch in batches:
        vectors = batch["vector"]
        lengths = vectors.value_lengths().to_numpy()
        for size in np.unique(lengths):
            chosen = pa.array(lengths == size)
            yield int(size), batch["id"].filter(chosen), np.floor(SCALE * matrix(vectors.filter(chosen))).astype(np.int64) + OFFSET


def _totals(rows: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length: how many vectors, and their exact sum."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, _, x in _by_length(batches):
            yield pa.RecordBatch.from_arrays([pa.array([size] * size), pa.array(range(size)), pa.array([len(x)] * size), pa.array(x.sum(axis=0))],
                                             ["size", "dim", "n", "total"])
    parts = rows.select("id", "vector").mapInArrow(run, "size long, dim long, n long, total long")
    found = parts.groupBy("size", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    return {int(size): (int(g["n"].iloc[0]), g.sort_values("dim")["total"].to_numpy()) for size, g in found.groupby("size")}


def _moments(rows: DataFrame, fits: dict[int, Fit]) -> dict[int, np.ndarray]:
    """For each length: the sum of products of the centred vectors in the directions of its fit."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for size, _, x in _by_length(batches):
            y = _centred(x, fits[size]) / fits[size].n @ fits[size].directions
            sums[size] = sums.get(size, 0) + y.T @ y
        for size, s in sums.items():
            i, j = np.indices(s.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(s.size, size)), pa.array(i), pa.array(j), pa.array(s.ravel())], ["size", "i", "j", "part"])
    parts = rows.select("id", "vector").mapInArrow(run, "size long, i long, j long, part double")
    found = parts.groupBy("size", "i", "j").agg(F.sum("part").alias("part")).toPandas()
    out = {size: np.zeros((fit.directions.shape[1],) * 2) for size, fit in fits.items()}
    for size, g in found.groupby("size"):
        out[size][g["i"], g["j"]] = g["part"]
    return out


def _centred(x: np.ndarray, fit: Fit) -> np.ndarray:
    """``n`` times the distance from the mean, exact."""
    return x * fit.n - fit.totals


def _projected(rows: DataFrame, fits: dict[int, Fit], errors: dict[int, float]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, ids, x in _by_length(batches):
            fit, k = fits[size], len(fits[size].explained)
            apart = _centred(x, fit)
            fits_long = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
            deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits_long)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                ids.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), fit.n)), deviation.take(each),
                pa.array((apart / fit.n @ fit.directions).ravel()), pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(each), errors[size])),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(run, "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix by dynamically weighted Halley steps on QR factorisations."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = 1e-17
    for _ in range(12):
        ratio = (4 * (1 - low ** 2) / low ** 4) ** (1 / 3)
        first = np.sqrt(1 + ratio)
        weight = first + np.sqrt(8 - 4 * ratio + 8 * (2 - low ** 2) / (low ** 2 * first)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        before, x = x, b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (weight + b * low ** 2) / (1 + c * low ** 2))
        if np.abs(x - before).max() < 1e-15 * size:
            break
    return x


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns, each with its largest entry positive.

    The polar factor of the matrix less a shift has eigenvalue 1 above the shift and -1 below, so it gives the projector
    on the invariant subspace above.  Both subspaces are split again until they have one dimension, or no spread.
    """
    vectors = _split(a, np.linalg.norm(a) * np.finfo(float).eps, np.random.default_rng(0))
    values = ((a @ vectors) * vectors).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(a))])
    return values[order], vectors * signs


def _split(a: np.ndarray, tiny: float, rng: np.random.Generator) -> np.ndarray:
    """Eigenvectors of ``a`` as columns."""
    size, a = len(a), (a + a.T) / 2
    diagonal = a.diagonal()
    if size == 1 or np.linalg.norm(a - np.diag(diagonal)) <= tiny:
        return np.eye(size)
    mean = diagonal.mean()  # lies between the smallest and the largest eigenvalue
    for shift in [np.median(diagonal), mean, *(mean + np.linalg.norm(a - mean * np.eye(size)) / size * rng.uniform(-0.5, 0.5, 20))]:
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(float(np.trace(projector)))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-12 * size:
            break
    else:  # the eigenvalues differ by rounding only
        return np.eye(size)
    basis = rng.standard_normal((size, above))
    for _ in range(2):
        basis = np.linalg.qr(projector @ basis[:, :above], mode="complete")[0]
    parts = [basis[:, :above], basis[:, above:]]
    return np.hstack([p @ _split(p.T @ a @ p, tiny, rng) for p in parts])
