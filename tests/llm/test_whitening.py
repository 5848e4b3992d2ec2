from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.whitening import spectral_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, size int, n string"
NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("values", [[2.0], [3.0, 1.0], [5.0] * 4, [4.0] * 3 + [1.0] * 5, [0.0] * 3, 10.0 ** -np.arange(40), np.geomspace(9, 1, 64), [1.0] * 9 + [0.0] * 20])
def test_components_solve_the_eigenproblem(values):
    size = len(values)
    rotation = np.linalg.qr(np.random.default_rng(4).standard_normal((size, size)))[0]
    a = rotation * values @ rotation.T
    found, vectors = spectral_components(a)
    assert np.allclose(found, np.linalg.eigvalsh((a + a.T) / 2)[::-1], atol=1e-14 * size * max(1, values[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * size)


def test_equals_dense_whitening(spark):
    rng = np.random.default_rng(8)
    x = (rng.standard_normal((300, 7)) @ rng.standard_normal((7, 7)) + 5).astype(np.float32)
    odd = [None, [], [None] + [1.0] * 6, [NAN] * 7, [INF] * 7, [1e30] * 7]
    rows = [(i if i else None, [float(c) for c in v], "x", 1, "y") for i, v in enumerate([*x, x[3]])] + [(900 + i, v, "x", 1, "y") for i, v in enumerate(odd)]
    rows += [(2000, [1.0, 2.0], "", 0, ""), (2001, [2.0, 2.0], "", 0, "")]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA), components=5).toPandas()
    short, found = found[found.n == 2], found[found.n != 2]
    assert sorted(short.whitened) == [-1.0, 1.0] and short.explained.tolist() == [1.0, 1.0]  # the other direction has no spread
    whole = np.floor(64 * np.vstack([x, x[3]]).astype(float)).astype(np.int64) + 1_000_000
    n, totals = len(whole), whole.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - totals / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert len(found) == n * 5 and set(found.n) == {n} and found.identity_error.max() < 1e-10
    exact = {int(d) for d in ((whole * n - totals) ** 2).sum(axis=1)}
    assert set(found.deviation) == exact
    for k, part in found.groupby("component"):
        assert np.allclose(part.explained, values[-k] / values.sum())
        got, wanted = part.sort_values("deviation").whitened.to_numpy(), expected[np.argsort(((whole * n - totals) ** 2).sum(axis=1)), k - 1]
        assert np.allclose(got * np.sign(got[0]), wanted * np.sign(wanted[0]), atol=1e-8)


def test_tables_without_spread(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 0, "") for i in range(3)], SCHEMA)
    assert whitened_vectors(same).count() == whitened_vectors(same.limit(0)).count() == 0
