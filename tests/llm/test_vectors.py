from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.embedding_groups import ForestSettings, near_vectors
from tidemark.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"
INF, NAN = float("inf"), float("nan")


def vectors(n=700, size=16, groups=12):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((groups, size))
    rows = [base[i % groups] * rng.uniform(0.5, 2) + rng.standard_normal(size) * (0.06 if i % 3 else 0.3) for i in range(n)]
    rows += rows[:5] * 6  # exact copies
    return [np.float32(r) for r in rows]


def table(spark, rows):
    odd = [None, [0.0] * 16, [NAN] * 16, [None] + [1.0] * 15, [INF] + [1.0] * 15, [1.0], []]
    data = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x", 2) for i, v in enumerate([*rows, *odd])]
    return spark.createDataFrame(data, SCHEMA)


def test_near_vectors_equal_brute_force(spark):
    rows = vectors()
    x = np.array(rows, dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    root = np.arange(len(rows))
    while True:
        low = np.minimum(root, np.where(near, root[None, :], len(rows)).min(axis=1))
        if (low == root).all():
            break
        root = low
    got = {r.id: r for r in near_vectors(table(spark, rows), settings=ForestSettings(leaf_rows=40, trees=8)).collect()}
    assert len(got) == len(rows) + 7
    assert [got[i].component_id for i in range(len(rows))] == root.tolist()
    assert [got[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(len(rows), len(rows) + 7))


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.nearest.BLOCK", 100)
    rows = vectors()
    x = np.array(rows, dtype=np.float64)
    found = nearest(table(spark, rows), F.col("id") % 5 == 0, k=20).collect()
    hits = 0
    for q in range(0, len(rows), 5):
        scores = [(-np.cumsum(x[q] * x[j])[-1], j) for j in range(len(rows)) if j != q]
        best = sorted(scores)[:20]
        mine = sorted((r.rank, r.id, r.score) for r in found if r.query_id == q)
        assert [r for r, *_ in mine] == list(range(1, 21))
        known = {j: -s for s, j in scores}
        assert all(known[j] == s for _, j, s in mine)
        assert [(-s, j) for _, j, s in mine] == sorted((-s, j) for _, j, s in mine)
        hits += len({j for _, j in best} & {j for _, j, _ in mine})
    assert hits >= 0.99 * len(found)


def test_few_and_no_vectors(spark):
    assert nearest(table(spark, []), F.col("id") >= 0).count() == 0  # only vectors of one component remain, and one of them
    assert near_vectors(table(spark, []).limit(0)).count() == 0
    three = table(spark, vectors()[:3])
    assert nearest(three, F.col("id") == 0, k=20).count() == 2


def test_repeated_rows_and_shared_ids(spark):
    east, north = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, east), (1, north), (2, east), (3, [1.0, 0.01]), (None, east), (3, [1.0, 0.01]), (4, [1.0, 0.2])]
    table = spark.createDataFrame([(i, v, 0, "", 0) for i, v in rows], SCHEMA)
    found = sorted((r.id or 0, r.n_links, r.component_id or 0) for r in near_vectors(table).collect())
    assert found == [(0, 0, 0), (1, 0, 1), (1, 4, 1), (2, 4, 1), (3, 4, 1), (3, 4, 1), (4, 4, 1)]
    twice = spark.createDataFrame([(i, [1.0, i / 50], 0, "", 0) for i in range(40)] * 2, SCHEMA)
    best = [(r.rank, r.id) for r in nearest(twice, F.col("id") == 0, k=20).orderBy("rank").collect()]
    assert sorted(i for _, i in best) == list(range(1, 21)) and [n for n, _ in best] == list(range(1, 21))
