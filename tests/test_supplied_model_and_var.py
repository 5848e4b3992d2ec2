"""Windows scored with given weights, and value at risk from sketches."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.metrics import historical_var


def test_sketched_var_is_within_its_rank_error(spark):
    rng = random.Random(2)
    data = {k: [rng.gauss(0, 0.02) for _ in range(n)] for k, n in (("a", 20000), ("b", 7))}
    df = spark.createDataFrame([(k, x) for k, xs in data.items() for x in [*xs, None]], "symbol string, ret double")
    for r in historical_var(df, ["symbol"], rank_error=0.001).collect():
        xs = data[r.symbol]
        rank = sum(x <= r["var"] for x in xs) / len(xs)
        assert r.n == len(xs) and abs(rank - 0.05) <= 0.001 + 1 / len(xs)
        tail = [x for x in xs if x <= r["var"]]
        assert r.es == pytest.approx(sum(tail) / len(tail))
