"""Covariances from tiles of symbols and dates equal those of each pair taken alone."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.metrics import pairwise_moments


@pytest.mark.parametrize("block_symbols, span_days", [(2, 10), (3, 1000), (512, 7), (512, 4096)])
def test_tiles_match_pandas(spark, block_symbols, span_days):
    rng = np.random.default_rng(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    wide = pd.DataFrame(rng.normal(size=(60, 7)) * 0.01, index=days, columns=list("ABCDEFG"))
    wide.loc[days[:45], "B"] = None   # starts late
    wide.loc[days[40:], "C"] = None   # ends before B starts: no common date
    wide["D"] = 0.5                   # never moves
    wide["E"] = None                  # no return at all
    wide.loc[days[1:], "F"] = None    # a single return
    rows = [(s, d, None if pd.isna(v) else float(v)) for s in wide for d, v in wide[s].items()]
    got = pairwise_moments(spark.createDataFrame(rows, "symbol string, ts date, ret double"), periods=1,
                           block_symbols=block_symbols, span_days=span_days).toPandas().set_index(["a", "b"])
    assert len(got) == 28 and got.index.is_unique
    for (a, b), row in got.iterrows():
        both = wide[[a, b] if a != b else [a]].astype(float).dropna()
        assert a <= b and row["n_obs"] == len(both)
        if len(both) < 2:
            assert pd.isna(row["cov"]) and pd.isna(row["corr"])
            continue
        x, y = both[a].to_numpy(), both[b].to_numpy()
        assert row["cov"] == pytest.approx(np.cov(x, y)[0, 1], abs=1e-15)
        if "D" not in (a, b):
            assert row["corr"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_no_returns_give_no_pairs(spark):
    assert pairwise_moments(spark.createDataFrame([], "symbol string, ts date, ret double")).count() == 0
