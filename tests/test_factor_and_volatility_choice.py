"""Factor evaluation against a loop over dates; the choice of volatility models against its own laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from tidemark.plans.equity_research import FACTORS, factor_evaluation, factor_exposures, factor_scores, next_bar_labels


def scores_by_loop(exposures: pd.DataFrame, labels: pd.DataFrame) -> dict:
    both = exposures.merge(labels, on=["symbol", "ts"])
    out = {}
    for factor in FACTORS:
        ics, spreads = [], []
        for _, day in both[np.isfinite(both[factor].astype(float)) & np.isfinite(both["next_ret"])].groupby("ts"):
            if len(day) < 3 or day[factor].nunique() == 1 or day["next_ret"].nunique() == 1:
                continue
            ics.append(np.corrcoef(day[factor].rank(), day["next_ret"].rank())[0, 1])
            r, k = day.sort_values([factor, "symbol"])["next_ret"].to_numpy(), len(day) // 3
            spreads.append(r[-k:].mean() - r[:k].mean())
        sd = np.std(ics, ddof=1) if len(ics) > 1 else 0
        out[factor] = (len(ics), np.mean(ics) if ics else None, np.mean(ics) / (sd / math.sqrt(len(ics))) if sd else None,
                       np.mean(spreads) if ics else None)
    return out


def check(got, want):
    assert sorted(r.factor for r in got) == sorted(FACTORS)
    for r in got:
        assert r.days == want[r.factor][0]
        for value, expected in zip((r.mean_ic, r.t_stat, r.mean_spread), want[r.factor][1:]):
            assert value is None if expected is None else value == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_factor_scores_of_stored_bars(spark, sf001):
    want = scores_by_loop(factor_exposures(spark, sf001).toPandas(), next_bar_labels(spark, sf001).toPandas())
    assert max(days for days, *_ in want.values()) > 100
    check(factor_evaluation(spark, sf001).collect(), want)


def test_factor_scores_with_ties_and_gaps(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    x = {"size": [1.0, 1.0, 2.0, 3.0], "value": [None, float("nan"), 1.0, 2.0], "momentum": [5.0] * 4,
         "volatility": [4.0, 3.0, 2.0, float("inf")], "beta": [1.0, 2.0, 3.0, 4.0]}
    exposures = [(s, d, *[x[f][i] for f in FACTORS]) for d in days for i, s in enumerate("ABCD")]
    labels = [(s, d, r) for d, rs in zip(days, ([.1, .2, .2, .4], [.3, .1, .0, .2], [.1] * 4)) for s, r in zip("ABCD", rs)]
    e = spark.createDataFrame(exposures, "symbol string, ts date, " + ", ".join(f"{f} double" for f in FACTORS))
    r = spark.createDataFrame(labels, "symbol string, ts date, next_ret double")
    check(factor_scores(e, r).collect(), scores_by_loop(e.toPandas(), r.toPandas()))
    assert {row.days for row in factor_scores(e.limit(0), r).collect()} == {0}
