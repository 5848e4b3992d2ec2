"""Model votes come from models that haven't seen the bar: what follows a bar never changes its vote, and noise earns nothing."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tidemark.operators.walk_forward import predict_ahead
from tidemark.plans import signal_research
from tidemark.sources.tables import SCHEMAS


def bars(spark, closes: np.ndarray):
    rows = [(f"S{j}", date(2021, 1, 1) + timedelta(days=i), *[float(c)] * 4, 100) for j, series in enumerate(closes) for i, c in enumerate(series)]
    return spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, close double, volume long")


def test_each_part_equals_least_squares_on_the_past(spark):
    rng = np.random.default_rng(1)
    x, y = rng.standard_normal((2, 120)), rng.standard_normal((2, 120))
    rows = [(f"S{j}", date(2021, 1, 1) + timedelta(days=i), float(x[j, i]), None if i == 119 else float(y[j, i])) for j in range(2) for i in range(120)]
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "symbol string, ts date, x double, y double"))
    found = {(r.symbol, (r.ts - date(2021, 1, 1)).days): r.ahead for r in predict_ahead(data, LinearRegression(labelCol="y"), F.col("prediction"), ["symbol"], "y").collect()}
    assert len(found) == 240
    starts = sorted({next(i for i in range(120) if found["S0", i] is not None)})
    assert starts == [20] and all(found["S1", i] is None for i in range(20))
    for at, cut in [(20, 19), (39, 19), (40, 39), (119, 99)]:
        slope, base = np.polyfit(x[:, :cut].ravel(), y[:, :cut].ravel(), 1)  # the label of day i is known on day i + 1
        assert found["S0", at] == pytest.approx(base + slope * x[0, at], abs=1e-9)


@pytest.mark.parametrize("votes", [lambda b: signal_research._predicted_returns(b).withColumnRenamed("pred_ret", "vote"),
                                   lambda b: signal_research.sequence_probabilities(b).select("symbol", "ts", (F.col("sequence") - 0.5).alias("vote"))])
def test_votes_on_random_prices_earn_nothing(spark, votes):
    steps = np.random.default_rng(3).choice([-0.01, 0.01], (6, 500))
    closes = 100 * np.cumprod(1 + steps, axis=1)
    day = lambda r: (r.ts - date(2021, 1, 1)).days
    found = [(int(r.symbol[1:]), day(r), r.vote) for r in votes(bars(spark, closes)).collect() if r.vote is not None]
    earned = np.array([np.sign(v) * np.sign(steps[j, i + 1]) for j, i, v in found if i + 1 < 500])
    assert len(earned) > 2000 and abs(earned.mean()) < 4 / np.sqrt(len(earned))


def test_jobs_vote_only_after_the_first_model(spark, tmp_path):
    rng = np.random.default_rng(5)
    closes = 50 + rng.standard_normal((3, 130)).cumsum(axis=1)
    raw = bars(spark, closes).withColumnsRenamed({"symbol": "stock_symbol", "ts": "trade_date"})
    raw.select(*[raw[f.name].cast(f.dataType) for f in SCHEMAS["daily_bars"]]).write.parquet(str(tmp_path / "daily_bars.parquet"))
    composite = signal_research.composite_signal(spark, str(tmp_path)).toPandas()
    assert len(composite) == 390 and (composite.model_vote.isna() == composite.pred_ret.isna()).all() and 0 < composite.model_vote.isna().sum() < 100
    total = composite.model_vote.fillna(0) + composite.reversion_vote / 2 + composite.momentum_vote / 2
    assert (np.sign(total) == composite.signal).all()
    blend = signal_research.blend_signal(spark, str(tmp_path)).toPandas()
    score = 0.3 * blend.ensemble + 0.2 * blend.sequence.fillna(0) + 0.2 * blend.policy + 0.3 * blend.adaptive + 0.2 * blend.trend
    assert np.allclose(score, blend.score) and set(blend.decision) <= {"buy", "sell", "hold"}
    assert ((blend.score > 0.5) == (blend.decision == "buy")).all() and ((blend.score < -0.5) == (blend.decision == "sell")).all()
