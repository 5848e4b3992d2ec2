"""Research and signal jobs against pandas/loop restatements on the landed tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tidemark.plans import accounts, equity_bars, equity_research, strategy_runs


@pytest.fixture(scope="module")
def bars(raw_bars):
    b = brute.clean_bars(raw_bars)
    b["ret"] = b.groupby("symbol")["close"].pct_change(fill_method=None)
    return b


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_transition_table(spark, sf001, bars):
    got = _by_key(strategy_runs.transition_table(spark, sf001), ["symbol", "ts"])
    total = 0
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        sigs = brute.rsi_signals(closes)
        cash, shares = 10000.0, 0
        for i in range(len(closes) - 1):
            c, s = closes[i], sigs[i]
            action = 1 if s == 1 else (2 if s == -1 else 0)
            if action == 1 and shares == 0:
                shares = math.floor(cash / c)
                cash -= shares * c
            elif action == 2 and shares > 0:
                cash += shares * c
                shares = 0
            r = got[(sym, g["ts"].iloc[i])]
            assert r.action == action and r.shares == shares and r.cash == pytest.approx(cash)
            assert r.reward == pytest.approx((closes[i + 1] / c - 1) * shares, abs=1e-12)
            assert r.cash >= 0 and (shares > 0 or r.reward == 0)
            total += 1
    assert len(got) == total


def test_adaptive_signal_and_vote(spark, sf001, bars):
    got = _by_key(equity_bars.adaptive_signal(spark, sf001), ["symbol", "ts"])
    votes = _by_key(equity_bars.weighted_vote(spark, sf001), ["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        ma, rsi = brute.crossover_signals(closes), brute.rsi_signals(closes)
        ret = g["ret"].fillna(0).tolist()
        for i, ts in enumerate(g["ts"]):
            lo = max(0, i - 29)
            s_ma = np.mean([ma[j] * ret[j] for j in range(lo, i + 1)])
            s_rsi = np.mean([rsi[j] * ret[j] for j in range(lo, i + 1)])
            r = got[(sym, ts)]
            if s_rsi > s_ma + 1e-15:
                assert r.chosen == "rsi" and r.signal == rsi[i]
            elif s_ma > s_rsi + 1e-15:
                assert r.chosen == "ma_crossover" and r.signal == ma[i]
            assert votes[(sym, ts)].vote == pytest.approx(0.3 * ma[i] + 0.3 * rsi[i])


def test_scale_features_and_sequences(spark, sf001, bars):
    got = equity_research.scale_features(spark, sf001).toPandas()
    seqs = _by_key(equity_research.sequence_windows(spark, sf001), ["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        g = g.iloc[:-1]
        n = len(g)
        train = g.iloc[: math.floor(0.8 * n)]
        mine = got[got.symbol == sym].sort_values("ts")
        lo, hi = train.close.min(), train.close.max()
        assert np.allclose(mine.close_mm, (g.close.to_numpy() - lo) / (hi - lo))
        assert np.allclose(mine.close_z, (g.close.to_numpy() - train.close.mean()) / train.close.std(ddof=0))
        assert np.allclose(lo + mine.close_mm * (hi - lo), g.close.to_numpy())
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        for i, ts in enumerate(g["ts"]):
            if i < 60:
                assert (sym, ts) not in seqs
            else:
                assert seqs[(sym, ts)].seq == closes[i - 60:i] and seqs[(sym, ts)].target == closes[i]


def test_regime_trend_and_scores(spark, sf001):
    trend = equity_research.regime_trend(spark, sf001).toPandas()
    feats = equity_research.feature_rows(equity_bars.load_daily_bars(spark, sf001)).toPandas()
    trends = equity_bars.trend_features(spark, sf001).toPandas()
    m = trend.merge(trends, on=["symbol", "ts"]).merge(feats[["symbol", "ts", "adx"]], on=["symbol", "ts"])
    want_trend = ((m.sma50 > m.sma200) & m.sma50.notna() & m.sma200.notna()).astype(int)
    assert (m.trend_regime == want_trend).all()
    assert (m.strong_trend == (m.adx.fillna(0) > 25)).all()
    scores = equity_research.regime_score(spark, sf001).toPandas()
    band = equity_bars.regime_band(spark, sf001).toPandas()
    assert (scores.merge(band, on=["symbol", "ts"]).pipe(lambda d: d.regime_x == d.regime_y)).all()
    neutral = scores[scores.regime == "Neutral"]
    assert (neutral.score_basic == 0).all() and (neutral.score_confirmed == 0).all()
    assert (scores[scores.regime == "Bull"].score_basic >= 0).all()
    assert (scores[scores.regime == "Bear"].score_confirmed <= 0).all()


def test_strategy_performance(spark, sf001, bars):
    got = _by_key(equity_research.strategy_performance(spark, sf001), ["symbol"])
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        s20 = pd.Series(closes).rolling(20).mean()
        s50 = pd.Series(closes).rolling(50).mean()
        pos = np.where(s20 > s50, 1, -1)
        s = pd.Series(pos).shift(1) * g["ret"].reset_index(drop=True)
        s = s.dropna()
        eq = (1 + s).cumprod()
        total = eq.iloc[-1] - 1
        dd = (eq / eq.cummax() - 1).min()
        r = got[(sym,)]
        assert r.total_return == pytest.approx(total, rel=1e-9)
        assert r.sharpe == pytest.approx(math.sqrt(252) * s.mean() / s.std(), rel=1e-7)
        assert r.max_drawdown == pytest.approx(dd, rel=1e-9)
        assert r.calmar == pytest.approx(((1 + total) ** (252 / len(s)) - 1) / abs(dd), rel=1e-7)


def test_worked_strategy_statistics(spark):
    import datetime as dt
    from tidemark.operators import metrics
    from tidemark.functions.columns import running, series_window
    from pyspark.sql import functions as F
    rows = [("A", dt.date(2021, 1, i + 1), r) for i, r in enumerate([0.1, -0.2, 0.05, 0.1])]
    df = spark.createDataFrame(rows, "symbol string, ts date, s double")
    curve = df.withColumn("eq", F.product(1 + F.col("s")).over(running(series_window(["symbol"]))))
    r = metrics.curve_stats(curve, ["symbol"], "s", "eq").collect()[0]
    assert r.max_drawdown == pytest.approx(-0.2)
    last = curve.agg(F.max_by("eq", "ts")).collect()[0][0]
    assert last - 1 == pytest.approx(0.0164)
    var = metrics.historical_var(df.withColumnRenamed("s", "ret"), ["symbol"]).collect()[0]
    assert var["var"] == pytest.approx(-0.1625) and var.es == pytest.approx(-0.2)


def test_monte_carlo_var(spark, sf001):
    got = accounts.monte_carlo_var(spark, sf001).collect()
    assert got
    for r in got:
        assert abs(r["var"] - (r.m - 1.6449 * r.s)) <= 0.1 * r.s
        assert abs(r.cvar - (r.m - 2.0627 * r.s)) <= 0.1 * r.s
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r.account_id: r["var"] for r in accounts.monte_carlo_var(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {r.account_id: r["var"] for r in got}


def test_refine_search_beats_coarse_grid(spark, sf001, bars):
    got = strategy_runs.refine_search_ma(spark, sf001).collect()[0]
    series = [g["close"].tolist() for _, g in bars.groupby("symbol")]

    def objective(short, long):
        return np.mean([brute.long_flat(c, brute.crossover_signals(c, short, long))[1] for c in series])
    assert got.mean_return_pct == pytest.approx(objective(got.short_window, got.long_window), rel=1e-9)
    assert 10 <= got.short_window < got.long_window <= 200
    coarse = [objective(s, lg) for s in (10, 20, 30, 40, 50) for lg in range(20, 201, 20) if s < lg]
    assert got.mean_return_pct >= max(coarse) - 1e-9


def test_pooled_sentiment_against_loop(spark, sf001, bars):
    import json
    from tidemark.plans import news as news_jobs
    got = {(r.symbol, r.ts): r for r in news_jobs.pooled_sentiment(spark, sf001).collect()}
    news = pd.read_parquet(f"{sf001}/news.parquet")
    logits = pd.read_parquet(f"{sf001}/headline_logits.parquet").drop_duplicates(["news_id", "article_no"])
    lk = {(r.news_id, r.article_no): r for r in logits.itertuples()}
    heads = []
    for r in news.itertuples():
        try:
            obj = json.loads(r.payload)
        except ValueError:
            continue
        for k, a in enumerate(obj.get("articles") or []):
            lg = lk.get((r.news_id, k))
            pub = a.get("publishedAt")
            if lg is None or pub is None or any(pd.isna(x) for x in (lg.positive, lg.negative, lg.neutral)):
                continue
            t = pd.Timestamp(pub).tz_convert("UTC").tz_localize(None)
            heads.append((r.symbol, t, lg.positive, lg.negative, lg.neutral))
    h = pd.DataFrame(heads, columns=["symbol", "t", "p", "n", "u"])
    for (sym, day), r in list(got.items())[:400]:
        start = pd.Timestamp(day) - pd.Timedelta(days=3)
        w = h[(h.symbol == sym) & (h.t >= start) & (h.t < pd.Timestamp(day))]
        assert r.headlines == len(w)
        if len(w) == 0:
            assert r.probability == 0 and r.sentiment == "neutral"
            continue
        sums = np.array([w.p.sum(), w.n.sum(), w.u.sum()])
        probs = np.exp(sums - sums.max()) / np.exp(sums - sums.max()).sum()
        k = int(np.argmax(sums))
        assert r.sentiment == ["positive", "negative", "neutral"][k]
        assert r.probability == pytest.approx(probs[k], rel=1e-9)


def test_equity_curve_and_costs(spark, sf001, bars):
    curve = strategy_runs.equity_curve(spark, sf001).toPandas()
    perf = _by_key(equity_research.strategy_performance(spark, sf001), ["symbol"])
    for sym, g in curve.groupby("symbol"):
        g = g.sort_values("ts")
        assert g.equity.iloc[-1] - 1 == pytest.approx(perf[(sym,)].total_return, rel=1e-9)
        assert g.drawdown.min() == pytest.approx(min(perf[(sym,)].max_drawdown, 0.0), rel=1e-9, abs=1e-12)
    costs = strategy_runs.transaction_costs(spark, sf001).toPandas()
    assert (costs.cost.dropna() >= 0).all() and len(costs) == len(curve)
