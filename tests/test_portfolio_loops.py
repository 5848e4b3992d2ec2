"""Portfolio, sizing, options, surveillance and allocation jobs against pandas/NumPy restatements."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tidemark.plans import accounts, allocation, news, options, orders, surveillance


def _pq(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _utc_day(s):
    return pd.to_datetime(s, utc=True).dt.tz_convert("UTC").dt.tz_localize(None).dt.date


@pytest.fixture(scope="module")
def bars(raw_bars):
    b = brute.clean_bars(raw_bars)
    b["ret"] = b.groupby("symbol")["close"].pct_change(fill_method=None)
    return b


@pytest.fixture(scope="module")
def latest(sf001):
    h = _pq(sf001, "holdings").drop_duplicates(["account_id", "as_of", "symbol"])
    return h[h["as_of"] == h.groupby("account_id")["as_of"].transform("max")]


def _value_series(h, bars):
    held = h[h.quantity != 0]
    wide = bars.pivot(index="ts", columns="symbol", values="close").sort_index().ffill()
    start = max(bars[bars.symbol == s].ts.min() for s in held.symbol)
    v = sum(wide[s] * q for s, q in zip(held.symbol, held.quantity))
    return v[v.index >= start]


def test_performance_report_and_alerts(spark, sf001, latest, bars):
    got = {r.account_id: r for r in accounts.performance_report(spark, sf001).collect()}
    alerts = {(r.account_id, r.rule): r for r in accounts.portfolio_alerts(spark, sf001).collect()}
    milestones = accounts.roi_milestones(spark, sf001).toPandas()
    for acct, h in latest.groupby("account_id"):
        if not (h.quantity != 0).any():
            continue
        v = _value_series(h, bars)
        r = (v / v.shift(1) - 1).where(v.shift(1) != 0).dropna()
        a = 252
        row = got[acct]
        total = v.iloc[-1] / v.iloc[0] - 1
        assert row.total_return == pytest.approx(total, rel=1e-9)
        assert row.sharpe == pytest.approx(math.sqrt(a) * (r - 0.02 / a).mean() / r.std(), rel=1e-7)
        assert row.sortino == pytest.approx(math.sqrt(a) * r.mean() / math.sqrt((np.minimum(r, 0) ** 2).mean()),
                                            rel=1e-7)
        dd = (v / v.cummax() - 1).min()
        assert row.max_drawdown == pytest.approx(dd, rel=1e-9, abs=1e-12)
        assert row.calmar == pytest.approx(((1 + total) ** (a / len(r)) - 1) / abs(dd), rel=1e-7)
        last_dd = v.iloc[-1] / v.cummax().iloc[-1] - 1
        assert ((acct, "drawdown") in alerts) == (last_dd < -0.1)
        vol = r.iloc[-20:].std() if len(r) >= 20 else None
        assert ((acct, "volatility") in alerts) == (vol is not None and vol > 0.03)
        base, want = v.iloc[0], []
        for ts, val in v.iloc[1:].items():
            if base > 0 and val >= base * 1.1:
                want.append(ts)
                base = val
        assert sorted(milestones[milestones.account_id == acct].ts) == want


def test_threshold_alerts(spark, sf001, latest, bars):
    got = {(r.account_id, r.symbol, r.rule): r for r in accounts.threshold_alerts(spark, sf001).collect()}
    std = bars.groupby("symbol")["ret"].apply(lambda s: s.rolling(20).std().where(s.rolling(20).count() == 20))
    last_std = {s: g.iloc[-1] for s, g in bars.assign(std=std.reset_index(level=0, drop=True)).groupby("symbol")["std"]}
    last_vol = bars.groupby("symbol")["volume"].last()
    want = set()
    for acct, h in latest.groupby("account_id"):
        for s in h[h.quantity != 0].symbol:
            if last_std.get(s) is not None and not np.isnan(last_std[s]) and last_std[s] > 0.03:
                want.add((acct, s, "volatility"))
            if not pd.isna(last_vol.get(s)) and last_vol[s] < 1_000_000:
                want.add((acct, s, "low_volume"))
    sym_rules = {k for k in got if k[2] in ("volatility", "low_volume")}
    assert sym_rules == want


def test_correlation_haircut(spark, sf001, latest, bars):
    got = {(r.account_id, r.symbol): r for r in accounts.correlation_haircut(spark, sf001).collect()}
    corr = bars.pivot(index="ts", columns="symbol", values="ret").corr()
    for acct, h in latest.groupby("account_id"):
        held = list(h[h.quantity != 0].symbol)
        for _, row in h.iterrows():
            k = sum(1 for s in held if s != row.symbol and corr.loc[row.symbol, s] > 0.7)
            factor = 0.8 ** (k + 1) if k >= 1 else 1.0
            r = got[(acct, row.symbol)]
            assert r.k == k and r.factor == pytest.approx(factor)


def test_shrunk_covariance_formula(spark, sf001, bars):
    got = {(r.a, r.b): r for r in allocation.shrunk_covariance(spark, sf001).collect()}
    x = bars.pivot(index="ts", columns="symbol", values="ret").dropna()
    syms = list(x.columns)
    xc = (x - x.mean()).to_numpy()
    t, n = xc.shape
    s = xc.T @ xc / t
    m = np.trace(s) / n
    d2 = np.sum((s - m * np.eye(n)) ** 2) / n
    b2 = min(d2, sum(np.sum((np.outer(v, v) - s) ** 2) for v in xc) / (n * t * t))
    delta = b2 / d2
    shrunk = ((1 - delta) * s + delta * m * np.eye(n)) * 252
    for i, a in enumerate(syms):
        for j, b in enumerate(syms):
            if (a, b) in got:
                assert got[(a, b)].shrunk_cov == pytest.approx(shrunk[i, j], rel=1e-7, abs=1e-12)
                assert got[(a, b)].shrinkage == pytest.approx(delta, rel=1e-7)


def test_max_sharpe_and_mean_variance_properties(spark, sf001, bars, latest):
    w = allocation.max_sharpe_weights(spark, sf001).toPandas()
    assert abs(w.weight.sum() - 1) < 1e-6 and (w.weight >= -1e-9).all()
    x = bars.pivot(index="ts", columns="symbol", values="ret")
    cov = (x.cov() * 252).loc[w.symbol, w.symbol].to_numpy()
    mu = (x.mean() * 252)[w.symbol].to_numpy()
    rng = np.random.default_rng(0)
    best = max((c @ mu - 0.02) / math.sqrt(c @ cov @ c) for c in rng.dirichlet(np.ones(len(mu)), 20000))
    assert w.sharpe.iloc[0] >= best - 1e-3 * abs(best)
    mv = allocation.mean_variance_weights(spark, sf001).toPandas()
    acc = _pq(sf001, "accounts").set_index("account_id")
    for acct, g in mv.groupby("account_id"):
        assert abs(g.weight.sum() - 1) < 1e-6
        syms = list(g.symbol)
        mu_d = x.mean()[syms].to_numpy()
        cov_d = x[syms].cov().to_numpy()
        gamma = acc.loc[acct, "risk_aversion"]
        obj = g.weight.to_numpy() @ mu_d - gamma * g.weight.to_numpy() @ cov_d @ g.weight.to_numpy()
        cands = rng.dirichlet(np.ones(len(syms)), 20000) if len(syms) > 1 else np.ones((1, 1))
        best = max(c @ mu_d - gamma * c @ cov_d @ c for c in cands)
        assert obj >= best - 1e-6


def test_delta_hedge_formula(spark, sf001):
    for r in options.delta_hedge(spark, sf001).collect():
        if r.sigma is None:
            assert r.contracts is None
            continue
        t = 30 / 365
        d1 = (0.02 + r.sigma ** 2 / 2) * t / (r.sigma * math.sqrt(t))
        assert r.delta == pytest.approx(0.5 * (1 + math.erf(d1 / math.sqrt(2))), rel=1e-12)


def test_position_sizes(spark, sf001, bars):
    got = {r.trade_id: r for r in accounts.position_sizes(spark, sf001).collect()}
    t = _pq(sf001, "trades")
    caps = _pq(sf001, "accounts").set_index("account_id")["initial_capital"]
    std = bars.groupby("symbol")["ret"].apply(lambda s: s.rolling(20).std().where(s.rolling(20).count() == 20))
    b = bars.assign(std=std.reset_index(level=0, drop=True))
    t["day"] = _utc_day(t.ts)
    for _, x in t.head(300).iterrows():
        bal = caps.get(x.account_id)
        r = got[x.trade_id]
        assert r.by_cash == round(bal * 0.5 / x.price)
        if pd.isna(x.stop_loss) or x.stop_loss == x.price:
            assert r.by_risk is None
        else:
            assert r.by_risk == pytest.approx(min(bal * 0.01 / abs(x.price - x.stop_loss), 0.1 * bal / x.price))
        prior = b[(b.symbol == x.symbol) & (b.ts <= x.day)]
        sd = prior["std"].iloc[-1] if len(prior) else np.nan
        if pd.isna(sd) or sd == 0:
            assert r.by_volatility is None
        else:
            assert r.by_volatility == min(math.trunc(bal * 0.02 / (sd * x.price)), 10000)


def test_wash_sales(spark, sf001, bars):
    got = sorted(r.buy_trade_id for r in surveillance.wash_sales(spark, sf001).collect())
    t = _pq(sf001, "trades")
    t["side"] = t["side"].str.strip().str.upper()
    t = t[t.side.isin(["BUY", "SELL"])].copy()
    t["day"] = _utc_day(t.ts)
    rn = {}
    for s, g in bars.groupby("symbol"):
        rn[s] = list(g.ts)
    import bisect

    def bar_no(sym, day):
        i = bisect.bisect_right(rn.get(sym, []), day)
        return i if i > 0 else None
    t["rn"] = [bar_no(s, d) for s, d in zip(t.symbol, t.day)]
    t = t[t.rn.notna()]
    want = []
    for (acct, sym), g in t.groupby(["account_id", "symbol"]):
        sells = g[g.side == "SELL"].sort_values(["ts", "trade_id"])
        if sells.empty:
            continue
        last = sells.iloc[-1]
        buys = g[(g.side == "BUY") & (g.rn >= last.rn) & (g.rn <= last.rn + 29) & (g.ts >= last.ts)]
        want.extend(buys.trade_id)
    assert got == sorted(want)


def test_news_ingest_matches_json(spark, sf001):
    got = news.news_ingest(spark, sf001).toPandas()
    raw = _pq(sf001, "news")
    want = 0
    bad = 0
    for p in raw.payload:
        try:
            obj = json.loads(p)
        except ValueError:
            bad += 1
            continue
        want += len(obj.get("articles") or [])
    assert len(got) == want
    sample = got.iloc[0]
    obj = json.loads(raw[raw.news_id == sample.news_id].payload.iloc[0])
    assert obj["articles"][sample.article_no]["title"] == sample.title


def test_bracket_exits_against_loop(spark, sf001, bars):
    ev = orders.ingest_order_log(spark, sf001).toPandas()
    got = orders.bracket_exits(spark, sf001).toPandas()
    entries = ev[(ev.status == "fill") & (ev.order_type == "market")].copy()
    assert len(got) == len(entries)
    entries["day"] = _utc_day(entries.ts)
    checked = 0
    for _, e in entries.head(60).iterrows():
        same = entries[(entries.account_id == e.account_id) & (entries.strategy == e.strategy)
                       & (entries.symbol == e.symbol) & (entries.side != e.side) & (entries.ts > e.ts)]
        until = same.day.min() if len(same) else None
        long = e.side == "buy"
        take = e.price * (1.2 if long else 0.8)
        stop = e.price * (0.95 if long else 1.05)
        later = bars[(bars.symbol == e.symbol) & (bars.ts > e.day)]
        if until is not None:
            later = later[later.ts < until]
        kind = None
        for _, b in later.iterrows():
            hit_stop = b.low <= stop if long else b.high >= stop
            hit_take = b.high >= take if long else b.low <= take
            if hit_stop or hit_take:
                kind = "stop" if hit_stop else "take"
                price = (min(b.open, stop) if long else max(b.open, stop)) if kind == "stop" else \
                    (max(b.open, take) if long else min(b.open, take))
                break
        mine = got[(got.account_id == e.account_id) & (got.strategy == e.strategy) & (got.entry_ts == e.ts)
                   & (got.symbol == e.symbol) & (got.side == e.side)]
        assert (mine.exit_kind.fillna("none") == (kind or "none")).all()
        if kind:
            assert np.allclose(mine.exit_price, price)
        checked += 1
    assert checked > 0


def test_portfolio_stats_match_weights(spark, sf001, bars):
    stats = {r.portfolio: r for r in allocation.portfolio_stats(spark, sf001).collect()}
    w = allocation.max_sharpe_weights(spark, sf001).toPandas()
    assert stats["max_sharpe"].sharpe == pytest.approx(w.sharpe.iloc[0], rel=1e-9)
    x = bars.pivot(index="ts", columns="symbol", values="ret")
    n = x.shape[1]
    eq = np.full(n, 1.0 / n)
    mu = (x.mean() * 252).to_numpy()
    cov = (x.cov() * 252).to_numpy()
    assert stats["equal_weight"].port_return == pytest.approx(eq @ mu, rel=1e-9)
    assert stats["equal_weight"].port_vol == pytest.approx(math.sqrt(eq @ cov @ eq), rel=1e-8)
    assert stats["max_sharpe"].sharpe >= stats["equal_weight"].sharpe
