"""Indicators, ledgers and signals against pandas/loop restatements on the landed tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tidemark.plans import equity_bars, equity_research, strategy_runs


@pytest.fixture(scope="module")
def bars(raw_bars):
    return brute.clean_bars(raw_bars)


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def _close(a, b, tol=1e-7):
    return brute.close_enough(a, b, tol)


def test_ema_and_macd(spark, sf001, bars):
    got = _by_key(equity_bars.ema_macd(spark, sf001), ["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        c = g["close"].tolist()
        e12, e26 = pd.Series(c).ewm(span=12, adjust=False).mean(), pd.Series(c).ewm(span=26, adjust=False).mean()
        line = e12 - e26
        hist = line - line.ewm(span=9, adjust=False).mean()
        fast = slow = None
        for i, ts in enumerate(g["ts"]):
            r = got[(sym, ts)]
            assert _close(r.ema12, e12[i]) and _close(r.ema26, e26[i]) and _close(r.macd_hist, hist[i])
            rn = i + 1
            if rn == 26:
                fast, slow = np.mean(c[14:26]), np.mean(c[:26])
            elif rn > 26:
                fast = 2 / 13 * c[i] + (1 - 2 / 13) * fast
                slow = 2 / 27 * c[i] + (1 - 2 / 27) * slow
            assert _close(r.macd_line, fast - slow if rn >= 34 else None)


def test_bollinger_squeeze(spark, sf001, bars):
    got = _by_key(equity_bars.bollinger_squeeze(spark, sf001), ["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        c = g["close"].to_numpy()
        widths = []
        for i, ts in enumerate(g["ts"]):
            r = got[(sym, ts)]
            if i < 4:
                assert r.middle is None and r.squeeze_rank is None
                widths.append(None)
                continue
            win = c[i - 4:i + 1]
            m, sd = win.mean(), win.std(ddof=0)
            assert _close(r.middle, m) and _close(r.upper, m + 2 * sd) and _close(r.lower, m - 2 * sd)
            widths.append(r.width)
            assert _close(r.width, (4 * sd) / m, 1e-6)
            last = widths[-252:]
            if len(widths) >= 252 and all(w is not None for w in last):
                below = sum(1 for w in last if w < r.width)
                equal = sum(1 for w in last if w == r.width)
                assert _close(r.squeeze_rank, (below + (equal + 1) / 2) / 252)
            else:
                assert r.squeeze_rank is None


def test_volume_indicators(spark, sf001, bars):
    got = _by_key(equity_bars.volume_indicators(spark, sf001), ["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        c = g["close"].to_numpy()
        v = g["volume"].fillna(0).to_numpy(dtype=float)
        tp = ((g["high"] + g["low"] + g["close"]) / 3).to_numpy()
        obv = 0.0
        for i, ts in enumerate(g["ts"]):
            obv = v[i] if i == 0 else obv + (v[i] if c[i] > c[i - 1] else (-v[i] if c[i] < c[i - 1] else 0))
            r = got[(sym, ts)]
            assert _close(r.obv, obv)
            if i < 14:
                assert r.mfi is None
                continue
            pos = sum(tp[j] * v[j] for j in range(i - 13, i + 1) if tp[j] > tp[j - 1])
            neg = sum(tp[j] * v[j] for j in range(i - 13, i + 1) if tp[j] < tp[j - 1])
            assert _close(r.mfi, 0.0 if pos + neg == 0 else 100 * pos / (pos + neg))


def test_rolling_beta(spark, sf001, bars):
    got = _by_key(equity_bars.rolling_beta(spark, sf001), ["symbol", "ts"])
    b = bars.copy()
    b["ret"] = b.groupby("symbol")["close"].pct_change(fill_method=None)
    market = b.groupby("ts")["ret"].mean()
    b["m"] = b["ts"].map(market)
    for sym, g in b.groupby("symbol"):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            w = g.iloc[max(0, i - 251):i + 1].dropna(subset=["ret", "m"])
            r = got[(sym, g["ts"][i])]
            assert _close(r.market_ret, g["m"][i])
            if len(w) < 252 or w["m"].var() == 0:
                assert r.beta is None
            else:
                assert _close(r.beta, np.cov(w["ret"], w["m"])[0, 1] / w["m"].var(), 1e-6)


def test_closed_trade_drawdown(spark, sf001, bars):
    got = _by_key(equity_bars.closed_trade_drawdown(spark, sf001), ["symbol"])
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        sigs = brute.crossover_signals(closes)
        cash, units, balances = 10000.0, 0.0, []
        for c, s in zip(closes, sigs):
            if s == 1 and units == 0:
                units, cash = cash / c, 0.0
            elif s == -1 and units > 0:
                cash, units = units * c, 0.0
                balances.append(cash)
        peak, mdd = None, 0.0
        for bal in balances:
            peak = bal if peak is None else max(peak, bal)
            mdd = max(mdd, (peak - bal) / peak)
        assert got[(sym,)].sells == len(balances)
        assert _close(got[(sym,)].max_drawdown, mdd)


def test_time_splits_folds(spark, sf001, bars):
    got = equity_research.time_splits(spark, sf001).toPandas()
    for sym, g in bars.groupby("symbol"):
        n = len(g) - 1
        t = n // 6
        mine = got[got.symbol == sym]
        chrono = mine[mine.scheme == "chrono"]
        assert len(chrono) == n and (chrono.role == "train").sum() == math.floor(0.8 * n)
        for i in range(5):
            f = mine[mine.scheme == f"fold{i}"]
            assert (f.role == "test").sum() == t
            assert (f.role == "train").sum() == n - (5 - i) * t
            assert f[f.role == "train"].ts.max() < f[f.role == "test"].ts.min()


def test_stop_take_worked_example(spark):
    import datetime as dt
    from tidemark.operators import ledgers
    rows = [("A", dt.date(2021, 1, i + 1), float(c), 1) for i, c in enumerate([100, 100, 101, 106, 106, 103])]
    df = spark.createDataFrame(rows, "symbol string, ts date, close double, raw int")
    out = ledgers.stop_take_positions(df, ["symbol"]).orderBy("ts").collect()
    assert [r.position for r in out] == pytest.approx([0.1, 0.1, 0.1, 0, 0.1, 0])
    assert out[0].cost is None and out[0].total_cost is None
    assert out[1].cost == pytest.approx(0.0)
    assert out[3].cost == pytest.approx(0.1 * 106 * 0.001)


def _trend(closes):
    s20 = pd.Series(closes).rolling(20).mean()
    s50 = pd.Series(closes).rolling(50).mean()
    return [1 if (not math.isnan(a) and not math.isnan(b) and a > b) else -1 for a, b in zip(s20, s50)]


def test_whole_share_ledger(spark, sf001, bars):
    got = _by_key(strategy_runs.whole_share_ledger(spark, sf001), ["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        cash, shares = 100000.0, 0
        for i, (c, s) in enumerate(zip(closes, _trend(closes))):
            if i > 0 and s == 1 and shares == 0:
                shares = math.floor(cash / c)
                cash -= shares * c
            elif i > 0 and s == -1 and shares > 0:
                cash += shares * c
                shares = 0
            r = got[(sym, g["ts"].iloc[i])]
            assert r.shares == shares and _close(r.cash, cash) and _close(r.total_value, cash + shares * c)
            assert r.cash >= 0


def test_shared_cash_ledger(spark, sf001, bars):
    got = _by_key(strategy_runs.shared_cash_ledger(spark, sf001), ["ts"])
    b = bars.copy()
    b["score"] = 0
    for sym, g in b.groupby("symbol"):
        b.loc[g.index, "score"] = _trend(g["close"].tolist())
    cash, shares, last = 1_000_000.0, {}, {}
    for ts, day in b.sort_values(["ts", "symbol"]).groupby("ts", sort=True):
        for sym, c, s in zip(day["symbol"], day["close"], day["score"]):
            last[sym] = c
            if s > 0 and cash > c:
                n = math.floor(0.1 * cash / c)
                shares[sym] = shares.get(sym, 0) + n
                cash -= n * c
            elif s < 0 and shares.get(sym, 0) > 0:
                cash += shares[sym] * c
                shares[sym] = 0
        hv = sum(shares[k] * last[k] for k in shares)
        r = got[(ts,)]
        assert _close(r.cash, cash) and _close(r.holdings_value, hv) and _close(r.equity, cash + hv)


def test_grid_search_rsi(spark, sf001, bars):
    got = equity_bars_grid = strategy_runs.grid_search_rsi(spark, sf001).toPandas()
    assert len(got) == 27 and got.is_best.sum() == 1
    series = [g["close"].tolist() for _, g in bars.groupby("symbol")]
    for _, row in equity_bars_grid.iterrows():
        rets = [brute.long_flat(c, brute.rsi_signals(c, int(row.period), row.overbought, row.oversold))[1]
                for c in series]
        assert row.mean_return_pct == pytest.approx(np.mean(rets), rel=1e-9)
    best = got.sort_values(["mean_return_pct", "period", "overbought", "oversold"],
                           ascending=[False, True, True, True]).iloc[0]
    assert bool(best.is_best)


def test_condition_stress_fixed_conditions_equal_plain(spark, sf001):
    stress = strategy_runs.condition_stress_test(spark, sf001, runs=3).toPandas()
    plain = {r.symbol: r.return_pct for r in equity_bars.ma_crossover_backtest(spark, sf001).collect()}
    ma = stress[(stress.strategy == "ma_crossover")]
    for cond in ["normal", "bull", "bear"]:
        for _, r in ma[ma.condition == cond].iterrows():
            assert r.mean_return_pct == pytest.approx(plain[r.symbol], rel=1e-9)
            assert r.std_return_pct == 0 and r.runs == 3
    vol = stress[stress.condition == "volatile"]
    assert (vol.runs == 3).all() and (vol.min_return_pct <= vol.mean_return_pct + 1e-9).all()
    assert (vol.mean_return_pct <= vol.max_return_pct + 1e-9).all()


def test_append_new_bars_equals_clean_bars(spark, sf001):
    merged = equity_research.append_new_bars(spark, sf001)
    clean = equity_bars.load_daily_bars_job(spark, sf001)
    assert merged.count() == clean.count()
    assert merged.exceptAll(clean).count() == 0


def test_covariance_matches_pandas(spark, sf001, bars):
    got = _by_key(equity_research.covariance_matrix(spark, sf001), ["a", "b"])
    b = bars.copy()
    b["ret"] = b.groupby("symbol")["close"].pct_change(fill_method=None)
    wide = b.pivot(index="ts", columns="symbol", values="ret")
    cov = wide.cov() * 252
    corr = wide.corr()
    for (a, bb), r in got.items():
        assert _close(r.cov, cov.loc[a, bb], 1e-8)
        assert _close(r.corr, corr.loc[a, bb], 1e-8)
        assert _close(r.mu_a, wide[a].mean() * 252, 1e-9)
    syms = sorted(wide.columns)
    assert len(got) == len(syms) * (len(syms) + 1) // 2


def test_fundamentals_asof(spark, sf001, bars):
    got = equity_research.fundamentals_asof(spark, sf001).toPandas()
    f = pd.read_parquet(os.path.join(sf001, "fundamentals.parquet")).drop_duplicates(["symbol", "as_of"])
    f["as_of"] = pd.to_datetime(f["as_of"])
    b = bars[["symbol", "ts"]].copy()
    b["ts"] = pd.to_datetime(b["ts"])
    want = pd.merge_asof(b.sort_values("ts"), f.sort_values("as_of"), left_on="ts", right_on="as_of", by="symbol")
    got["ts"] = pd.to_datetime(got["ts"])
    m = got.merge(want, on=["symbol", "ts"], suffixes=("", "_w"))
    assert len(m) == len(got) == len(b)
    for c in ["trailing_pe", "book_value", "debt_to_equity"]:
        assert ((m[c] - m[c + "_w"]).abs().fillna(0) < 1e-12).all()
        assert (m[c].isna() == m[c + "_w"].isna()).all()


def test_presets_keep_complete_rows_and_values(spark, sf001):
    from tidemark.sources.daily_bars import load_daily_bars
    bars = load_daily_bars(spark, sf001)
    full = equity_research.feature_table(spark, sf001)
    regime = equity_research.preset_features(bars, "regime")
    assert sorted(full.collect()) == sorted(regime.collect())
    for name, cols in equity_research.PRESETS.items():
        df = equity_research.preset_features(bars, name)
        assert df.columns == ["symbol", "ts", *cols]
        assert df.dropna().count() == df.count() > 0


def test_alternative_data_features(spark):
    import datetime as dt
    from tidemark.operators.metrics import alternative_data_features
    images = spark.createDataFrame([("A", [0.0, 255.0]), ("A", [10.0, 20.0, 30.0]), ("B", [5.0])],
                                   "symbol string, pixels array<double>")
    spend = spark.createDataFrame([("A", dt.date(2024, 1, d), v) for d, v in [(1, 100.0), (2, 110.0), (3, 99.0)]] +
                                  [("B", dt.date(2024, 1, 1), 0.0), ("B", dt.date(2024, 1, 2), 5.0)],
                                  "symbol string, ts date, spend double")
    got = {r.symbol: r for r in alternative_data_features(images, spend).collect()}
    assert got["A"].mean_pixel == pytest.approx(315 / 5)
    assert got["A"].spend_growth == pytest.approx((0.1 + (99 / 110 - 1)) / 2)
    assert got["B"].mean_pixel == 5.0 and got["B"].spend_growth is None
