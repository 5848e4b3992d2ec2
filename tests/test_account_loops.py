"""Account, risk, crypto and surveillance jobs against pandas restatements on the landed tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tidemark.plans import accounts, crypto, news, options, surveillance


def _pq(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _utc(s):
    s = pd.to_datetime(s, utc=True)
    return s.dt.tz_convert("UTC").dt.tz_localize(None)


@pytest.fixture(scope="module")
def bars(raw_bars):
    b = brute.clean_bars(raw_bars)
    b["ret"] = b.groupby("symbol")["close"].pct_change(fill_method=None)
    return b


@pytest.fixture(scope="module")
def latest(sf001):
    h = _pq(sf001, "holdings").drop_duplicates(["account_id", "as_of", "symbol"])
    return h[h["as_of"] == h.groupby("account_id")["as_of"].transform("max")]


def _port_var(latest, bars):
    last = bars.sort_values("ts").groupby("symbol").last()["close"]
    out = {}
    for acct, h in latest.groupby("account_id"):
        mv = h["quantity"] * h["symbol"].map(last)
        w = mv / mv.abs().sum()
        held = h[h["quantity"] != 0]
        r = bars[bars.symbol.isin(held.symbol)].copy()
        r["w"] = r["symbol"].map(dict(zip(h["symbol"], w)))
        port = (r["w"] * r["ret"].fillna(0)).groupby(r["ts"]).sum()
        out[acct] = (np.percentile(port.to_numpy(), 5), dict(zip(h["symbol"], w)), dict(zip(h["symbol"], mv)))
    return out


def test_var_scale(spark, sf001, latest, bars):
    got = {(r.account_id, r.symbol): r for r in accounts.var_scale(spark, sf001).collect()}
    ref = _port_var(latest, bars)
    assert len(got) == len(latest)
    for _, h in latest.iterrows():
        var = ref[h.account_id][0]
        factor = 0.02 / abs(var) if abs(var) > 0.02 else 1.0
        r = got[(h.account_id, h.symbol)]
        assert r.var == pytest.approx(var, rel=1e-9) and r.factor == pytest.approx(factor)
        assert r.scaled_quantity == pytest.approx(h.quantity * factor)


def test_exposure_reductions(spark, sf001, latest, bars):
    got = {(r.account_id, r.symbol): r for r in accounts.exposure_reductions(spark, sf001).collect()}
    acc = _pq(sf001, "accounts").set_index("account_id")
    last = bars.sort_values("ts").groupby("symbol").last()["close"]
    ref = _port_var(latest, bars)
    for acct, h in latest.groupby("account_id"):
        a = acc.loc[acct]
        lc = h["symbol"].map(last)
        roc = (h["quantity"] * (lc - h["avg_cost"])).fillna(0).sum() / a.initial_capital
        mv = (h["quantity"] * lc).abs()
        weight = mv / mv.sum()
        var = ref[acct][0]
        for (_, row), wt in zip(h.iterrows(), weight):
            q, rules = row.quantity, []
            if roc < a.max_drawdown and q > 0:
                q, rules = q - math.floor(q / 2), rules + ["return"]
            if wt > a.max_position_ratio:
                q, rules = q - math.trunc(q / 2), rules + ["weight"]
            if a.var_limit is not None and not np.isnan(a.var_limit) and abs(var) > a.var_limit and q > 0:
                q, rules = q - math.floor(q / 2), rules + ["var"]
            r = got[(acct, row.symbol)]
            assert r.final_quantity == pytest.approx(q) and r.rules == ",".join(rules)


def test_trade_stats_worked_example(spark):
    from tidemark.operators import metrics
    df = spark.createDataFrame([(1, 0.0), (1, 10.0), (1, 0.0), (1, 10.0)], "account_id long, profit double")
    r = metrics.trade_stats(df, ["account_id"]).collect()[0]
    assert (r.total_profit, r.num_trades, r.win_rate, r.closed_win_rate) == (20.0, 4, 0.5, 1.0)


def test_adapt_weights_worked_example(spark, sf001):
    out = accounts.adapt_weights(spark, sf001).toPandas()
    assert ((out[["w_ensemble", "w_sequence", "w_policy", "w_adaptive"]].sum(axis=1) - 1).abs() < 1e-12).all()
    t = _pq(sf001, "trades")
    t["day"] = _utc(t["ts"]).dt.date
    for acct, g in t.groupby("account_id"):
        w = np.array([0.3, 0.2, 0.2, 0.3])
        mine = out[out.account_id == acct].sort_values("day")
        for (day, d), (_, r) in zip(sorted(g.groupby("day")), mine.iterrows()):
            upto = g[g.day <= day]
            rate = (upto.profit > 0).sum() / len(upto)
            w = w * (np.array([0.9, 1.1, 1.1, 1.1]) if rate < 0.5 else np.array([1.1, 0.9, 0.9, 0.9]))
            w = w / w.sum()
            assert r.win_rate == pytest.approx(rate)
            assert [r.w_ensemble, r.w_sequence, r.w_policy, r.w_adaptive] == pytest.approx(list(w), rel=1e-9)
    # Worked example: one bad day from the start weights.
    w = np.array([0.3, 0.2, 0.2, 0.3]) * np.array([0.9, 1.1, 1.1, 1.1])
    assert list(w / w.sum()) == pytest.approx([0.2596, 0.2115, 0.2115, 0.3173], abs=1e-4)


def test_order_acceptance(spark, sf001):
    got = {r.trade_id: r for r in accounts.order_acceptance(spark, sf001).collect()}
    t = _pq(sf001, "trades").sort_values(["account_id", "ts", "trade_id"])
    caps = _pq(sf001, "accounts").set_index("account_id")["initial_capital"]
    for acct, g in t.groupby("account_id"):
        cash, hold = float(caps.get(acct, 0.0)), {}
        for _, x in g.iterrows():
            side = x.side.strip().upper()
            h = hold.get(x.symbol, 0.0)
            ok = False
            if side == "BUY" and x.quantity * x.price <= cash:
                cash -= x.quantity * x.price
                h += x.quantity
                ok = True
            elif side == "SELL" and x.quantity <= h:
                h -= x.quantity
                cash += x.quantity * x.price
                ok = True
            hold[x.symbol] = h
            r = got[x.trade_id]
            assert r.accepted == ok and r.cash_after == pytest.approx(cash) and r.holding_after == pytest.approx(h)
            assert r.cash_after >= -1e-9 and r.holding_after >= 0


def test_portfolio_value_and_rebalance(spark, sf001):
    ticks = _pq(sf001, "ticks").drop_duplicates("tick_id")
    ticks = ticks[ticks.price.notna() & (ticks.price > 0)]
    b = _pq(sf001, "balances")
    b["asset"] = b["asset"].str.strip().str.upper()
    b = b[b.total.notna()]
    cur = b.sort_values("as_of").groupby(["account_id", "venue", "asset"]).last().reset_index()
    got = {r.account_id: r for r in crypto.portfolio_value(spark, sf001).collect()}
    caps = _pq(sf001, "accounts").set_index("account_id")["initial_capital"]
    for acct, g in cur.groupby("account_id"):
        value, unpriced = 0.0, 0
        for _, row in g.iterrows():
            if row.asset == "USDT":
                value += row.total
                continue
            tk = ticks[(ticks.symbol == row.asset + "/USDT") & (ticks.ts <= row.as_of)]
            if tk.empty:
                unpriced += 1
                continue
            price = tk.sort_values(["ts", "tick_id"]).iloc[-1].price
            value += row.total * price
        r = got[acct]
        assert r.value == pytest.approx(value, rel=1e-9) and r.unpriced == unpriced
        assert r.roi == pytest.approx(value / caps[acct] - 1, rel=1e-9)
    orders = crypto.rebalance_orders(spark, sf001).toPandas()
    for acct, g in orders.groupby("account_id"):
        assert (g.target * g.price).sum() == pytest.approx((g.target * g.price).iloc[0] * len(g))


def test_latest_bars_and_circuit_breaker(spark, sf001):
    lb = crypto.latest_bars(spark, sf001).collect()
    for r in lb:
        assert r.recent_closes[-1] == r.close and len(r.recent_closes) <= 24 and r.bars_available <= 100
    ticks = _pq(sf001, "ticks").drop_duplicates("tick_id")
    ticks = ticks[ticks.price.notna() & (ticks.price > 0)].sort_values(["symbol", "ts", "tick_id"])
    ticks["ref"] = ticks.groupby("symbol")["price"].shift()
    want = ticks[(ticks.price / ticks.ref - 1).abs() > 0.1]
    got = crypto.circuit_breaker(spark, sf001).toPandas()
    assert sorted(got.tick_id) == sorted(want.tick_id)


def test_surveillance_rules(spark, sf001, bars):
    t = _pq(sf001, "trades")
    t["side"] = t["side"].str.strip().str.upper()
    t = t[t.side.isin(["BUY", "SELL"])]
    t["day"] = _utc(t["ts"]).dt.date
    pumps = surveillance.pump_and_dump(spark, sf001).toPandas()
    want = []
    for _, r in bars[bars.ret.abs() > 0.1].iterrows():
        d = r.ts
        s = t[(t.symbol == r.symbol) & (t.side == "SELL") & (t.day >= d - pd.Timedelta(days=1)) & (t.day <= d)]
        bb = t[(t.symbol == r.symbol) & (t.side == "BUY") & (t.day >= d) & (t.day <= d + pd.Timedelta(days=1))]
        if len(s) and len(bb):
            want.append((r.symbol, d, len(s), len(bb)))
    assert sorted(zip(pumps.symbol, pumps.ts, pumps.n_sells, pumps.n_buys)) == sorted(want)
    spikes = surveillance.volume_spike_buys(spark, sf001).toPandas()
    want = []
    for sym, g in bars.groupby("symbol"):
        v = g["volume"].astype(float)
        roll = v.rolling(20)
        for i, (ts, vol, m, sd, k) in enumerate(zip(g.ts, v, roll.mean(), roll.std(), roll.count())):
            if k == 20 and vol > m + 2 * sd:
                n = len(t[(t.symbol == sym) & (t.side == "BUY") & (t.day >= ts) &
                          (t.day <= ts + pd.Timedelta(days=5))])
                if n:
                    want.append((sym, ts, n))
    assert sorted(zip(spikes.symbol, spikes.ts, spikes.n_buys)) == sorted(want)


def test_exit_levels(spark, sf001, bars):
    got = {r.trade_id: r for r in accounts.exit_levels(spark, sf001).collect()}
    t = _pq(sf001, "trades")
    t["side"] = t["side"].str.strip().str.upper()
    t = t[t.side.isin(["BUY", "SELL"])]
    t["day"] = _utc(t["ts"]).dt.date
    assert len(got) == len(t)
    for _, x in t.iterrows():
        r = got[x.trade_id]
        if x.side == "BUY":
            stop, take = x.price * 0.99, x.price + 2 * (x.price - x.price * 0.99)
            later = bars[(bars.symbol == x.symbol) & (bars.ts > x.day)]
            hit = later[(later.close <= stop) | (later.close >= take)]
            assert r.exit_ts == (hit.ts.iloc[0] if len(hit) else None)
        else:
            assert r.exit_ts is None
        assert r.stop == pytest.approx(x.price * (0.99 if x.side == "BUY" else 1.01))


def test_pooled_sentiment_and_polarity(spark, sf001):
    got = news.pooled_sentiment(spark, sf001).toPandas()
    assert (got.probability.between(0, 1)).all()
    assert set(got.sentiment) <= {"positive", "negative", "neutral"}
    assert (got[got.headlines == 0].probability == 0).all()
    pol = news.news_polarity(spark, sf001).toPandas()
    assert pol.title_polarity.between(-1, 1).all() and pol.full_polarity.between(-1, 1).all()


def test_polarity_tokens(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("Strong BEATS, weak-ish; lower!",), ("nothing here",), (None,)], "t string")
    vals = [r.p for r in df.select(news.polarity(F.col("t")).alias("p")).collect()]
    assert vals == pytest.approx([0.0, 0.0, 0.0])
    df = spark.createDataFrame([("Élan wins — strong",)], "t string")
    assert df.select(news.polarity(F.col("t")).alias("p")).collect()[0].p == 1.0


def test_atm_implied_vol_rules(spark, sf001, bars):
    got = options.atm_implied_vol(spark, sf001).toPandas()
    q = _pq(sf001, "option_quotes")
    q["kind"] = q["kind"].str.strip().str.lower()
    q = q.drop_duplicates(["symbol", "quote_date", "expiry", "kind", "strike"])
    for _, r in got.head(40).iterrows():
        spot = bars[(bars.symbol == r.symbol) & (bars.ts <= r.quote_date)].close.iloc[-1]
        assert r.spot == spot
        sub = q[(q.symbol == r.symbol) & (q.quote_date == r.quote_date) & (q.expiry >= r.quote_date)]
        assert r.expiry == sub.expiry.min()
        calls = sub[(sub.expiry == r.expiry) & (sub.kind == "call")].copy()
        calls["d"] = (calls.strike - spot).abs()
        best = calls.sort_values(["d", "strike"]).iloc[0]
        assert r.call_strike == best.strike


def test_bracket_worked_cases(spark):
    import datetime as dt
    from tidemark.operators.touches import first_touch_by_month
    # Made-up bars and entries for the test: a long that hits its take, shorts gapping through their stops.
    bars = spark.createDataFrame([
        ("AAA", dt.date(2024, 1, 2), 306.0, 310.0, 300.0, 305.0),
        ("AAA", dt.date(2024, 1, 3), 330.0, 370.0, 329.0, 369.0),
        ("BBB", dt.date(2024, 1, 2), 440.0, 445.0, 430.0, 440.0),
        ("BBB", dt.date(2024, 1, 3), 460.02, 465.0, 455.0, 462.0)],
        "symbol string, day date, open double, high double, low double, close double")
    events = spark.createDataFrame([
        (1, "AAA", dt.date(2024, 1, 1), 306.16 * 0.95, "stop", 306.16 * 1.20, "take", "stop", None),
        (2, "BBB", dt.date(2024, 1, 2), 431.75 * 0.80, "take", 453.34, "stop", "stop", None),
        (3, "BBB", dt.date(2024, 1, 2), 438.00 * 0.80, "take", 459.90, "stop", "stop", None)],
        "event_id long, symbol string, day date, down_level double, down_kind string, up_level double, "
        "up_kind string, tie_kind string, until date")
    hits = {r.event_id: r for r in first_touch_by_month(bars, events, "symbol", "low", "high").collect()}
    assert 306.16 * 1.20 == pytest.approx(367.392) and 436.01 * 1.05 == pytest.approx(457.8105)
    assert hits[1].hit_kind == "take" and hits[1].hit_day == dt.date(2024, 1, 3)
    assert hits[2].hit_kind == "stop" and max(hits[2].hit_open, 453.34) == pytest.approx(460.02)
    assert hits[3].hit_kind == "stop" and max(hits[3].hit_open, 459.90) == pytest.approx(460.02)


def test_month_summaries_give_the_same_first_touch(spark, sf001):
    from pyspark.sql import functions as F
    from tidemark.functions.columns import normalized_side, utc_date
    from tidemark.operators.touches import first_touch, first_touch_by_month
    from tidemark.sources.daily_bars import load_daily_bars
    from tidemark.sources.tables import read_table
    bars = load_daily_bars(spark, sf001).select("symbol", F.col("ts").alias("day"), "open", "high", "low", "close")
    t = read_table(spark, sf001, "trades").withColumn("side", normalized_side("side")).filter(F.col("side").isNotNull())
    buy = F.col("side") == "BUY"
    events = t.select(F.col("trade_id").alias("event_id"), "symbol", utc_date("ts").alias("day"),
                      (F.col("price") * F.when(buy, 0.97).otherwise(0.9)).alias("down_level"),
                      F.lit("stop").alias("down_kind"),
                      (F.col("price") * F.when(buy, 1.05).otherwise(1.02)).alias("up_level"),
                      F.lit("take").alias("up_kind"), F.lit("stop").alias("tie_kind"),
                      F.when(F.col("trade_id") % 3 == 0, F.date_add(utc_date("ts"), 40)).alias("until"))
    a = sorted(first_touch(bars, events, "symbol", "low", "high").collect())
    b = sorted(first_touch_by_month(bars, events, "symbol", "low", "high").collect())
    assert a == b and len(a) > 100


def test_haircut_worked_case(spark):
    holdings = spark.createDataFrame([(1, s, 100.0) for s in "ABCD"], "account_id long, symbol string, quantity double")
    corr = spark.createDataFrame([("A", "B", 0.9), ("A", "C", 0.8), ("B", "C", 0.1), ("A", "D", 0.2),
                                  ("B", "D", None), ("C", "D", 0.7)], "a string, b string, corr double")
    got = {r.symbol: r.factor for r in accounts.haircut_correlated(holdings, corr).collect()}
    assert got == pytest.approx({"A": 0.512, "B": 0.64, "C": 0.64, "D": 1.0})


def test_sizing_worked_cases(spark):
    from pyspark.sql import functions as F
    from tidemark.functions import sizing
    df = spark.createDataFrame([(100000.0, 323.35, 320.0, 0.02)], "bal double, price double, stop double, vol double")
    r = df.select(sizing.size_by_cash(F.col("bal"), F.col("price")).alias("cash"),
                  sizing.size_by_risk(F.col("bal"), F.col("price"), F.col("stop")).alias("risk"),
                  sizing.size_by_volatility(F.col("bal"), F.col("vol"), F.col("price")).alias("vol")).collect()[0]
    assert r.cash == 155
    assert r.risk == pytest.approx(min(1000 / 3.35, 10000 / 323.35))
    assert r.vol == min(int(2000 / (0.02 * 323.35)), 10000)
    stop, take = sizing.exit_levels(F.lit(291.02), F.lit("BUY"), 0.05, 1.0)
    assert df.select(stop.alias("s"), take.alias("t")).collect()[0].s == pytest.approx(276.469)
