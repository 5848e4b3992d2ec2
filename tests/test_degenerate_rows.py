"""Rows that a market does produce, though rarely: flat prices, hedged accounts, silent symbols, broken ledgers."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from tidemark.operators import metrics
from tidemark.operators.text_models import fit_topics
from tidemark.operators.user_strategies import run_series_strategies
from tidemark.plans import accounts, allocation, equity_research
from tidemark.sources.market_feeds import clean_candles

DAYS = [date(2024, 1, 1) + timedelta(days=i) for i in range(200)]


def test_an_account_whose_value_peaks_at_zero_gives_nulls(spark):
    rows = [(1, DAYS[0], 0.0, None), (1, DAYS[1], -5.0, None), (2, DAYS[0], 10.0, None), (2, DAYS[1], 5.0, -0.5)]
    df = spark.createDataFrame(rows, "account_id long, ts date, value double, r double")
    got = {r.account_id: r for r in metrics.curve_stats(df, ["account_id"], "r", "value").collect()}
    assert got[1].max_drawdown is None and got[1].total_return is None
    assert got[2].max_drawdown == -0.5


def test_a_symbol_without_volume_has_no_impact_figure(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bars = [(d, s, 1.0, 1.0, 1.0, 1.0 + i % 3, v) for s, v in (("A", 0), ("B", 100)) for i, d in enumerate(DAYS[:10])]
    spark.createDataFrame(bars, "trade_date date, stock_symbol string, open double, high double, low double, close double, volume long").write.parquet(root + "/daily_bars.parquet")
    spark.createDataFrame([(1, "A", 4.0), (2, "B", 4.0)], "trade_id long, symbol string, quantity double").write.parquet(root + "/trades.parquet")
    got = {r.symbol: r.impact for r in equity_research.liquidity_impact(spark, root).collect()}
    assert got["A"] is None and got["B"] > 0


def test_without_complete_dates_every_pair_stays_with_nulls(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bars = [(d, s, 1.0, 1.0, 1.0, 1.0 + i % k, 5) for k, s in ((2, "A"), (3, "B"), (5, "C")) for i, d in enumerate(DAYS[:1 if s == "C" else 9])]
    spark.createDataFrame(bars, "trade_date date, stock_symbol string, open double, high double, low double, close double, volume long").write.parquet(root + "/daily_bars.parquet")
    got = sorted(map(tuple, allocation.shrunk_covariance(spark, root).collect()))
    assert got == [(a, b, None, None) for a, b in ("AA", "AB", "AC", "BB", "BC", "CC")]
    assert sorted(map(tuple, allocation.shrunk_sharpe_weights(spark, root).collect())) == [(s, None, None) for s in "ABC"]


def test_a_text_without_terms_has_an_even_topic_mixture(spark):
    texts = ["", "alpha beta", "alpha beta gamma", "gamma delta", "delta beta unique"]
    docs = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "news_id long, article_no int, text string")
    for r in fit_topics(docs).collect():
        assert abs(sum(r.topic_mix) - 1) < 1e-6
        if not r.news_id:
            assert list(r.topic_mix) == [0.2] * 5 and r.top_topic == 0


def test_strategies_see_the_whole_history(spark):
    rows = [("A", d, 1.0, 1.0, 1.0, 1.0, 1) for d in DAYS]
    bars = spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, close double, volume long")
    out = run_series_strategies(bars, {"long memory": lambda h: int(len(h) > 150)}).filter("signal = 1")
    assert out.count() == 50


def test_a_candle_without_open_is_kept(spark):
    now = datetime(2024, 1, 1)
    rows = [("A", "v", 0, float("nan"), 2.0, 1.0, 1.5, 1.0, now), ("A", "v", 3_600_000, 1.0, 2.0, 1.0, float("nan"), 1.0, now)]
    df = spark.createDataFrame(rows, "symbol string, venue string, open_ms long, open double, high double, low double, close double, volume double, fetched_at timestamp")
    assert [(r.open, r.close) for r in clean_candles(df).collect()] == [(None, 1.5)]


def test_an_unreadable_ledger_stops_the_trade_report(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(base + "/ledger/batch=0")
    with open(base + "/ledger/batch=0/part-0.parquet", "w") as file:
        file.write("not a table")  # deliberately broken, made up for this test
    trade = spark.createDataFrame([(1, datetime(2024, 1, 2), "A", "BUY", 1.0, 2.0)], "trade_id long, ts timestamp, symbol string, side string, quantity double, price double")
    with pytest.raises(Exception):
        accounts.append_trade_report(trade, base + "/report", base + "/ledger", base + "/rejected")
    assert not os.path.exists(base + "/report")
