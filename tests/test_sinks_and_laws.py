"""Idempotent sinks and the laws of the ingest jobs, on the landed tables and on built rows."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.plans import accounts
from tidemark.sources.market_feeds import clean_candles, quarantined_candles
from tidemark.sources.news import flatten_news, quarantined_news
from tidemark.sources.tables import read_table


def test_trade_report_append_is_idempotent(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report, ledger, rejected = (os.path.join(base, name) for name in ("report", "ids", "rejected"))
    trades = read_table(spark, sf001, "trades")
    first = accounts.append_trade_report(trades, report, ledger, rejected)
    second = accounts.append_trade_report(trades, report, ledger, rejected)
    valid = trades.filter(F.upper(F.trim("side")).isin("BUY", "SELL")).count()
    assert first == valid and second == 0
    refused = spark.read.parquet(rejected)
    assert refused.count() == trades.count() - valid > 0
    assert {r.side for r in refused.select("side").collect()} == {"HOLD"}
    lines = []
    for path in glob.glob(os.path.join(report, "batch=*", "*.csv")):
        with open(path) as fh:
            lines.extend(line for line in fh if line.strip())
    assert len(lines) == valid
    assert all(len(line.rstrip("\n").split(",")) == 5 for line in lines)
    assert not any(line.startswith("ts,") for line in lines)
    # An interrupted append (report written, ledger not) is redone under the same batch number.
    import shutil
    more = trades.limit(5).withColumn("trade_id", F.col("trade_id") + 10**15)
    ledger_parts = sorted(glob.glob(os.path.join(ledger, "batch=*")))
    assert accounts.append_trade_report(more, report, ledger, rejected) == more.filter(
        F.upper(F.trim("side")).isin("BUY", "SELL")).count()
    new_part = sorted(set(glob.glob(os.path.join(ledger, "batch=*"))) - set(ledger_parts))[0]
    shutil.rmtree(new_part)
    redo = accounts.append_trade_report(more, report, ledger, rejected)
    assert redo == more.filter(F.upper(F.trim("side")).isin("BUY", "SELL")).count()
    total = sum(1 for path in glob.glob(os.path.join(report, "batch=*", "*.csv"))
                for line in open(path) if line.strip())
    assert total == valid + redo


def test_candles_split_into_bars_and_quarantine(spark, data_root):
    root = os.path.join(data_root, "odd")
    raw = read_table(spark, root, "candles")
    keys = raw.select("symbol", "venue", "open_ms").distinct().count()
    good, bad = clean_candles(raw), quarantined_candles(raw)
    assert good.count() + bad.count() == keys
    assert good.groupBy("symbol", "venue", "ts").count().filter("count > 1").count() == 0
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_news_split_into_articles_and_quarantine(spark):
    # Made-up API responses for the test: one valid, one truncated, one without articles.
    rows = [(1, "AAA", '{"status": "ok", "articles": [{"title": "Strong  QUARTER", "description": null, '
                       '"publishedAt": "2024-01-02T03:04:05Z"}, {"title": "x"}]}'),
            (2, "AAA", '{"status": "ok", "articles": [{"title": "cut'),
            (3, "BBB", '{"status": "ok", "totalResults": 0, "articles": []}')]
    news = spark.createDataFrame(rows, "news_id long, symbol string, payload string").withColumn(
        "fetched_at", F.current_timestamp())
    arts = flatten_news(news).orderBy("article_no").collect()
    assert [(a.news_id, a.article_no, a.title) for a in arts] == [(1, 0, "Strong  QUARTER"), (1, 1, "x")]
    assert arts[0].description is None and arts[1].published_at is None
    assert [r.news_id for r in quarantined_news(news).collect()] == [2]
