"""Model jobs: properties of the topic mixtures and a planted signal the direction ensemble must find."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np

from tidemark.plans import news


def test_topic_mixtures(spark, sf001):
    mixes = news.news_topics(spark, sf001).toPandas()
    arts = news.news_ingest(spark, sf001).toPandas()
    assert len(mixes) == len(arts)
    for mix, top in zip(mixes.topic_mix, mixes.top_topic):
        assert len(mix) == 5 and min(mix) >= 0 and abs(sum(mix) - 1) < 1e-6
        assert top == int(np.argmax(mix))
    merged = mixes.merge(arts, on=["news_id", "article_no"])
    merged["text"] = merged.title.fillna("") + " " + merged.description.fillna("")
    for _, g in merged.groupby("text"):
        first = list(g.topic_mix.iloc[0])
        assert all(list(m) == first for m in g.topic_mix)


def _planted_root(spark):
    """Daily bars made up for the test: the next close rises exactly when today's close is above its open."""
    rng = np.random.default_rng(3)
    rows = []
    for sym in ["AAA", "BBB", "CCC"]:
        close = 100.0
        up_next = True
        day = dt.date(2020, 1, 1)
        for i in range(700):
            close = close * (1.01 if up_next else 0.99)
            up_next = bool(rng.integers(0, 2))
            open_ = close * (0.995 if up_next else 1.005)
            rows.append((day + dt.timedelta(days=i), sym, open_, max(open_, close) * 1.001,
                         min(open_, close) * 0.999, close, int(rng.integers(1000, 5000))))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, "trade_date date, stock_symbol string, open double, high double, low double, "
                                     "close double, volume long")
    df.write.mode("overwrite").parquet(os.path.join(root, "daily_bars.parquet"))
    return root
