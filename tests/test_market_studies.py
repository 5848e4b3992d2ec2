"""Lots matched first in first out, candle gaps, event studies, sequence sets and model scores against plain loops."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque
from datetime import date, datetime, timedelta, timezone
from statistics import mean, stdev

import numpy as np
import pytest

from tests.sql_oracle import compare
from tidemark.operators import ledgers
from tidemark.plans import accounts, crypto, equity_research, news, runs, signal_research
from tidemark.plans import reference_sql as q


def matched_lots(trades):
    """(sale, purchase, quantity) by walking the trades with a queue of open lots."""
    lots, out = defaultdict(deque), []
    for t in sorted(trades, key=lambda t: (t.ts, t.trade_id)):
        side = (t.side or "").strip(" ").upper()
        if side not in ("BUY", "SELL") or t.quantity is None or not 0 < t.quantity < math.inf:
            continue
        own, left = lots[t.account_id, t.symbol], t.quantity
        if side == "BUY":
            own.append([t, left])
            continue
        while left and own:
            used = min(left, own[0][1])
            out.append((t, own[0][0], used))
            left -= used
            own[0][1] -= used
            if not own[0][1]:
                own.popleft()
        if left:
            out.append((t, None, left))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_realized_gains_match_a_queue_of_lots(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    want = {}
    for sale, bought, n in matched_lots(spark.read.parquet(root + "/trades.parquet").collect()):
        days = bought and (sale.ts.date() - bought.ts.date()).days
        want[sale.trade_id, bought and bought.trade_id] = (n, bought and n * (sale.price - bought.price), days)
    got = {(r.sell_trade_id, r.buy_trade_id): (r.quantity, r.gain, r.holding_days)
           for r in accounts.fifo_realized_gains(spark, root).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for key, (n, gain, days) in want.items():
        assert got[key][0] == n and got[key][2] == days
        assert got[key][1] == (gain if gain is None else pytest.approx(gain))


def test_lots_of_parts_of_shares_and_sales_without_lots(spark):
    at = datetime(2024, 1, 1)
    # The third purchase comes after a sale that found too few shares; it must stay whole.
    sides = [("SELL", 1.0), ("BUY", 0.1), ("BUY", 0.2), ("SELL", 0.3), ("SELL", 0.5), ("BUY", 0.7), (" sell", 0.7), ("HOLD", 9.0),
             ("BUY", float("nan")), ("BUY", float("inf")), ("SELL", -1.0), ("BUY", None)]
    rows = [(i, 1, "A", at, side, n, 1.0 + i) for i, (side, n) in enumerate(sides)]
    df = spark.createDataFrame(rows, "trade_id long, account_id long, symbol string, ts timestamp, side string, quantity double, price double")
    got = sorted((r.sale.trade_id, r.purchase.trade_id if r.purchase else -1, r.quantity) for r in accounts.fifo_lots(df).collect())
    assert got == [(0, -1, 1.0), (3, 1, 0.1), (3, 2, 0.2), (4, -1, 0.5), (6, 5, 0.7)]
    assert accounts.fifo_lots(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_requests_cover_exactly_the_missing_hours(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    utc = lambda ts: int(ts.astimezone(timezone.utc).timestamp()) // 3600
    have = defaultdict(set)
    for r in crypto.load_candles(spark, root).select("symbol", "venue", "ts").collect():
        have[r.symbol, r.venue].add(utc(r.ts))
    end = max(max(hours) for hours in have.values())
    want = {(*key, h) for key, hours in have.items() for h in range(min(hours), end + 1) if h not in hours}
    got = [(r.symbol, r.venue, h) for r in crypto.candle_backfill_plan(spark, root).collect() for h in range(utc(r.from_ts), utc(r.to_ts) + 1)]
    assert len(got) == len(set(got)) and set(got) == want


def test_long_gaps_become_full_pages(spark):
    first = datetime(2024, 1, 1)
    bars = [("A", "v", first), ("A", "v", first + timedelta(hours=2002)), ("B", "v", first + timedelta(hours=2001, minutes=5))]
    df = spark.createDataFrame(bars, "symbol string, venue string, ts timestamp")
    got = [(r.symbol, r.from_ts - first, r.candles) for r in crypto.missing_candles(df).orderBy("symbol", "from_ts").collect()]
    hours = lambda n: timedelta(hours=n)
    assert got == [("A", hours(1), 1000), ("A", hours(1001), 1000), ("A", hours(2001), 1), ("B", hours(2002), 1)]
    assert crypto.missing_candles(df.limit(0)).count() == 0


def test_event_study_matches_a_loop(spark):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(12)]
    events = {("A", 1): "positive", ("A", 4): "positive", ("B", 11): "positive", ("B", 6): "negative"}
    ret = {(s, i): None if i == 0 else ((i * 7 + ord(s)) % 5 - 2) / 100 for s in "ABC" for i in range(12)}
    rows = [(s, days[i], r, events.get((s, i))) for (s, i), r in ret.items()]
    got = {(r.sentiment, r.bar_offset): r for r in news.event_study(spark.createDataFrame(rows, "symbol string, ts date, ret double, event string")).collect()}
    found = defaultdict(list)
    for (s, i), kind in events.items():
        for k in range(-5, 6):
            if ret.get((s, i + k)) is not None:
                found[kind, k].append(ret[s, i + k] - mean(ret[x, i + k] for x in "ABC"))
    assert got.keys() == found.keys()
    for (kind, k), values in found.items():
        r = got[kind, k]
        assert r.events == len(values) and r.mean_abnormal == pytest.approx(mean(values))
        assert r.cumulative == pytest.approx(sum(mean(v) for (a, b), v in found.items() if a == kind and b <= k))
        if len(values) == 1:
            assert r.t_stat is None
        elif stdev(values) > 1e-12:
            assert r.t_stat == pytest.approx(mean(values) / (stdev(values) / math.sqrt(len(values))))


def test_events_are_the_first_of_a_run_of_strong_days(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    runs, before = 0, {}
    for r in news.pooled_sentiment(spark, root).orderBy("symbol", "ts").collect():
        strong = r.sentiment if r.probability > 0.999 and r.sentiment != "neutral" else None
        runs += strong is not None and strong != before.get(r.symbol)
        before[r.symbol] = strong
    at_event = news.news_event_study(spark, root).filter("bar_offset = 0").agg({"events": "sum"}).first()[0]
    assert 0 < at_event <= runs and at_event >= runs - len(before)  # a first bar has no return


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_direction_sequences_match_sql(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    compare(equity_research.direction_sequences(spark, root), root, q.DIRECTION_SEQUENCES_SQL, ["symbol", "ts"])


def test_news_bot_closes_positions_at_their_levels(spark):
    day = lambda i: date(2024, 1, 1) + timedelta(days=i)
    # Made-up bars: open, high, low, close, probability, sentiment.
    bars = [(100.0, 100.0, 100.0, 100.0, 1.0, "positive"), (100.0, 119.0, 96.0, 100.0, 0.0, "neutral"), (125.0, 126.0, 90.0, 100.0, 0.0, "neutral"),
            (100.0, 100.0, 100.0, 100.0, 1.0, "negative"), (70.0, 75.0, 70.0, 75.0, 1.0, "positive"), (80.0, 95.0, 80.0, 90.0, 0.0, "neutral")]
    df = spark.createDataFrame([("A", day(i), *b) for i, b in enumerate(bars)],
                               "symbol string, ts date, open double, high double, low double, close double, probability double, sentiment string")
    got = [(r.ts, r.action, r.side, r.quantity, r.price) for r in signal_research.news_bot_orders(df, 0.999, 1000.0, 0.5, 0.2, 0.05).collect()]
    assert got == [(day(0), "entry", "buy", 5, 100.0), (day(2), "stop", "sell", 5, 95.0), (day(3), "entry", "sell", 5, 100.0),
                   (day(4), "take", "buy", 5, 70.0), (day(4), "entry", "buy", 8, 75.0), (day(5), "take", "sell", 8, 90.0)]


def test_live_trades_stop_and_halt(spark):
    at = lambda i: datetime(2024, 1, 1) + timedelta(hours=i)
    # Made-up bars: hour, open, low, close, decision.  Each buy puts all of the balance in, with a stop 10% below.
    bars = [(0, 10.0, 10.0, 10.0, "buy"), (1, 10.0, 9.5, 10.0, "buy"), (2, 8.0, 8.0, 9.0, "sell"), (3, 9.0, 9.0, 9.0, "buy"),
            (24, 10.0, 10.0, 10.0, "buy"), (25, 10.0, 10.0, 11.0, "sell"), (26, 11.0, 11.0, 11.0, "blocked")]
    rows = [("A", at(h), at(h).date(), o, lo, c, d, 1000 / c, 0.9 * c) for h, o, lo, c, d in bars]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, day date, open double, low double, close double, decision string, quantity double, stop double")
    got = [(r.side, r.traded, r.price, r.profit, r.halted) for r in ledgers.guarded_trades(df, ["symbol"], 1000.0).orderBy("ts").collect()]
    none = (None, None, None, None)
    assert got == [("BUY", 100.0, 10.0, None, False), (*none, False), ("SELL", 100.0, 8.0, -200.0, True), (*none, True),
                   ("BUY", 80.0, 10.0, None, False), ("SELL", 80.0, 11.0, 80.0, False), (*none, False)]


def test_live_loop_trades_in_turn(spark, data_root):
    rows = runs.live_signal_loop(spark, os.path.join(data_root, "sf0.001")).filter("side is not null").orderBy("symbol", "venue", "ts").collect()
    sides = defaultdict(list)
    for r in rows:
        sides[r.symbol, r.venue].append(r.side)
    assert rows and all(s == ["BUY", "SELL"] * (len(s) // 2) + ["BUY"] * (len(s) % 2) for s in sides.values())
