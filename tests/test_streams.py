"""Streams equal their batch definitions across micro-batch splits, a restart, replays and late rows.

All tick and trade rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans.accounts import daily_loss_rows, hourly_performance_rows
from tidemark.sources.market_feeds import clean_ticks, hourly_bars
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import jobs

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _tick(i, sym, venue, minutes, price, size=1.0, late_minutes=0.0):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, sym, venue, ts, price, size, "buy", ts + dt.timedelta(minutes=late_minutes, seconds=1))


def _write_parts(spark, rows_by_file, schema, folder):
    for k, rows in enumerate(rows_by_file):
        df = spark.createDataFrame(rows, schema)
        target = os.path.join(folder, f"f{k:03d}.parquet")
        if os.path.exists(target):
            continue
        stage = os.path.join(folder + "_stage", f"part{k}")
        df.coalesce(1).write.mode("overwrite").parquet(stage)
        # Land the single data file in the watched folder in one step, as an uploader would.
        for name in os.listdir(stage):
            if name.endswith(".parquet"):
                os.rename(os.path.join(stage, name), target)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_tick_bars_stream_equals_batch_after_restart(spark, scratch):
    schema = SCHEMAS["ticks"]
    a = [_tick(1, "AAA/USDT", "v1", 5, 10.0), _tick(2, "AAA/USDT", "v1", 20, 11.0),
         _tick(3, "AAA/USDT", "v2", 30, 10.5), _tick(4, "BBB/USDT", "v1", 40, 5.0, size=None)]
    b = [_tick(5, "AAA/USDT", "v1", 65, 12.0), _tick(6, "AAA/USDT", "v1", 50, 9.0, late_minutes=30),
         _tick(7, "AAA/USDT", "v1", 70, None), _tick(8, "BBB/USDT", "v1", 80, 5.5)]
    c = [_tick(2, "AAA/USDT", "v1", 20, 11.0), _tick(9, "AAA/USDT", "v1", 130, 13.0),
         _tick(10, "BBB/USDT", "v1", 175, 6.0), _tick(11, "AAA/USDT", "v1", 181, 14.0)]
    src = os.path.join(scratch, "ticks")
    os.makedirs(src)
    _write_parts(spark, [a, b], schema, src)
    run_dir = os.path.join(scratch, "run")
    jobs.tick_bars_run(spark, src, run_dir, max_files=1)
    _write_parts(spark, [a, b, c], schema, src)
    got = jobs.tick_bars_run(spark, src, run_dir, max_files=1).orderBy("symbol", "venue", "ts").collect()

    raw = spark.createDataFrame(a + b + c, schema)
    on_time = raw.filter((F.unix_micros("received_at") - F.unix_micros("ts")) <= 600_000_000)
    want = hourly_bars(clean_ticks(on_time))
    horizon = max(r[3] for r in a + b + c) - dt.timedelta(minutes=10)
    want = want.filter(F.col("ts") + F.expr("INTERVAL 1 HOUR") <= F.lit(horizon))
    want = want.select(*[c for c in got[0].asDict()]).orderBy("symbol", "venue", "ts").collect()
    assert got == want
    assert all(r.trades >= 1 for r in got)


def test_loss_halt_stream_equals_batch(spark, scratch):
    schema = SCHEMAS["trades"]

    def t(i, minutes, profit, acct=1):
        ts = T0 + dt.timedelta(minutes=minutes)
        return (i, acct, "AAA", ts, "SELL", 1.0, 10.0, profit, None, "v")
    day1 = [t(1, 10, -30.0), t(2, 20, 5.0), t(3, 30, -30.0), t(4, 40, -50.0)]
    day2 = [t(5, 60 * 24 + 5, -80.0), t(6, 60 * 24 + 1, -10.0, acct=2)]
    accounts = spark.createDataFrame([(1, 1000.0), (2, 100.0)], "account_id long, initial_capital double")
    src = os.path.join(scratch, "trades")
    os.makedirs(src)
    # Later-delivered copies of trade 3 and an out-of-order day-1 trade.
    _write_parts(spark, [day2, day1[:2], [day1[3], day1[2], day1[2]]], schema, src)
    run_dir = os.path.join(scratch, "run")
    got = jobs.loss_halt_run(spark, src, accounts, run_dir, max_files=1).orderBy("account_id", "day").collect()
    again = jobs.loss_halt_run(spark, src, accounts, run_dir, max_files=1).orderBy("account_id", "day").collect()
    want = daily_loss_rows(spark.createDataFrame(day1 + day2, schema), accounts).orderBy("account_id", "day")
    want = want.select("account_id", "day", "halt_ts", "loss", "limit_amount").collect()
    assert got == want == again
    assert [(r.account_id, r.loss) for r in got] == [(1, 60.0), (1, 80.0), (2, 10.0)]


def test_hourly_performance_stream_equals_batch(spark, scratch):
    schema = SCHEMAS["trades"]
    rows = [(i, 1 + i % 2, "AAA", T0 + dt.timedelta(minutes=17 * i), "BUY", 1.0, 1.0,
             None if i % 3 == 0 else float(i % 5 - 2), None, "v") for i in range(1, 12)]
    src = os.path.join(scratch, "trades")
    os.makedirs(src)
    _write_parts(spark, [rows[6:], rows[:6]], schema, src)
    run_dir = os.path.join(scratch, "run")
    got = jobs.performance_run(spark, src, run_dir, max_files=1).orderBy("account_id", "hour").collect()
    want = hourly_performance_rows(spark.createDataFrame(rows, schema)).orderBy("account_id", "hour").collect()
    assert got == want


def test_stop_alerts_do_not_depend_on_arrival_order(spark, scratch):
    t_schema, b_schema = SCHEMAS["trades"], SCHEMAS["daily_bars"]
    trades = [(1, 7, "AAA", dt.datetime(2021, 1, 4, 15), " buy", 1.0, 100.0, None, 95.0, "v"),
              (2, 7, "AAA", dt.datetime(2021, 1, 5, 15), "SELL", 1.0, 100.0, None, 104.0, "v"),
              (3, 7, "AAA", dt.datetime(2021, 1, 5, 15), "HOLD", 1.0, 100.0, None, 90.0, "v")]
    closes = [100, 99, 96, 94, 105, 90]
    bars = [(dt.date(2021, 1, 4) + dt.timedelta(days=i), "AAA", float(c), float(c), float(c), float(c), 10)
            for i, c in enumerate(closes)]
    results = []
    for order in ("bars_first", "trades_first"):
        base = os.path.join(scratch, order)
        tdir, bdir = os.path.join(base, "t"), os.path.join(base, "b")
        os.makedirs(tdir)
        os.makedirs(bdir)
        if order == "bars_first":
            _write_parts(spark, [bars], b_schema, bdir)
            jobs.stop_alerts_run(spark, tdir, bdir, os.path.join(base, "run"))
            _write_parts(spark, [trades], t_schema, tdir)
        else:
            _write_parts(spark, [trades], t_schema, tdir)
            jobs.stop_alerts_run(spark, tdir, bdir, os.path.join(base, "run"))
            _write_parts(spark, [bars], b_schema, bdir)
        out = jobs.stop_alerts_run(spark, tdir, bdir, os.path.join(base, "run")).orderBy("trade_id").collect()
        results.append([(r.trade_id, r.hit_ts, r.close) for r in out])
    assert results[0] == results[1] == [(1, dt.date(2021, 1, 7), 94.0), (2, dt.date(2021, 1, 8), 105.0)]


def test_bar_signals_and_alerts_equal_windows_over_closed_bars(spark, data_root, scratch):
    from tidemark.functions.columns import series_window
    from tidemark.operators.indicators import rsi_simple, sma, with_range_volatility
    from tidemark.streaming.runner import stream_path
    root = os.path.join(data_root, "sf0.001")
    run_dir = os.path.join(scratch, "run")
    bars = jobs.tick_bars_run(spark, stream_path(spark, root, "ticks"), run_dir)
    jobs.bar_consumers_run(spark, run_dir)
    got = spark.read.parquet(run_dir + "/signals")
    keys = ["symbol", "venue"]
    w = series_window(keys)
    want = (bars.withColumn("sma20", sma("close", 20, w)).withColumn("sma50", sma("close", 50, w))
                .withColumn("trend_signal", F.when(F.col("sma20") > F.col("sma50"), 1).otherwise(-1))
                .withColumn("rsi", rsi_simple("close", 14, w))
                .withColumn("rsi_signal", F.when(F.col("rsi") > 70, -1).when(F.col("rsi") < 30, 1).otherwise(0)))
    cols = ["symbol", "venue", "ts", "trend_signal", "rsi_signal"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    joined = got.alias("g").join(want.alias("w"), ["symbol", "venue", "ts"])
    diff = joined.select(F.max(F.abs(F.col("g.rsi") - F.col("w.rsi"))).alias("d"),
                         F.max(F.abs(F.col("g.sma50") - F.col("w.sma50"))).alias("s")).collect()[0]
    assert (diff.d or 0) < 1e-9 and (diff.s or 0) < 1e-9
    alerts = spark.read.parquet(run_dir + "/alerts")
    want_alerts = with_range_volatility(bars, keys).filter(F.col("range_vol") > 0.05)
    assert sorted(alerts.select(*keys, "ts").collect()) == sorted(want_alerts.select(*keys, "ts").collect())


def test_circuit_breaker_stream_equals_batch_with_late_ticks(spark, scratch):
    from tidemark.plans.crypto import previous_tick
    schema = SCHEMAS["ticks"]
    day = 60 * 24
    early = [_tick(1, "AAA/USDT", "v1", 10, 100.0), _tick(2, "AAA/USDT", "v2", 20, 101.0),
             _tick(3, "AAA/USDT", "v1", day + 5, 115.0), _tick(4, "BBB/USDT", "v1", 30, 5.0)]
    late = [_tick(5, "AAA/USDT", "v1", day - 30, 113.0, late_minutes=300), _tick(6, "AAA/USDT", "v2", 40, 80.0),
            _tick(3, "AAA/USDT", "v1", day + 5, 115.0), _tick(7, "BBB/USDT", "v1", 50, 0.0)]
    src = os.path.join(scratch, "ticks")
    os.makedirs(src)
    _write_parts(spark, [early], schema, src)
    run_dir = os.path.join(scratch, "run")
    first = jobs.breaker_run(spark, src, run_dir, max_files=1).collect()
    _write_parts(spark, [early, late], schema, src)
    got = sorted(jobs.breaker_run(spark, src, run_dir, max_files=1).collect())
    raw = spark.createDataFrame(early + late, schema).dropDuplicates(["tick_id"])
    raw = raw.filter(F.col("price") > 0).select("tick_id", "symbol", "ts", "price")
    t = previous_tick(raw)
    want = t.filter(F.col("ref_price").isNotNull() & (F.abs(F.col("price") / F.col("ref_price") - 1) > 0.1))
    want = sorted(want.select("symbol", "ts", "tick_id", "price", "ref_price",
                              (F.col("ts") + F.expr("INTERVAL 1 HOURS")).alias("blocked_until")).collect())
    assert [r.tick_id for r in first] == [3]
    assert got == want and sorted(r.tick_id for r in got) == [5, 6]
