"""Readers of exchanged file formats, on small files the tests write."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.sources import files
from tidemark.sources.order_log import parse_order_log, quarantined_order_lines


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_read_bars_csv_dedupes_and_drops_bad_close(spark):
    d = _tmp()
    path = os.path.join(d, "bars.csv")
    with open(path, "w") as fh:
        fh.write("Date,StockSymbol,Open,High,Low,Close,Volume\n")
        fh.write("2024-07-01,AAA,1,2,0.5,1.5,100\n")
        fh.write("2024-07-01,AAA,1,2,0.5,1.5,100\n")
        fh.write("2024-07-02,AAA,1,2,0.5,,100\n")
        fh.write("2024-07-01,BBB,5,6,4,5.5,\n")
        fh.write("\n")
    rows = files.read_bars_csv(spark, path).orderBy("symbol", "ts").collect()
    assert [(r.symbol, r.ts, r.close, r.volume) for r in rows] == [
        ("AAA", dt.date(2024, 7, 1), 1.5, 100), ("BBB", dt.date(2024, 7, 1), 5.5, None)]


def test_normalize_and_backfill_pages(spark):
    raw = spark.createDataFrame([("A", [1704067200000.0, 1.0, 2.0, 0.5, 1.5, 10.0]),
                                 ("A", [1704070800000.0, 1.5, 2.0, 1.0, 1.8, 12.0]),
                                 ("A", [1704070800000.0, 1.5, 2.0, 1.0, 1.8, 12.0]),
                                 ("A", [1704074400000.0, 1.8, 2.0, 1.0, 1.9, 0.0])], "symbol string, row array<double>")
    bars = files.normalize_ohlcv(raw, keys=["symbol"])
    assert bars.count() == 4
    kept = files.backfill_bars(bars, "2024-01-01 00:00:00", "2024-01-01 01:00:00", keys=["symbol"])
    assert sorted(r.close for r in kept.collect()) == [1.5, 1.8]
    first, again = bars.withColumn("page", F.lit(1)), bars.withColumn("page", F.lit(2)).withColumn("close", F.col("close") + 1)
    kept = files.backfill_bars(first.union(again), "2024-01-01 00:00:00", "2024-01-01 01:00:00", keys=["symbol"], fetched="page")
    assert sorted(r.close for r in kept.collect()) == [2.5, 2.8] and kept.columns == first.columns


def test_order_log_csv_offsets_and_quarantine(spark):
    d = _tmp()
    path = os.path.join(d, "log.csv")
    header = ("time,strategy,symbol,side,type,status,multiplier,time_in_force,asset.strike,asset.multiplier,"
              "asset.asset_type,price,filled_quantity,trade_cost\n")
    # Made-up order log lines for the test, including a malformed time and a fill without a price.
    lines = ["2022-03-18 09:30:00-04:00,s,AAA,buy,market,new,1,gtc,0,1,stock,,,\n",
             "2022-03-18 09:30:00-04:00,s,AAA,buy,market,fill,1,gtc,0,1,stock,10.5,3,0\n",
             "2022-03-18 09:30:00-04:00,s,AAA,buy,market,fill,1,gtc,0,1,stock,10.5,3,0\n",
             "2022-01-18 09:30:00-05:00,s,AAA,sell,limit,fill,1,gtc,0,1,stock,,2,0\n",
             "not a time,s,AAA,sell,limit,new,1,gtc,0,1,stock,,,\n"]
    with open(path, "w") as fh:
        fh.write(header)
        fh.writelines(lines)
    log = files.read_order_log_csv(spark, path, account_id=7)
    events = parse_order_log(log).collect()
    assert len(events) == 3
    assert {e.ts for e in events} == {dt.datetime(2022, 3, 18, 13, 30)}
    assert sorted(e.seq for e in events) == [1, 2, 3]
    bad = quarantined_order_lines(log).collect()
    assert sorted(b.reason for b in bad) == ["event_time does not parse", "fill without price or quantity"]


def test_snapshot_json_absent_fields(spark):
    d = _tmp()
    path = os.path.join(d, "f.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"symbol": "AAA", "as_of": "2024-01-31", "trailingPE": 12.5}) + "\n")
        fh.write(json.dumps({"symbol": "BBB", "as_of": "2024-01-31", "bookValue": 3.0}) + "\n")
    rows = {r.symbol: r for r in files.read_fundamental_snapshots(spark, path).collect()}
    assert rows["AAA"].trailing_pe == 12.5 and rows["AAA"].book_value is None
    assert rows["BBB"].trailing_pe is None and rows["BBB"].book_value == 3.0


def test_between_dates_inclusive(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 6)], "ts date")
    assert files.between_dates(df, "2024-01-02", "2024-01-04").count() == 3
    assert files.load_panel(df.withColumn("symbol", F.lit("A")), ["B"]).count() == 0
