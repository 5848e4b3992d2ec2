"""Bars that closed before late ticks arrived are listed and replaced, all others stay."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from tidemark.sources.market_feeds import resample_tick_bars
from tidemark.sources.sinks import current_parts, table_place
from tidemark.streaming.jobs import correct_late_bars, late_bar_corrections

KEYS = ["symbol", "venue", "ts"]
SCHEMA = "symbol string, venue string, ts timestamp, open double, high double, low double, close double, volume double, trades long"


def test_only_bars_with_more_ticks_are_listed(spark):
    hour = dt.datetime(2024, 1, 1, 5)
    same, grown, volume, new = (("A", v, hour) for v in "wxyz")
    old = [(*same, 1., 2., 1., 2., 5., 3), (*grown, 1., 2., 1., 2., 5., 3), (*volume, 1., 2., 1., 2., 5., 3)]
    full = [old[0], (*grown, 1., 4., 1., 2., 6., 4), (*volume, 1., 2., 1., 2., 5., 4), (*new, 3., 3., 3., 3., 1., 1), (None, "w", hour, 3., 3., 3., 3., 1., 2)]
    got = late_bar_corrections(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(full, SCHEMA)).collect()
    assert {(r.symbol, r.venue): (r.late_ticks, r.old_high, r.high, r.trades) for r in got} == {
        ("A", "x"): (1, 2., 4., 4), ("A", "y"): (1, 2., 2., 4), ("A", "z"): (1, None, 3., 1), (None, "w"): (2, None, 3., 2)}


def test_corrected_table_holds_the_full_bars(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = correct_late_bars(spark, root).toPandas()
    assert len(first) and not first.duplicated(KEYS).any() and (first["late_ticks"] > 0).all()
    known = first.dropna(subset=["old_open"])
    assert (known["high"] >= known["old_high"]).all() and (known["low"] <= known["old_low"]).all()
    place, full = table_place(spark, root, "hourly_bars"), resample_tick_bars(spark, root)
    latest = pd.read_parquet(os.path.join(root, "ticks.parquet"), columns=["ts"])["ts"].max()
    closed = F.col("ts") <= F.lit(latest.to_pydatetime() - dt.timedelta(minutes=70))
    read = lambda df: df.filter(closed).withColumn("volume", F.round("volume", 6)).toPandas().sort_values(KEYS).reset_index(drop=True)
    table = read(current_parts(spark, place, full.schema))
    pd.testing.assert_frame_equal(table, read(full))
    again = correct_late_bars(spark, root).toPandas()
    assert len(again) == len(first)
    pd.testing.assert_frame_equal(read(current_parts(spark, place, full.schema)), table)
