"""How many rows a task holds at once, which decides the memory it needs on large tables."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import allocation, scenarios
from tidemark.plans import allocation as plans
from tidemark.sources import daily_bars


def vendor_bars(spark, symbols: int, days: int):
    rows = [(date(2024, 1, 1) + timedelta(days=d), f"S{s:03}", 9.0, 12.0, 8.0, 10.0 + (s * d) % 7, 100) for s in range(symbols) for d in range(days)]
    return spark.createDataFrame(rows, "trade_date date, stock_symbol string, open double, high double, low double, close double, volume long")


def test_a_larger_bar_table_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(daily_bars, "TASK_BARS", 50, raising=False)
    bars = daily_bars.clean_daily_bars(vendor_bars(spark, 60, 10))
    shares = bars.withColumn("task", F.spark_partition_id()).groupBy("task").agg(
        F.count("*").alias("bars"), F.collect_set("symbol").alias("symbols")).collect()
    assert sum(r.bars for r in shares) == 600 and max(r.bars for r in shares) <= 150
    assert sum(len(r.symbols) for r in shares) == 60


def test_each_task_simulates_one_block_of_paths(spark):
    bars = spark.createDataFrame([("A", date(2024, 1, 1), 1)], "symbol string, ts date, score int")
    stats = spark.createDataFrame([("A", 0.001, 0.02, 50.0)], "symbol string, mu double, sd double, first_close double")
    blocks = scenarios.fat_tail_returns(stats, bars, paths=1000).select("path", F.spark_partition_id().alias("task")).collect()
    assert len(blocks) == len({r.task for r in blocks}) == -(-1000 // scenarios.PATHS_TOGETHER)


def test_returns_for_the_covariance_are_computed_once(spark, tmp_path):
    vendor_bars(spark, 3, 10).write.parquet(f"{tmp_path}/daily_bars.parquet")
    complete, symbols = plans.complete_returns(spark, str(tmp_path))
    assert complete.count() == 27 and symbols.count() == 3
    for table in (complete, symbols):
        assert "Window" not in table._jdf.queryExecution().executedPlan().toString()


def test_packed_moments_give_back_the_matrix(spark):
    # Out of order, with an unknown covariance and an unknown mean.
    pairs = [("b", "c", None, 0.2), ("a", "c", 3.0, 0.1), ("c", "c", 6.0, None), ("a", "a", 1.0, 0.1), ("b", "b", 4.0, 0.2), ("a", "b", 2.0, 0.1)]
    packed = allocation.packed_moments(spark.createDataFrame(pairs, "a string, b string, cov double, mu_a double")).toPandas()
    assert len(packed) == 3
    symbols, mu, cov = allocation.unpacked_moments(packed)
    assert symbols == ["a", "b", "c"] and mu.tolist() == [0.1, 0.2, 0.0]
    np.testing.assert_array_equal(cov, [[1, 2, 3], [2, 4, np.nan], [3, np.nan, 6]])
